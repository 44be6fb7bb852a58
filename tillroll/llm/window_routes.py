"""Route each word window to the document it must be compared with, to avoid sending texts to every shard.

A window's anchor is its minimiser: the smallest hash among its shorter n-grams. Identical windows have the same anchor,
and adjacent windows usually do too. An anchor's owner is the document with the smallest id that contains it.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm import runtime
from tillroll.llm.arrays import mix64, find_run_starts, hash_windows
from tillroll.llm.blocks import (
    BLOCK_SCHEMA,
    Dealer,
    get_blocks_by_name,
    shard_slices,
    unpack,
    decompress_blocks,
)
from tillroll.llm.words import Words, exact_words

_BATCH_BYTES = 6 << 20
_ROUTE_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "version": "int64",
        "start": "int32",
        "windows": "int32",
        "owner": "int64",
    }
)


def route_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return runs of windows with the same `owner`: `doc_id`, `version`, `start` position and number of `windows`.

    Windows whose anchor occurs in no other document are omitted, since they cannot have duplicates there. Each batch of
    texts sends one lookup request per distinct anchor. The responses are shuffled to the shard that holds the batch's
    layout, which maps windows to anchors.
    """
    dealer = Dealer.suited_to(texts)
    # Sort deterministically so that a retried task forms the same batches as its first attempt.
    sorted_texts = texts.select("doc_id", "version", "text").sortWithinPartitions(
        "doc_id", "version"
    )
    requests = runtime.map_batches(
        sorted_texts, partial(_emit_anchor_requests, window, dealer), BLOCK_SCHEMA
    )
    responses = runtime.map_groups(
        dealer.delivered(requests),
        ["shard"],
        partial(_resolve_anchor_owners, dealer),
        BLOCK_SCHEMA,
    )
    return runtime.map_groups(
        dealer.delivered(responses), ["shard"], _build_routes, _ROUTE_SCHEMA
    )


def _emit_anchor_requests(
    window: int, dealer: Dealer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = window // 2 + 1
    for batch_index, (batch, texts) in enumerate(
        runtime.iter_text_batches(batches, _BATCH_BYTES)
    ):
        words = Words.of(texts, exact_words())
        starts = words.window_starts(window)
        if not len(starts):
            continue
        ngram_hashes, num_windows = (
            hash_windows(words.hashes, ngram_size),
            len(words.hashes) - window + 1,
        )
        anchors = reduce(
            np.minimum,
            (
                ngram_hashes[offset : offset + num_windows]
                for offset in range(window - ngram_size + 1)
            ),
        )[starts]
        text_indices = words.text_numbers[starts]
        run_starts = find_run_starts(anchors, text_indices)
        unique_anchors, anchor_indices = np.unique(
            anchors[run_starts], return_inverse=True
        )
        doc_ids = batch["doc_id"].to_numpy()
        min_ids, is_shared = _find_min_ids_and_shared(
            anchor_indices, doc_ids[text_indices[run_starts]], len(unique_anchors)
        )

        batch_id = mix64(
            np.array([TaskContext.get().partitionId() << 32 | batch_index], np.uint64)
        )
        reply_to = [
            batch_id.repeat(len(unique_anchors)),
            np.arange(len(unique_anchors)),
        ]
        yield dealer.deal(
            "questions", unique_anchors, [unique_anchors, min_ids, is_shared, *reply_to]
        )
        ((layout_shard, _),) = shard_slices(batch_id, dealer.shards)
        text_metadata = [
            doc_ids,
            batch["version"].to_numpy(),
            np.maximum(words.counts - window + 1, 0),
        ]
        yield dealer.seal(
            "layouts",
            layout_shard,
            [
                batch_id,
                *text_metadata,
                anchor_indices,
                np.diff(run_starts, append=len(starts)),
            ],
        )


def _find_min_ids_and_shared(
    anchor_indices: np.ndarray, doc_ids: np.ndarray, num_anchors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's minimum document id and whether it has more than one distinct id."""
    min_ids = np.full(num_anchors, np.iinfo(np.int64).max)
    is_shared = np.zeros(num_anchors, bool)
    np.minimum.at(min_ids, anchor_indices, doc_ids)
    is_shared[anchor_indices[doc_ids != min_ids[anchor_indices]]] = True
    return min_ids, is_shared


def _resolve_anchor_owners(dealer: Dealer, group: pa.Table) -> pa.Table:
    """Send each batch the owners of its anchors that occur in multiple documents. Layout blocks pass through."""
    output_batches = group.filter(group["sealed"]).cast(BLOCK_SCHEMA).to_batches()
    if requests := get_blocks_by_name("questions", group):
        anchors, min_ids, shared_in_batch, batch_ids, request_indices = (
            decompress_blocks(requests)
        )
        unique_anchors, anchor_indices = np.unique(anchors, return_inverse=True)
        owners, is_shared = _find_min_ids_and_shared(
            anchor_indices, min_ids, len(unique_anchors)
        )
        is_shared[anchor_indices[shared_in_batch != 0]] = True
        hits = np.flatnonzero(is_shared[anchor_indices])
        batch_ids = batch_ids.view(np.uint64)
        hits = hits[np.argsort(batch_ids[hits], kind="stable")]
        output_batches.append(
            dealer.deal(
                "answers",
                batch_ids[hits],
                [batch_ids[hits], request_indices[hits], owners[anchor_indices[hits]]],
            )
        )
    return pa.Table.from_batches(output_batches, BLOCK_SCHEMA)


def _build_routes(group: pa.Table) -> pa.Table:
    routes = []
    if responses := get_blocks_by_name("answers", group):
        batch_ids, anchor_indices, owners = decompress_blocks(responses)
        for batch_id, *layout in map(unpack, get_blocks_by_name("layouts", group)):
            routes.append(
                _merge_window_runs(
                    layout,
                    anchor_indices[batch_ids == batch_id],
                    owners[batch_ids == batch_id],
                )
            )
    return pa.Table.from_batches(routes, _ROUTE_SCHEMA)


def _merge_window_runs(
    layout: list[np.ndarray], shared_indices: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Merge a batch's adjacent windows that have the same owner."""
    doc_ids, versions, windows_per_text, anchor_indices, run_lengths = layout
    is_shared = np.zeros(len(anchor_indices), bool)
    owner_by_anchor = np.zeros(len(anchor_indices), np.int64)
    is_shared[shared_indices], owner_by_anchor[shared_indices] = True, owners

    text_ends = np.cumsum(windows_per_text)
    run_offsets = np.cumsum(run_lengths) - run_lengths
    text_indices = np.searchsorted(text_ends, run_offsets, "right")
    merged_starts = find_run_starts(
        text_indices, is_shared[anchor_indices], owner_by_anchor[anchor_indices]
    )
    is_shared_run = is_shared[anchor_indices[merged_starts]]
    route_starts = merged_starts[is_shared_run]
    route_text_indices = text_indices[route_starts]
    window_ranges = (
        run_offsets[route_starts] - (text_ends - windows_per_text)[route_text_indices],
        np.add.reduceat(run_lengths, merged_starts)[is_shared_run],
    )
    return pa.record_batch(
        [
            doc_ids[route_text_indices],
            versions[route_text_indices],
            *window_ranges,
            owner_by_anchor[anchor_indices[route_starts]],
        ],
        schema=_ROUTE_SCHEMA,
    )
