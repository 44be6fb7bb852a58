"""Deduplicate passages that also occur in an earlier document, by streaming documents through FM-indexes.

1. Each word window is routed to its owner, an earlier document that may contain it (see `window_routes`).
2. Each shard indexes its owners' passages and queries the index with the passages routed to them. Matching statistics
   identify the intervals at least one window long. Heavily duplicated owners are replicated across shards.
3. A window missing from its owner may still occur in two other documents. These rare cases are compared directly.

Hashes are used only for routing. Matching compares the actual words, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.binding import let
from tillroll.llm import runtime
from tillroll.llm.arrays import chunk_by_size, concat_ranges, find_run_starts
from tillroll.llm.fm_index import GAP, FMIndex
from tillroll.llm.window_routes import route_windows
from tillroll.llm.words import Words, exact_words, split_words

# An owner is replicated to another shard when its query words exceed both this limit and four times its own word count.
WORDS_PER_COPY = 2_000
# Target shard size in bytes, including both indexed and query passages.
SHARD_BYTES = 3 << 20

_KEY_COLUMNS = ["doc_id", "version"]


def remove_repeats(
    docs: DataFrame, window: int = 13, words_per_copy: int = WORDS_PER_COPY
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, the remaining `text` with whitespace preserved, `n_words`, `n_removed`, and
    the `removed` intervals as `start` and `stop` word offsets. Windows are matched against the original input.
    Texts shorter than a window are unchanged, as are duplicates within a document or between rows with the same id.
    Rows with a null id have no ordering, so they are unchanged and cause no removals from other rows.
    Duplicate rows are indexed and searched once, and all receive the same result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = runtime.select_id_and_text(docs).withColumn("version", xxhash64("text"))
    distinct_texts = runtime.deduplicate_by_id(texts, ["text"], also_by=["version"])
    routes = _salt_routes(
        runtime.stored(route_windows(distinct_texts, window)), window, words_per_copy
    )
    by_owner = (
        _passages(distinct_texts, routes, window)
        .repartition("owner", "copy")
        .sortWithinPartitions("owner", "copy")
    )
    schema = "doc_id long, version long, start int, stop int, unmatched string"
    search_results = runtime.stored(
        runtime.map_batches(by_owner, partial(_search_shards, window), schema)
    )

    matched = search_results.filter("unmatched IS NULL").drop("unmatched")
    intervals = matched.unionByName(
        _find_duplicate_windows(search_results.filter("unmatched IS NOT NULL"))
    )
    intervals_by_doc = runtime.stored(
        intervals.groupBy(*_KEY_COLUMNS).agg(
            collect_set(struct("start", "stop")).alias("intervals")
        )
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"
    return runtime.map_batches(
        texts.join(intervals_by_doc, _KEY_COLUMNS, "left"), _remove_intervals, schema
    )


def _salt_routes(routes: DataFrame, window: int, words_per_copy: int) -> DataFrame:
    """Add a `copy` salt to each route. An owner's passages are replicated to every salt value; the others get one."""
    is_owner = col("doc_id") == col("owner")
    n_words = col("windows") + window - 1
    capacity = greatest(4 * F.sum(when(is_owner, n_words)), lit(words_per_copy))
    copy_counts = routes.groupBy("owner").agg(
        ceil(F.sum(when(~is_owner, n_words)) / capacity).alias("copies")
    )
    routes_with_counts = runtime.join_materialised(
        routes, copy_counts.filter("copies > 1"), "owner", "left"
    )
    n_copies = coalesce("copies", lit(1))
    salt = array(pmod(xxhash64("doc_id", "start"), n_copies))
    return routes_with_counts.withColumn(
        "copy", explode(when(is_owner, sequence(lit(0), n_copies - 1)).otherwise(salt))
    )


def _passages(texts: DataFrame, routes: DataFrame, window: int) -> DataFrame:
    def add_passage_text(words: Column, route: Column) -> Column:
        return route.withField(
            "text",
            concat_ws(" ", F.slice(words, route.start + 1, route.windows + window - 1)),
        )

    routes_by_doc = routes.groupBy(*_KEY_COLUMNS).agg(
        collect_set(struct("owner", "copy", "start", "windows")).alias("routes")
    )
    passages = let(
        split_words(col("text")),
        lambda words: transform("routes", lambda route: add_passage_text(words, route)),
    )
    return texts.join(routes_by_doc, _KEY_COLUMNS).select(
        *_KEY_COLUMNS, inline(passages)
    )


def _regroup_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into shards without splitting any (`owner`, `copy`) group."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.append(
            find_run_starts(rows["owner"].to_numpy(), rows["copy"].to_numpy()),
            len(rows),
        )
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), bounds[:-1])
        shards = [
            rows[bounds[start] : bounds[stop]]
            for start, stop in chunk_by_size(sizes, SHARD_BYTES)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _search_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's matching intervals, followed by its unmatched windows and their text.

    All windows in a passage share an owner, as do identical windows. A full-window match must therefore come from
    the passage's owner, which has a smaller id, so the index does not need to locate the match.
    """
    for shard in _regroup_into_shards(batches):
        is_owner = pc.equal(shard["doc_id"], shard["owner"])
        queries = shard.filter(pc.invert(is_owner))
        if not len(queries):
            continue
        owner_passages, query_passages = (
            pc.split_pattern(text, " ")
            for text in (shard["text"].filter(is_owner), queries["text"])
        )
        alphabet = owner_passages.flatten().dictionary_encode()
        words = query_passages.flatten()
        index = FMIndex(
            np.insert(
                alphabet.indices.to_numpy(), owner_passages.offsets.to_numpy()[1:], GAP
            )
        )

        bounds = query_passages.offsets.to_numpy()
        symbols = pc.index_in(words, alphabet.dictionary).fill_null(GAP).to_numpy()
        match_lengths = index.matching_statistics(
            np.insert(symbols, bounds[1:], GAP), window
        )

        window_counts = queries["windows"].to_numpy()
        row_indices = np.repeat(np.arange(len(queries)), window_counts)
        word_offsets = concat_ranges(bounds[:-1], window_counts)
        starts = concat_ranges(queries["start"].to_numpy(), window_counts)
        is_match = match_lengths[word_offsets + row_indices] >= window
        run_starts = find_run_starts(row_indices, is_match)
        match_starts = run_starts[is_match[run_starts]]
        run_lengths = np.diff(run_starts, append=len(is_match))[is_match[run_starts]]
        yield _build_result_batch(
            queries,
            row_indices[match_starts],
            starts[match_starts],
            run_lengths + window - 1,
            pa.nulls(len(match_starts), pa.string()),
        )

        widths = np.full(np.count_nonzero(~is_match), window)
        unmatched = runtime.to_list_array(
            words.take(concat_ranges(word_offsets[~is_match], widths)), widths
        )
        yield _build_result_batch(
            queries,
            row_indices[~is_match],
            starts[~is_match],
            widths,
            pc.binary_join(unmatched, " "),
        )


def _build_result_batch(
    queries: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray,
    unmatched: pa.Array,
) -> pa.RecordBatch:
    interval_columns = {
        "start": starts.astype(np.int32),
        "stop": (starts + widths).astype(np.int32),
    }
    return pa.record_batch(
        {
            **{name: queries[name].take(row_indices) for name in _KEY_COLUMNS},
            **interval_columns,
            "unmatched": unmatched,
        }
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    id_ranges = windows.groupBy("unmatched").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = runtime.join_materialised(
        windows, id_ranges.filter("first_id < last_id"), "unmatched"
    )
    return duplicates.filter("doc_id > first_id").select(*_KEY_COLUMNS, "start", "stop")


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in runtime.iter_text_batches(batches, SHARD_BYTES):
        words = Words.of(texts, exact_words())
        removed = [
            _merge_intervals(intervals or [])
            for intervals in batch["intervals"].to_pylist()
        ]
        remaining_texts = []
        for text, word_offset, intervals in zip(texts, words.bounds.tolist(), removed):
            keep_starts = [
                0,
                *(words.stops[word_offset + stop - 1] for _, stop in intervals),
            ]
            keep_stops = [
                *(words.starts[word_offset + start] for start, _ in intervals),
                len(text),
            ]
            remaining_texts.append(
                "".join(
                    text[keep_start:keep_stop]
                    for keep_start, keep_stop in zip(keep_starts, keep_stops)
                )
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(remaining_texts, pa.string()),
                "n_words": words.counts,
                "n_removed": [
                    sum(stop - start for start, stop in intervals)
                    for intervals in removed
                ],
                "removed": pa.array(
                    removed,
                    pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
                ),
            }
        )


def _merge_intervals(intervals: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(
        (interval["start"], interval["stop"]) for interval in intervals
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged
