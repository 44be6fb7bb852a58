"""Pack tokenised examples into training sequences under multiple capacity constraints.

Each piece of an example is a vector of (tokens, one segment, loss tokens). The dot-product heuristic for vector bin
packing (Panigrahy, Talwar, Uyeda and Wieder, 2011) fills one sequence at a time, always choosing the piece that fits
and best aligns with the remaining capacity. Each partition is packed independently, so tokens are never shuffled.
"""

import itertools
from collections import deque
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from tillroll.llm import runtime
from tillroll.llm.encoding import load_encoder

# Number of pieces packed together in one pool. A larger pool reduces padding, but every selection scans the whole pool.
POOL_PIECES = 4096


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    loss_tokens: int
    token_ids: bytes

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        tail_length = self.length - length
        tail_loss_tokens = min(self.loss_tokens, tail_length)
        head = (
            self.start,
            length,
            self.loss_tokens - tail_loss_tokens,
            self.token_ids[: 4 * length],
        )
        tail = (
            self.start + length,
            tail_length,
            tail_loss_tokens,
            self.token_ids[4 * length :],
        )
        return _Piece(self.doc_id, self.doc_tokens, *head), _Piece(
            self.doc_id, self.doc_tokens, *tail
        )


_PACKED_PIECE_SCHEMA = pa.schema(
    dict.fromkeys([*_Piece._fields, "sequence_id", "offset"], "int64")
    | {"token_ids": "binary"}
)


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenise and pack examples, returning one row per piece with its assigned `sequence_id` and `offset`.

    An example has `doc_tokens` tokens: its `prompt` column (excluded from the loss), then its text, then `end_id`.
    By default, it is split only if it exceeds a limit on its own. A piece holds `length` tokens from `start`, stored as
    little-endian 32-bit `token_ids`; the last `loss_tokens` count towards the loss. Sequence ids are unique but not
    consecutive.

    Unsplit examples just over half a sequence long waste the other half on padding. If text can be split anywhere, set
    `max_gap`: the emptiest sequences in each pool are then split up to fill larger gaps, as far as the limits allow.

    Every row is an example, even if its id is null or duplicated. A null or empty text contributes only `end_id`.
    `tokenizer_file` must be readable from the executors.
    """
    prompt_col = runtime.coerce_text(prompt) if prompt else lit("")
    examples = docs.select(
        col("doc_id").cast("long"),
        runtime.coerce_text().alias("text"),
        prompt_col.alias("prompt"),
    )
    # Sort so that packing is deterministic across task retries.
    sorted_examples = examples.sortWithinPartitions("doc_id", "text", "prompt")
    return runtime.map_batches(
        sorted_examples,
        partial(_pack_batches, tokenizer_file, end_id, limits, max_gap),
        _PACKED_PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded `token_ids` and `segments` for building attention and loss masks."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    sorted_pieces = sort_array(collect_list(struct(segment, "token_ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.segment").alias("segments"),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the item indices of each bin, given one row of `demands` per item. Every item must fit in an empty bin.

    Dimensions are normalised by capacity and weighted by mean demand, so the most constrained one has the most weight.
    """
    needs_own_bin = (demands + demands.min(axis=0) > capacity).any(axis=1)
    yield from ([item] for item in np.flatnonzero(needs_own_bin).tolist())
    items = np.flatnonzero(~needs_own_bin)
    pending_demands = np.array(demands[items].T, float, order="C")
    weights = demands.mean(axis=0) / capacity.astype(float) ** 3
    n_pending = len(items)
    while n_pending:
        free_capacity = capacity.astype(float)
        bin_items = []
        while (
            fits := (pending_demands[:, :n_pending] <= free_capacity[:, None]).all(
                axis=0
            )
        ).any():
            best = (
                ((free_capacity * weights) @ pending_demands[:, :n_pending] + 1) * fits
            ).argmax()
            bin_items.append(int(items[best]))
            free_capacity -= pending_demands[:, best]
            n_pending -= 1
            items[best], pending_demands[:, best] = (
                items[n_pending],
                pending_demands[:, n_pending],
            )
        yield bin_items


def _split_into_pieces(
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_Piece]:
    encode = load_encoder(tokenizer_file)
    end_token = np.array([end_id], np.uint32)
    for batch, texts in runtime.iter_text_batches(batches, 1 << 20):
        for doc_id, prompt, text in zip(
            batch["doc_id"].to_pylist(), batch["prompt"].to_pylist(), texts
        ):
            prompt_ids = encode(prompt)
            ids = np.concatenate([prompt_ids, encode(text), end_token], dtype="<u4")
            start = 0
            while start < len(ids):
                loss_start = max(start, len(prompt_ids))
                stop = min(
                    len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                )
                yield _Piece(
                    doc_id,
                    len(ids),
                    start,
                    stop - start,
                    max(stop - loss_start, 0),
                    ids[start:stop].tobytes(),
                )
                start = stop


def _fill_sequence_gaps(
    sequences: list[list[_Piece]], limits: SequenceLimits, max_gap: int
) -> Iterator[list[_Piece]]:
    """Yield sequences fullest first, filling gaps over `max_gap` with tokens from the emptiest remaining sequence."""
    pending = deque(
        sorted(sequences, key=lambda sequence: -sum(piece.length for piece in sequence))
    )
    while pending:
        sequence = pending.popleft()
        gap = limits.tokens - sum(piece.length for piece in sequence)
        loss_budget = limits.loss_tokens - sum(piece.loss_tokens for piece in sequence)
        while pending and gap > max_gap and len(sequence) < limits.segments:
            source = pending[-1]
            if not (
                length := min(
                    gap,
                    source[-1].length - max(source[-1].loss_tokens - loss_budget, 0),
                )
            ):
                break
            head, tail = source.pop().cut(length)
            sequence.append(head)
            gap = gap - head.length
            loss_budget = loss_budget - head.loss_tokens
            if tail.length:
                source.append(tail)
            elif not source:
                pending.pop()
        yield sequence


def _pack_batches(
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits,
    max_gap: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pieces = _split_into_pieces(tokenizer_file, end_id, limits, batches)
    sequence_ids = itertools.count(TaskContext.get().partitionId() << 32)
    while pool := list(itertools.islice(pieces, POOL_PIECES)):
        demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
        sequences = [
            [pool[index] for index in indices]
            for indices in pack_bins(demands, np.array(astuple(limits)))
        ]
        if max_gap is not None:
            sequences = _fill_sequence_gaps(sequences, limits, max_gap)
        rows = []
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offsets = itertools.accumulate(
                (piece.length for piece in sequence), initial=0
            )
            rows += [
                (*piece, sequence_id, offset)
                for piece, offset in zip(sequence, offsets)
            ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PACKED_PIECE_SCHEMA)
