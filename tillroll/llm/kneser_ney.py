"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for scoring documents.

Spark counts every n-gram in the corpus without pruning. Each count table is hash-partitioned on its full key after
map-side aggregation, so a frequent word or context produces at most one row per batch. Shards are stored as sorted
hash arrays and memory-mapped by the scoring tasks, so scoring needs no shuffle.

Tokens are ASCII-lowercased words followed by one end token per document. They are identified by 64-bit hashes.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm import runtime
from tillroll.llm.arrays import mix64, concat_ranges, find_run_starts
from tillroll.llm.blocks import (
    BLOCK_SCHEMA,
    Dealer,
    first_column,
    unpack,
    decompress_blocks,
)
from tillroll.llm.hash_arrays import HashArrays, write_shard
from tillroll.llm.words import Words, ascii_lowered_words
from tillroll.storage import files
from tillroll.storage.scratch import scratch_scope

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
# A word's id is its vocabulary rank plus `_FIRST_WORD`, so out-of-vocabulary words (rank -1) get id 1.
_START, _FIRST_WORD = 0, 2
_BATCH_BYTES = 6 << 20
_MANIFEST = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model: the `words` vocabulary table, plus `grams-n` and `contexts-n` tables for each order n."""

    folder: str
    tokens: int
    # Discounts for counts of 1, 2 and 3+, for each order.
    discounts: list[list[float]]
    # Number of keys in each shard, by table name.
    sizes: dict[str, list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        return cls(
            files.qualify_path(spark, folder),
            **json.loads(files.read_text(spark, f"{folder}/{_MANIFEST}")),
        )

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def vocabulary_size(self) -> int:
        return sum(self.sizes["words"])


@scratch_scope()
def train_language_model(docs: DataFrame, folder: str, order: int = 2) -> LanguageModel:
    """Train on all texts and write the model to `folder`, which must be empty and accessible to all executors.

    An empty or null text counts as one end token, and rows are not deduplicated. With no input rows, the vocabulary is
    empty and every text has probability 1. At order 2 the tables are about the size of the corpus in Parquet, and each
    additional order adds several times that.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    dealer = Dealer.suited_to(docs)
    folder = runtime.create_output_folder(spark, folder)
    texts = docs.select(runtime.coerce_text().alias("text"))
    orders = range(1, order + 1)
    table_names = [
        "words",
        *(f"{kind}-{n}" for kind in ("grams", "contexts") for n in orders),
    ]
    shard_stats = {name: np.zeros((dealer.shards, 6), np.int64) for name in table_names}
    for name in table_names:
        files.make_folder(spark, _get_table_folder(folder, name))

    def write_counts(counts_df: DataFrame) -> DataFrame:
        aggregated_df = runtime.map_groups(
            dealer.delivered(counts_df, _extract_keys),
            ["name", "shard"],
            write_fn,
            BLOCK_SCHEMA,
        )
        aggregated_df = runtime.stored(aggregated_df)
        for row in aggregated_df.filter("sealed").collect():
            shard_stats[row.name][row.shard] = unpack(row.block)[0]
        return aggregated_df.filter("NOT sealed")

    write_fn = partial(_aggregate_and_write_shard, folder, dealer)
    write_counts(
        runtime.map_batches(texts, partial(_count_words, dealer), BLOCK_SCHEMA)
    )
    _distribute_tables(spark, folder, ["words"])
    count_ngrams = partial(
        _count_ngrams, folder, shard_stats["words"][:, 0].tolist(), order, dealer
    )
    pending_counts = runtime.map_batches(texts, count_ngrams, BLOCK_SCHEMA)
    for _ in range(order + 1):
        pending_counts = write_counts(pending_counts)

    manifest = {
        "tokens": int(shard_stats["words"][:, 1].sum()),
        "discounts": [
            estimate_discounts(shard_stats[f"grams-{n}"][:, 2:].sum(axis=0).tolist())
            for n in orders
        ],
        "sizes": {name: stats[:, 0].tolist() for name, stats in shard_stats.items()},
    }
    files.create_text(spark, f"{folder}/{_MANIFEST}", json.dumps(manifest))
    return LanguageModel(folder, **manifest)


def score_documents(
    docs: DataFrame, model: LanguageModel, smoothing: float = 0.1
) -> DataFrame:
    """Score every row, including those with a null or duplicate `doc_id`. An empty or null text is one end token.

    `n_tokens` includes the end token, and `n_known` counts the tokens seen in training. `score` is the text's log10
    probability and `perplexity` is its inverse probability per token. `unigram_score` is a baseline: the log10
    probability from word frequencies alone, with `smoothing` added to each count.
    """
    _distribute_tables(docs.sparkSession, model.folder, list(model.sizes))
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    scores = runtime.map_batches(
        runtime.select_id_and_text(docs),
        partial(_score_batches, model, smoothing),
        schema,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def estimate_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Estimate the three discounts from the numbers of n-grams with counts of 1, 2, 3 and 4."""
    if all(counts_of_counts):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = [
            k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def _get_table_folder(folder: str, name: str) -> str:
    """Return the table's folder, prefixed with the model name because Spark distributes files by basename."""
    return f"{folder}/{folder.rpartition('/')[2]}-{name}"


def _distribute_tables(
    spark: SparkSession, folder: str, table_names: Sequence[str]
) -> None:
    """Copy remote tables to each executor once, since only files on a mounted file system can be memory-mapped."""
    if not folder.startswith("file:"):
        for name in table_names:
            spark.sparkContext.addFile(_get_table_folder(folder, name), recursive=True)


def _open_table(folder: str, name: str, sizes: Sequence[int]) -> HashArrays:
    path = _get_table_folder(folder, name)
    local_path = (
        runtime.resolve_path(path)[1]
        if folder.startswith("file:")
        else SparkFiles.get(path.rpartition("/")[2])
    )
    return HashArrays(
        f"{local_path}/part", sizes, width=4 if name.startswith("contexts") else 1
    )


def _hash_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = Words.of(texts, ascii_lowered_words())
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def _build_ngrams(
    ranks: np.ndarray, lengths: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token as one id column per position, left-padded with start tokens."""
    ids = ranks + _FIRST_WORD
    positions = concat_ranges(0, lengths)
    return [
        np.where(positions >= lag, np.roll(ids, lag), _START)
        for lag in reversed(range(order))
    ]


def _hash_ngrams(ids: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    keys = np.zeros(num_rows, np.uint64)
    for column in ids:
        keys = mix64(keys ^ column.view(np.uint64))
    return keys


def _sum_by_key(
    keys: np.ndarray, ids: Sequence[np.ndarray], counts: Sequence[np.ndarray]
) -> tuple[np.ndarray, list]:
    """Group by key. Return the sorted distinct keys, and their id columns followed by the summed count columns."""
    sort_order = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_order])
    first_indices = sort_order[run_starts]
    sums = [
        np.add.reduceat(column[sort_order], run_starts, dtype=np.int64)
        for column in counts
    ]
    return keys[first_indices], [*(column[first_indices] for column in ids), *sums]


def _extract_keys(name: str, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the row keys. N-grams are shuffled as ids plus a count and rehashed here, as ids are smaller than keys."""
    return (
        _hash_ngrams(columns[:-1], len(columns[-1]))
        if name.startswith("grams")
        else first_column(name, columns)
    )


def _count_words(
    dealer: Dealer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        keys, counts = np.unique(_hash_tokens(texts)[0], return_counts=True)
        yield dealer.deal("words", keys, [keys, counts])


def _count_ngrams(
    folder: str,
    sizes: list[int],
    order: int,
    dealer: Dealer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = _open_table(folder, "words", sizes)
    for _, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        hashes, lengths = _hash_tokens(texts)
        ids = _build_ngrams(vocabulary.find(hashes)[0], lengths, order)
        ngram_counts = _sum_by_key(
            _hash_ngrams(ids, len(hashes)), ids, [np.ones(len(hashes), bool)]
        )
        yield dealer.deal(f"grams-{order}", *ngram_counts)


def _aggregate_and_write_shard(
    folder: str, dealer: Dealer, group: pa.Table
) -> pa.Table:
    """Aggregate and write one table shard. Return its key count, token count and counts of counts for 1 to 4.

    N-gram shards also emit partial counts for their contexts and suffixes.
    """
    name = group["name"][0].as_py()
    shard = group["shard"][0].as_py()
    columns, derived_batches = decompress_blocks(group["block"].to_pylist()), []
    if name.startswith("grams"):
        keys, (*ids, counts) = _sum_by_key(
            _extract_keys(name, columns), columns[:-1], columns[-1:]
        )
        columns, derived_batches = [counts], _emit_lower_order_counts(
            ids, counts, dealer
        )
    else:
        keys, columns = _sum_by_key(_extract_keys(name, columns), [], columns[1:])
    write_shard(f"{_get_table_folder(folder, name)}/part", shard, keys, columns)
    stats = [
        len(keys),
        columns[0].sum(),
        *(np.count_nonzero(columns[0] == count) for count in (1, 2, 3, 4)),
    ]
    return pa.Table.from_batches(
        [dealer.seal(name, shard, [np.array(stats)]), *derived_batches]
    )


def _emit_lower_order_counts(
    ids: list[np.ndarray], counts: np.ndarray, dealer: Dealer
) -> Iterator[pa.RecordBatch]:
    keys, sums = _sum_by_key(
        _hash_ngrams(ids[:-1], len(counts)),
        [],
        [counts, counts == 1, counts == 2, counts > 2],
    )
    yield dealer.deal(f"contexts-{len(ids)}", keys, [keys, *sums])
    if suffix := ids[1:]:
        # Lower orders use continuation counts (distinct preceding words). No word can precede a start token, so
        # n-grams that begin with one keep their raw count.
        continuations = np.where(suffix[0] == _START, counts, 1)
        yield dealer.deal(
            f"grams-{len(suffix)}",
            *_sum_by_key(_hash_ngrams(suffix, len(counts)), suffix, [continuations]),
        )


def _score_batches(
    model: LanguageModel, smoothing: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = {
        name: _open_table(model.folder, name, sizes)
        for name, sizes in model.sizes.items()
    }
    num_outcomes = model.vocabulary_size + 1
    for batch, texts in runtime.iter_text_batches(batches, _BATCH_BYTES // 2):
        hashes, lengths = _hash_tokens(texts)
        ranks, (word_counts,) = tables["words"].find(hashes)
        ids = _build_ngrams(ranks, lengths, model.order)
        probabilities = np.full(len(hashes), 1 / num_outcomes)
        for n, discounts in enumerate(model.discounts, 1):
            (ngram_counts,) = tables[f"grams-{n}"].find(
                _hash_ngrams(ids[-n:], len(hashes))
            )[1]
            context_totals, *counts_of_counts = tables[f"contexts-{n}"].find(
                _hash_ngrams(ids[-n:-1], len(hashes))
            )[1]
            discounted_counts = (
                ngram_counts - np.array([0, *discounts])[np.minimum(ngram_counts, 3)]
            )
            backoff_mass = sum(
                discount * num_words
                for discount, num_words in zip(discounts, counts_of_counts)
            )
            np.divide(
                discounted_counts + backoff_mass * probabilities,
                context_totals,
                out=probabilities,
                where=context_totals > 0,
            )
        unigram_probabilities = (word_counts + smoothing) / (
            model.tokens + smoothing * num_outcomes
        )
        doc_offsets = np.cumsum(lengths) - lengths
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    word_counts > 0, doc_offsets, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(
                    np.log10(unigram_probabilities), doc_offsets
                ),
                "score": np.add.reduceat(np.log10(probabilities), doc_offsets),
            }
        )
