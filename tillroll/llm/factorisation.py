"""Score document quality with a factorisation machine (Rendle, ICDM 2010).

Each feature has a weight and a short vector of latent factors, and each feature pair contributes the dot product of
its vectors. The sum over all pairs is half of (the square of the sum minus the sum of the squares), so scoring is
linear in the number of features. Features are hashed words, binned structural statistics and optional metadata values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from tillroll.llm import runtime
from tillroll.llm.arrays import mix64, concat_ranges, find_run_starts
from tillroll.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from tillroll.llm.words import Words, ascii_lowered_words

# Feature indices use three disjoint ranges, so words cannot collide with statistics or metadata values.
WORD_SLOTS = 1 << 15
METADATA_SLOTS = 1 << 12
STATISTIC_SLOTS = 1 << 9
_BINS = 16
_BATCH_BYTES = 1 << 19
_EXAMPLE_SCHEMA = pa.schema(
    {
        "quality": "float64",
        "rank": "int64",
        "slots": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
    },
)


class SparseRows(NamedTuple):
    """Concatenated sparse feature vectors for a batch of documents. Each document has at least one feature."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entry_indices = concat_ranges(
            self.starts[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.slots[entry_indices],
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class TrainingConfig:
    factors: int = 8
    steps: int = 600
    batch_rows: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    # One column per feature: row 0 holds the linear weight and the remaining rows hold the latent factors.
    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def chances(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        training: TrainingConfig = TrainingConfig(),
        metadata: Sequence[str] = (),
    ) -> "FactorisationMachine":
        """Minimise logistic loss with mini-batch AdaGrad. Parameters of features unseen in training stay at 0."""
        rng = np.random.default_rng(training.seed)
        seen_slots = np.unique(features.slots)
        parameters = np.zeros(
            (1 + training.factors, WORD_SLOTS + METADATA_SLOTS + STATISTIC_SLOTS),
            np.float32,
        )
        parameters[1:, seen_slots] = rng.normal(
            0, 0.02, (training.factors, len(seen_slots))
        )
        model = cls(parameters, tuple(metadata))
        squared_gradient_sum = np.full_like(parameters, 1e-3)
        for _ in range(training.steps if len(labels) else 0):
            batch_indices = rng.integers(
                len(labels), size=min(training.batch_rows, len(labels))
            )
            gradient = (
                model._gradient(features.take(batch_indices), labels[batch_indices])
                + training.penalty * parameters
            )
            squared_gradient_sum += gradient**2
            parameters -= (
                training.learning_rate * gradient / np.sqrt(squared_gradient_sum)
            )
        return model

    def _forward(
        self, features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the per-feature terms (parameters times value) and their per-document sums."""
        terms = self.parameters.take(features.slots, axis=1) * features.values
        sums = np.add.reduceat(terms, features.starts, axis=1)
        sum_of_squares = np.add.reduceat(
            np.einsum("fi,fi->i", terms[1:], terms[1:]), features.starts
        )
        logits = (
            sums[0] + ((sums[1:] ** 2).sum(axis=0, dtype=float) - sum_of_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), terms, sums

    def _gradient(self, features: SparseRows, labels: np.ndarray) -> np.ndarray:
        probabilities, terms, sums = self._forward(features)
        gradients = np.repeat(sums, features.lengths, axis=1) - terms
        gradients[0] = 1
        gradients *= (
            np.repeat((probabilities - labels) / len(labels), features.lengths).astype(
                np.float32
            )
            * features.values
        )
        return np.array(
            [
                np.bincount(features.slots, row, self.parameters.shape[1])
                for row in gradients
            ],
            np.float32,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a `quality` classifier on up to `max_examples` labelled documents (see `sample_labelled_documents`).

    `metadata` lists categorical columns, with null treated as its own category. Features are computed on the executors,
    and the driver collects at most `WORD_SLOTS` word features per example. With no examples, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        _select_inputs(docs, metadata), labels, max_examples
    ).withColumn("rank", xxhash64("doc_id"))
    examples = (
        runtime.map_batches(sample, _build_examples, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("rank")
    )
    slots, values = (examples[name].combine_chunks() for name in ("slots", "values"))
    features = SparseRows(
        np.diff(slots.offsets.to_numpy()),
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return FactorisationMachine.fit(
        features, examples["quality"].to_numpy(), training, metadata
    )


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return `doc_id` and a `score` between 0 and 1 for each row, computed from its full text.

    The id does not affect the score and may be null. A null or empty text has no word features and is scored on its
    statistics. The model has a fixed size of about 1 MB.
    """
    score_fn = partial(_score_batches, docs.sparkSession.sparkContext.broadcast(model))
    return runtime.map_batches(
        _select_inputs(docs, model.metadata), score_fn, "doc_id long, score double"
    )


def extract_features(texts: Sequence[str], metadata_hashes: np.ndarray) -> SparseRows:
    """Build sparse features from texts and one row of metadata hashes per text. Word features are L2-normalised."""
    words = Words.of(texts, ascii_lowered_words())
    text_slot_keys = np.sort(
        words.text_numbers * WORD_SLOTS + (words.hashes % WORD_SLOTS).view(np.int64)
    )
    run_starts = find_run_starts(text_slot_keys)
    text_indices, slots = np.divmod(text_slot_keys[run_starts], WORD_SLOTS)
    values = np.sqrt(
        np.diff(run_starts, append=len(text_slot_keys)) / words.counts[text_indices]
    )
    distinct_counts = np.bincount(text_indices, minlength=len(texts))

    bins = np.minimum(
        _compute_structural_features(texts, words, distinct_counts) * _BINS, _BINS - 1
    ).astype(np.int64)
    statistic_slots = (
        WORD_SLOTS + METADATA_SLOTS + np.arange(bins.shape[1]) * _BINS + bins
    )
    metadata_slots = WORD_SLOTS + (
        mix64(metadata_hashes.view(np.uint64)) % METADATA_SLOTS
    ).view(np.int64)
    dense_slots = np.hstack([statistic_slots, metadata_slots])
    insert_positions = np.repeat(np.cumsum(distinct_counts), dense_slots.shape[1])
    values = np.insert(values, insert_positions, 1).astype(np.float32)
    return SparseRows(
        distinct_counts + dense_slots.shape[1],
        np.insert(slots, insert_positions, dense_slots.ravel()),
        values,
    )


def _compute_structural_features(
    texts: Sequence[str], words: Words, distinct_counts: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, scaled to roughly [0, 1]. The first column is a constant bias term."""
    word_counts = np.maximum(words.counts, 1)
    word_lengths = words.stops - words.starts

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_numbers, word_values, len(texts)) / word_counts

    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    lines_per_text = [text.split("\n") for text in texts]
    line_counts = np.array([len(lines) for lines in lines_per_text])
    return np.column_stack(
        [
            np.zeros(len(texts)),
            np.log2(words.counts + 1) / 16,
            np.log2(words.counts / line_counts + 1) / 16,
            mean_per_text(word_lengths) / 16,
            distinct_counts / word_counts,
            mean_per_text(repeats_previous),
            mean_per_text(word_lengths == 1),
            mean_per_text(np.strings.isupper(words.initials)),
            mean_per_text(np.strings.isdigit(words.initials)),
            mean_per_text(~np.strings.isalnum(words.initials)),
            mean_per_text(~np.strings.isalnum(words.finals)),
            mean_per_text(words.finals == "."),
            np.array([len(set(lines)) for lines in lines_per_text]) / line_counts,
        ]
    )


def _select_inputs(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    hashes = array(*(xxhash64(lit(name), name) for name in metadata)).cast(
        "array<long>"
    )
    return docs.select(
        col("doc_id").cast("long"),
        runtime.coerce_text().alias("text"),
        hashes.alias("metadata"),
    )


def _featurise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    for batch, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        yield batch, extract_features(
            texts, batch["metadata"].flatten().to_numpy().reshape(len(texts), -1)
        )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, features in _featurise_batches(batches):
        arrays = (
            runtime.to_list_array(column, features.lengths)
            for column in (features.slots.astype(np.int32), features.values)
        )
        yield pa.record_batch(
            [batch["quality"], batch["rank"], *arrays], schema=_EXAMPLE_SCHEMA
        )


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, features in _featurise_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": model.value.chances(features)}
        )
