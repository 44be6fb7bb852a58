"""Learn interpretable quality rules from labels, as a decision list of threshold conjunctions.

Sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995) grows a rule on two thirds of the examples, prunes it on
the rest, and repeats on the uncovered examples. The list compiles to one `CASE WHEN`, so classifying a corpus
takes a single scan in the JVM.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnull, struct, when

from tillroll.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from tillroll.llm.text_statistics import compute_text_statistics

# SQL expressions over `compute_text_statistics` fields. Rules only run on texts with words, so no divisor is zero.
FEATURES = (
    "n_words",
    "word_chars / n_words",
    "n_symbols / n_words",
    "n_exclamations / n_words",
    "n_repeat_words / n_words",
    "n_distinct_words / n_words",
    "n_capitals / word_chars",
    "n_digits / word_chars",
    "n_dup_lines / n_lines",
    "n_words / n_lines",
)
# Texts that are too short to classify or mostly repetitive are rejected regardless of the labels.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Number of standard deviations by which a rule must beat random guessing on the pruning set.
_CRITICAL_Z_SCORE = 1.64
# Splits that reach this fraction of the best gain are treated as ties.
_MIN_RELATIVE_GAIN = 0.9


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"


Rule = tuple[Threshold, ...]
Features = dict[str, np.ndarray]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A document is rejected by the first rule whose thresholds all match, and kept if there is none."""

    rules: tuple[Rule, ...] = ()

    @property
    def conditions(self) -> list[str]:
        """The Spark SQL predicate for each rule."""
        return [" AND ".join(map(str, rule)) for rule in self.rules]

    def rejected_by(self) -> Column:
        """Return the SQL text of the first matching condition, or null. The base failure condition is checked first."""
        reason = when(expr(BASE_FAILURE_CONDITION), BASE_FAILURE_CONDITION)
        for condition in self.conditions:
            reason = reason.when(expr(condition), condition)
        return reason


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that predict `quality` 0 from at most `max_examples` documents (see `sample_labelled_documents`).

    Only their statistics are collected to the driver. The list is empty unless both classes are present.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), labels, max_examples
    )
    statistics = _with_statistics(sample).filter(f"NOT ({BASE_FAILURE_CONDITION})")
    rows = sorted(
        statistics.selectExpr("xxhash64(doc_id, 1)", "quality", *FEATURES).collect()
    )
    _, quality, *columns = np.array(rows, float).reshape(-1, len(FEATURES) + 2).T
    return fit_decision_list(dict(zip(FEATURES, columns)), quality == 0)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `compute_text_statistics` fields, `base_failed`, `kept` and `rejected_by` (the matching condition).

    Each row is evaluated independently on its full text, regardless of id. Null and empty texts have no words and fail.
    """
    result_columns = {
        "base_failed": expr(BASE_FAILURE_CONDITION),
        "rejected_by": rules.rejected_by(),
    }
    return (
        _with_statistics(docs)
        .withColumns(result_columns)
        .withColumn("kept", isnull("rejected_by"))
    )


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `apply_rules`, with their original columns."""
    return (
        apply_rules(docs.select("text", struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def fit_decision_list(features: Features, is_bad: np.ndarray) -> DecisionList:
    """Fit a decision list by sequential covering of the bad examples. Examples must be in random order."""
    rules = []
    while is_bad.any() and not is_bad.all():
        prune_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned_rule = _grow_rule(
            _select_examples(features, ~prune_mask), is_bad[~prune_mask]
        )
        rule = _prune_rule(
            unpruned_rule, _select_examples(features, prune_mask), is_bad[prune_mask]
        )
        if not rule:
            break
        rules.append(rule)
        uncovered = ~_coverage_mask(rule, features)
        features = _select_examples(features, uncovered)
        is_bad = is_bad[uncovered]
    return DecisionList(tuple(rules))


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics through a generator, which stops predicate pushdown from computing them twice."""
    statistics = inline(array(compute_text_statistics(col("text"))))
    conflicting_columns = docs.select(statistics).columns
    return docs.drop(*conflicting_columns).select("*", statistics)


def _select_examples(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _coverage_mask(rule: Sequence[Threshold], features: Features) -> np.ndarray:
    return np.all(
        [
            (features[threshold.feature] > threshold.value) == threshold.above
            for threshold in rule
        ],
        axis=0,
    )


def _grow_rule(features: Features, is_bad: np.ndarray) -> Rule:
    """Add thresholds until the rule covers no good examples or no threshold has positive gain."""
    rule = []
    while not is_bad.all() and (threshold := _find_best_threshold(features, is_bad)):
        rule.append(threshold)
        covered = _coverage_mask([threshold], features)
        features = _select_examples(features, covered)
        is_bad = is_bad[covered]
    return tuple(rule)


def _find_best_threshold(features: Features, is_bad: np.ndarray) -> Threshold | None:
    """Return the split with the widest margin among those with near-maximal FOIL gain.

    The highest-gain split tends to overfit: it sits close to the good examples to cover one more bad example, and then
    rejects unseen good ones.
    """
    candidates = []
    for name, values in features.items():
        levels, inverse = np.unique(values, return_inverse=True)
        n_below, n_bad_below = (
            np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, is_bad)
        )
        for above, n_bad, n_covered in (
            (False, n_bad_below, n_below),
            (True, is_bad.sum() - n_bad_below, len(is_bad) - n_below),
        ):
            candidates.append(
                (
                    name,
                    above,
                    levels,
                    n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean()),
                )
            )
    best_gain = max(gains.max(initial=0) for *_, gains in candidates)
    if best_gain <= 0:
        return None
    _, name, above, low, high = max(
        (
            (levels[i + 1] - levels[i]) / features[name].std(),
            name,
            above,
            *levels[i : i + 2].tolist(),
        )
        for name, above, levels, gains in candidates
        for i in np.flatnonzero(gains >= _MIN_RELATIVE_GAIN * best_gain)
    )
    midpoint = round((low + high) / 2, 1 - math.floor(math.log10(high - low)))
    return Threshold(name, above, midpoint if low <= midpoint < high else low)


def _prune_rule(rule: Rule, features: Features, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the highest held-out gain, or an empty rule if no gain is significant."""
    best_prefix, best_gain = (), 0
    for length in range(1, len(rule) + 1):
        covered_labels = is_bad[_coverage_mask(rule[:length], features)]
        gain = 2 * covered_labels.sum() - len(covered_labels)
        if gain > max(best_gain, _CRITICAL_Z_SCORE * math.sqrt(len(covered_labels))):
            best_prefix, best_gain = rule[:length], gain
    return best_prefix
