"""Mask personal identifiers and the terms that could disclose them (based on Sánchez and Batet, 2016).

An entity c that occurs in n(c) of N documents has information content log(N / n(c)). Its pointwise mutual information
(PMI) with a term t is log(N n(c, t) / (n(c) n(t))), where n(c, t) counts the documents with t near c. A term's
disclosure score is its PMI divided by the entity's information content: 1 if the term never occurs elsewhere, and 0 or
less if it is uninformative. All counts cover the whole corpus and are pre-aggregated within tasks before the shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from tillroll.llm import runtime
from tillroll.llm.arrays import find_run_starts
from tillroll.llm.blocks import BLOCK_SCHEMA, Dealer, decompress_blocks
from tillroll.llm.identifiers import (
    IDENTIFIER_KINDS,
    Span,
    normalise_identifier,
    find_identifiers,
)
from tillroll.llm.words import Words, caseless_terms

_BATCH_BYTES = 6 << 20
# Prefilter that every identifier matches. Non-candidate texts are neither shuffled nor sent to Python for masking.
_PII_CANDIDATE_PATTERN = r"[@0-9](?:(?<=@)|[-+ ().0-9]{6})"
_SPANS_TYPE = "array<struct<kind: string, start: int, stop: int>>"
_NEIGHBOUR_SCHEMA = pa.schema(
    dict.fromkeys(["version", "entity", "context", "term"], "int64")
    | {"is_first": "bool"}
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """The phrases to protect and the thresholds for generalising or removing terms that disclose an entity."""

    # Case-insensitive words or phrases to protect in addition to identifiers, such as names or diagnoses.
    protected: Sequence[str] = ()
    # Co-occurrence window, in words on each side of a mention.
    reach: int = 10
    # Minimum number of distinct contexts in which a term and entity must co-occur. Duplicate passages count once.
    contexts: int = 2
    generalise_from: float = 0.8
    remove_from: float = 0.95
    # Maps lower-case terms to broader ones, such as "oslo" to "city". Any other term is generalised to a placeholder.
    broader: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def phrases(self) -> list[str]:
        """One regex per protected phrase, longest first, compatible with both Java and Python."""
        return [
            re.escape(phrase)
            for phrase in sorted(filter(None, self.protected), key=len, reverse=True)
        ]

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of identifiers and protected phrases in a text, sorted by start offset."""
        matches = (
            re.finditer(rf"(?i)(?<!\w)(?:{'|'.join(self.phrases)})(?!\w)", text)
            if self.phrases
            else ()
        )
        spans = [
            *find_identifiers(text),
            *(Span("protected", *match.span()) for match in matches),
        ]
        return sorted(spans, key=lambda span: span.start)


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the rows with sanitised `text` and the changed `spans`, as code point offsets into the original text.

    Mentions are replaced with `[EMAIL]`, `[IP]`, `[CARD]`, `[PHONE]` or `[PROTECTED]`. In texts that mention an entity,
    every occurrence of a disclosing term is `generalised` or `removed`, as recorded in the span's kind. Texts without
    mentions, including nulls, are unchanged. Rows are keyed by both id and text, so null or duplicate ids are safe.
    Like any other copy, a duplicate row adds to the document count but not to the distinct context count.
    """
    version = xxhash64("doc_id", "text").alias("version")
    versioned = docs.select(
        struct("*").alias("row"), runtime.coerce_text().alias("text"), version
    )
    is_candidate = col("text").rlike(
        "|".join(
            [_PII_CANDIDATE_PATTERN, *(f"(?iu:{phrase})" for phrase in policy.phrases)]
        )
    )
    candidates = versioned.filter(is_candidate)

    neighbours = runtime.stored(
        runtime.map_batches(
            candidates.drop("row"),
            partial(_extract_neighbours, policy),
            _NEIGHBOUR_SCHEMA,
        )
    )
    risky_pairs = _score_disclosures(docs, neighbours, policy.contexts).filter(
        col("disclosure") >= policy.generalise_from
    )
    flagged = _find_flagged_terms(candidates, neighbours, runtime.stored(risky_pairs))

    redact_udf = runtime.make_arrow_udf(
        docs.sparkSession,
        partial(_redact_texts, policy),
        f"text string, spans {_SPANS_TYPE}",
    )
    redacted = candidates.join(flagged, "version", "left").withColumn(
        "result", redact_udf("text", "terms")
    )
    updated = redacted.select(
        col("row").withField("text", col("result.text")).alias("row"), "result.spans"
    )
    unchanged = versioned.filter(~is_candidate).select(
        "row", array().cast(_SPANS_TYPE).alias("spans")
    )
    return (
        updated.union(unchanged)
        .select(col("row").withField("spans", col("spans")).alias("row"))
        .select("row.*")
    )


def _score_disclosures(
    docs: DataFrame, neighbours: DataFrame, min_contexts: int
) -> DataFrame:
    """Compute `disclosure` for each `entity` and `term` that co-occur in at least `min_contexts` distinct contexts."""
    doc_count = count_if("is_first")
    entity_counts = (
        neighbours.filter("term IS NULL")
        .groupBy("entity")
        .agg(doc_count.alias("with_entity"))
    )
    pairs = neighbours.filter("term IS NOT NULL").groupBy("entity", "term")
    pairs = pairs.agg(
        doc_count.alias("with_both"), count_distinct("context").alias("contexts")
    )
    pairs = runtime.stored(pairs.filter(col("contexts") >= min_contexts))

    frequencies = runtime.join_materialised(
        runtime.join_materialised(pairs, entity_counts, "entity"),
        _count_document_frequencies(docs, pairs),
        "term",
    )
    information_content = log(lit(docs.count()) / col("with_entity"))
    pmi = information_content + log(col("with_both") / col("with_term"))
    return frequencies.select(
        "entity", "term", try_divide(pmi, information_content).alias("disclosure")
    )


def _count_document_frequencies(docs: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Count the documents containing each target term. Targets are unioned with the counts as zero-count markers."""
    dealer = Dealer.suited_to(docs)
    texts = docs.select(runtime.coerce_text().alias("text"))
    counts = runtime.map_batches(texts, partial(_count_terms, dealer), BLOCK_SCHEMA)
    markers = runtime.map_batches(
        target_terms.select("term"), partial(_mark_terms, dealer), BLOCK_SCHEMA
    )
    shuffled = dealer.delivered(counts.union(markers))
    return runtime.map_groups(
        shuffled, ["shard"], _sum_marked_counts, "term long, with_term long"
    )


def _find_flagged_terms(
    candidates: DataFrame, neighbours: DataFrame, risky_pairs: DataFrame
) -> DataFrame:
    """For each text `version`, collect the `terms` that disclose an entity mentioned in that text."""
    risky_mentions = neighbours.filter("term IS NULL").join(
        risky_pairs, "entity", "left_semi"
    )
    doc_entities = risky_mentions.groupBy("version").agg(
        collect_set("entity").alias("entities")
    )
    texts = runtime.join_materialised(
        candidates.select("version", "text"), doc_entities, "version"
    )
    doc_terms = runtime.map_batches(
        texts,
        _extract_document_terms,
        "version long, entities array<long>, terms array<long>",
    )
    risky_terms = doc_terms.select(
        "version", "entities", explode("terms").alias("term")
    ).join(risky_pairs, "term", "left_semi")
    flagged = risky_terms.select(
        "version", "term", explode("entities").alias("entity")
    ).join(risky_pairs, ["entity", "term"])
    return runtime.stored(
        flagged.groupBy("version").agg(
            collect_set(struct("term", "disclosure")).alias("terms")
        )
    )


def _extract_distinct_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes in one flat array, along with the count per text."""
    words = Words.of(texts, caseless_terms())
    for text_hashes in np.split(words.hashes, words.bounds[1:]):
        text_hashes.sort()
    run_starts = find_run_starts(words.text_numbers, words.hashes)
    return words.hashes[run_starts], np.bincount(
        words.text_numbers[run_starts], minlength=len(texts)
    )


def _extract_document_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        terms, counts = _extract_distinct_terms(texts)
        yield batch.drop_columns("text").append_column(
            "terms", runtime.to_list_array(terms.view(np.int64), counts)
        )


def _count_terms(
    dealer: Dealer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        terms, counts = np.unique(_extract_distinct_terms(texts)[0], return_counts=True)
        yield dealer.deal("terms", terms, [terms, counts])


def _mark_terms(
    dealer: Dealer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.unique(batch["term"].to_numpy().view(np.uint64))
        yield dealer.deal("terms", terms, [terms, np.zeros(len(terms), np.int64)])


def _sum_marked_counts(group: pa.Table) -> pa.Table:
    terms, counts = decompress_blocks(group["block"].to_pylist())
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    marked_indices = np.unique(term_indices[counts == 0])
    return pa.table(
        {
            "term": unique_terms[marked_indices],
            "with_term": np.bincount(term_indices, counts)[marked_indices].astype(
                np.int64
            ),
        }
    )


def _extract_neighbours(
    policy: DisclosurePolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each mention, emit one row with a null term and one row per distinct nearby term outside any mention.

    `is_first` is set on one row per text, entity and term, so counting those rows gives document frequencies.
    """
    for batch, texts in runtime.iter_text_batches(batches, _BATCH_BYTES // 8):
        columns = defaultdict(list)
        for version, text in zip(batch["version"].to_pylist(), texts):
            if not (spans := policy.mentions(text)):
                continue
            (terms, starts, _), seen = _find_terms_outside_spans(
                text, spans
            ), defaultdict(set)
            for span, position in zip(
                spans, np.searchsorted(starts, [span.start for span in spans])
            ):
                context_terms = terms[
                    max(position - policy.reach, 0) : position + policy.reach
                ]
                row_terms = [None, *set(context_terms.tolist())]
                entity = xxhash.xxh3_64_intdigest(
                    normalise_identifier(span, text).encode()
                ) - (1 << 63)
                common_fields = {
                    "version": version,
                    "entity": entity,
                    "context": int(context_terms.sum()),
                }
                columns["term"] += row_terms
                columns["is_first"] += [term not in seen[entity] for term in row_terms]
                seen[entity].update(row_terms)
                for name, value in common_fields.items():
                    columns[name] += [value] * len(row_terms)
        yield pa.record_batch(
            [columns[name] for name in _NEIGHBOUR_SCHEMA.names],
            schema=_NEIGHBOUR_SCHEMA,
        )


def _find_terms_outside_spans(
    text: str, spans: list[Span]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, start offsets and stop offsets of terms that do not overlap any span."""
    words, (_, starts, stops) = Words.of([text], caseless_terms()), zip(*spans)
    is_outside = np.ones(len(words.hashes), bool)
    for start_index, stop_index in zip(
        np.searchsorted(words.stops, starts, "right"),
        np.searchsorted(words.starts, stops),
    ):
        is_outside[start_index:stop_index] = False
    return (
        words.hashes[is_outside].view(np.int64),
        words.starts[is_outside],
        words.stops[is_outside],
    )


def _redact_texts(
    policy: DisclosurePolicy, texts: pa.Array, flagged: pa.Array
) -> list[tuple[str, list]]:
    results = []
    for text, terms in zip(texts.to_pylist(), flagged.to_pylist()):
        spans = policy.mentions(text)
        if spans and terms:
            max_disclosure = dict(
                sorted((term["term"], term["disclosure"]) for term in terms)
            )
            for term, start, stop in zip(
                *(column.tolist() for column in _find_terms_outside_spans(text, spans))
            ):
                if term in max_disclosure:
                    spans.append(
                        Span(
                            (
                                "removed"
                                if max_disclosure[term] >= policy.remove_from
                                else "generalised"
                            ),
                            start,
                            stop,
                        )
                    )
            spans.sort(key=lambda span: span.start)
        parts, cursor = [], 0
        for kind, start, stop in spans:
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    _get_replacement(kind, text[start:stop], policy.broader),
                ]
            cursor = max(cursor, stop)
        results.append(("".join([*parts, text[cursor:]]), spans))
    return results


def _get_replacement(
    kind: str, original: str, generalisations: Mapping[str, str]
) -> str:
    if kind in (*IDENTIFIER_KINDS, "protected"):
        return f"[{kind.upper()}]"
    if kind == "removed":
        return ""
    placeholder = (
        "[NUMBER]"
        if original[0].isdigit()
        else "[NAME]" if original[0].isupper() else "[WORD]"
    )
    return generalisations.get(original.lower(), placeholder)
