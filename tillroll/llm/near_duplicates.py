"""Cluster near-duplicate documents by word shingle overlap, using BagMinHash, LSH banding and exact verification.

1. Compute a sketch of each text and keep one representative of each set of exact duplicates.
2. Bucket texts by band key. Each member is verified against the bucket's most central member, so the number of
   comparisons is linear in the bucket size. The verified edges form the initial classes.
3. A bucket is resolved if all its non-centre members are in one class. For members of the unresolved buckets, a prefix
   filter (Xiao, Wang, Lin and Yu, 2008) finds all remaining edges between different classes.

Buckets are never capped or expanded into all pairs, and every edge is verified on the full shingle bags.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    floor,
    pmod,
    size,
    struct,
    xxhash64,
)

from tillroll.llm import runtime
from tillroll.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from tillroll.operators.components import connected_components

_BATCH_BYTES = 1 << 20
# Floating-point tolerance for comparing values scaled by the threshold with integers.
_EPSILON = 1e-7
# Target documents per salt for each unit, which one task joins to the documents outside the unit's largest class.
_DOCS_PER_SALT = 64
_MULTIPLE_CLASSES_EXPR = "min(class_id) != max(class_id) AS divided"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The defaults miss 1 in 20,000 pairs at the threshold and 1 in 2 million at 0.85."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be at least 1"
            )


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`: the smallest id in its connected component of similar texts.

    Texts are similar if the weighted Jaccard similarity of their shingle counts meets the threshold. Texts shorter than
    one shingle are similar only if their words are equal, so null and empty texts form one class. Rows with a null id
    are dropped. Rows are deduplicated by id, keeping the text that sorts first.
    """
    return _cluster_all_texts(
        runtime.deduplicate_by_id(runtime.select_id_and_text(docs), ["text"]),
        similarity,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per duplicate class, the one with the smallest id, preserving the input columns.

    Rows with a null id are always kept.
    """
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    rows = runtime.deduplicate_by_id(
        rows, [runtime.coerce_text("row.text"), col("row").cast("string")]
    )
    duplicates = _cluster_all_texts(
        runtime.select_id_and_text(rows.select("row.*")), similarity
    ).filter("doc_id != class_id")
    deduplicated_df = runtime.join_materialised(
        rows, duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    return deduplicated_df.select("row.*").unionByName(docs.filter("doc_id IS NULL"))


def _cluster_all_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `class_id` for every text. Input ids must be unique."""
    schema = "doc_id long, digest binary, buckets array<long>"
    sketches = runtime.stored(
        runtime.map_batches(texts, partial(_compute_sketches, similarity), schema)
    )
    agg_exprs = F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    representatives = runtime.stored(sketches.groupBy("digest").agg(*agg_exprs))
    classes = _with_class_id(
        representatives.select("doc_id", "digest"),
        _cluster_similar_texts(representatives, texts, similarity),
    )
    return (
        sketches.select("doc_id", "digest")
        .join(classes.drop("doc_id"), "digest")
        .drop("digest")
    )


def _cluster_similar_texts(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `doc_id` and `class_id` for the distinct texts that have at least one near-duplicate."""
    members = runtime.stored(_find_shared_buckets(sketches))
    member_texts = runtime.join_materialised(
        texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    bags = runtime.stored(
        runtime.map_batches(
            member_texts,
            partial(_extract_units, similarity),
            "doc_id long, units array<long>",
        )
    )

    non_centres = members.filter("doc_id != centre")
    classes = _edges_to_classes(
        _verified(non_centres.select("doc_id", "centre"), bags, similarity.threshold)
    )

    non_centres = _with_class_id(non_centres, classes)
    unresolved_buckets = (
        non_centres.groupBy("bucket")
        .agg(expr(_MULTIPLE_CLASSES_EXPR))
        .filter("divided")
    )
    unresolved_docs = (
        runtime.join_materialised(non_centres, unresolved_buckets, "bucket")
        .select("doc_id", "class_id")
        .distinct()
    )
    candidates = find_prefix_candidates(
        runtime.join_materialised(bags, unresolved_docs, "doc_id"), similarity.threshold
    )
    new_edges = _verified(candidates, bags, similarity.threshold)
    return (
        classes if new_edges.isEmpty() else _edges_to_classes(new_edges.union(classes))
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets with the bucket's `centre`: the member with most total collisions."""
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    collision_counts = (
        entries.groupBy("bucket")
        .agg((count("*") - 1).alias("mates"))
        .filter("mates > 0")
    )
    total_collisions = F.sum("mates").over(Window.partitionBy("doc_id"))
    members = runtime.stored(
        runtime.join_materialised(entries, collision_counts, "bucket").withColumn(
            "mates", total_collisions
        )
    )
    centres = members.groupBy("bucket").agg(
        F.min(struct(-col("mates"), "doc_id")).doc_id.alias("centre")
    )
    return runtime.join_materialised(members.drop("mates"), centres, "bucket")


def _verified(candidates: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate id pairs, as `a` and `b`, whose exact weighted Jaccard similarity meets the threshold."""
    pairs = candidates.toDF("a", "b").distinct()
    joined_df = pairs.join(bags.toDF("a", "units_a"), "a").join(
        bags.toDF("b", "units_b"), "b"
    )
    overlap = size(array_intersect("units_a", "units_b"))
    total_size = size("units_a") + size("units_b")
    return runtime.stored(
        joined_df.filter(
            overlap * (1 + threshold) >= total_size * threshold - _EPSILON
        ).select("a", "b")
    )


def _edges_to_classes(edges: DataFrame) -> DataFrame:
    components = runtime.stored(connected_components(edges))
    class_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return runtime.stored(
        runtime.join_materialised(components, class_ids, "component").selectExpr(
            "node AS doc_id", "class_id"
        )
    )


def _with_class_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return rows.join(classes, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def find_prefix_candidates(bags: DataFrame, threshold: float) -> DataFrame:
    """Return cross-class candidate pairs, with no false negatives, from rows with `doc_id`, `class_id` and `units`.

    Given the rarest unit two bags share, their overlap is bounded by the number of units in either bag that are at
    least as frequent. This bound determines `reach`, the maximum size of a matching bag. Boilerplate is frequent, so
    its `reach` is too small to generate candidates unless a text contains little else.
    """
    units = bags.select(
        "doc_id",
        "class_id",
        size("units").alias("size"),
        explode("units").alias("unit"),
    )
    unit_stats = units.groupBy("unit").agg(
        count("*").alias("holders"), expr(_MULTIPLE_CLASSES_EXPR)
    )
    shared_units = runtime.join_materialised(
        units, unit_stats.filter("divided").drop("divided"), "unit"
    )
    max_overlap = dense_rank().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "unit")
    )
    prefixes = shared_units.withColumn("most", max_overlap).filter(
        col("most") >= col("size") * threshold - _EPSILON
    )
    max_match_size = floor(col("most") * (1 + threshold) / threshold + _EPSILON) - col(
        "size"
    )
    prefixes = runtime.stored(
        prefixes.select(
            "unit", "doc_id", "class_id", "size", max_match_size.alias("reach")
        )
    )

    # Every cross-class pair has a member outside the unit's largest class, so that class needs no self-join.
    class_stats = prefixes.groupBy("unit", "class_id").agg(
        count("*").alias("members"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    unit_bounds = class_stats.groupBy("unit").agg(
        F.max(struct("members", "class_id")).class_id.alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        ceil(F.sum("members") / _DOCS_PER_SALT).alias("salts"),
        expr(_MULTIPLE_CLASSES_EXPR),
    )
    eligible_df = runtime.join_materialised(
        prefixes, unit_bounds.filter("divided"), "unit"
    )
    eligible_df = eligible_df.filter("reach >= least_size AND size <= most_reach")
    replicated_df = eligible_df.filter("class_id != largest").withColumn(
        "salt", expr("explode(sequence(0, salts - 1))")
    )
    salted_df = eligible_df.withColumn("salt", pmod(xxhash64("doc_id"), "salts"))
    pairs = replicated_df.alias("x").join(salted_df.alias("y"), ["unit", "salt"])
    dedup_condition = "y.class_id = y.largest OR x.class_id < y.class_id"
    return (
        pairs.filter(dedup_condition)
        .filter("x.size <= y.reach AND y.size <= x.reach")
        .select("x.doc_id", "y.doc_id")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        bags = build_shingle_bags(texts, similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(bags, similarity.bands * similarity.band_slots),
            similarity.bands,
        )
        buckets = runtime.to_list_array(
            band_keys.view(np.int64).ravel(), np.full(len(texts), similarity.bands)
        )
        digests = pa.array(
            map(xxhash.xxh3_128_digest, map(str.encode, texts)), pa.binary()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "digest": digests, "buckets": buckets}
        )


def _extract_units(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, texts in runtime.iter_text_batches(batches, _BATCH_BYTES):
        bags = build_shingle_bags(texts, similarity.shingle_words)
        units = runtime.to_list_array(bags.units().view(np.int64), bags.sizes)
        yield pa.record_batch({"doc_id": batch["doc_id"], "units": units})
