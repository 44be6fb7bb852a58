"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This removes a
constant fraction of the nodes, so even a long chain needs only a logarithmic number of iterations.
"""

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from tillroll.operators.joins import join_dimensions
from tillroll.storage.scratch import materialize

# At or below this many edges, union-find in a single task is faster than further contraction.
MAX_LOCAL_EDGES = 200_000


def connected_components(
    edges_df: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, identified by one of its member nodes."""
    merge_mappings = []
    for iteration in itertools.count():
        merge_mappings.append(materialize(_choose_merge_targets(edges_df, iteration)))
        edges_df = materialize(_contract_edges(edges_df, merge_mappings[-1]))
        if edges_df.count() <= max_local_edges:
            break
    labels_df = _run_local_union_find(edges_df)
    for mapping_df in reversed(merge_mappings):
        final_labels_df = materialize(labels_df).toDF("component", "final")
        joined_df = join_dimensions(mapping_df, {"component": final_labels_df}, "left")
        labels_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    remapped_df = join_dimensions(
        edges_df,
        {"a": mapping_df.toDF("a", "new_a"), "b": mapping_df.toDF("b", "new_b")},
    ).where("new_a != new_b")
    return remapped_df.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _run_local_union_find(edges_df: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                parent[find_root(a)] = find_root(b)
        if parent:
            yield pd.DataFrame(
                {
                    "node": list(parent),
                    "component": [find_root(node) for node in parent],
                }
            )

    node_type = edges_df.schema["a"].dataType.simpleString()
    return edges_df.coalesce(1).mapInPandas(
        union_find, f"node {node_type}, component {node_type}"
    )
