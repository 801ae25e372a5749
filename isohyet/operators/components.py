"""Connected components of a graph represented as an edge list.

Uses randomized contraction: each iteration contracts the graph under a new random vertex ordering.
The number of iterations is logarithmic in the graph's size, regardless of its diameter (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isohyet.workspace import cut_lineage

# Edges from this many consecutive vertex IDs are colocated in one partition.
_NEIGHBORHOOD = 4096


def with_component(
    vertices: DataFrame,
    edges: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Add ``component`` to rows with a bigint ``vertex``, given undirected edges between ``a`` and ``b``.

    Each component is identified by an arbitrary member vertex. Convergence is fastest when nearby
    vertices have close IDs. ``materialize`` persists each iteration's results.
    """
    contractions = []
    edges = materialize(_drop_self_loops(edges))
    while not edges.isEmpty():
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = edges.join(
                representatives.withColumnRenamed("vertex", endpoint), endpoint
            )
            edges = joined.withColumn(endpoint, F.col("component")).drop("component")
        edges = materialize(_drop_self_loops(edges))

    # Compose the labels in reverse order, since later iterations produce the smallest mappings.
    labels = None
    for representatives in reversed(contractions):
        labels = (
            representatives
            if labels is None
            else _relabel_components(representatives, labels)
        )
    singletons = vertices.withColumn("component", F.col("vertex"))
    return singletons if labels is None else _relabel_components(singletons, labels)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    partitioned_edges = canonical_edges.distinct().repartition(
        F.expr(f"a DIV {_NEIGHBORHOOD}")
    )
    return partitioned_edges.sortWithinPartitions("a")


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    label_mapping = labels.selectExpr("vertex AS component", "component AS _onward")
    joined = df.join(label_mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("_onward", "component")).drop(
        "_onward"
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the lowest-ranked vertex reachable within one batch of edges.

    Ranks are a pseudorandom ordering determined by ``seed``.
    """

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = np.concatenate([batch["a"], batch["b"]])
            ranks = np.concatenate([batch["a_rank"], batch["b_rank"]])
            ranks, first_indices, inverse_indices = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            vertices, (a, b) = endpoints[first_indices], np.split(inverse_indices, 2)
            parent = np.arange(len(vertices))
            while (parent[a] != parent[b]).any():
                low, high = np.sort([parent[a], parent[b]], axis=0)
                np.minimum.at(parent, high, low)
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pd.DataFrame(
                {"vertex": vertices, "to": vertices[parent], "rank": ranks[parent]}
            )

    # For a given seed xxhash64 is one-to-one on bigints, so a rank identifies its vertex.
    # The first iteration ranks by vertex ID, which immediately contracts any star centered on its lowest ID.
    rank_template = f"xxhash64({seed}, {{}})" if seed else "{}"
    ranked_edges = edges.selectExpr(
        "*",
        *(f"{rank_template.format(endpoint)} AS {endpoint}_rank" for endpoint in "ab"),
    )
    candidates = ranked_edges.mapInPandas(
        union_find, "vertex bigint, to bigint, rank bigint"
    )
    return candidates.groupBy("vertex").agg(F.min_by("to", "rank").alias("component"))
