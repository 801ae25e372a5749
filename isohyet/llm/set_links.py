"""Exact clustering of similar sets within groups, without materializing all pairs or collecting a whole group.

Each group is partitioned into blocks of bounded weight. A task compares the sets in one block by matrix
multiplication and returns only a spanning forest. The same few *pivots* are replicated to every block of a
large group, so a cluster of near-duplicates is connected in linear time. Only the members left outside the
group's main component are then compared with every block.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.columns import alias_columns
from isohyet.llm.arrays import duplicate_mask, offsets_to_segment_ids, run_start_mask
from isohyet.llm.corpus import Columns, map_groups
from isohyet.llm.scratch import ScratchDir

# Maps binary payloads to a flat array of each payload's distinct tokens, and their offsets in that array.
Tokens = Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]

BLOCK_MEMBERS = 512

_BLOCK_TOKENS = 1 << 19
_PIVOTS = 8
_TOKENS_PER_PRODUCT = 4096
_TILE = "xxhash64(vertices) AS tile"


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    tokenize: Tokens,
    threshold: Fraction,
    scratch: ScratchDir,
    block_members: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of same-group pairs with Jaccard >= ``threshold``.

    ``members`` has columns ``group``, ``vertex`` and ``size`` (the token count); ``payloads`` has one row
    per ``vertex``. Both are read several times and should be materialized.
    """

    def cluster_tile(tile: pa.Table) -> Columns:
        vertices = tile["vertex"].to_numpy()
        roots = _find_component_roots(*tokenize(tile["payload"]), threshold)
        min_vertices = vertices.copy()
        np.minimum.at(min_vertices, roots, vertices)
        return tile["tile"].to_numpy(), vertices, min_vertices[roots]

    def build_forest(tiles: DataFrame) -> DataFrame:
        # Deduplicate tiles: similar sets co-occur in many groups, usually with the same members.
        tile_vertices = (
            tiles.select("vertices")
            .distinct()
            .selectExpr(_TILE, "explode(vertices) AS vertex")
        )
        tile_payloads = tile_vertices.join(payloads.hint("merge"), "vertex")
        return scratch.store(
            map_groups(
                tile_payloads,
                "tile",
                cluster_tile,
                "tile bigint, vertex bigint, leader bigint",
            )
        )

    weight = F.greatest(F.col("size") / _BLOCK_TOKENS, F.lit(1 / block_members))
    members = members.withColumn("weight", weight)
    pivots = F.array(
        *(
            F.min_by("vertex", F.xxhash64("vertex", F.lit(seed)))
            for seed in range(_PIVOTS)
        )
    )
    blocks = _split_into_blocks(
        members, ["group"], scratch, pivots=F.array_distinct(pivots)
    )
    blocks = scratch.store(
        blocks.withColumn("vertices", F.sort_array(F.array_union("vertices", "pivots")))
    )
    forest = build_forest(blocks)
    if not (split_blocks := blocks.where("blocks > 1")).isEmpty():
        forest = forest.union(
            build_forest(_remaining_tiles(split_blocks, forest, members, scratch))
        )
    return forest.where("vertex != leader").selectExpr("vertex AS a", "leader AS b")


def _split_into_blocks(
    members: DataFrame, keys: list[str], scratch: ScratchDir, **extra_aggs
) -> DataFrame:
    """Hash-partition each key's members into ``blocks`` lists of ``vertices``, each of weight about 1 or less."""
    aggs = {"blocks": F.ceil(F.sum("weight")), **extra_aggs}
    groups = scratch.store(members.groupBy(keys).agg(*alias_columns(**aggs)))
    assignments = members.join(groups, keys).withColumn(
        "block", F.pmod(F.xxhash64("vertex"), "blocks")
    )
    return assignments.groupBy(*keys, *aggs, "block").agg(
        F.collect_list("vertex").alias("vertices")
    )


def _remaining_tiles(
    blocks: DataFrame, forest: DataFrame, members: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Pair each block of members outside a split group's main component with every block of the group."""
    components = blocks.selectExpr("group", "pivots", _TILE).join(forest, "tile")
    pivot_vertex = F.when(F.array_contains("pivots", F.col("vertex")), F.col("vertex"))
    vertex_pivots = components.withColumn(
        "pivot", F.min(pivot_vertex).over(Window.partitionBy("group", "tile", "leader"))
    )
    vertex_pivots = scratch.store(
        vertex_pivots.groupBy("group", "vertex").agg(F.min("pivot").alias("pivot"))
    )
    main_pivots = scratch.store(
        vertex_pivots.groupBy("group").agg(
            F.mode("pivot", deterministic=True).alias("main")
        )
    )
    # A large cluster spans many groups. Merge groups with the same main pivot so that it is read only once.
    merged = (
        vertex_pivots.join(members, ["group", "vertex"])
        .join(main_pivots, "group")
        .withColumn("group", F.col("main"))
    )
    membership_aggs = alias_columns(
        inside="bool_or(pivot <=> main)", weight="max(weight)"
    )
    membership = scratch.store(merged.groupBy("group", "vertex").agg(*membership_aggs))
    blocks = scratch.store(_split_into_blocks(membership, ["group", "inside"], scratch))
    outside_blocks = blocks.where("NOT inside").selectExpr(
        "group", "block AS own_block", "vertices AS own"
    )
    block_pairs = outside_blocks.join(blocks, "group").where(
        "inside OR block >= own_block"
    )
    return block_pairs.select(
        F.sort_array(F.array_union("own", "vertices")).alias("vertices")
    )


def _find_component_roots(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return, for each set, the smallest index in its connected component of the similarity graph."""
    sizes = np.diff(offsets)
    order = np.argsort(tokens)
    is_run_start = run_start_mask(tokens[order])
    is_shared = duplicate_mask(is_run_start)
    set_ids = offsets_to_segment_ids(offsets)[order[is_shared]]
    token_ids = is_run_start[is_shared].cumsum() - 1
    # Prune sets that share too few tokens with all other sets combined to reach the threshold with any one.
    shared_counts = np.bincount(set_ids, minlength=len(sizes))
    is_candidate = shared_counts * threshold.denominator >= sizes * threshold.numerator
    candidates = np.flatnonzero(is_candidate)
    row_ids = np.searchsorted(candidates, set_ids[is_candidate[set_ids]])
    token_ids = token_ids[is_candidate[set_ids]]

    intersection = np.zeros((len(candidates), len(candidates)), np.int64)
    for start in range(0, token_ids.max(initial=-1) + 1, _TOKENS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(token_ids, [start, start + _TOKENS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(candidates), min(_TOKENS_PER_PRODUCT, token_ids[-1] + 1 - start)),
            np.float32,
        )
        incidence[row_ids[chunk], token_ids[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[candidates, None] + sizes[candidates] - intersection
    adjacency = intersection * threshold.denominator >= union * threshold.numerator
    np.fill_diagonal(adjacency, True)

    roots = np.arange(len(sizes))
    while True:
        new_roots = roots[
            np.where(adjacency, roots[candidates], len(sizes)).min(
                axis=1, initial=len(sizes)
            )
        ]
        if (new_roots == roots[candidates]).all():
            return roots
        roots[candidates] = new_roots
