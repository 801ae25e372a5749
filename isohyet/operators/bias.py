"""Estimate each station's temperature bias.

A *sample* is a station's mean temperature in one grid cell and hour. It is modeled as that
cell-hour's *level* (a fixed effect) plus the station's *bias*, with a unit ridge penalty on the biases.
A level is the mean of its bias-corrected samples. Substituting it gives one linear equation per station:

    bias + sum over its samples of (bias - mean bias at the level) = sum of (sample - mean sample)

The system is solved by conjugate gradients. The largest absolute residual bounds the error in each
bias, because the matrix has no positive off-diagonal entries and its rows sum to 1.

Stations are coupled mostly with their neighbors, so the solver uses a block Jacobi preconditioner: each
*block*, a bounded set of nearby stations, is solved independently. The outer iterations then only need
to resolve the coupling between blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isohyet.functions.clock import HOUR, period_index
from isohyet.functions.columns import alias_columns
from isohyet.operators.filters import filter_valid_readings
from isohyet.operators.joins import choose_join_strategy
from isohyet.operators.maps import grid_cell
from isohyet.workspace import cut_lineage

_CELL_HOUR_KEY = ["grid_y", "grid_x", "hour"]

# Candidate block side lengths, in cells. A block is the largest square tile with at most
# BLOCK_SAMPLES samples, falling back to a single cell or a hash bucket within it.
_BLOCK_SIDES = (64, 16, 4)
BLOCK_SAMPLES = 1 << 20

# Convergence tolerance for a block, relative to its largest initial residual.
_BLOCK_PRECISION = 1e-9


def estimate_station_bias(
    observations: DataFrame, cells_per_degree: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each station's ``bias``, within ``tolerance`` of the best fit, and its number of ``samples``.

    Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one pass over the
    samples and one reduction over the stations per iteration.
    """
    if not tolerance > 0:
        raise ValueError("the tolerance must be positive")
    samples = cut_lineage(
        filter_valid_readings(observations, "temperature_avg", "latitude", "longitude")
        .groupBy(
            "station_id", *grid_cell(cells_per_degree), period_index(HOUR).alias("hour")
        )
        .agg(F.avg("temperature_avg").alias("value"))
    )
    initial_columns = dict.fromkeys(("bias", "direction", "image"), F.lit(0.0))
    state = (
        _above_level(samples)
        .withColumnRenamed("above", "residual")
        .withColumns(initial_columns)
    )
    state = cut_lineage(state.join(_assign_station_blocks(samples), "station_id"))
    strategy = choose_join_strategy(state.select("station_id", "residual"))
    blocks = cut_lineage(
        _pack_blocks(samples, state.select("station_id", "block").hint(strategy))
    )
    rho, alpha = math.inf, 1.0
    while True:
        state = cut_lineage(_apply_preconditioner(state.drop("value"), blocks))
        corrections = samples.drop("value").join(
            state.select("station_id", "value").hint(strategy), "station_id"
        )
        state = cut_lineage(
            state.join(
                _above_level(corrections).select("station_id", "above"), "station_id"
            )
        )
        reductions = state.selectExpr(
            "max(abs(residual))",
            "sum(residual * value)",
            "sum((value + above) * value)",
        )
        previous_rho, (max_residual, rho, curvature) = rho, reductions.first()
        if max_residual is None or not max_residual > tolerance:
            return state.select("station_id", "samples", "bias")
        beta = rho / previous_rho
        alpha = rho / (curvature - beta * rho / alpha)
        direction = F.col("value") + F.col("direction") * beta
        matvec = F.expr("value + above") + F.col("image") * beta
        updates = {
            "bias": F.col("bias") + direction * alpha,
            "residual": F.col("residual") - matvec * alpha,
        }
        state = state.withColumns(
            {"direction": direction, "image": matvec, **updates}
        ).drop("above")


def _above_level(samples: DataFrame) -> DataFrame:
    """Return each station's summed deviation from cell-hour means (``above``), sample count and diagonal entry."""
    cell_hour_stats = samples.groupBy(*_CELL_HOUR_KEY).agg(
        *alias_columns(mean="avg(value)", size="count(*)")
    )
    aggregations = alias_columns(
        above="sum(value - mean)", samples="count(*)", diagonal="1 + sum(1 - 1 / size)"
    )
    return (
        samples.join(cell_hour_stats, _CELL_HOUR_KEY)
        .groupBy("station_id")
        .agg(*aggregations)
    )


def _assign_station_blocks(samples: DataFrame) -> DataFrame:
    """Assign each station to a ``block`` based on the cell where it has the most samples."""
    sample_counts = samples.groupBy(
        "station_id", F.struct("grid_y", "grid_x").alias("cell")
    ).count()
    primary_cells = sample_counts.groupBy("station_id").agg(
        *alias_columns(cell="max(struct(count, cell)).cell", count="sum(count)")
    )

    def tile_id_if_within_limit(side: int) -> Column:
        tile_id = F.expr(
            f"xxhash64({side}, floor(cell.grid_y / {side}), floor(cell.grid_x / {side}))"
        )
        return F.when(
            F.sum("count").over(Window.partitionBy(tile_id)) <= BLOCK_SAMPLES, tile_id
        )

    area_id = F.coalesce(
        *map(tile_id_if_within_limit, _BLOCK_SIDES), F.xxhash64("cell")
    )
    cells = primary_cells.groupBy("cell").agg(F.sum("count").alias("count"))
    cells = cells.select(
        "cell",
        *alias_columns(area=area_id, parts=F.ceil(F.col("count") / BLOCK_SAMPLES)),
    )
    block_sql = "xxhash64(area, pmod(xxhash64(station_id), parts)) AS block"
    return primary_cells.join(cells, "cell").selectExpr("station_id", block_sql)


def _pack_blocks(samples: DataFrame, station_blocks: DataFrame) -> DataFrame:
    """Serialize each block's samples into one row of int32 arrays.

    ``stations`` and ``levels`` hold each sample's station and cell-hour index. ``sizes`` holds each
    cell-hour's total sample count, including samples in other blocks.
    """

    def pack(block: pa.Table) -> pa.Table:
        group_ids = (
            block.select(_CELL_HOUR_KEY).to_pandas().groupby(_CELL_HOUR_KEY).ngroup()
        )
        _, first_indices, levels = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        stations = pc.rank(block["station_id"], tiebreaker="dense").to_numpy() - 1
        arrays = {
            "stations": stations,
            "levels": levels,
            "sizes": block["size"].to_numpy()[first_indices],
        }
        binary_columns = {
            name: [array.astype(np.int32).tobytes()] for name, array in arrays.items()
        }
        return pa.table({"block": block["block"][:1], **binary_columns})

    sizes = samples.groupBy(*_CELL_HOUR_KEY).agg(F.count("*").alias("size"))
    assigned_samples = (
        samples.drop("value")
        .join(sizes, _CELL_HOUR_KEY)
        .join(station_blocks, "station_id")
    )
    schema = "block bigint, stations binary, levels binary, sizes binary"
    return assigned_samples.groupBy("block").applyInArrow(pack, schema)


def _apply_preconditioner(state: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add the preconditioned residual ``value``: each bias's correction with all other blocks held fixed."""

    def solve(block_state: pa.Table, block: pa.Table) -> pa.Table:
        block_state = block_state.sort_by("station_id")
        arrays = (
            np.frombuffer(column[0].as_py(), np.int32).astype(np.intp)
            for column in block.columns[1:]
        )
        correction = _solve_block(
            block_state["residual"].to_numpy(),
            block_state["diagonal"].to_numpy(),
            *arrays,
        )
        return block_state.append_column("value", pa.array(correction))

    schema = state.withColumn("value", F.col("residual")).schema
    return (
        state.groupBy("block")
        .cogroup(blocks.groupBy("block"))
        .applyInArrow(solve, schema)
    )


def _solve_block(
    residual: np.ndarray,
    diagonal: np.ndarray,
    stations: np.ndarray,
    levels: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Solve one block's equations using Jacobi-preconditioned conjugate gradients."""
    solution, direction = np.zeros((2, len(residual)))
    rho = math.inf
    tolerance = _BLOCK_PRECISION * np.abs(residual).max()
    while np.abs(residual).max() > tolerance:
        scaled_residual = residual / diagonal
        previous_rho = rho
        rho = residual @ scaled_residual
        if not rho:
            break
        direction = scaled_residual + direction * (rho / previous_rho)
        per_sample = direction[stations]
        matvec = direction + np.bincount(
            stations, per_sample - (np.bincount(levels, per_sample) / sizes)[levels]
        )
        alpha = rho / (direction @ matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
    return solution
