"""Tiled pairwise comparison within groups of any size, with bounded tile size and without one row per pair."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.execution import repartition_for_compute
from tallyhouse.operators.relational import aggregate_by_skewed_key

_CELL_KEY = ("group", "first_tile", "second_tile")


def replicate_to_cells(members: DataFrame, tile_weight: int) -> DataFrame:
    """Replicate members to cells so that each probe is paired with every other group member in exactly one cell.

    `members` has the columns `group`, `member`, `weight` and a boolean `probe`. Probes and non-probes are hashed into
    separate tiles of about `tile_weight`. A cell pairs a probe tile with itself or a later tile, so two non-probes are
    never compared and groups without probes produce no cells.
    """
    is_probe = F.col("probe")
    num_probe_tiles = F.col("probe_tiles")
    num_other_tiles = F.col("other_tiles")
    group_sizes = aggregate_by_skewed_key(
        members,
        ["group"],
        F.count_if(is_probe).alias("probes"),
        F.ceil(
            F.sum(F.when(is_probe, F.col("weight")).otherwise(0)) / tile_weight
        ).alias("probe_tiles"),
        F.ceil(
            F.sum(F.when(is_probe, 0).otherwise(F.col("weight"))) / tile_weight
        ).alias("other_tiles"),
    )
    member_hash = F.xxhash64("member")
    tile = F.when(is_probe, F.pmod(member_hash, num_probe_tiles)).otherwise(
        num_probe_tiles + F.pmod(member_hash, num_other_tiles)
    )
    partner_tiles = F.sequence(
        F.lit(0), num_probe_tiles + F.when(is_probe, num_other_tiles).otherwise(0) - 1
    )
    return (
        members.join(group_sizes.filter(F.col("probes") > 0), "group")
        .select("*", tile.alias("tile"), F.explode(partner_tiles).alias("partner"))
        .filter((F.col("tile") != F.col("partner")) | (F.col("probes") > 1))
        .select(
            *members.drop("probe", "weight").columns,
            "tile",
            F.least("tile", "partner").alias("first_tile"),
            F.greatest("tile", "partner").alias("second_tile"),
        )
    )


def compare_cells(
    cells: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `compare` with each cell's rows and the row indices of its two tiles, which may be the same tile."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        tile, first_tile, second_tile = (
            cell[name].to_numpy() for name in ("tile", "first_tile", "second_tile")
        )
        return compare(
            cell,
            np.flatnonzero(tile == first_tile),
            np.flatnonzero(tile == second_tile),
        )

    return (
        repartition_for_compute(cells, *_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .applyInArrow(compare_cell, schema)
    )
