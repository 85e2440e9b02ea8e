"""Aggregate grouped rows into maps or arrays. Each result holds an entire group, so groups should be small."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_map_agg(entry_key: str, entry_value: str) -> Column:
    """Aggregate a group into a map sorted by key. Keys must be unique and non-null within the group."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct(entry_key, entry_value)))
    )


def collect_map(
    rows: DataFrame, key: Sequence[str], entry_key: str, entry_value: str, name: str
) -> DataFrame:
    """Return one row per `key`, with a map of `entry_key` to `entry_value` in column `name`."""
    return rows.groupBy(*key).agg(sorted_map_agg(entry_key, entry_value).alias(name))


def collect_ids(
    rows: DataFrame, key: Sequence[str], child_id: Column, name: str
) -> DataFrame:
    """Return one row per `key`, with a sorted array of its distinct child IDs in column `name`."""
    return rows.groupBy(*key).agg(F.sort_array(F.collect_set(child_id)).alias(name))


def pairs_in_list(rows: DataFrame, name: str) -> DataFrame:
    """Pair each element `a` of array column `name` with every later element `b`. Callers must limit the array size."""
    exploded_df = rows.select(name, F.posexplode(name).alias("position", "a"))
    return exploded_df.select(
        "a", F.explode(F.slice(name, F.col("position") + 2, F.size(name))).alias("b")
    )
