"""Upserts, inserts and updates, expressed as DataFrame transformations.

Deduplication uses aggregation instead of window functions, so a skewed key is reduced on the map side
and its rows are never shuffled to a single task.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import (
    join_null_safe,
    aggregate_by_skewed_key,
    union_all,
)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the lowest `order`."""
    return _select_row_per_key(df, key, order, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order`."""
    return _select_row_per_key(df, key, order, F.max_by)


def upsert(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """Upsert the batch by `key`, replacing matched rows entirely and inserting the rest.

    If the batch can contain duplicate keys, pass `order` to keep the latest row for each key.
    """
    if order:
        batch_df = last_per_key(batch_df, key, order)
    unchanged_df = join_null_safe(existing_df, batch_df.select(*key), key, "left_anti")
    return unchanged_df.unionByName(batch_df.select(existing_df.columns))


def find_existing_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch keys that are already in `existing_df`.

    Unlike an anti join of the batch against the table, this lets Spark broadcast a small batch and avoid
    shuffling a large table.
    """
    return existing_df.select(*key).join(
        batch_df.select(*key).distinct(), list(key), "left_semi"
    )


def filter_new_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `existing_df`. Reads `batch_df` twice."""
    return batch_df.join(
        find_existing_keys(existing_df, batch_df, key), list(key), "left_anti"
    ).select(batch_df.columns)


def classify_inserts(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add an `outcome` column to the batch, using first-write-wins insert semantics.

    The outcome is 'exists' if the key is already stored. Otherwise it is 'inserted' for the row with the lowest
    `order` and 'collision' for the key's other rows. `order` must be unique within a key. A small batch read
    from storage is broadcast, in which case the existing rows are scanned but not shuffled.
    """
    with_order_df = batch_df.withColumn("_order", F.struct(*order))
    first_writes = with_order_df.groupBy(*key).agg(
        F.min("_order").alias("_order"), F.lit(True).alias("_first")
    )
    existing_keys = find_existing_keys(existing_df, batch_df, key).withColumn(
        "_stored", F.lit(True)
    )
    outcome = (
        F.when(F.col("_stored"), "exists")
        .when(F.col("_first"), "inserted")
        .otherwise("collision")
    )
    flagged_df = with_order_df.join(first_writes, [*key, "_order"], "left").join(
        existing_keys, list(key), "left"
    )
    return flagged_df.select(*batch_df.columns, outcome.alias("outcome"))


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Update `columns` in matched target rows with the source values, including nulls. Other rows are unchanged.

    Adds `was_matched`, and `old_NAME` for each column. The query fails if a target row has multiple matches.
    """
    new_values = [F.first(name).alias(f"_new_{name}") for name in columns]
    matches_df = aggregate_by_skewed_key(
        source_df, key, F.count("*").alias("_matches"), *new_values
    )
    multiple_matches_error = F.raise_error(
        F.concat(F.lit("several source rows match "), F.to_json(F.struct(*key)))
    )
    is_matched = F.when(F.col("_matches") > 1, multiple_matches_error).otherwise(
        F.col("_matches").isNotNull()
    )
    updated_columns = {
        name: F.when(is_matched, F.col(f"_new_{name}")).otherwise(F.col(name))
        for name in columns
    }
    return target_df.join(matches_df, list(key), "left").select(
        *(
            updated_columns.get(name, F.col(name)).alias(name)
            for name in target_df.columns
        ),
        *(F.col(name).alias(f"old_{name}") for name in columns),
        is_matched.alias("was_matched"),
    )


def reconcile_column(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Overwrite `column` only where the source and target values are both non-null and differ.

    Adds `old_COLUMN` and `was_changed`.
    """
    old_value = F.col(f"old_{column}")
    new_value = F.col(column)
    is_changed = F.coalesce(old_value != new_value, F.lit(False))
    updated_df = update_from(target_df, source_df, key, [column]).drop("was_matched")
    return updated_df.withColumns(
        {
            column: F.when(is_changed, new_value).otherwise(old_value),
            "was_changed": is_changed,
        }
    )


def sum_by_key(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum every non-key column by `key`. Null sums become 0."""
    combined_df = union_all(dfs)
    return combined_df.groupBy(*key).agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in combined_df.columns
            if name not in key
        )
    )


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    selected_df = df.groupBy(*key).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return selected_df.select(*key, "_row.*").select(df.columns)
