"""Small helpers for conditions, unions, joins and sorts."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIEVE_WORDS = 2**19


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null, in a form that is pushed down to the Parquet scan."""
    return all_of(F.col(column).isNotNull() for column in columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `on` columns with null-safe equality, keeping only the left side's join keys."""
    right_aliases = {column: f"_right_{column}" for column in on}
    condition = all_of(
        F.col(column).eqNullSafe(F.col(alias))
        for column, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that definitely do not.

    Broadcasts a bitmap of the key hashes, like a Bloom filter. Its size is bounded, so more keys only raise the
    false positive rate.
    """
    bit_index = F.pmod(F.xxhash64(*keys_df.columns), F.lit(64 * _SIEVE_WORDS)).cast(
        "int"
    )
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    cast_keys_df = keys_df.select(
        [
            F.col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in keys_df.columns
        ]
    )
    bitmap_df = F.broadcast(
        cast_keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def clustered(df: DataFrame, *levels: Sequence[str]) -> DataFrame:
    """Cluster rows within each partition by the first column group in `levels`, then by the second, and so on.

    This greatly improves compression in the next shuffle. For speed, the sort key is one integer of packed hashes.
    """
    bits_per_level = 63 // len(levels)
    hashes = (
        F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits_per_level)
        for columns in levels
    )
    sorted_df = df.sortWithinPartitions(
        reduce(lambda acc, x: F.shiftleft(acc, bits_per_level) + x, hashes)
    )
    # The no-op explode is an optimizer barrier: without it, Spark eliminates a sort that feeds a join or aggregation.
    return sorted_df.withColumn("_once", F.explode(F.array(F.lit(0)))).drop("_once")


def filter_by_values(
    df: DataFrame, column: str, values_df: DataFrame, max_literals: int = 64
) -> DataFrame:
    """Semi join on `column`. Small value sets are inlined as literals to enable data skipping on sorted files."""
    distinct_values_df = values_df.select(column).distinct()
    if len(value_rows := distinct_values_df.take(max_literals + 1)) <= max_literals:
        return df.filter(any_of(F.col(column) == value for (value,) in value_rows))
    candidates_df, _ = split_by_key_bitmap(df, values_df.select(column))
    return candidates_df.join(distinct_values_df, column, "left_semi").select(
        df.columns
    )


def aggregate_by_skewed_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by a possibly skewed `key` without disabling skew handling in an adjacent join on that key.

    Spark splits a skewed join partition only if no adjacent operator relies on the join's partitioning, and a plain
    `groupBy` on the same columns does. Grouping by a struct of those columns keeps the two operators independent.
    """
    aggregated_df = df.groupBy(F.struct(*key).alias("_key")).agg(*aggregates)
    return aggregated_df.select("_key.*", *aggregated_df.columns[1:])


def sort_ascending(df: DataFrame, *columns: str) -> DataFrame:
    """Sort in report order: ascending, with strings compared by code point and nulls last."""
    return df.orderBy([F.asc_nulls_last(column) for column in columns])
