"""Joins that salt hot keys explicitly, for skew that adaptive query execution cannot or should not handle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import all_of

_SLOTS_PER_PARTITION = 16
# Target rows per task. This many can be sorted, joined and aggregated in a few hundred MB.
_TASK_ROWS = 2**19


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    is_hot: Column,
    salt_by: str,
    salts: int,
) -> DataFrame:
    """Inner join, salting hot keys by a hash of `salt_by` and replicating their lookup rows `salts` times."""
    return (
        _dealt(df, is_hot, salt_by, salts)
        .join(_replicate_hot_rows(lookup_df, is_hot, salts), [*on, "_salt"])
        .drop("_salt")
    )


class SkewAwareShuffle:
    """A single salted shuffle on `key`, shared by a join and the aggregation that follows it.

    Hot keys are detected from `reference_df`. Rows are counted per hash bucket to minimize the data shuffled
    and collected. All keys in a bucket larger than twice the target partition size are salted.

    Large inputs are partitioned by row count. Spark would use their compressed size, causing tasks to spill.
    """

    def __init__(self, reference_df: DataFrame, key: str):
        shuffle_partitions = int(
            reference_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_hash = F.xxhash64(F.col(key).try_cast(reference_df.schema[key].dataType))
        bucket = F.pmod(key_hash, F.lit(_SLOTS_PER_PARTITION * shuffle_partitions))
        bucket_sizes = dict(reference_df.groupBy(bucket).count().collect())
        required_partitions = ceil(sum(bucket_sizes.values()) / _TASK_ROWS)
        self._partitions = (
            max(
                required_partitions,
                reference_df.sparkSession.sparkContext.defaultParallelism,
            )
            if required_partitions > 1
            else None
        )
        # Cap at the bucket count so that an average bucket is never treated as hot, whatever the partition count.
        effective_partitions = min(
            max(required_partitions, shuffle_partitions),
            _SLOTS_PER_PARTITION * shuffle_partitions,
        )
        target_size = max(1, ceil(sum(bucket_sizes.values()) / effective_partitions))
        hot_buckets = {
            bucket_id: size
            for bucket_id, size in bucket_sizes.items()
            if size > 2 * target_size
        }
        self._is_hot = bucket.isin(list(hot_buckets))
        self._salts = ceil(max(hot_buckets.values(), default=1) / target_size)
        self._on = [key, "_salt"] if hot_buckets else [key]

    def deal(self, df: DataFrame, *salt_by: str) -> DataFrame:
        """Repartition by the key and a new `_salt` column. Rows with the same key and `salt_by` are co-located."""
        salted_df = _dealt(df, self._is_hot, F.struct(*salt_by), self._salts)
        return (
            salted_df.repartition(self._partitions, *self._on)
            if self._partitions
            else salted_df.repartition(*self._on)
        )

    def join(
        self, dealt: DataFrame, lookup_df: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        """Join the output of `deal` on the key without reshuffling it. An equality in `conditions` would reshuffle it."""
        replicated_df = (
            _replicate_hot_rows(lookup_df, self._is_hot, self._salts)
            if self._salts > 1
            else lookup_df
        )
        aliases = {column: f"_lookup_{column}" for column in self._on}
        join_condition = all_of(
            [
                *(F.col(column) == F.col(alias) for column, alias in aliases.items()),
                *conditions,
            ]
        )
        return dealt.join(
            replicated_df.withColumnsRenamed(aliases), join_condition, how
        ).drop(*aliases.values())


class PrepartitionedJoinSide:
    """The large side of an iterative join, partitioned and sorted by `key` once and reused on every pass.

    Keys larger than twice the target partition size are salted by `salt_by`. There are fewer such keys than
    partitions, so they are safe to collect. The data is cached until the `with` block exits. It should be read
    from storage, so that Spark can recompute cached partitions after losing an executor.
    """

    def __init__(self, df: DataFrame, key: str, salt_by: str):
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_size = max(1, ceil(df.count() / shuffle_partitions))
        hot_key_counts = dict(
            df.groupBy(key).count().filter(F.col("count") > 2 * target_size).collect()
        )
        self.key = key
        self._is_hot = F.col(key).isin(list(hot_key_counts))
        self._salts = ceil(max(hot_key_counts.values(), default=1) / target_size)
        self._on = [key, "_salt"] if hot_key_counts else [key]
        salted_df = _dealt(df, self._is_hot, salt_by, self._salts)
        self._rows = (
            salted_df.repartition(shuffle_partitions, *self._on)
            .sortWithinPartitions(*self._on)
            .persist()
        )

    def join(self, state_df: DataFrame) -> DataFrame:
        """Inner join with `state_df`, which must have one row per key. Only `state_df` is shuffled."""
        replicated_df = (
            _replicate_hot_rows(state_df, self._is_hot, self._salts)
            if self._salts > 1
            else state_df
        )
        return self._rows.join(replicated_df, self._on).drop("_salt")

    def __enter__(self) -> PrepartitionedJoinSide:
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()


def _dealt(
    df: DataFrame, is_hot: Column, salt_by: str | Column, salts: int
) -> DataFrame:
    return df.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(salt_by), F.lit(salts))).otherwise(0)
    )


def _replicate_hot_rows(df: DataFrame, is_hot: Column, salts: int) -> DataFrame:
    max_salt = F.when(is_hot, salts - 1).otherwise(0).cast("bigint")
    return df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))
