"""Validity periods from a change log, and as-of joins against them. Any number of rows per key is supported."""

from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.relational import aggregate_by_skewed_key
from tallyhouse.sources.staging import stage


def build_validity_periods(
    changes: DataFrame, key: str, time_column: str, value_column: str
) -> DataFrame:
    """Convert a change log into rows of `key`, `period_no`, `value_column`, `valid_from` and `valid_to`.

    `changes` must have one row per key and timestamp, where a null timestamp means an unbounded start. A change
    that repeats the current value does not start a new period. Adjacent rows are matched by a self-join on row
    number, because `lag` and `lead` would put all of a key's changes into one task.
    """
    numbered_df = number_rows(
        changes.select(key, time_column, value_column),
        [time_column],
        "_step",
        within=[key],
    )
    previous_df = numbered_df.select(
        key, (F.col("_step") + 1).alias("_step"), F.col(value_column).alias("_before")
    )
    is_period_start = (F.col("_step") == 1) | ~F.col(value_column).eqNullSafe(
        F.col("_before")
    )
    period_starts = (
        numbered_df.join(previous_df, [key, "_step"], "left")
        .filter(is_period_start)
        .withColumnRenamed(time_column, "valid_from")
    )

    periods = number_rows(
        period_starts.select(key, value_column, "valid_from"),
        ["valid_from"],
        "period_no",
        within=[key],
    )
    period_ends = periods.select(
        key,
        (F.col("period_no") - 1).alias("period_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, [key, "period_no"], "left")


def join_as_of(
    events: DataFrame, periods: DataFrame, key: str, time_column: str, fan_out: int = 64
) -> DataFrame:
    """Join each event to the period of its key that is valid at `time_column`. Unmatched events are dropped.

    A range join would compare every event with every period of its key. Instead, periods are grouped into blocks
    of `fan_out`, and each event is joined to one block. Most keys have only one block and need a single join.
    Events for the other keys first find their block with a multi-level search. Reads `periods` more than once.
    """
    events_with_block = events.withColumn("_block", F.lit(0).cast("bigint"))
    max_periods = periods.agg(F.max("period_no")).first()[0] or 0
    if max_periods > fan_out:
        multi_block_keys = stage(
            periods.filter(F.col("period_no") == fan_out + 1).select(key)
        )
        multi_block_events = events_with_block.join(multi_block_keys, key, "left_semi")
        block_sizes = takewhile(
            lambda size: size < max_periods, (fan_out**level for level in count(1))
        )
        for block_size in reversed(list(block_sizes)):
            multi_block_events = _narrow_to_sub_block(
                multi_block_events, periods, key, time_column, block_size, fan_out
            )
        events_with_block = events_with_block.join(
            multi_block_keys, key, "left_anti"
        ).unionByName(multi_block_events)
    candidate_df = events_with_block.join(
        periods.withColumn("_block", _block_index(fan_out)), [key, "_block"]
    )
    return candidate_df.filter(_period_contains(time_column)).drop("_block")


def _narrow_to_sub_block(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    time_column: str,
    block_size: int,
    fan_out: int,
) -> DataFrame:
    """Narrow each event's block of `block_size` * `fan_out` periods to the matching sub-block of `block_size`."""
    sub_blocks = aggregate_by_skewed_key(
        periods.withColumns(
            {
                "_block": _block_index(block_size * fan_out),
                "_child": _block_index(block_size),
            }
        ),
        [key, "_block", "_child"],
        F.min_by("valid_from", "period_no").alias("valid_from"),
        F.max_by("valid_to", "period_no").alias("valid_to"),
    )
    matched_df = events.join(sub_blocks, [key, "_block"]).filter(
        _period_contains(time_column)
    )
    return matched_df.withColumn("_block", F.col("_child")).select(events.columns)


def _period_contains(time_column: str) -> Column:
    return F.expr(
        f"(valid_from is null or valid_from <= `{time_column}`) and (valid_to is null or `{time_column}` < valid_to)"
    )


def _block_index(block_size: int) -> Column:
    return F.expr(f"(period_no - 1) div {block_size:d}")
