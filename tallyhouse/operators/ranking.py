"""Row numbering and ranking within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.relational import join_null_safe
from tallyhouse.sources.staging import stage


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row numbers from 1 in `order`, per group or globally if `within` is empty.

    `row_number` would sort an entire group in one task. Instead, rows are sorted in range partitions of similar
    size, which may split a group, and each partition's numbers are offset by the count of preceding rows.
    The only window runs over the per-partition counts. The result is deterministic if `order` is unique
    within each group.
    """
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    indexed_df = stage(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )

    partition_stats = indexed_df.groupBy(*within, "_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets_df = stage(
        partition_stats.select(
            *within, "_range", (cumulative_count - F.col("_last")).alias("_shift")
        )
    )

    joined_df = join_null_safe(indexed_df, offsets_df, [*within, "_range"])
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_column)
    )


def rank_by_total(
    df: DataFrame, within: Sequence[str], total: str, output_column: str
) -> DataFrame:
    """Rank each group's rows by a whole-number `total`, descending. Ties share a rank and leave a gap.

    Only the distinct totals are sorted. Their sum cannot exceed the grand total, so there are
    O(sqrt(grand total)) of them regardless of the row count. Reads `df` twice.
    """
    tie_counts = df.groupBy(*within, total).agg(F.count("*").alias("_tied"))
    cumulative_count = F.sum("_tied").over(
        Window.partitionBy(*within).orderBy(F.desc(total))
    )
    ranks_df = stage(
        tie_counts.select(
            *within, total, (cumulative_count - F.col("_tied") + 1).alias(output_column)
        )
    )
    return join_null_safe(df, ranks_df, [*within, total])


def top_per_group(
    df: DataFrame, within: Sequence[str], order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group in `order`, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so group size does not matter. This optimization
    applies to limits up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    )
    return ranked_df.filter(F.col("place") <= limit)
