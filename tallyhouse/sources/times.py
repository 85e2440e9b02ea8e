"""Time ranges covering a batch of rows, expressed as literals for predicate pushdown and data skipping.

Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so times are represented as whole minutes since the epoch.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.moments import year_month, time_slot_index, time_slot_start
from tallyhouse.operators.relational import any_of, all_not_null

# Capped because each range adds a term to the scan filter, which is also evaluated for every row read.
_MAX_SPANS = 24


def minute_slot(timestamp: Column) -> Column:
    return time_slot_index(timestamp, 60)


@dataclass(frozen=True)
class TimeRanges:
    """Calendar `months` and the inclusive (start, end) minute ranges within them, held in `spans`."""

    months: tuple[int, ...] = ()
    spans: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, timestamp_col: str, margin_seconds: int = 0
    ) -> TimeRanges:
        """Build a bounded number of ranges that tightly cover every timestamp in `df`, plus or minus `margin_seconds`.

        Ranges are split at the largest gaps, so a late row adds only its own minute rather than the whole period
        since. Only a few values per month are collected to the driver, regardless of the row count.
        """
        minutes_df = df.filter(all_not_null(timestamp_col)).select(
            minute_slot(F.col(timestamp_col)).alias("minute")
        )
        if margin_minutes := -(-margin_seconds // 60):
            padded_minutes = F.sequence(
                F.col("minute") - margin_minutes, F.col("minute") + margin_minutes
            )
            minutes_df = minutes_df.distinct().select(
                F.explode(padded_minutes).alias("minute")
            )
        month = year_month(time_slot_start(F.col("minute"), 60)).alias("month")
        monthly_df = minutes_df.groupBy(month).agg(
            F.sort_array(F.collect_set("minute")).alias("busy")
        )
        next_minutes = F.slice("busy", 2, F.size("busy"))
        gaps = F.zip_with(
            "busy",
            next_minutes,
            lambda start, end: F.struct((end - start).alias("length"), start),
        )
        top_gaps = F.slice(
            F.sort_array(F.filter(gaps, lambda gap: gap["length"] > 1), asc=False),
            1,
            _MAX_SPANS,
        )
        month_stats = sorted(
            monthly_df.select(
                "month", F.array_min("busy"), F.array_max("busy"), top_gaps
            ).collect()
        )
        if not month_stats:
            return cls()

        months, min_minutes, max_minutes, gaps_by_month = zip(*month_stats)
        cross_month_gaps = [
            (end - start, start) for start, end in zip(max_minutes, min_minutes[1:])
        ]
        largest_gaps = sorted(
            [
                *cross_month_gaps,
                *(tuple(gap) for month_gaps in gaps_by_month for gap in month_gaps),
            ]
        )[1 - _MAX_SPANS :]
        boundaries = [
            (None, min_minutes[0]),
            *sorted((start, start + length) for length, start in largest_gaps),
            (max_minutes[-1], None),
        ]
        return cls(
            months, tuple((start, end) for (_, start), (end, _) in pairwise(boundaries))
        )

    def cover(self, minute: Column) -> Column:
        return any_of(minute.between(start, end) for start, end in self.spans)
