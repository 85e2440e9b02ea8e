"""Parsing and arithmetic for `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches exactly yyyy-MM-dd HH:mm:ss. Year 0000 is rejected because the calendar has no year zero.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse `text` strictly as yyyy-MM-dd HH:mm:ss, returning null for malformed or invalid timestamps."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"interval '{seconds:d}' second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounding down even when the difference is negative."""
    elapsed = end - start
    truncated_seconds = elapsed.cast("bigint")
    return truncated_seconds - (
        elapsed < truncated_seconds.cast("interval second")
    ).cast("bigint")


def time_slot_index(timestamp: Column, slot_seconds: int) -> Column:
    """Return the index of the time slot containing `timestamp`, where slot 0 starts at the Unix epoch."""
    epoch_seconds = seconds_between(F.expr(_EPOCH), timestamp)
    return F.floor(epoch_seconds / slot_seconds)


def time_slot_start(slot_index: Column, slot_seconds: int) -> Column:
    """Return the start timestamp of a slot, given its index from `time_slot_index`."""
    return F.expr(_EPOCH) + (slot_index * slot_seconds).cast("interval second")


def year_month(timestamp: Column) -> Column:
    """Return the calendar month as a yyyyMM integer, such as 202311, which sorts chronologically."""
    return (F.year(timestamp) * 100 + F.month(timestamp)).cast("bigint")
