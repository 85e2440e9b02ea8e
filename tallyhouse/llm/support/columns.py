"""Column expressions for documents and vectors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with duplicate or null ids. It sorts by id, nulls first."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < float("inf")),
        F.lit(False),
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so higher-order functions do not recompute it per element."""
    return F.transform(F.array(value), func)[0]


def prefix_columns(df: DataFrame) -> list[Column]:
    """Alias every column with a `given_` prefix to avoid name collisions with an operator's internal columns."""
    return [_named(name).alias(f"given_{name}") for name in df.columns]


def restore_columns(original_df: DataFrame, **overrides: Column) -> list[Column]:
    """Alias the prefixed columns back to their names in `original_df`, replacing values with any `overrides`."""
    return [
        overrides.get(name, _named(f"given_{name}")).alias(name)
        for name in original_df.columns
    ]


def _named(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
