"""Strict JSON object parsing that distinguishes missing fields from explicit nulls."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` from a JSON object into a struct of variant values.

    Returns null if `text` is not exactly one JSON object or repeats any of `fields`. Other fields are ignored.
    """
    # Spark stops parsing after the first value. Wrapping the text as the first of two members exposes
    # trailing content. The second member is a checksum of the text, so the input cannot forge it.
    checksum = F.md5(text)
    wrapped_json = F.concat(
        F.lit('{"record":'), text, F.lit(',"seal":"'), checksum, F.lit('"}')
    )
    fields_ddl = ", ".join(f"`{name}`: variant" for name in fields)
    parsed = F.from_json(
        wrapped_json, f"record struct<{fields_ddl}>, seal string", _STRICT_JSON_OPTIONS
    )
    present_keys = F.filter(F.json_object_keys(text), lambda name: name.isin(*fields))
    is_single_value = (parsed["seal"] == checksum) & (
        F.size(F.json_object_keys(wrapped_json)) == 2
    )
    return F.when(
        is_single_value & (present_keys == F.array_distinct(present_keys)),
        parsed["record"],
    )


def is_integer_or_null(record: Column, field: str) -> Column:
    """Check whether a parsed field is a 64-bit integer, null or missing. "7" and 7.0 do not count as integers."""
    value = record[field]
    return value.isNull() | F.schema_of_variant(value).isin("BIGINT", "VOID")


def get_integer_field(record: Column, field: str, default: int | None = None) -> Column:
    """Return a parsed field as a bigint, with `default` for a missing field and null for an explicit null."""
    value = record[field]
    return F.when(value.isNull(), F.lit(default).cast("bigint")).otherwise(
        value.try_cast("bigint")
    )
