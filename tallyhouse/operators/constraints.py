"""Table constraint checks. Parquet does not enforce constraints, so each check is a query that returns violations."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.moments import parse_timestamp
from tallyhouse.functions.text import rtrimmed_length
from tallyhouse.operators.merges import first_per_key
from tallyhouse.operators.relational import (
    any_of,
    aggregate_by_skewed_key,
    all_not_null,
    split_by_key_bitmap,
    union_all,
)
from tallyhouse.schema.spec import Domain, Field, ForeignKey, Table
from tallyhouse.sources.staging import stage, stage_all
from tallyhouse.sources.store import TableReader

# Column holding the first constraint that a row violates. Null for valid rows.
FAULT_COLUMN = "fault"


class _Rule(NamedTuple):
    column: str
    fault: str
    broken: Column


class ConstraintViolation(Exception):
    """Raised when rows violate a constraint and the job is configured to fail on violations."""


def assert_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise `ConstraintViolation` with an example row if `violations` is not empty."""
    if example := violations.take(1):
        raise ConstraintViolation(f"{rule}, for example {example[0].asDict()}")


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add the table columns missing from `df`, filled with their default values. Explicit nulls are preserved."""
    input_columns = set(df.columns)
    return df.withColumns(
        {
            field.name: F.lit(field.default).cast(field.type)
            for field in table.fields
            if field.name not in input_columns
        }
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types. Values that cannot be cast become null."""
    input_types = dict(df.dtypes)
    fields_to_cast = [
        field for field in table.fields if input_types[field.name] != field.type
    ]
    return df.withColumns(
        {
            field.name: _try_cast_field(field, input_types[field.name])
            for field in fields_to_cast
        }
    )


def find_null_violations(
    df: DataFrame, columns: Iterable[str], row_key: Sequence[str]
) -> DataFrame:
    """Return `row_key` and `column_name` for each null value in `columns`."""
    return _violations(df, row_key, [_null_rule(name) for name in columns]).drop(
        FAULT_COLUMN, "bad_value"
    )


def find_domain_violations(
    df: DataFrame, domains: Iterable[Domain], row_key: Sequence[str]
) -> DataFrame:
    """Return `row_key`, `column_name` and `bad_value` for each value outside its domain."""
    return _violations(df, row_key, [_domain_rule(domain) for domain in domains]).drop(
        FAULT_COLUMN
    )


def find_type_violations(
    df: DataFrame, fields: Iterable[Field], row_key: Sequence[str]
) -> DataFrame:
    """Return `row_key`, `column_name` and `bad_value` for each value that violates its field's type or length."""
    return _violations(df, row_key, _type_rules(df, fields)).drop(FAULT_COLUMN)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as `key_rows`. Keys containing a null are ignored."""
    return aggregate_by_skewed_key(
        df.filter(all_not_null(*key)), key, F.count("*").alias("key_rows")
    ).filter(F.col("key_rows") > 1)


def find_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions. Reads `df` twice.

    Only key hashes are shuffled, so this is a cheap prefilter before an exact comparison.
    """
    return df.join(
        stage(_duplicate_key_hashes(df, key)), _matches_key_hash(key), "left_semi"
    )


def find_orphans(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], parents: TableReader
) -> DataFrame:
    """Return `column_name`, `missing_value` and `orphan_rows` for each foreign key value with no parent row.

    Values are aggregated before the lookup, so only distinct values are shuffled.
    """

    def find_missing_values(fk: ForeignKey) -> DataFrame:
        value_counts = (
            df.filter(all_not_null(fk.column))
            .groupBy(fk.column)
            .agg(F.count("*").alias("orphan_rows"))
        )
        return value_counts.join(
            _parent_keys(fk, parents, fk.column), fk.column, "left_anti"
        ).select(
            F.lit(fk.column).alias("column_name"),
            F.col(fk.column).cast("string").alias("missing_value"),
            "orphan_rows",
        )

    return union_all(find_missing_values(fk) for fk in foreign_keys)


def count_violations(df: DataFrame, table: Table, parents: TableReader) -> DataFrame:
    """Return `column_name`, `fault` and the `bad_rows` count for each violated table constraint."""
    counts = [
        _violations(df, [], _row_rules(df, table)).select(
            "column_name", FAULT_COLUMN, F.lit(1)
        )
    ]
    if table.key:
        key_names = F.lit(", ".join(table.key))
        counts.append(
            find_duplicate_keys(df, table.key).select(
                key_names, F.lit("duplicate"), "key_rows"
            )
        )
    for fk in table.foreign_keys:
        counts.append(
            find_orphans(df, [fk], parents).select(
                "column_name", F.lit(fk.fault), "orphan_rows"
            )
        )
    combined_df = union_all(
        count_df.toDF("column_name", FAULT_COLUMN, "bad_rows") for count_df in counts
    )
    return combined_df.groupBy("column_name", FAULT_COLUMN).agg(
        F.sum("bad_rows").alias("bad_rows")
    )


def with_fault(df: DataFrame, table: Table, parents: TableReader) -> DataFrame:
    """Validate `df` against `table` and add a `fault` column, leaving the input values unchanged.

    Constraints are checked in this order: required columns, types and lengths, domains, foreign keys. Nulls
    pass all but the first. Duplicate keys are not checked, because each job has its own deduplication policy.
    """
    joined_df, fk_rules = df, []
    for fk in table.foreign_keys:
        parent_column = f"_parent_{fk.column}"
        fk_value = F.col(fk.column).try_cast(table.field(fk.column).type)
        joined_df = joined_df.join(
            _parent_keys(fk, parents, parent_column),
            fk_value == F.col(parent_column),
            "left",
        )
        fk_rules.append(
            _Rule(
                fk.column,
                fk.fault,
                F.col(fk.column).isNotNull() & F.col(parent_column).isNull(),
            )
        )
    return joined_df.select(*df.columns, _first_fault(_row_rules(df, table) + fk_rules))


def filter_valid_rows(df: DataFrame, table: Table, parents: TableReader) -> DataFrame:
    """Return the rows that pass the `with_fault` checks, cast to the table's schema.

    Orphan values are found first, so only rows that may contain one are joined to the parent tables.
    """
    table_without_fks = table.trusting(*(fk.column for fk in table.foreign_keys))
    well_formed_df, _ = split_by_fault(with_fault(df, table_without_fks, parents))
    valid_df, candidate_dfs = (
        stage(cast_to_schema(well_formed_df, table), compact=True),
        [],
    )
    if not table.foreign_keys:
        return valid_df
    orphan_dfs = stage_all(
        find_orphans(valid_df, [fk], parents) for fk in table.foreign_keys
    )
    for fk, orphan_df in zip(table.foreign_keys, orphan_dfs):
        candidate_df, valid_df = split_by_key_bitmap(
            valid_df, orphan_df.select(F.col("missing_value").alias(fk.column))
        )
        candidate_dfs.append(candidate_df)
    revalidated_df, _ = split_by_fault(
        with_fault(union_all(candidate_dfs), table, parents)
    )
    return valid_df.unionByName(revalidated_df)


def validate_bulk_load(
    df: DataFrame, table: Table, parents: TableReader
) -> tuple[DataFrame, DataFrame]:
    """Split a bulk load into valid rows and rejected rows. Rejected rows get a `fault` column.

    Among otherwise valid rows that share a key, the one that sorts first is kept. Orphan values and duplicate
    keys are found first, using narrow pre-aggregated scans. They are usually small enough to broadcast, in
    which case the rows themselves are split without a shuffle. `df` must already have the table's types.
    """
    joined_df, fk_rules = df, []
    orphan_queries = [find_orphans(df, [fk], parents) for fk in table.foreign_keys]
    duplicate_hashes, *orphan_dfs = stage_all(
        [_duplicate_key_hashes(df, table.key), *orphan_queries]
    )
    for fk, orphan_df in zip(table.foreign_keys, orphan_dfs):
        orphan_column = f"_orphan_{fk.column}"
        orphan_values = orphan_df.select(
            F.col("missing_value")
            .try_cast(df.schema[fk.column].dataType)
            .alias(orphan_column)
        )
        joined_df = joined_df.join(
            orphan_values, F.col(fk.column) == F.col(orphan_column), "left"
        )
        fk_rules.append(_Rule(fk.column, fk.fault, F.col(orphan_column).isNotNull()))
    checked_df = joined_df.select(
        *df.columns, _first_fault(_row_rules(df, table) + fk_rules)
    )
    valid_df, invalid_df = split_by_fault(checked_df)

    if duplicate_hashes.isEmpty():
        return valid_df, invalid_df
    candidate_df, unique_df = (
        valid_df.join(duplicate_hashes, _matches_key_hash(table.key), how)
        for how in ("left_semi", "left_anti")
    )
    deduplicated_df = first_per_key(candidate_df, table.key, df.columns)
    duplicates_df = candidate_df.exceptAll(deduplicated_df).withColumn(
        FAULT_COLUMN, F.lit("duplicate")
    )
    return unique_df.unionByName(deduplicated_df), invalid_df.unionByName(duplicates_df)


def split_by_fault(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows without the `fault` column, and the invalid rows with it."""
    return checked_df.filter(F.col(FAULT_COLUMN).isNull()).drop(
        FAULT_COLUMN
    ), checked_df.filter(F.col(FAULT_COLUMN).isNotNull())


def _duplicate_key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(F.xxhash64(*key).alias("_digest"))
        .count()
        .filter(F.col("count") > 1)
        .select("_digest")
    )


def _matches_key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*key) == F.col("_digest")


def _row_rules(df: DataFrame, table: Table) -> list[_Rule]:
    """Return the table's row-level rules, which can be checked without reading other rows."""
    null_rules = [_null_rule(name, in_key=name in table.key) for name in table.required]
    return (
        null_rules
        + _type_rules(df, table.fields)
        + [_domain_rule(domain) for domain in table.domains]
    )


def _null_rule(column: str, in_key: bool = False) -> _Rule:
    return _Rule(
        column, "missing_key" if in_key else "missing_value", F.col(column).isNull()
    )


def _type_rules(df: DataFrame, fields: Iterable[Field]) -> list[_Rule]:
    input_types, rules = dict(df.dtypes), []
    for field in fields:
        if input_types[field.name] != field.type:
            fault = "bad_date" if field.type == "timestamp_ntz" else "bad_type"
            rules.append(
                _Rule(
                    field.name,
                    fault,
                    all_not_null(field.name)
                    & _try_cast_field(field, input_types[field.name]).isNull(),
                )
            )
        if field.max_length is not None:
            rules.append(
                _Rule(
                    field.name,
                    "too_long",
                    rtrimmed_length(F.col(field.name)) > field.max_length,
                )
            )
    return rules


def _domain_rule(domain: Domain) -> _Rule:
    return _Rule(
        domain.column,
        domain.fault,
        all_not_null(domain.column) & ~F.col(domain.column).isin(list(domain.allowed)),
    )


def _try_cast_field(field: Field, input_type: str) -> Column:
    if (input_type, field.type) == ("string", "timestamp_ntz"):
        return parse_timestamp(F.col(field.name))
    return F.col(field.name).try_cast(field.type)


def _parent_keys(fk: ForeignKey, parents: TableReader, alias: str) -> DataFrame:
    return parents.read(fk.parent).select(*fk.parent.key).toDF(alias)


def _first_fault(rules: Sequence[_Rule]) -> Column:
    return F.coalesce(
        *(F.when(rule.broken, rule.fault) for rule in rules), F.lit(None).cast("string")
    ).alias(FAULT_COLUMN)


def _violations(
    df: DataFrame, row_key: Sequence[str], rules: Sequence[_Rule]
) -> DataFrame:
    """Return `row_key`, `column_name`, `fault` and `bad_value` for each rule that each row violates."""
    violation_structs = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column), F.lit(rule.fault), F.col(rule.column).cast("string")
            ),
        )
        for rule in rules
    ]
    violation_array = F.array(*violation_structs).cast(
        f"array<struct<column_name: string, {FAULT_COLUMN}: string, bad_value: string>>"
    )
    invalid_df = df.filter(any_of(rule.broken for rule in rules))
    return invalid_df.select(*row_key, F.inline(violation_array)).filter(
        all_not_null(FAULT_COLUMN)
    )
