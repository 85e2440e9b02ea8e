"""Read-only data quality checks on the extracts and feeds. Each check returns the violations it finds."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import rtrimmed_length
from tallyhouse.operators.constraints import (
    find_domain_violations,
    find_null_violations,
    find_orphans,
    find_duplicate_candidates,
    assert_no_violations,
    find_type_violations,
)
from tallyhouse.operators.relational import all_not_null, union_all
from tallyhouse.plans.selections import filter_known_participants
from tallyhouse.schema.source import (
    EDITION,
    PARTICIPANTS,
    SOURCE_TABLES,
    VIEWERCATEGORY,
    VIEWERS,
    VOTE_FEED,
    VOTES,
)
from tallyhouse.schema.spec import Domain, Field, Table
from tallyhouse.schema.warehouse import DIM_EDITION, DIM_PARTICIPANT
from tallyhouse.sources.extracts import Source

# Vote and viewer columns that are nullable in the source but are part of the main fact table's key.
FACT_KEY_INPUTS = ("edition_year", "votemode", "category", "age_group")

DOMAIN_RULES = {VOTE_FEED: VOTES.domains, VIEWERCATEGORY: VIEWERCATEGORY.domains}

# Target field definitions for each input table, renamed to match the input's column names.
TARGET_FIELDS = {
    VOTE_FEED: VOTES.fields,
    PARTICIPANTS: (replace(DIM_PARTICIPANT.field("participantname"), name="partname"),),
    EDITION: (replace(DIM_EDITION.field("presentername"), name="edpresenter"),),
}


def check_required(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = FACT_KEY_INPUTS,
    strict: bool = False,
) -> DataFrame:
    """Return the nulls in required columns, for votes with a known viewer and participant.

    With `strict`, any such null raises `ConstraintViolation`, so a load can fail before it writes.
    """
    source = Source(spark, source_dir)
    votes_df = source.read(VOTES).join(source.read(VIEWERS), "viewerid")
    violations_df = filter_known_participants(
        find_null_violations(votes_df, columns, VOTES.key), source
    )
    if strict:
        assert_no_violations(violations_df, "required columns hold nulls")
    return violations_df


def check_domains(
    spark: SparkSession,
    source_dir: str,
    rules: Mapping[Table, Sequence[Domain]] = DOMAIN_RULES,
) -> DataFrame:
    """Return the modes, scores and category names that are not among the allowed values."""
    source = Source(spark, source_dir)
    violations_df = union_all(
        _label_violations(
            table,
            find_domain_violations(source.read(table), domains, table.key),
            "row_id",
        )
        for table, domains in rules.items()
    )
    return violations_df.distinct()


def check_types(
    spark: SparkSession,
    source_dir: str,
    targets: Mapping[Table, Sequence[Field]] = TARGET_FIELDS,
) -> DataFrame:
    """Return values that do not fit their target column, such as unparseable dates and over-length strings."""
    source = Source(spark, source_dir)
    violations_df = union_all(
        _label_violations(
            table,
            find_type_violations(source.read(table), fields, table.key),
            "row_key",
        ).select(
            "table_name",
            F.col("row_key").cast("string"),
            "column_name",
            rtrimmed_length(F.col("bad_value")).alias("value_length"),
        )
        for table, fields in targets.items()
    )
    return violations_df.distinct()


def check_unique_keys(
    spark: SparkSession, source_dir: str, key: Sequence[str] = VOTES.key
) -> DataFrame:
    """Return duplicate keys in the vote feed, with counts of rows, distinct feed ids and distinct payloads.

    Multiple `deliveries` of one send are harmless redeliveries. Multiple `variants` indicate conflicting payloads.
    """
    payload = F.struct(*(name for name in VOTES.columns if name not in VOTES.key))
    keyed_df = Source(spark, source_dir).read(VOTE_FEED).filter(all_not_null(*key))
    return (
        find_duplicate_candidates(keyed_df, key)
        .groupBy(*key)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("feed_id").alias("sends"),
            F.count_distinct(payload).alias("variants"),
        )
        .filter(F.col("deliveries") > 1)
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned foreign key values in the source tables, with the row count for each."""
    source = Source(spark, source_dir)
    return union_all(
        find_orphans(source.read(table), table.foreign_keys, source).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in SOURCE_TABLES
        if table.foreign_keys
    )


def _label_violations(
    table: Table, violations_df: DataFrame, key_name: str
) -> DataFrame:
    """Add `table_name` and collapse the table's key into one column. Composite keys are serialised as JSON."""
    key = F.col(*table.key) if len(table.key) == 1 else F.to_json(F.struct(*table.key))
    return violations_df.select(
        F.lit(table.name).alias("table_name"),
        key.alias(key_name),
        "column_name",
        "bad_value",
    )
