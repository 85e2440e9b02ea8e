"""Rebuild the warehouse from the source tables."""

from collections.abc import Collection
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import Tariff, tariff_to_json
from tallyhouse.operators.constraints import find_duplicate_keys, assert_no_violations
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.quality.checks import check_required
from tallyhouse.plans.selections import EditionFilteredSource
from tallyhouse.plans.warehouse.basis import (
    SNAPSHOT_TABLES,
    SourceSnapshot,
    with_source_digest,
)
from tallyhouse.plans.warehouse.dimensions import (
    LOOKUP_TABLES,
    build_long_names_change,
    build_lookup_upsert,
    write_participant_dimensions,
)
from tallyhouse.plans.warehouse.facts import (
    aggregate_tallies,
    count_votes,
    get_base_facts,
    filter_counts_for_facts,
    roll_up_to_fact_grain,
    summary_change,
    build_tallies_and_counts,
    write_fact,
)
from tallyhouse.schema.source import (
    ANNULLED_VOTES,
    COUNTY,
    PARTICIPANTS,
    SOURCE_TABLES,
    VERSION_TABLES,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import (
    CHANGED_TOTALS,
    COUNTED_COUNTY,
    COUNTED_KEYS,
    COUNTY_KEY_MAP,
    DIM_COUNTY,
    DIMENSIONS,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACT_VOTES_SUMMARY,
    FACTS,
    MERGED_FIELD,
    SOURCE_COUNTY,
    VOTE_TALLIES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.arrivals import reset_read_progress, mark_as_read
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.staging import stage, new_work_dir
from tallyhouse.sources.store import Replace, Store, TableReader


def rebuild_warehouse(
    source: Source,
    warehouse_dir: str | None,
    facts: Collection[Table] = FACTS,
    tariff: Tariff | None = None,
    votes: DataFrame | None = None,
) -> Store:
    """Rebuild the dimensions and `facts`, aggregating `votes` if given and the source's votes otherwise.

    Any other existing facts are rebuilt too, and everything is published atomically, so surrogate county keys
    stay consistent across tables. Groups with a null key or a missing dimension member go to each fact's
    quarantine table. The stored `tariff` is kept unless a new one is given. The warehouse also stores a snapshot
    of its inputs, so it can be updated incrementally later without access to the source.
    """
    spark = source.spark
    warehouse = Store(source.spark, warehouse_dir)
    facts = {*facts, *filter(warehouse.has, FACTS)}
    for table in (
        *DIMENSIONS,
        *VERSION_TABLES,
        COUNTED_COUNTY,
        SOURCE_COUNTY,
        COUNTY_KEY_MAP,
        CHANGED_TOTALS,
    ):
        warehouse.drop(table)
    reset_read_progress(warehouse, *SOURCE_TABLES, *VERSION_TABLES, ANNULLED_VOTES)
    source_store = (
        FileSystem(spark, source.path).absolute(source.path)
        if source.store.has(VOTES)
        else None
    )
    warehouse.notes["source_store"] = source_store
    _record_build_metadata(warehouse, tariff)

    # Record read progress before reading, so a file that arrives in between is processed twice rather than missed.
    tracked_tables = [
        *LOOKUP_TABLES,
        *SNAPSHOT_TABLES,
        *VERSION_TABLES,
        ANNULLED_VOTES,
        *([VOTES] if votes is None else []),
    ]
    state_changes = [
        change
        for table in tracked_tables
        for change in mark_as_read(source, warehouse, table)
    ]
    votes = (source.read(VOTES) if votes is None else votes).withColumn(
        MERGED_FIELD.name, F.lit(False)
    )
    tallies, counts = build_tallies_and_counts(
        votes, *_read_members_for_facts(facts, source)
    )
    state_changes += [
        Replace(VOTE_TALLIES, tallies, dealt=True),
        Replace(COUNTED_KEYS, votes),
    ]
    state_changes += [
        Replace(snapshot, with_source_digest(table, source.read(table)))
        for table, snapshot in SNAPSHOT_TABLES.items()
    ]
    state_changes += [
        Replace(table, source.read(table))
        for table in filter(source.store.has, VERSION_TABLES)
    ]
    _write_star_schema(source, warehouse, facts, counts, *state_changes)
    warehouse.publish()
    return warehouse


def rebuild_facts(warehouse: Store, tariff: Tariff | None = None) -> Store:
    """Recompute all facts from the stored tallies, without reading the source or the existing facts.

    Merged votes, corrections and county keys are preserved. The change feed cannot capture the resulting changes, so
    it is reset, and downstream stores get a full comparison on their next sync.
    """
    for table in (*FACTS, CHANGED_TOTALS):
        warehouse.drop(table)
    _record_build_metadata(warehouse, tariff)
    _recompute_facts(warehouse, set(FACTS))
    return warehouse


def open_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    *facts: Table,
    years: Collection[int] | None = None,
) -> Store:
    """Open the warehouse in `warehouse_dir` with at least `facts`, building it from the source if it does not exist.

    Facts missing from an existing warehouse are computed from its tallies, including merged votes, without
    replacing any stored table. Without `warehouse_dir`, the warehouse is temporary and does not support updates.
    In that case, passing `years` limits the build to those editions.
    """
    warehouse = Store(spark, warehouse_dir)
    if not warehouse_dir:
        source = Source(spark, source_dir)
        votes = (
            source if years is None else EditionFilteredSource(source, years)
        ).read(VOTES)
        _write_star_schema(
            source,
            warehouse,
            facts,
            count_votes(votes, *_read_members_for_facts(facts, source)),
        )
    elif not any(map(warehouse.has, FACTS)):
        return rebuild_warehouse(Source(spark, source_dir), warehouse.path, facts)
    elif missing_facts := {fact for fact in facts if not warehouse.has(fact)}:
        _recompute_facts(warehouse, missing_facts)
    return warehouse


def open_for_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, *facts: Table
) -> Store:
    """Like `open_warehouse`, but store the state needed for incremental updates even without `warehouse_dir`."""
    return open_warehouse(
        spark, source_dir, warehouse_dir or new_work_dir(spark, "warehouse"), *facts
    )


def with_county_name(warehouse: Store, table: Table) -> DataFrame:
    return warehouse.read(table).join(warehouse.read(DIM_COUNTY), "countyid", "left")


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tariff: Tariff | None = None,
    strict: bool = False,
    from_tallies: bool = False,
) -> DataFrame:
    """Rebuild all five dimensions and three facts, and return each table's row count and vote total.

    With `strict`, the job fails before any write if a vote would put a null into the main fact's key, or
    if a source table has duplicate keys, which would double-count votes.

    A full rebuild discards merged votes and corrections that are not in the source. `from_tallies` preserves them and
    the dimensions: the facts are recomputed from the stored tallies, which works even if the fact files are lost.
    """
    source = Source(spark, source_dir)
    if strict:
        check_required(spark, source_dir, strict=True)
        for table in SOURCE_TABLES:
            assert_no_violations(
                find_duplicate_keys(source.read(table), table.key),
                f"{table.name} repeats a key",
            )
    if from_tallies:
        warehouse = rebuild_facts(Store(spark, warehouse_dir), tariff)
    else:
        warehouse = rebuild_warehouse(source, warehouse_dir, FACTS, tariff)

    def get_table_stats(table: Table) -> DataFrame:
        total_votes = (
            F.coalesce(F.sum("totalvotes"), F.lit(0))
            if table in FACTS
            else F.lit(None).cast("bigint")
        )
        return warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_votes.alias("total_votes"),
        )

    return union_all(get_table_stats(table) for table in DIMENSIONS + FACTS)


def fact_votes_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tariff: Tariff | None = None,
) -> DataFrame:
    """Rebuild and return the main fact: votes by edition, participant, mode, category and age group.

    `voteincome` is the unit price per vote, not the row's total income.
    """
    warehouse = rebuild_warehouse(
        Source(spark, source_dir), warehouse_dir, [FACT_VOTES], tariff
    )
    return with_county_name(warehouse, FACT_VOTES).select(
        *FACT_VOTES.key, "totalvotes", "countyname", "voteincome"
    )


def fact_votes_summary_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the summary fact: the stored main fact aggregated across viewer categories."""
    warehouse = open_warehouse(spark, source_dir, warehouse_dir, FACT_VOTES)
    warehouse.commit(summary_change(warehouse))
    return warehouse.read(FACT_VOTES_SUMMARY)


def fact_county_votes_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the home-county fact: votes from viewers in the participant's own county.

    If the main fact exists, this one is recomputed from the stored tallies, so it is consistent with the other facts
    and leaves them unchanged. Otherwise the warehouse is rebuilt from the source.
    """
    warehouse = Store(spark, warehouse_dir)
    if warehouse.has(FACT_VOTES):
        _recompute_facts(warehouse, {FACT_COUNTY_VOTES})
    else:
        warehouse = rebuild_warehouse(
            Source(spark, source_dir), warehouse.path, [FACT_COUNTY_VOTES]
        )
    return with_county_name(warehouse, FACT_COUNTY_VOTES).select(
        "editionyear", "countyname", "participantname", "viewercategory", "totalvotes"
    )


def _record_build_metadata(warehouse: Store, tariff: Tariff | None) -> None:
    warehouse.notes["build"] = uuid4().hex
    if tariff is not None:
        warehouse.notes["tariff"] = tariff_to_json(tariff)


def _write_star_schema(
    source: TableReader,
    warehouse: Store,
    facts: Collection[Table],
    counts: DataFrame,
    *extra_changes: Replace,
) -> None:
    """Write the dimensions and `facts`. `extra_changes` run alongside the fact writes, which leave most cores idle."""
    prepare_steps = [
        lambda: stage(filter_counts_for_facts(counts, facts)),
        lambda: warehouse.write(
            *(
                build_lookup_upsert(warehouse, table, source.read(table))
                for table in LOOKUP_TABLES
            )
        ),
        lambda: write_participant_dimensions(
            warehouse, source.read(PARTICIPANTS), source.read(COUNTY)
        ),
    ]
    staged_counts, *_ = run_concurrently(source.spark, prepare_steps)
    write_steps = [
        lambda: _write_facts(warehouse, facts, staged_counts),
        lambda: warehouse.write(*extra_changes, build_long_names_change(warehouse)),
    ]
    run_concurrently(source.spark, write_steps)


def _recompute_facts(warehouse: Store, facts: set[Table]) -> None:
    """Recompute `facts` from the data stored in the warehouse, and publish them."""
    if FACT_VOTES_SUMMARY in facts and warehouse.has(FACT_VOTES):
        warehouse.write(summary_change(warehouse))
        facts = facts - {FACT_VOTES_SUMMARY}
    if facts:
        counts = aggregate_tallies(
            warehouse.read(VOTE_TALLIES),
            *_read_members_for_facts(facts, SourceSnapshot(warehouse)),
        )
        _write_facts(warehouse, facts, stage(filter_counts_for_facts(counts, facts)))
    warehouse.publish()


def _read_members_for_facts(
    facts: Collection[Table], members: TableReader
) -> tuple[DataFrame, DataFrame | None]:
    return members.read(VIEWERS), (
        members.read(PARTICIPANTS) if FACT_COUNTY_VOTES in facts else None
    )


def _write_facts(warehouse: Store, facts: Collection[Table], counts: DataFrame) -> None:
    def write(fact: Table) -> None:
        write_fact(
            warehouse,
            fact,
            roll_up_to_fact_grain(counts, fact),
            with_summary=FACT_VOTES_SUMMARY in facts,
        )

    run_concurrently(
        warehouse.spark, [partial(write, fact) for fact in get_base_facts(facts)]
    )
