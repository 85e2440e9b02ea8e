"""Streaming warehouse updates from live votes, viewer records and county corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.relational import union_all
from tallyhouse.plans.warehouse.build import (
    open_for_changes,
    rebuild_warehouse,
    with_county_name,
)
from tallyhouse.plans.warehouse.corrections import (
    apply_corrections,
    apply_viewer_records,
)
from tallyhouse.plans.warehouse.incremental import merge_votes
from tallyhouse.plans.warehouse.revision import Revision
from tallyhouse.schema.source import PARTICIPANT_FEED, VIEWER_FEED, VOTES
from tallyhouse.schema.warehouse import FACT_COUNTY_VOTES, FACT_VOTES, FACTS
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Store
from tallyhouse.streaming.runner import CATCH_UP_TRIGGER, StreamTrigger, run_stream


def stream_warehouse_upkeep(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream votes and both change feeds into the warehouse, and return its main and home-county facts.

    If the warehouse does not exist, it is bootstrapped from the source's viewers, participants and lookup tables, with
    no votes. On later runs, the source only needs to contain newly arrived files.
    """
    source = Source(spark, source_dir)
    warehouse = Store(spark, warehouse_dir)
    if any(map(warehouse.has, FACTS)):
        warehouse = open_for_changes(spark, source_dir, warehouse.path, *FACTS)
    else:
        warehouse = rebuild_warehouse(
            source, warehouse.path, votes=warehouse.read_or_empty(VOTES)
        )
    tables = (VOTES, VIEWER_FEED, PARTICIPANT_FEED)
    stream_warehouse_updates(
        warehouse,
        *(
            source.stream(table, pace.batch_bytes, may_be_absent=True)
            for table in tables
        ),
        pace
    )

    main_df = with_county_name(warehouse, FACT_VOTES).withColumn("fact", F.lit("main"))
    home_county_df = with_county_name(warehouse, FACT_COUNTY_VOTES).withColumn(
        "fact", F.lit("home")
    )
    return union_all(
        [main_df, home_county_df.withColumnRenamed("viewercategory", "viewercat")]
    ).select(
        "fact",
        "editionyear",
        "participantname",
        "viewercat",
        "votemode",
        "vieweragegrp",
        "countyname",
        "totalvotes",
    )


def stream_warehouse_updates(
    warehouse: Store,
    votes_df: DataFrame,
    viewer_records_df: DataFrame,
    corrections_df: DataFrame,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> None:
    """Apply the three streams to the dimension and fact tables, writing one revision per micro-batch.

    The result is independent of row order, batch boundaries and duplicates. Votes are deduplicated by key and stay
    pending in the tallies until their viewer is known. Viewer records and corrections also apply to earlier votes,
    unless the warehouse has already seen a newer version. A correction may set a county to null.
    """
    handlers = {
        PARTICIPANT_FEED: lambda revision, df: apply_corrections(
            revision, df, nulls_count=True
        ),
        VIEWER_FEED: apply_viewer_records,
        VOTES: merge_votes,
    }
    streams = zip(handlers, (corrections_df, viewer_records_df, votes_df))
    events_df = union_all(
        df.select(F.lit(table.name).alias("stream"), *table.columns)
        for table, df in streams
    )

    def write_batch(batch_df: DataFrame) -> None:
        revision = Revision(warehouse)
        streams_in_batch = {
            row.stream for row in batch_df.select("stream").distinct().collect()
        }
        for table, handler in handlers.items():
            if table.name in streams_in_batch:
                handler(
                    revision,
                    batch_df.filter(F.col("stream") == table.name).select(
                        table.columns
                    ),
                )
        revision.write()

    run_stream("upkeep", events_df, warehouse, write_batch, pace)
