"""Ad hoc Spark SQL queries over the input and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema.serving import DOC_STORE, WIDE_CELLS
from tallyhouse.schema.source import (
    PARTICIPANT_FEED,
    SOURCE_TABLES,
    VIEWER_FEED,
    VOTE_FEED,
)
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Store

INPUT_TABLES = (
    *SOURCE_TABLES,
    VOTE_FEED,
    VIEWER_FEED,
    PARTICIPANT_FEED,
    WIDE_CELLS,
    DOC_STORE,
)


def sql(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_dir: str | None = None,
    query: str = "show views",
) -> DataFrame:
    """Register every table in the given directories as a temporary view of the same name, then run the query.

    On a name collision, the store takes precedence over the warehouse, and the warehouse over the source.
    """
    source = Source(spark, source_dir)
    for table in filter(source.has, INPUT_TABLES):
        source.read(table).createOrReplaceTempView(table.name)
    for store in (
        Store(spark, path) for path in (source_dir, warehouse_dir, store_dir) if path
    ):
        for table in store.tables():
            store.read(table).createOrReplaceTempView(table.name)
    return spark.sql(query)
