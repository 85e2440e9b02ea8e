"""Summary report of constraint violations across the source and warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import count_violations
from tallyhouse.operators.relational import union_all
from tallyhouse.plans.warehouse.build import open_warehouse
from tallyhouse.schema.source import SOURCE_TABLES
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import DIMENSIONS, FACTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import TableReader


def constraint_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each constraint on the fifteen source and warehouse tables.

    A row is counted once per constraint it violates. Satisfied constraints are omitted, so clean data gives no rows.
    """
    source = Source(spark, source_dir)
    warehouse = open_warehouse(spark, source_dir, warehouse_dir, *FACTS)

    # Materialize each table's report separately: a single plan would have so many stages that replanning dominates runtime.
    def build_table_report(reader: TableReader, table: Table) -> DataFrame:
        counts = count_violations(reader.read(table), table, parents=reader)
        return stage(counts.select(F.lit(table.name).alias("table_name"), "*"))

    tasks = [partial(build_table_report, source, table) for table in SOURCE_TABLES]
    tasks += [
        partial(build_table_report, warehouse, table) for table in DIMENSIONS + FACTS
    ]
    return union_all(run_concurrently(spark, tasks))
