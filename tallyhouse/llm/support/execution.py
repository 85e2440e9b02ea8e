"""Execution helpers that limit memory and scratch space usage in jobs that process full texts."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.llm.support.columns import restore_columns, prefix_columns
from tallyhouse.session import expose_package_to_workers
from tallyhouse.sources import staging

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = Lock()


def configure_workers(spark: SparkSession) -> None:
    """Make the package importable on Python workers and cap Arrow batches at 4 MB, unless a limit is already set.

    Batches are kept small because processing a text takes many times its size in memory.
    """
    expose_package_to_workers(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and have Spark clean up the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return staging.stage(rows)


def stage_coalesced(rows: DataFrame) -> DataFrame:
    """Stage the small output of a large shuffle as one file per core instead of one per shuffle partition."""
    return stage(rows.repartition(rows.sparkSession.sparkContext.defaultParallelism))


def stage_and_clean_up(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the narrow DataFrame returned by `build_result` and delete any intermediate data it staged."""
    stager = staging.IterationStager(spark)
    with stager.next():
        result = build_result()
    with stager.next():
        return stage_coalesced(result)


def repartition_for_compute(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by `key_cols` with an explicit count, so AQE does not coalesce small but CPU-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def in_own_tasks(rows: DataFrame, id_col: str, num_groups: int) -> GroupedData:
    """Group by integer ids below `num_groups` with one task per group, which hash partitioning cannot guarantee."""
    return (
        rows.withColumn(id_col, F.col(id_col).cast("int"))
        .repartitionById(num_groups, id_col)
        .groupBy(id_col)
    )


def with_batch_columns(
    rows: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Add or replace the columns in `output_ddl` by applying `func` to each Arrow batch of `input_col`."""
    configure_workers(rows.sparkSession)
    output_schema = DataType.fromDDL(f"struct<{output_ddl}>")
    output_cols = output_schema.names

    @F.arrow_udf(output_schema)
    def compute_batch(batch: pa.Array) -> pa.Array:
        # A reused worker would otherwise retain its peak Arrow memory allocation.
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(func(batch), output_cols)

    # Wrap the UDF in a generator so that it runs once, however often downstream steps reference its output.
    combined_df = rows.select(
        *prefix_columns(rows), F.inline(F.array(compute_batch(input_col)))
    )
    return combined_df.select(*restore_columns(rows.drop(*output_cols)), *output_cols)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup until the session's last concurrent write ends, unless the caller has configured it."""
    with _active_writers_lock:
        if (
            owns_conf := _active_writers[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        ):
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            _active_writers[spark] -= owns_conf
            if not _active_writers[spark]:
                del _active_writers[spark]
                if owns_conf:
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
