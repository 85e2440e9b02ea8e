"""Stage intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import limit_scan_partition_size, run_concurrently
from tallyhouse.sources.filesystem import FileSystem

# Write options that skip the _SUCCESS marker, for directories that readers only discover once they are complete.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}

# Write options for vote data. Names would overflow the default dictionary page and fall back to plain encoding, while
# `viewerid` repeats too rarely within a file to benefit from dictionary encoding.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 2**24,
    "parquet.enable.dictionary#viewerid": False,
}

# The directories created by `stage` in each open scope.
_open_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("open_scopes", default=())


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new path that every executor can reach, under `spark.checkpoint.dir`."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark).rstrip('/')}/tallyhouse/{app_id}/{prefix}-{uuid4().hex}"


def stage(
    rows: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Materialize `rows` to shared storage and read them back, using `spark` if given or else their own session.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so the result is broadcast only when it is small. Set `compact` for large vote datasets.
    """
    spark = spark or rows.sparkSession
    path = new_work_dir(spark, "stage")
    limit_scan_partition_size(rows.sparkSession)
    rows.write.options(
        **NO_SUCCESS_MARKER_OPTIONS, **(COMPACT_PARQUET_OPTIONS if compact else {})
    ).parquet(path)
    for created_paths in _open_scopes.get():
        created_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_all(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    dfs = list(dfs)
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `stage` created in the block. Staged results must be consumed before then."""
    with _track_created_paths() as created_paths:
        try:
            yield
        finally:
            _remove_paths(spark, created_paths)


class IterationStager:
    """Manage staged data for a loop in which each iteration depends only on the previous one.

    Directories from earlier iterations are deleted as the loop runs, so storage does not grow with the iteration count.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: list[str] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        with _track_created_paths() as created_paths:
            yield
        _remove_paths(self._spark, self._latest)
        self._latest = created_paths


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def _track_created_paths() -> Iterator[list[str]]:
    created_paths: list[str] = []
    token = _open_scopes.set((*_open_scopes.get(), created_paths))
    try:
        yield created_paths
    finally:
        _open_scopes.reset(token)


def _remove_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    for path in paths:
        FileSystem(spark, path).remove(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()
