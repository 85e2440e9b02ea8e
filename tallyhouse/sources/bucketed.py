"""A copy of the votes and viewers as Spark bucketed tables, which reports can join without a shuffle.

Both tables are bucketed by `viewerid`, so one task joins each votes bucket with the matching viewers bucket. A hot
viewer (one with a large share of all votes) would skew that task. Hot viewers' votes are therefore stored in a separate
unbucketed table, which is read in parallel and broadcast-joined with those few viewers.

    COPY/votes_by_viewer/write=ID/part-*.parquet
    COPY/viewers_by_viewer/write=ID/part-*.parquet
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema.source import VIEWERS, VOTES
from tallyhouse.schema.spec import Table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.store import MissingTableError, Replace, Store

_VOTES_PER_BUCKET = 2**23

# Sort votes by edition within each bucket so that reports can skip the Parquet pages of other years.
_BUCKETED_VOTES = Table(
    "votes_by_viewer", VOTES.fields, sort_by=("edition_year", "viewerid")
)
_BUCKETED_VIEWERS = Table("viewers_by_viewer", VIEWERS.fields, sort_by=("viewerid",))
_HOT_VOTES = Table("votes_of_hot_viewers", VOTES.fields, partition_by="edition_year")


class BucketedCopy:
    """The bucketed tables under `path`. Like a store, they are written to new directories and published atomically."""

    def __init__(self, spark: SparkSession, path: str | None):
        self._store = Store(spark, path)

    def exists(self) -> bool:
        return self._store.has(_HOT_VOTES)

    def write(
        self, votes_df: DataFrame, viewers_df: DataFrame, num_buckets: int = 0
    ) -> None:
        """Overwrite both tables. Defaults to one bucket per 8 million votes, with at least one bucket per core.

        A hot viewer has over half an average bucket's votes, so there are fewer than `2 * num_buckets` hot viewers.
        """
        store, vote_count = self._store, votes_df.count()
        num_buckets = num_buckets or max(
            ceil(vote_count / _VOTES_PER_BUCKET),
            store.spark.sparkContext.defaultParallelism,
        )
        hot_keys_df = (
            votes_df.groupBy("viewerid")
            .count()
            .filter(F.col("count") * 2 * num_buckets > vote_count)
            .dropna()
        )
        store.notes.update(
            buckets=num_buckets,
            hot_viewers=sorted(row.viewerid for row in hot_keys_df.collect()),
        )
        is_hot = F.coalesce(self._is_hot(), F.lit(True))
        writes = [
            partial(self._write_buckets, _BUCKETED_VOTES, votes_df.filter(~is_hot)),
            partial(self._write_buckets, _BUCKETED_VIEWERS, viewers_df),
            partial(store.write, Replace(_HOT_VOTES, votes_df.filter(is_hot))),
        ]
        run_concurrently(store.spark, writes)
        store.publish()

    def write_viewers(self, viewers_df: DataFrame) -> None:
        """Overwrite the viewers without rewriting the much larger votes table."""
        if not self.exists():
            raise MissingTableError(f"{self._store.path} holds no bucketed votes")
        self._write_buckets(_BUCKETED_VIEWERS, viewers_df)
        self._store.publish()

    def parts(self) -> list[tuple[DataFrame, DataFrame]]:
        """Return the (votes, viewers) pairs to join. Each vote appears exactly once, in the same pair as its viewer."""
        viewers_df = self._read_buckets(_BUCKETED_VIEWERS)
        hot_pair = self._store.read(_HOT_VOTES), F.broadcast(
            viewers_df.filter(self._is_hot())
        )
        return [(self._read_buckets(_BUCKETED_VOTES), viewers_df), hot_pair]

    def _is_hot(self) -> Column:
        return F.col("viewerid").isin(self._store.notes["hot_viewers"])

    def _write_buckets(self, table: Table, df: DataFrame) -> None:
        store = self._store
        relative_path = f"{table.name}/write={uuid4().hex}"
        # Repartitioning by `viewerid` aligns partitions with buckets, so each task writes a single file.
        writer = (
            df.select(table.columns)
            .repartition(store.notes["buckets"], "viewerid")
            .write
        )
        with _temporary_table_name(store.spark) as table_name:
            bucketed_writer = writer.bucketBy(
                store.notes["buckets"], "viewerid"
            ).sortBy(*table.sort_by)
            bucketed_writer.saveAsTable(
                table_name, "parquet", path=self._absolute(relative_path)
            )
        store.notes[table.name] = relative_path

    def _read_buckets(self, table: Table) -> DataFrame:
        spark = self._store.spark
        metadata = self._store.notes
        location = (
            self._absolute(metadata[table.name])
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        bucket_spec = f"clustered by (viewerid) sorted by ({', '.join(table.sort_by)}) into {metadata['buckets']:d} buckets"
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"create table {table_name} ({table.ddl}) using parquet {bucket_spec} location '{location}'"
            )
            return spark.table(table_name)

    def _absolute(self, relative_path: str) -> str:
        return FileSystem(self._store.spark, self._store.path).absolute(
            f"{self._store.path}/{relative_path}"
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing needs a catalog table. Dropping it on exit keeps the files."""
    table_name = f"tallyhouse_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")
