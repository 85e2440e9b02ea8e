from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.staging import (
    IterationStager,
    stage,
    stage_all,
    staging_scope,
    new_work_dir,
)
from tallyhouse.sources.store import Append, CreateIfAbsent, Replace, Store
from tests.support.tables import assert_rows_equal

SALES = Table(
    "sales",
    (Field("year", "bigint"), Field("name", "string")),
    partition_by="year",
    sort_by=("name",),
)
LOG = Table("log")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SALES.ddl)


@pytest.fixture
def store(spark, store_dir, rows):
    store = Store(spark, store_dir)
    store.commit(Replace(SALES, rows((1, "b"), (1, "a"), (2, "c"), (None, "d"))))
    return store


def read_published(store, table=SALES):
    return Store(store.spark, store.path).read(table)


def test_rows_round_trip_with_null_partition(store):
    assert read_published(store).dtypes == [("year", "bigint"), ("name", "string")]
    assert_rows_equal(
        read_published(store), [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )


def test_replace_then_append(store, rows):
    store.commit(Replace(SALES, rows((3, "e"))))
    store.commit(Append(SALES, rows((3, "e"), (4, "f"))))
    assert_rows_equal(read_published(store), [(3, "e"), (3, "e"), (4, "f")])


def test_create_if_absent_does_not_overwrite_existing_table(store, rows):
    store.commit(
        CreateIfAbsent(SALES, rows((9, "z"))), CreateIfAbsent(LOG, rows((9, "z")))
    )
    assert read_published(store).count() == 4
    assert_rows_equal(read_published(store, LOG), [(9, "z")])


def test_partition_overwrite_preserves_files_of_other_partitions(store, rows):
    (untouched_folder,) = [
        folder for folder in store.folders(SALES) if folder.endswith("year=1")
    ]
    store.commit(
        Replace(
            SALES, rows((1, "ignored"), (None, "e"), (3, "f")), partitions=[2, 3, None]
        )
    )
    assert_rows_equal(
        read_published(store), [(1, "a"), (1, "b"), (None, "e"), (3, "f")]
    )
    assert untouched_folder in store.folders(SALES)


def test_table_can_be_replaced_from_itself(store):
    store.commit(
        Replace(
            SALES,
            store.read(SALES).filter("year = 1").withColumn("name", F.upper("name")),
        )
    )
    assert_rows_equal(read_published(store), [(1, "A"), (1, "B")])


def test_unpublished_writes_are_invisible_to_other_readers(store, rows):
    store.write(Replace(SALES, rows((3, "e"))))
    assert (store.read(SALES).count(), read_published(store).count()) == (1, 4)


def test_failed_commit_publishes_no_changes(spark, store, rows):
    failing_df = rows((3, "e")).withColumn("name", F.raise_error("lost").cast("string"))
    with pytest.raises(PySparkException, match="lost"):
        store.commit(Append(LOG, rows((3, "e"))), Replace(SALES, failing_df))
    assert read_published(store).count() == 4
    assert not Store(spark, store.path).has(LOG)


def test_conflicting_concurrent_commit_is_rejected(spark, store, rows):
    concurrent_writer = Store(spark, store.path)
    store.commit(Append(SALES, rows((3, "e"))))
    with pytest.raises(FileExistsError):
        concurrent_writer.commit(Append(SALES, rows((4, "f"))))
    assert read_published(store).count() == 5


def test_added_columns_read_as_typed_nulls_without_rewrite(store):
    folders = store.folders(SALES)
    store.add_columns(SALES, Field("price", "decimal(10,2)"))
    store.publish()
    assert read_published(store).dtypes[-1] == ("price", "decimal(10,2)")
    assert_rows_equal(read_published(store).select("price"), [(None,)] * 4)
    assert store.folders(SALES) == folders


def test_added_columns_persist_after_append(store, rows):
    store.add_columns(SALES, Field("price", "int"))
    store.commit(Append(SALES, rows((3, "e"))))
    assert read_published(store).columns == ["year", "name", "price"]


def test_rows_are_sorted_within_files(spark, store):
    store.commit(
        Replace(
            SALES, spark.range(500).selectExpr("id % 2 year", "md5(string(id)) name")
        )
    )
    files = [
        file
        for folder in store.folders(SALES)
        for file in Path(folder).glob("*.parquet")
    ]
    names_per_file = [pq.ParquetFile(file).read()["name"].to_pylist() for file in files]
    assert sum(map(len, names_per_file)) == 500
    assert all(names == sorted(names) for names in names_per_file)


def test_replaced_folders_are_listed_as_unused_but_not_deleted(store, rows):
    store.commit(Append(LOG, rows((1, "a"))))
    assert store.unused_folders() == []
    replaced_folders = [store.folders(SALES)[0], *store.folders(LOG)]
    store.commit(Replace(SALES, rows((1, "e")), partitions=[1]), Replace(LOG, rows()))
    assert store.unused_folders() == replaced_folders
    assert all(Path(folder).exists() for folder in replaced_folders)


def test_earlier_version_is_readable_but_cannot_publish(spark, store, rows):
    store.commit(Replace(SALES, rows((3, "e"))))
    snapshot = Store(spark, store.path, version=1)
    assert snapshot.read(SALES).count() == 4
    with pytest.raises(FileExistsError):
        snapshot.publish()
    with pytest.raises(LookupError, match="no version 3"):
        Store(spark, store.path, version=3)


def test_compaction_keeps_folder_count_logarithmic(store, rows):
    untouched_folders = store.folders(SALES)
    folder_counts = []
    for i in range(5):
        store.write(Append(LOG, rows((i, "a"))), Append(SALES, rows((9, str(i)))))
        store.compact(after=2)
        store.publish()
        folder_counts.append(
            (
                len(store.folders(LOG)),
                len(store.folders(SALES)) - len(untouched_folders),
            )
        )
    assert folder_counts == [(count, count) for count in (1, 1, 2, 2, 2)]
    assert_rows_equal(read_published(store, LOG), [(i, "a") for i in range(5)])
    assert_rows_equal(
        read_published(store).filter("year = 9"), [(9, str(i)) for i in range(5)]
    )
    assert store.folders(SALES)[: len(untouched_folders)] == untouched_folders


@pytest.mark.parametrize("versions", [2, 7, 8, 5000])
def test_latest_version_lookup_uses_logarithmic_exists_calls(
    spark, store, monkeypatch, versions
):
    (first_manifest,) = Path(store.path, "_manifests").glob("*.json")
    for version in range(2, versions + 1):
        first_manifest.with_name(f"{version:010d}.json").hardlink_to(first_manifest)
    checked_paths = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda fs, path: checked_paths.append(path) or original_exists(fs, path),
    )
    monkeypatch.delattr(FileSystem, "names")
    assert Store(spark, store.path).version == versions
    assert len(checked_paths) <= 2 * versions.bit_length() + 1


def test_reading_missing_table_raises_with_table_name(store):
    with pytest.raises(LookupError, match="no table log"):
        store.read(LOG)


def test_staged_rows_are_computed_once(spark):
    staged_df = stage(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') token")
    )
    assert staged_df.union(staged_df).distinct().count() == 5


def test_staging_scope_deletes_only_its_own_files(spark):
    outer_df = stage(spark.range(5))
    with staging_scope(spark):
        files = [
            Path(urlparse(file).path)
            for df in stage_all([outer_df, outer_df])
            for file in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 5


def test_iteration_stager_retains_only_latest_iteration(spark):
    stager, files = IterationStager(spark), []
    with staging_scope(spark):
        state_df = initial_df = stage(spark.range(1, numPartitions=1))
        for _ in range(3):
            with stager.next():
                state_df = stage(state_df.selectExpr("id + 1 id"))
            files += [Path(urlparse(file).path) for file in state_df.inputFiles()]
        assert [file.exists() for file in files] == [False, False, True]
        assert_rows_equal(initial_df.union(state_df), [(0,), (3,)])
    assert not files[-1].exists()


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_work_dir_is_under_configured_checkpoint_dir():
    assert new_work_dir(make_fake_session("yarn", "hdfs:///shared/"), "job").startswith(
        "hdfs:///shared/tallyhouse/app/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(make_fake_session(master, None), "job")
