"""Helpers for inspecting warehouses and serving stores, and for injecting failures into the jobs that write them."""

from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.schema.warehouse import (
    DIM_COUNTY,
    DIMENSIONS,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACTS,
    LONG_NAMES,
)
from tallyhouse.sources.store import Store


def read_warehouse_contents(spark, path):
    """Return the rows of every warehouse table, with county surrogate keys replaced by county names."""
    warehouse, contents = Store(spark, path), {}
    county_names = {None: None, **dict(warehouse.read(DIM_COUNTY).collect())}
    for table in (
        *DIMENSIONS,
        *FACTS,
        FACT_VOTES.quarantine,
        FACT_COUNTY_VOTES.quarantine,
        LONG_NAMES,
    ):
        rows = (row.asDict() for row in warehouse.read(table).collect())
        contents[table.name] = Counter(
            tuple({**row, "countyid": county_names[row.get("countyid")]}.values())
            for row in rows
        )
    return contents


def read_serving_rows(spark, path, table):
    """Return a serving table's rows as sorted JSON, so that nested values can be compared."""
    return sorted(
        Store(spark, path).read(table).selectExpr("to_json(struct(*))").collect()
    )


def run_until_publish(monkeypatch, job, path_suffix="", allowed_publishes=0):
    """Run a job and interrupt it just before it publishes a store whose path ends with `path_suffix`.

    The first `allowed_publishes` matching publishes succeed.
    """
    original_publish = Store.publish
    remaining_publishes = iter(range(allowed_publishes))

    def publish_or_interrupt(store, **metadata):
        if store.path.endswith(path_suffix) and next(remaining_publishes, None) is None:
            raise InterruptedError
        original_publish(store, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "publish", publish_or_interrupt)
        job()


def corrupt_parquet_files(*directories):
    """Corrupt the Parquet files under the given directories so any job reading one fails. Return the original bytes by path."""
    backups = {
        path: path.read_bytes()
        for directory in directories
        for path in Path(directory).rglob("part-*.parquet")
    }
    assert backups
    for path in backups:
        path.write_bytes(b"not Parquet")
    return backups


def restore_files(backups):
    for path, content in backups.items():
        path.write_bytes(content)
