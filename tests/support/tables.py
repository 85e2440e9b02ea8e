"""Helpers for writing input tables without Spark and comparing query results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans.ad_hoc import INPUT_TABLES
from tallyhouse.schema.serving import PAYLOAD_SCHEMA

INPUT_TABLES_BY_NAME = {table.name: table for table in INPUT_TABLES}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    PAYLOAD_SCHEMA: pa.struct(
        {
            "edition_year": pa.int64(),
            "participant_name": pa.string(),
            "vote_mode": pa.string(),
            "total_votes": pa.int64(),
            "votes": pa.list_(pa.string()),
        }
    ),
}


def add_file(source_dir, table_name, rows):
    """Write tuples to a new Parquet file in an input table's directory and return the file's path."""
    table = INPUT_TABLES_BY_NAME[table_name]
    table_dir = Path(source_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = pa.schema({field.name: ARROW_TYPES[field.type] for field in table.fields})
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a temporary name and rename, so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incoming")
    return (table_dir / "_incoming").rename(file_path)


def write_source(source_dir, tables):
    assert set(tables) <= set(INPUT_TABLES_BY_NAME)
    for name in INPUT_TABLES_BY_NAME:
        add_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def run_sql(source_dir, sql):
    """Run a DuckDB query over a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES_BY_NAME:
            path = Path(source_dir, f"{name}.parquet")
            connection.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(source_dir, sql):
    return run_sql(source_dir, sql)[1]


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_multiset(df):
    return Counter(collect_rows(df))


def assert_rows_equal(df, expected):
    """Assert that a DataFrame has exactly the expected rows, ignoring order but counting duplicates."""
    actual = collect_multiset(df)
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def assert_matches_sql(df, source_dir, sql):
    """Assert that a DataFrame matches a DuckDB query, checking row order if its last line starts with `order by`."""
    columns, expected = run_sql(source_dir, sql)
    assert df.columns == columns
    if sql.strip().splitlines()[-1].startswith("order by"):
        assert collect_rows(df) == expected
    else:
        assert_rows_equal(df, expected)


def get_executed_plan(df):
    """Run the query and return the text of its physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Run the query and return the number of rows read from files. The query must not contain a shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def count_shuffled_rows(df):
    """Run the query and return the number of shuffle records written by its final plan."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def count_shuffled_bytes(df):
    """Run the query and return the number of shuffle bytes written by its final plan."""
    return _sum_shuffle_metric(df, "shuffleBytesWritten")


def _sum_shuffle_metric(df, metric):
    def sum_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark, values):
    """Temporarily override session config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
