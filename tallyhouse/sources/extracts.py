"""Read input tables with their declared schemas."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema.spec import Table
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import MissingTableError, Store

# Extract formats in order of preference, with their reader options. FAILFAST fails the job on malformed
# records, which Spark would otherwise parse as nulls that pass every validation rule.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
    },
}

# Matches the last line of a multiline quoted value: text, an unescaped quote, then the end of the field.
_CLOSING_QUOTE_PATTERN = r'\A(?:[^"]++|"")*+"(?:,|\z)'
_CORRUPT_RECORD_COLUMN = "_unreadable"


class Source:
    """Reader for the input tables under `path`.

    A table is read from the file or directory `NAME.parquet`, `NAME.json` or `NAME.csv`, unless `path` is a store
    that contains it. Batch jobs can therefore run on raw extracts or on the validated tables written by a load. A
    streaming source must be an extract, because a store rewrites files during compaction.

    Large files are split across tasks. The exception is CSV with line breaks inside quoted values, which is not
    splittable because record boundaries can only be found by reading from the start of the file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.store = Store(spark, self.path)
        self._files = FileSystem(spark, self.path)
        self._csv_options: dict[str, dict[str, object]] = {}

    def has(self, table: Table) -> bool:
        return self.store.has(table) or self._find_format(table) is not None

    def read(self, table: Table) -> DataFrame:
        if self.store.has(table):
            return self.store.read(table)
        return self.spark.read.load(
            self._extract(table),
            self._format_of(table),
            table.ddl,
            **self._options(table),
        )

    def read_leniently(self, table: Table) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows that match the schema and, for CSV or JSON, the `file` and `line` of each corrupt record."""
        if self.store.has(table) or self._format_of(table) == "parquet":
            return self.read(table), None
        options = self._options(table) | {
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        }
        schema = f"{table.ddl}, {_CORRUPT_RECORD_COLUMN} string"
        corrupt_col = F.col(_CORRUPT_RECORD_COLUMN)
        parsed_df = self.spark.read.load(
            self._extract(table), self._format_of(table), schema, **options
        )
        # Materialize all columns once; with column pruning, Spark only validates the columns each query reads.
        parsed_df = stage(
            parsed_df.withColumn(
                "_file", F.when(corrupt_col.isNotNull(), F.col("_metadata.file_path"))
            )
        )
        corrupt_df = parsed_df.filter(corrupt_col.isNotNull()).select(
            F.col("_file").alias("file"), corrupt_col.alias("line")
        )
        return parsed_df.filter(corrupt_col.isNull()).select(table.columns), corrupt_df

    def files(self, table: Table) -> DataFrame:
        """Return the `path` and `length` of each file in an extract."""
        files_df = self.spark.read.load(
            self._extract(table), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(F.col("_metadata.file_path").alias("path"), "length")

    def read_files(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read a subset of an extract's `files` without opening the others."""
        return self.read(table).filter(F.col("_metadata.file_path").isin(list(paths)))

    def stream(
        self, table: Table, batch_bytes: int, may_be_absent: bool = False
    ) -> DataFrame:
        """Read an extract as a stream, in micro-batches of about `batch_bytes` of new files.

        With `may_be_absent`, a missing extract is expected to arrive as Parquet. Each CSV file is read by one task.
        """
        if self.store.has(table):
            raise MissingTableError(
                f"{table.name} is a stored table in {self.path}; stream from the extracts that feed it"
            )
        fmt = (
            (self._find_format(table) or "parquet")
            if may_be_absent
            else self._format_of(table)
        )
        # A file stream cannot read a single file path, but it accepts a glob pattern that matches one.
        glob_pattern = f"{self.path}/{{{table.name}.{fmt}}}"
        # By default Spark ignores new files that are more than a week older than the newest file it has seen.
        options = {
            "maxBytesPerTrigger": batch_bytes,
            "maxFileAge": "36500d",
            **_FORMAT_OPTIONS[fmt],
        }
        return self.spark.readStream.load(glob_pattern, fmt, table.ddl, **options)

    def _options(self, table: Table) -> dict[str, object]:
        if (fmt := self._format_of(table)) != "csv":
            return _FORMAT_OPTIONS[fmt]
        if table.name not in self._csv_options:
            lines_df = self.spark.read.text(self._extract(table))
            self._csv_options[table.name] = _FORMAT_OPTIONS[fmt] | {
                "multiLine": _has_quoted_line_break(lines_df)
            }
        return self._csv_options[table.name]

    def _extract(self, table: Table) -> str:
        return f"{self.path}/{table.name}.{self._format_of(table)}"

    def _find_format(self, table: Table) -> str | None:
        return next(
            (
                fmt
                for fmt in _FORMAT_OPTIONS
                if self._files.exists(f"{self.path}/{table.name}.{fmt}")
            ),
            None,
        )

    def _format_of(self, table: Table) -> str:
        if fmt := self._find_format(table):
            return fmt
        raise MissingTableError(f"{self.path} holds no table {table.name}")


def _has_quoted_line_break(lines_df: DataFrame) -> bool:
    """Detect multiline values by odd quote counts on their first and last lines. Truncated lines have no closing quote."""
    unbalanced_df = lines_df.filter(
        F.col("value").contains('"') & (F.regexp_count("value", F.lit('"')) % 2 == 1)
    )
    num_unbalanced, num_closing = unbalanced_df.agg(
        F.count("*"), F.count_if(F.col("value").rlike(_CLOSING_QUOTE_PATTERN))
    ).first()
    return num_unbalanced > 1 and num_closing > 0
