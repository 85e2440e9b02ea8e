"""Integer surrogate keys that replace strings during large shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.relational import all_not_null
from tallyhouse.sources.staging import stage

TEXT_COLUMN = "_text"

_CHECKSUMS, _MOST_BROADCAST_CLASHES = 2**32, 2**18


class SurrogateKeyMapping:
    """Maps each distinct string in `column` of `df` to a unique integer surrogate key.

    `texts` holds the mapping, with the keys in `column` and the strings in `TEXT_COLUMN`. A string's key is its CRC32
    checksum, so it can be computed without a shuffle. Only the few strings whose checksum collides with that of an
    earlier string get a higher key and need a lookup. Nulls are preserved.
    """

    def __init__(self, df: DataFrame, column: str):
        self._column = column
        self._checksum = F.crc32(F.col(column).cast("binary"))
        collision_index = (
            F.row_number().over(Window.partitionBy(self._checksum).orderBy(column)) - 1
        )
        distinct_df = df.filter(all_not_null(column)).select(column).distinct()
        self.texts = stage(
            distinct_df.select(
                self._checksum + collision_index * _CHECKSUMS, column
            ).toDF(column, TEXT_COLUMN)
        )
        self._clashes = self.texts.filter(F.col(column) >= _CHECKSUMS).toDF(
            "_number", TEXT_COLUMN
        )
        self._clash_count = self._clashes.count()

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace strings with their surrogate keys. Every string must be present in the mapping."""
        if not self._clash_count:
            return df.withColumn(self._column, self._checksum)
        collisions_df = (
            F.broadcast(self._clashes)
            if self._clash_count <= _MOST_BROADCAST_CLASHES
            else self._clashes
        )
        joined_df = df.join(
            collisions_df, F.col(self._column) == F.col(TEXT_COLUMN), "left"
        )
        return joined_df.withColumn(
            self._column, F.coalesce("_number", self._checksum)
        ).select(df.columns)

    def matched(self, lookup_df: DataFrame) -> DataFrame:
        """Replace strings in another table with their surrogate keys, dropping rows that are not in the mapping."""
        return (
            lookup_df.withColumnRenamed(self._column, TEXT_COLUMN)
            .join(self.texts, TEXT_COLUMN)
            .select(lookup_df.columns)
        )
