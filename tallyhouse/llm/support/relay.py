"""Multi-hop shuffle that bundles small rows destined for a very large number of groups.

When every batch has rows for every group, and both batches and groups scale with the corpus, one shuffle row per
(batch, group) pair grows quadratically. Instead, each batch emits a bounded number of bundles, each covering a subset
of the groups, and each further shuffle splits them into finer bundles. The number of shuffles is logarithmic in the
number of groups and does not affect which rows a group receives.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.support.arrays import to_list_array, mix64
from tallyhouse.llm.support.execution import repartition_for_compute
from tallyhouse.llm.support.packets import run_length_encode

# Maximum number of bundles per batch. Above this, per-row overhead would dominate a 4 MB batch.
FAN_OUT = 2**14


class BundledShuffle:
    """Routes rows of the given `schema` by their integer `key` column, where `groups` is the number of keys.

    A bundle is a row of `bundle_type`: a `route` plus one array per column of the schema.
    """

    def __init__(self, schema: pa.Schema, key: str, groups: int):
        self._schema = schema
        self._key = key
        self._groups = groups
        self._hops = 1
        while FAN_OUT**self._hops < groups:
            self._hops += 1
        self._width = ceil(groups ** (1 / self._hops))
        array_fields = {field.name: pa.list_(field.type) for field in schema}
        self.bundle_type = from_arrow_schema(
            pa.schema({"route": pa.int64(), **array_fields})
        )

    def bundled(self, table: pa.Table, hop: int = 1) -> pa.RecordBatch:
        """Group the rows of `table` into one bundle per route for the given `hop`. Runs inside a task."""
        routes = table[self._key].to_numpy().astype(np.int64)
        if hop < self._hops:
            routes = (mix64(routes) % np.uint64(self._width**hop)).astype(np.int64)
        sort_indices = np.argsort(routes, kind="stable")
        unique_routes, sizes = run_length_encode(routes[sort_indices])
        arrays = [
            to_list_array(column.combine_chunks().take(sort_indices), sizes)
            for column in table.cast(self._schema).columns
        ]
        return pa.record_batch([unique_routes, *arrays], self.bundle_type.names)

    def forwarded(self, bundles: DataFrame) -> DataFrame:
        """Regroup bundles until each `route` equals the key of all its rows. The caller performs the final shuffle."""
        for hop in range(1, self._hops):
            bundles = self._regrouped(bundles, hop)
        return bundles

    def unbundled(self, bundles: pa.Table) -> pa.Table:
        return pa.table(
            [pc.list_flatten(bundles[name]) for name in self._schema.names],
            schema=self._schema,
        )

    def _regrouped(self, bundles: DataFrame, hop: int) -> DataFrame:
        """Rebundle for the next hop, salting each route by its group count so a part is about the size of a group."""
        salt = F.pmod(
            F.xxhash64(*self._schema.names),
            F.lit(ceil(self._groups / self._width**hop)),
        )
        grouped = repartition_for_compute(
            bundles.withColumn("part", salt), "route", "part"
        ).groupBy("route", "part")
        return grouped.applyInArrow(
            lambda table: pa.table(self.bundled(self.unbundled(table), hop + 1)),
            self.bundle_type,
        )
