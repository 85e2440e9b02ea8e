"""Cached, pre-partitioned graph links for iterative message passing.

Links are partitioned into blocks by owner, and each neighbor (the `other` endpoint) is assigned to a node partition
(its `home`). The order of the neighbors shared by each block and node partition is fixed once, up front. Each pass
then shuffles a single array per pair, with no keys or links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.relational import all_not_null
from tallyhouse.session import expose_package_to_workers

Arrays = dict[str, np.ndarray]

_FEWEST_LINKS, MOST_LINKS = 2**16, 2**22

_PACKET_SCHEMA = "part int, sender int, packet binary"
# Each block or node partition stores its sorted `keys`, its `links`, and offsets (`cuts`) that group shared neighbors by peer.
_STORED_COLUMNS = ("keys", "links", "cuts")
_PARTITION_SCHEMA = "part int, keys binary, links binary, cuts binary"


class LinkBlocks:
    """Three-column `links` (owner, neighbor, weight), partitioned into blocks of up to about `MOST_LINKS` links.

    Links with a null endpoint are dropped. Endpoint pairs should be unique, so that an owner's degree is bounded by
    the number of neighbors. The links are cached until the `with` block exits. They should be read from storage, so
    that Spark can recompute cached partitions after losing an executor.

    Each method takes `values_df` with one row per sending node, keyed by its first column. Callbacks receive arrays
    with one entry per link: the sender's values, the `weight`, and the zero-based index of the receiving `node`.
    """

    def __init__(self, links: DataFrame):
        spark = links.sparkSession
        expose_package_to_workers(spark)
        self._owner, self._other, _ = (
            f"`{name}` {dtype}" for name, dtype in links.dtypes
        )
        link_count = links.count()
        cores = spark.sparkContext.defaultParallelism
        parts = self._parts = max(
            1,
            min(
                ceil(link_count / _FEWEST_LINKS),
                cores * ceil(link_count / MOST_LINKS / cores),
            ),
        )

        links = links.toDF("owner", "other", "weight").where(
            all_not_null("owner", "other")
        )
        partitioned_df = self._dealt(
            links.withColumn("part", self._part_of("owner"))
        ).withColumn("home", self._part_of("other"))
        self._blocks = self._cached(
            partitioned_df,
            lambda rows: _build_block(rows, parts),
            f"{_PARTITION_SCHEMA}, others binary",
        )
        routing_df = _apply_per_partition(
            self._blocks.select("part", "others", "cuts"),
            _build_routing_packets,
            _PACKET_SCHEMA,
        )
        self._homes = self._cached(
            self._dealt(routing_df),
            lambda packets: _build_node_partition(packets, parts),
            _PARTITION_SCHEMA,
        )

    def to_owners(
        self, values_df: DataFrame, reduce_fn: Callable[[Arrays], Arrays], columns: str
    ) -> DataFrame:
        """Aggregate neighbor values by owner. For each block, `reduce_fn` returns `node` and the `columns` (DDL)."""

        def reduce_block(block: dict, packets: pa.Table) -> list:
            return _attach_node_keys(
                block, reduce_fn(_attach_neighbor_values(block, packets)), column_names
            )

        column_names = StructType.fromDDL(columns).names
        return self._meet(
            self._blocks,
            self._sent(values_df),
            reduce_block,
            f"{self._owner}, {columns}",
        )

    def there_and_back(
        self, values_df: DataFrame, message_fn: Callable[[Arrays], np.ndarray]
    ) -> DataFrame:
        """Send neighbor values to their links and sum the per-link results of `message_fn` by neighbor as `total`."""

        def compute_partial_sums(block: dict, packets: pa.Table) -> list:
            totals = np.bincount(
                block["links"]["end"].to_numpy(),
                message_fn(_attach_neighbor_values(block, packets)),
            )
            return _build_packets(
                block, _split_by_offsets(pa.table({"total": totals}), block)
            )

        def merge_partial_sums(node_partition: dict, packets: pa.Table) -> list:
            totals = pa.concat_tables(_deserialize_packets(packets).values())[
                "total"
            ].to_numpy()
            return [
                node_partition["keys"]["key"],
                np.bincount(node_partition["links"]["node"].to_numpy(), totals),
            ]

        partial_sums_df = self._meet(
            self._blocks, self._sent(values_df), compute_partial_sums, _PACKET_SCHEMA
        )
        return self._meet(
            self._homes,
            partial_sums_df,
            merge_partial_sums,
            f"{self._other}, total double",
        )

    def to_others(
        self,
        values_df: DataFrame,
        combine_fn: Callable[[Arrays], Arrays],
        reduce_fn: Callable[[Arrays], Arrays],
        columns: str,
    ) -> DataFrame:
        """Reverse of `to_owners`. `combine_fn` pre-aggregates each block's links and `reduce_fn` merges the results."""

        def combine_block(block: dict, rows: pa.Table) -> list:
            owner_values = _to_numpy_arrays(_align_values_to_keys(rows, block))
            links = _to_numpy_arrays(block["links"])

            def combine_range(start: int, stop: int) -> pa.Table:
                link_slice = slice(
                    *links["end"].searchsorted(
                        np.array([start, stop], links["end"].dtype)
                    )
                )
                messages = {
                    name: column[links["node"][link_slice]]
                    for name, column in owner_values.items()
                }
                return pa.table(
                    combine_fn(
                        messages
                        | {
                            "node": links["end"][link_slice] - start,
                            "weight": links["weight"][link_slice],
                        }
                    )
                )

            return _build_packets(
                block,
                (
                    combine_range(*bounds)
                    for bounds in pairwise(block["cuts"]["cut"].to_pylist())
                ),
            )

        def reduce_node_partition(node_partition: dict, packets: pa.Table) -> list:
            payloads = _deserialize_packets(packets)
            offsets = node_partition["cuts"]["cut"].to_numpy()
            links = _to_numpy_arrays(pa.concat_tables(payloads.values()))
            positions = links["node"] + np.repeat(
                offsets[list(payloads)], [len(payload) for payload in payloads.values()]
            )
            return _attach_node_keys(
                node_partition,
                reduce_fn(
                    links
                    | {"node": node_partition["links"]["node"].to_numpy()[positions]}
                ),
                column_names,
            )

        column_names = StructType.fromDDL(columns).names
        combined_df = self._meet(
            self._blocks, self._addressed(values_df), combine_block, _PACKET_SCHEMA
        )
        return self._meet(
            self._homes, combined_df, reduce_node_partition, f"{self._other}, {columns}"
        )

    def __enter__(self) -> LinkBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._homes.unpersist()
        self._blocks.unpersist()

    def _part_of(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._parts)).cast("int")

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._parts, "part")

    def _addressed(self, values_df: DataFrame) -> DataFrame:
        return values_df.toDF("key", *values_df.columns[1:]).withColumn(
            "part", self._part_of("key")
        )

    def _sent(self, values_df: DataFrame) -> DataFrame:
        """Build the packets that deliver neighbor values to each block."""

        def route_values(node_partition: dict, rows: pa.Table) -> list:
            return _build_packets(
                node_partition,
                _split_by_offsets(
                    _align_values_to_keys(rows, node_partition).take(
                        node_partition["links"]["node"]
                    ),
                    node_partition,
                ),
            )

        return self._meet(
            self._homes, self._addressed(values_df), route_values, _PACKET_SCHEMA
        )

    def _meet(
        self,
        parts: DataFrame,
        df: DataFrame,
        func: Callable[[dict, pa.Table], list],
        ddl: str,
    ) -> DataFrame:
        """Cogroup `df` with the cached blocks or node partitions on `part`, and return the columns `func` produces."""
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def apply_to_cogroup(partition: pa.Table, rows: pa.Table) -> pa.Table:
            if not (len(partition) and len(rows)):
                return schema.empty_table()
            return pa.table(
                func(_deserialize_partition(partition), rows), schema=schema
            )

        cached_df = parts.select(
            [F.col(name).alias(name) for name in ("part", *_STORED_COLUMNS)]
        )
        return (
            cached_df.groupBy("part")
            .cogroup(self._dealt(df).groupBy("part"))
            .applyInArrow(apply_to_cogroup, ddl)
        )

    def _cached(
        self, df: DataFrame, func: Callable[[pa.Table], list], ddl: str
    ) -> DataFrame:
        # Spark cannot tell that the UDF preserves partitioning, so repartition again before caching.
        cached_df = self._dealt(_apply_per_partition(df, func, ddl)).persist()
        cached_df.count()
        return cached_df


def _apply_per_partition(
    df: DataFrame, func: Callable[[pa.Table], list], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def apply_to_group(partition: pa.Table) -> pa.Table:
        return pa.table(func(partition), schema=schema)

    return df.groupBy("part").applyInArrow(apply_to_group, ddl)


def _build_block(rows: pa.Table, parts: int) -> list:
    """Serialize a block's links. Their order depends only on the keys, so recomputing a block is deterministic."""
    (owners, owner_idx), (neighbors, neighbor_idx) = _factorize_keys(
        rows["owner"]
    ), _factorize_keys(rows["other"])
    partition_ids = np.empty(len(neighbors), np.int32)
    partition_ids[neighbor_idx] = rows["home"].to_numpy()
    partition_order = np.argsort(partition_ids, kind="stable")
    neighbor_idx = np.argsort(partition_order)[neighbor_idx]
    links = pa.table(
        {
            "node": owner_idx,
            "end": neighbor_idx.astype(np.int32),
            "weight": rows["weight"],
        }
    )
    links = links.take(np.argsort(neighbor_idx * len(owners) + owner_idx))
    return _stored(
        rows,
        owners,
        links,
        _build_offsets(np.bincount(partition_ids, minlength=parts)),
        neighbors.take(partition_order),
    )


def _build_routing_packets(row: pa.Table) -> list:
    block = _deserialize_partition(row)
    return _build_packets(block, _split_by_offsets(block["others"], block))


def _build_node_partition(packets: pa.Table, parts: int) -> list:
    payloads = _deserialize_packets(packets)
    keys, node_idx = _factorize_keys(pa.concat_tables(payloads.values())["key"])
    sizes = [len(payloads.get(block_id, ())) for block_id in range(parts)]
    return _stored(packets, keys, pa.table({"node": node_idx}), _build_offsets(sizes))


def _factorize_keys(keys: pa.ChunkedArray) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    distinct_keys = pc.unique(keys).sort()
    return pa.table({"key": distinct_keys}), pc.index_in(keys, distinct_keys).to_numpy()


def _build_offsets(sizes: Iterable[int]) -> pa.Table:
    return pa.table({"cut": np.cumsum([0, *sizes])})


def _align_values_to_keys(rows: pa.Table, partition: dict) -> pa.Table:
    """Return the value columns of `rows` in the key order of a block or node partition."""
    return rows.drop_columns(["key", "part"]).take(
        pc.index_in(partition["keys"]["key"], rows["key"].combine_chunks())
    )


def _attach_neighbor_values(block: dict, packets: pa.Table) -> Arrays:
    """Return a block's links with the values of each link's neighbor."""
    neighbor_values = _to_numpy_arrays(
        pa.concat_tables(_deserialize_packets(packets).values())
    )
    links = _to_numpy_arrays(block["links"])
    neighbor_idx = links.pop("end")
    return links | {
        name: column[neighbor_idx] for name, column in neighbor_values.items()
    }


def _attach_node_keys(
    partition: dict, reduced: Arrays, column_names: list[str]
) -> list:
    return [
        partition["keys"]["key"].take(reduced["node"]),
        *(reduced[name] for name in column_names),
    ]


def _split_by_offsets(neighbor_rows: pa.Table, partition: dict) -> Iterable[pa.Table]:
    return (
        neighbor_rows[start:stop]
        for start, stop in pairwise(partition["cuts"]["cut"].to_pylist())
    )


def _build_packets(sender: dict, payloads: Iterable[pa.Table]) -> list:
    packets = {
        receiver: _serialize_table(payload)
        for receiver, payload in enumerate(payloads)
        if len(payload)
    }
    return [list(packets), [sender["part"]] * len(packets), list(packets.values())]


def _deserialize_packets(packets: pa.Table) -> dict[int, pa.Table]:
    return {
        row["sender"]: _deserialize_table(row["packet"])
        for row in packets.sort_by("sender").to_pylist()
    }


def _stored(group: pa.Table, *tables: pa.Table) -> list:
    return [group["part"][:1], *([_serialize_table(table)] for table in tables)]


def _deserialize_partition(row: pa.Table) -> dict:
    (record,) = row.to_pylist()
    return {
        name: value if name == "part" else _deserialize_table(value)
        for name, value in record.items()
    }


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packet: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        packet, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _to_numpy_arrays(table: pa.Table) -> Arrays:
    return {name: table[name].to_numpy() for name in table.column_names}
