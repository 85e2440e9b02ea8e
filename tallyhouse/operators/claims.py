"""Resolve all-or-nothing claims on keys, with the same result as processing the claimants sequentially."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.relational import aggregate_by_skewed_key
from tallyhouse.session import expose_package_to_workers
from tallyhouse.sources.staging import stage


def refused_claimants(
    claims: DataFrame, claimant_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the claimants that are refused when each, in ascending order, acquires all of its keys or none.

    `claims` has one row per integer claimant id and key. A claimant that ranks first on all of its keys acquires
    them, so all later claimants of those keys are refused up front, however many there are. The rest are grouped
    into connected components linked by contested keys. Components are independent, so they are resolved in
    parallel, each in claimant order.
    """
    expose_package_to_workers(claims.sparkSession)
    contested = _find_contested_claims(claims, claimant_col, key_cols)
    blocked = stage(_find_blocked_claimants(contested, claimant_col).distinct())
    unresolved = _find_contested_claims(
        contested.drop("_first").join(blocked, claimant_col, "left_anti"),
        claimant_col,
        key_cols,
    )
    components = connected_components(unresolved.select(claimant_col, "_first")).toDF(
        claimant_col, "_component"
    )
    component_claims = (
        unresolved.join(components, claimant_col)
        .select("_component", claimant_col, *key_cols)
        .repartition("_component")
    )
    refused = component_claims.sortWithinPartitions(
        "_component", claimant_col
    ).mapInArrow(_resolve_claims_in_order, "refused bigint")
    return blocked.union(refused)


def _find_contested_claims(
    claims: DataFrame, claimant_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the claims on keys with multiple claimants, with each key's lowest claimant as `_first`."""
    key_stats = aggregate_by_skewed_key(
        claims,
        key_cols,
        F.min(claimant_col).alias("_first"),
        F.count("*").alias("_claims"),
    )
    return stage(
        claims.join(
            stage(key_stats.filter(F.col("_claims") > 1)), list(key_cols)
        ).select(claimant_col, *key_cols, "_first")
    )


def _find_blocked_claimants(claims: DataFrame, claimant_col: str) -> DataFrame:
    later_claims = claims.filter(F.col(claimant_col) != F.col("_first"))
    waiting_claimants = aggregate_by_skewed_key(
        later_claims, [claimant_col], F.count("*").alias("_waits")
    ).select(F.col(claimant_col).alias("_first"))
    return later_claims.join(waiting_claimants, "_first", "left_anti").select(
        claimant_col
    )


def _resolve_claims_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield refused claimants from sorted (component, claimant, key) rows, holding one component's keys at a time."""

    def iter_refused_ids() -> Iterator[int]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, component_rows in groupby(rows, itemgetter(0)):
            acquired_keys = set()
            for claimant_id, claimant_rows in groupby(component_rows, itemgetter(1)):
                requested_keys = {row[2:] for row in claimant_rows}
                if acquired_keys.isdisjoint(requested_keys):
                    acquired_keys |= requested_keys
                else:
                    yield claimant_id

    refused_ids = iter_refused_ids()
    while chunk := list(islice(refused_ids, 10_000)):
        yield pa.record_batch({"refused": pa.array(chunk, pa.int64())})
