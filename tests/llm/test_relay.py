import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.support import relay
from tallyhouse.llm.support.execution import configure_workers
from tallyhouse.llm.support.relay import FAN_OUT, BundledShuffle

ROWS = pa.schema({"key": pa.int64(), "note": pa.string()})


@pytest.mark.parametrize("groups", [0, 1, FAN_OUT, FAN_OUT + 1, 25_000_000, 10**12])
def test_bundles_per_batch_are_bounded_for_any_group_count(groups):
    keys = np.random.default_rng(1).integers(groups, size=min(10 * groups, 200_000))
    batch = pa.table([keys, pa.array(keys).cast(pa.string())], schema=ROWS)
    shuffle = BundledShuffle(ROWS, "key", groups)
    bundles = pa.table(shuffle.bundled(batch))
    assert bundles.num_rows <= min(groups, FAN_OUT)
    assert shuffle.unbundled(bundles).sort_by("key") == batch.sort_by("key")


def test_routes_each_row_to_its_group_exactly_once_across_three_shuffles(
    spark, monkeypatch
):
    monkeypatch.setattr(relay, "FAN_OUT", 4)
    configure_workers(spark)
    shuffle = BundledShuffle(ROWS, "key", 50)
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "(id % 50 - 9) << 33 key", "string(nullif(id % 7, 0)) note"
    )
    bundles = shuffle.forwarded(
        df.mapInArrow(
            lambda batches: map(shuffle.bundled, map(pa.table, batches)),
            shuffle.bundle_type,
        )
    )
    routed_rows = bundles.selectExpr("route", "inline(arrays_zip(key, note))").collect()
    assert sorted(map(tuple, routed_rows), key=repr) == sorted(
        ((row.key, *row) for row in df.collect()), key=repr
    )
