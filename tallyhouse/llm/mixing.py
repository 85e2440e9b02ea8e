"""Source mixing to target weights by Poisson resampling, using only built-in DataFrame functions.

A source's sampling rate is its target size divided by its current size. The number of copies of each document is drawn
from a Poisson distribution with that mean. The draw uses inverse transform sampling on a hash of the document, so task
retries produce the same result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.support.columns import document_key, restore_columns, prefix_columns
from tallyhouse.llm.support.execution import stage

_NUM_SALTS = 64
_COPIES_PER_CHUNK = 4096


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return the `size` of each `source`: the sum of the given column (e.g. a token count), or by default the row count.

    A null source forms its own group. Null and negative sizes count as 0.
    """
    row_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    return stage(
        docs.groupBy("source").agg(F.sum(row_size).cast("double").alias("size"))
    )


def compute_temperature_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Weight each `source` by its size raised to `exponent`: 1 keeps the current mix and 0 makes it uniform."""
    return sizes.select("source", F.pow("size", exponent).alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, total: float | None = None
) -> DataFrame:
    """Return the sampling `rate` that gives each `source` its share of `total` (by default, the size of all sources).

    `weights` has columns `source` and `weight`. Weights are summed per source, ignoring any that are not positive and
    finite. Shares are normalised over the sources with both a weight and a positive size; other sources are omitted.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_sizes = sizes.filter(F.col("size") > 0).join(
        source_weights, F.col("source").eqNullSafe(F.col("weighted"))
    )
    target_size = (
        sizes.agg(F.sum("size")).scalar() if total is None else F.lit(float(total))
    )
    rate = (
        F.col("weight")
        / weighted_sizes.agg(F.sum("weight")).scalar()
        * target_size
        / F.col("size")
    )
    return weighted_sizes.select("source", rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document an average of `rate` times for its `source`, and return all copies in random order.

    Adds or overwrites `copy` (starting at 1) and `shuffle_key`, and sorts the result by `shuffle_key`. `rates` must
    have at most one row per source, which may be null. Documents whose source has no positive rate are dropped. The
    random draw depends only on the seed, `doc_id` and `text` (which may be null or empty), so duplicate rows get the
    same draw. Texts are never truncated, and empty input produces empty output.
    """
    # Salt the join key so that a skewed source is spread across many tasks in a shuffle join.
    cdf_tables = stage(_build_poisson_cdf_tables(rates)).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    doc_hash = F.xxhash64(F.lit(seed), document_key())
    docs_with_cdf = docs.select(*prefix_columns(docs), doc_hash.alias("lot")).join(
        cdf_tables,
        F.col("given_source").eqNullSafe(F.col("source"))
        & (F.pmod("lot", F.lit(_NUM_SALTS)) == F.col("salt")),
    )
    uniform = F.shiftrightunsigned("lot", 11) / 2.0**53
    num_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    sampled_docs = docs_with_cdf.withColumn("count", num_copies).filter(
        F.col("count") > 0
    )

    # Explode in two steps to keep the arrays small at high sampling rates.
    chunks = sampled_docs.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "count", F.lit(_COPIES_PER_CHUNK)))
    )
    chunk_end = F.least("count", F.col("start") + _COPIES_PER_CHUNK - 1)
    copies = chunks.withColumn("copy", F.explode(F.sequence("start", chunk_end)))
    shuffle_key = F.xxhash64("lot", "copy").alias("shuffle_key")
    return _sort_by_shuffle_key(
        copies.select(
            *restore_columns(docs.drop("copy", "shuffle_key")), "copy", shuffle_key
        )
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by `shuffle_key`. The key is uniform, so equal-width range partitions need no sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.shiftright(
        (F.shiftright("shuffle_key", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Return each source's Poisson CDF as the array `cumulative`, starting at the count `fewest`.

    Each table extends ten standard deviations plus ten counts either side of the mean; the remaining tail mass is below
    the resolution of a 53-bit draw. Probabilities are computed by recurrence in log space to avoid underflow at high
    rates.
    """
    rate = F.col("rate")
    margin = 10 * F.sqrt("rate") + 10
    count_range = F.sequence(
        F.greatest(F.floor(rate - margin), F.lit(0)), F.ceil(rate + margin)
    )
    counts = rates.filter(rate > 0).select(
        "source", "rate", F.explode(count_range).alias("count")
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    unnormalised_pmf = counts.withColumn(
        "odds",
        F.exp(F.sum(F.log(rate / F.greatest("count", F.lit(1)))).over(running_window)),
    )
    unnormalised_cdf = unnormalised_pmf.withColumn(
        "running", F.sum("odds").over(running_window)
    )
    cdf = unnormalised_cdf.withColumn(
        "cumulative", F.col("running") / F.max("running").over(source_window)
    )
    return cdf.groupBy("source").agg(
        F.min("count").alias("fewest"),
        F.array_sort(F.collect_list("cumulative")).alias("cumulative"),
    )
