"""Collocation mining over sorted n-gram counts: find phrases that occur more often than their parts predict.

The layout follows Heafield et al., "Scalable Modified Kneser-Ney Language Model Estimation" (ACL 2013), with one stream
of counts per n-gram length. In prefix order, a phrase's prefix is always the current entry of the shorter stream, and
its right extensions are the next entries of the longer one. The streams can therefore be merge-joined without lookups
or a hash table. Suffix order gives the suffixes and left extensions in the same way.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.phrase_counts import count_phrases
from tallyhouse.llm.support.arrays import to_list_array
from tallyhouse.llm.support.execution import configure_workers, stage
from tallyhouse.operators.ranking import number_rows


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    subsumption_percent: int = 100,
) -> DataFrame:
    """Score every phrase of 2 to `max_words` words that occurs at least `min_count` times within a `lang`.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span any of .,;:!? or a line
    break. Overlapping occurrences are all counted. See `score_phrases` for the output columns.

    A null `text` is treated as empty and a null `lang` as 'und'. Texts are not truncated. Duplicate rows are each
    counted, other columns are ignored, and empty input gives empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    return score_phrases(
        count_phrases(docs, max_words, min_count), max_words, subsumption_percent
    )


def score_phrases(
    counts: DataFrame,
    max_words: int,
    subsumption_percent: int = 100,
    block_rows: int = 2**16,
) -> DataFrame:
    """Return `lang`, `phrase`, `count`, `left_count`, `right_count`, `total_words` and `score` from `count_phrases`.

    Each two-way split of a phrase scores floor(1000 * count * total_words / (left_count * right_count)), computed
    exactly. The minimum score is used, with ties going to the first split. A phrase is dropped if a longer phrase
    containing it has at least `subsumption_percent` percent of its count. Tasks merge `block_rows` entries at a time.
    """
    configure_workers(counts.sparkSession)
    add_counts = partial(
        _add_prefix_and_extension_counts, max_words=max_words, block_rows=block_rows
    )
    prefix_df = add_counts(counts, F.col("words")).withColumnsRenamed(
        {"parts": "heads", "extension": "to_the_right"}
    )
    prefix_suffix_df = add_counts(
        stage(prefix_df), F.reverse("words")
    ).withColumnsRenamed({"parts": "tails", "extension": "to_the_left"})

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is sufficient.
    is_subsumed = (
        F.greatest("to_the_left", "to_the_right") * 100
        >= F.col("count") * subsumption_percent
    )
    length = F.size("words")
    total_words = F.col("heads")[0]

    def score_split(split_index: Column) -> Column:
        left = F.col("heads")[split_index]
        right = F.col("tails")[length - split_index]
        score = F.call_function(
            "div",
            _to_decimal(F.col("count")) * _to_decimal(total_words) * 1000,
            _to_decimal(left) * _to_decimal(right),
        )
        return F.struct(
            score.alias("score"),
            split_index,
            left.alias("left_count"),
            right.alias("right_count"),
        )

    min_score_split = F.array_min(
        F.transform(F.sequence(F.lit(1), length - 1), score_split)
    )
    return (
        prefix_suffix_df.filter((length > 1) & ~is_subsumed)
        .withColumns(
            {
                "phrase": F.array_join("words", " "),
                "total_words": total_words,
                "cut": min_score_split,
            }
        )
        .select(
            "lang",
            "phrase",
            "count",
            "cut.left_count",
            "cut.right_count",
            "total_words",
            "cut.score",
        )
    )


def top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases with a 1-based `rank`, by descending score and count, then phrase bytes."""
    ranked_df = number_rows(
        stage(collocations),
        [F.desc("score"), F.desc("count"), "phrase"],
        "rank",
        within=["lang"],
    )
    return ranked_df.filter(F.col("rank") <= per_language)


def _to_decimal(number: Column) -> Column:
    return number.cast("decimal(19,0)")


def _add_prefix_and_extension_counts(
    counts: DataFrame, key: Column, max_words: int, block_rows: int
) -> DataFrame:
    """Add `parts`, the count of each proper prefix of `key`, and `extension`, the maximum count of its extensions.

    The streams are sorted together into evenly sized range partitions, so phrases sharing a frequent word can span
    blocks. Each block is seeded with every stream's last preceding entry and emits the extension counts it finds for
    those entries too.
    """
    sorted_df = counts.repartitionByRange("lang", key).sortWithinPartitions("lang", key)
    indexed_df = stage(
        sorted_df.select(
            F.struct("*").alias("entry"), F.monotonically_increasing_id().alias("place")
        )
    )
    block = F.call_function("div", F.col("place"), F.lit(block_rows)).alias("block")
    streams_df = indexed_df.select(
        "entry.lang",
        block,
        F.size("entry.words").alias("length"),
        "place",
        "entry.count",
    )

    lengths = range(max_words)
    last_entries = [
        F.max(F.when(F.col("length") == length, F.struct("place", "count")))
        for length in lengths
    ]
    preceding_blocks = (
        Window.partitionBy("lang")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursors_df = (
        streams_df.groupBy("lang", "block")
        .agg(F.array(last_entries).alias("lasts"))
        .withColumn(
            "cursors",
            F.array(
                [
                    F.last(F.col("lasts")[length], True).over(preceding_blocks)
                    for length in lengths
                ]
            ),
        )
        .select("lang", "block", F.posexplode("cursors").alias("length", "cursor"))
        .filter(F.col("cursor").isNotNull())
        .select("lang", "block", "length", "cursor.*")
    )
    blocks_df = streams_df.withColumn("own", F.lit(True)).union(
        cursors_df.withColumn("own", F.lit(False))
    )
    merged_df = blocks_df.groupBy("lang", "block").applyInArrow(
        _merge_join_streams, "place long, parts array<long>, extension long"
    )
    aggregated_df = merged_df.groupBy("place").agg(
        F.max("parts").alias("parts"), F.max("extension").alias("extension")
    )
    return indexed_df.join(aggregated_df.hint("merge"), "place").select(
        "entry.*", "parts", "extension"
    )


def _merge_join_streams(block: pa.Table) -> pa.Table:
    """Merge-join each n-gram stream in a block with the (n+1)-gram stream."""
    block = block.sort_by("place")
    lengths, counts, is_block_row = (
        block[name].to_numpy() for name in ("length", "count", "own")
    )
    prefix_counts = np.zeros((len(counts), lengths.max()), np.int64)
    extension_counts = np.zeros_like(counts)
    for shorter, longer in pairwise(range(lengths.max() + 1)):
        cursor = np.maximum.accumulate(
            np.where(lengths == shorter, np.arange(len(counts)), 0)
        )
        prefix_counts[:, shorter] = counts[cursor]
        is_extension = is_block_row & (lengths == longer)
        np.maximum.at(extension_counts, cursor[is_extension], counts[is_extension])
    num_prefixes = np.where(is_block_row, lengths, 0)
    prefix_count_lists = to_list_array(
        prefix_counts[np.arange(prefix_counts.shape[1]) < num_prefixes[:, None]],
        num_prefixes,
    )
    return pa.table(
        {
            "place": block["place"],
            "parts": prefix_count_lists,
            "extension": extension_counts,
        }
    )
