"""An inverted index from trigrams to documents, built with native DataFrame functions only.

Postings are bitmaps over blocks of 64 consecutive ids. They are aggregated map-side, so a frequent trigram is shuffled
once per block and never becomes a hot key, and a Boolean query takes only a few bitwise operations per block.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.columns import bit_mask, evaluate_once, sanitize_text
from tallyhouse.llm.support.execution import stage
from tallyhouse.llm.trigram_queries import TrigramQuery
from tallyhouse.operators.nesting import sorted_map_agg

# Slice texts every 1,024 characters with an overlap of two, so a long text's trigrams are never all in memory at once.
_SLICE_PATTERN = r"(?s)(?=(.{3,1026})).{1,1024}"
_TRIGRAM_PATTERN = r"(?s)(?=(...))."

# Up to this many trigrams, a substring search for each is cheaper than extracting all, and gives the same postings.
_FEW_TRIGRAMS_THRESHOLD = 256


@dataclass(frozen=True)
class TrigramIndex:
    """An index whose `postings` hold one `bitmap` per `trigram` and `block`. If set, `only` limits the trigrams."""

    postings: DataFrame
    only: frozenset[str] | None = None

    def answers(self, query: TrigramQuery) -> bool:
        """Return whether the query is non-empty and the index covers all its trigrams."""
        return bool(query.terms) and (self.only is None or query.trigrams <= self.only)

    def candidates(self, queries: Mapping[str, TrigramQuery]) -> DataFrame:
        """Return each `doc_no` that matches at least one query, with the matching query names as `satisfied`."""
        query_trigrams = sorted(
            frozenset().union(*(query.trigrams for query in queries.values()))
        )
        postings = self.postings.filter(F.col("trigram").isin(query_trigrams))
        blocks = postings.groupBy("block").agg(
            sorted_map_agg("trigram", "bitmap").alias("bitmaps")
        )

        def get_bitmap(trigram: str) -> _Bitmap:
            return _Bitmap(F.zeroifnull(F.try_element_at("bitmaps", F.lit(trigram))))

        map_args = [
            arg
            for name, query in queries.items()
            for arg in (F.lit(name), query.evaluate(get_bitmap).bits)
        ]
        return (
            blocks.select(
                "block", F.explode(F.create_map(map_args)).alias("name", "bitmap")
            )
            .filter(F.col("bitmap") != 0)
            .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
            .filter(F.bit_get("bitmap", F.col("bit")) == 1)
            .groupBy((F.shiftleft("block", 6) + F.col("bit")).alias("doc_no"))
            .agg(F.collect_list("name").alias("satisfied"))
        )


def document_number() -> Column:
    """Return a document's numeric index key. If keys collide, all documents with that key become candidates."""
    return F.coalesce(F.col("doc_id").try_cast("long"), F.xxhash64("doc_id", "text"))


def build_trigram_index(
    docs: DataFrame, only: Collection[str] | None = None
) -> TrigramIndex:
    """Build a trigram index over the full lowercased `text` by `doc_id`, optionally limited to the trigrams in `only`.

    Texts that are null or shorter than three characters have no postings. Duplicate rows and duplicate or null ids are
    allowed, other columns are ignored, and an empty input produces an empty index.
    """
    postings = (
        _extract_trigrams(docs.select(document_number().alias("doc_no"), "text"), only)
        .groupBy("trigram", F.shiftright("doc_no", 6).alias("block"))
        .agg(F.bit_or(bit_mask(F.pmod("doc_no", F.lit(64)))).alias("bitmap"))
    )
    # Sort by trigram so that queries can skip irrelevant postings using Parquet min/max statistics.
    return TrigramIndex(
        stage(postings.sortWithinPartitions("trigram")),
        None if only is None else frozenset(only),
    )


def _extract_trigrams(texts: DataFrame, only: Collection[str] | None) -> DataFrame:
    """Return a (`doc_no`, `trigram`) row for every trigram to index in each text. Rows may be duplicated."""
    if only is not None and len(only) <= _FEW_TRIGRAMS_THRESHOLD:
        target_trigrams = F.lit(sorted(only)).cast("array<string>")
        matches = evaluate_once(
            F.lower(sanitize_text()),
            lambda text: F.filter(
                target_trigrams, lambda trigram: text.contains(trigram)
            ),
        )
        doc_trigrams = texts.select("doc_no", F.explode_outer(matches).alias("trigram"))
    else:
        slices = texts.select(
            "doc_no",
            F.explode(
                F.regexp_extract_all(sanitize_text(), F.lit(_SLICE_PATTERN))
            ).alias("slice"),
        )
        trigrams = F.regexp_extract_all(F.lower("slice"), F.lit(_TRIGRAM_PATTERN))
        doc_trigrams = slices.select(
            "doc_no", F.explode_outer(trigrams).alias("trigram")
        )
    return doc_trigrams.filter(
        F.col("trigram").isNotNull()
        if only is None
        else F.col("trigram").isin(sorted(only))
    )


@dataclass(frozen=True, eq=False)
class _Bitmap:
    """A bitmap column that supports `&` for intersection and `|` for union."""

    bits: Column

    def __and__(self, other: "_Bitmap") -> "_Bitmap":
        return _Bitmap(self.bits.bitwiseAND(other.bits))

    def __or__(self, other: "_Bitmap") -> "_Bitmap":
        return _Bitmap(self.bits.bitwiseOR(other.bits))
