"""Exact and fuzzy line deduplication using a deletion-neighbourhood join.

See Bocek et al., "Fast Similarity Search in Large Dictionaries" (2007). A variant of a line is the line with gaps, each
created by deleting a character or inserting a placeholder. Two lines are within k edits if and only if they share a
variant with k gaps. Variants encode their gap positions, so all lines that share one are within k edits of each other.
Each line is therefore joined only to the earliest line in its group, which avoids an all-pairs comparison.

Variants outnumber lines by a factor of hundreds, so they are generated only for candidate lines. The prefilter has no
false negatives: k edits leave one of k + 1 segments intact, so a line that shares no segment has no near duplicate.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.arrays import mix64
from tallyhouse.llm.support.columns import (
    document_key,
    restore_columns,
    prefix_columns,
    evaluate_once,
    sanitize_text,
)
from tallyhouse.llm.support.execution import (
    stage_and_clean_up,
    configure_workers,
    repartition_for_compute,
    stage,
    stage_coalesced,
    with_batch_columns,
)
from tallyhouse.llm.support.joins import prefiltered_join, filter_duplicate_keys
from tallyhouse.operators.relational import aggregate_by_skewed_key

_VARIANTS_PER_BATCH = 2**17


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove lines of `text` that are within `max_edits` of any earlier line, even one that was itself removed.

    An edit inserts, deletes or replaces a character. Lines are split on line feeds and ordered by `doc_id` (nulls
    first, ties broken by a hash of the text), then by position. Blank lines and lines shorter than `min_chars` are kept
    and never matched. Adds or overwrites `lines_kept` and `lines_removed`, which count non-blank lines. A text with no
    removed lines, including a null text, is unchanged. Rows with the same id and text are treated as one document and
    get the same result. Empty input produces empty output.

    Texts and lines are never truncated. A line of n characters has about (2n)^k / k! variants, so keep `max_edits`
    small. All lines of up to `max_edits` characters are near duplicates of each other, so raise `min_chars` for source
    code or ideographic text.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    keyed_docs = docs.select(
        document_key().alias("document"), sanitize_text().alias("text")
    )

    def find_removals_by_document() -> DataFrame:
        duplicate_positions = _find_duplicate_positions(
            keyed_docs, max_edits, min_chars
        ).select("place.*")
        return duplicate_positions.groupBy("document").agg(
            F.collect_set("number").alias("gone")
        )

    removals = stage_and_clean_up(docs.sparkSession, find_removals_by_document)
    joined = docs.select(document_key().alias("document"), *prefix_columns(docs)).join(
        removals, "document", "left"
    )

    def concat_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    is_unchanged = F.col("gone").isNull()
    text = F.when(is_unchanged, F.col("given_text")).otherwise(
        evaluate_once(F.split(sanitize_text("given_text"), "\n"), concat_kept_lines)
    )
    return joined.withColumn("text", text).select(
        *restore_columns(docs.drop("lines_kept", "lines_removed"), text=F.col("text")),
        F.size(F.filter(F.split(sanitize_text(), "\n"), _is_not_blank))
        .cast("long")
        .alias("lines_kept"),
        F.when(is_unchanged, 0)
        .otherwise(F.size("gone"))
        .cast("long")
        .alias("lines_removed"),
    )


def _is_not_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _explode_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per eligible `line`, with its position (document key and line number) in `place`."""
    lines = docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    eligible_lines = lines.filter(
        _is_not_blank(F.col("line")) & (F.length("line") >= min_chars)
    )
    return eligible_lines.select(F.struct("document", "number").alias("place"), "line")


def _find_duplicate_positions(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier one. Exact duplicates are matched by digest."""
    digest = F.substring(F.unhex(F.sha2("line", 256)), 1, 16)
    key_columns = {
        "digest": digest,
        "segments": _segment_keys(F.col("line"), max_edits),
    }
    lines = stage(_explode_lines(docs, min_chars).withColumns(key_columns).drop("line"))
    distinct_lines = stage(
        lines.groupBy("digest").agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.first("segments").alias("segments"),
        )
    )
    repeated_lines = prefiltered_join(
        lines.drop("segments"),
        distinct_lines.filter(F.col("copies") > 1).select("digest", "first"),
        "digest",
    )
    exact_duplicates = repeated_lines.filter(F.col("place") != F.col("first")).select(
        "place"
    )
    if not max_edits:
        return exact_duplicates

    segments = distinct_lines.select(
        F.col("first").alias("place"), F.explode("segments").alias("segment")
    )
    candidate_positions = stage_coalesced(
        filter_duplicate_keys(segments, "segment").select("place").distinct()
    )
    candidate_docs = prefiltered_join(
        docs, candidate_positions.select("place.document"), "document", "left_semi"
    ).dropDuplicates(["document"])
    candidate_lines = _explode_lines(candidate_docs, min_chars).join(
        candidate_positions, "place", "left_semi"
    )
    return exact_duplicates.union(
        _find_near_duplicate_lines(stage_coalesced(candidate_lines), max_edits)
    )


def _segment_keys(line: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within `max_edits` share one (Li et al., "Pass-Join", VLDB 2011).

    The shorter line is split evenly into max_edits + 1 segments. At least one of them occurs in the longer line, at a
    shift bounded by the number of edits available before and after that segment.
    """
    num_segments = max_edits + 1

    def generate_keys(length: Column) -> Iterator[Column]:
        for length_diff in range(num_segments):
            shorter_length = length - length_diff
            for segment in range(num_segments):
                start, end = (
                    F.floor(shorter_length.cast("long") * boundary / num_segments).cast(
                        "int"
                    )
                    for boundary in (segment, segment + 1)
                )
                edits_after = max_edits - segment
                for shift in range(
                    max(-segment, length_diff - edits_after),
                    min(segment, length_diff + edits_after) + 1,
                ):
                    yield F.xxhash64(
                        shorter_length,
                        F.lit(segment),
                        line.substr(start + shift + 1, end - start),
                    )

    return F.array_distinct(F.array(*generate_keys(F.length(line))))


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each line that shares a variant with an earlier one. Input lines must be distinct."""
    configure_workers(lines.sparkSession)
    schema = lines.select(
        "place", F.lit(0).cast("long").alias("variant")
    ).schema.simpleString()
    variants = repartition_for_compute(lines, "place").mapInArrow(
        partial(_emit_variants, gaps=max_edits), schema
    )
    shared_variants = stage_coalesced(filter_duplicate_keys(variants, "variant"))
    earliest = aggregate_by_skewed_key(
        shared_variants, ["variant"], F.min("place").alias("earliest")
    )
    pairs = (
        shared_variants.join(earliest, "variant")
        .filter(F.col("place") != F.col("earliest"))
        .select("place", "earliest")
    )
    line_pairs = (
        pairs.distinct()
        .join(lines, "place")
        .join(lines.toDF("earliest", "earlier_line"), "earliest")
    )

    def verify_pairs(batch: pa.StructArray) -> list[pa.Array]:
        return [
            pa.array(
                [
                    is_within_edit_distance(*pair.values(), max_edits)
                    for pair in batch.to_pylist()
                ],
                pa.bool_(),
            )
        ]

    verified = with_batch_columns(
        line_pairs, F.struct("line", "earlier_line"), verify_pairs, "close boolean"
    )
    return verified.filter("close").select("place")


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check that the edit distance is at most `max_edits`. Linear in string length, unlike Spark's `levenshtein`."""
    if left == right or not max_edits:
        return left == right
    prefix_length = len(commonprefix([left, right]))
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_length + left_skip :],
            right[prefix_length + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in skips
    )


def _emit_variants(
    batches: Iterator[pa.RecordBatch], gaps: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        positions: pa.Array, chunks: list[tuple[int, np.ndarray]]
    ) -> pa.RecordBatch:
        rows, keys = zip(*chunks)
        row_indices = np.repeat(rows, list(map(len, keys)))
        return pa.record_batch(
            {
                "place": positions.take(row_indices),
                "variant": np.concatenate(keys).view(np.int64),
            }
        )

    for batch in batches:
        chunks, num_buffered = [], 0
        for row, line in enumerate(batch["line"].to_pylist()):
            for keys in variant_keys(line, gaps):
                if num_buffered >= _VARIANTS_PER_BATCH:
                    yield build_batch(batch["place"], chunks)
                    chunks, num_buffered = [], 0
                chunks.append((row, keys))
                num_buffered += len(keys)
        if chunks:
            yield build_batch(batch["place"], chunks)


def variant_keys(line: str, gaps: int) -> Iterator[np.ndarray]:
    """Yield, in chunks, the hashes of all variants of `line` with the given number of gaps.

    A variant's hash is the sum of the hashes of its (character, position) pairs, including an end marker. Prefix sums
    are precomputed for every shift that inserted gaps can cause, so each variant is hashed in constant time.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    characters = np.append(code_points + 1, np.uint64(0)) << 32
    positions = np.arange(len(characters), dtype=np.uint64)
    prefix_sums = [
        np.append(np.uint64(0), np.cumsum(mix64(characters + positions + shift)))
        for shift in range(gaps + 1)
    ]

    def generate_hashes(
        start: int, shift: int, base_hash: np.ndarray, remaining_gaps: int
    ) -> Iterator[np.ndarray]:
        current_sums = prefix_sums[shift]
        shifted_sums = prefix_sums[shift + 1]
        prefix_hashes = base_hash + current_sums[start:-1] - current_sums[start]
        if remaining_gaps == 1:
            deletion_hashes = (
                prefix_hashes[:-1] + current_sums[-1] - current_sums[start + 1 : -1]
            )
            insertion_hashes = prefix_hashes + shifted_sums[-1] - shifted_sums[start:-1]
            yield np.concatenate([deletion_hashes, insertion_hashes])
            return
        for position, prefix_hash in enumerate(prefix_hashes[:, None], start):
            yield from generate_hashes(
                position, shift + 1, prefix_hash, remaining_gaps - 1
            )
            if position < len(line):
                yield from generate_hashes(
                    position + 1, shift, prefix_hash, remaining_gaps - 1
                )

    return generate_hashes(0, 0, np.zeros(1, np.uint64), gaps)
