"""Five-stage pipeline that turns raw documents into a shuffled, tokenized training corpus.

Each stage takes a SparkSession, the previous stage's output, and the source directory. All stages except the last
preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.language_id import identify_language, train_dictionaries
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import (
    drop_near_duplicates,
    drop_near_duplicates_by_original,
)
from tallyhouse.llm.queries import mix_by_temperature, tokenize_documents
from tallyhouse.llm.support.columns import (
    restore_columns,
    prefix_columns,
    sanitize_text,
)
from tallyhouse.llm.support.execution import stage
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.staging import IterationStager


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents without a confident prediction.

    Texts that are null, empty, contain no letters or tie between languages are dropped. If no document has a `lang`
    label to train on, the result is empty. Rows are classified independently regardless of length, so duplicate rows
    and nulls in other columns are allowed. Extra columns pass through under any name; empty input gives empty output.
    """
    predictions_df = identify_language(
        docs.select("text", *prefix_columns(docs)), train_dictionaries(docs)
    )
    return predictions_df.filter(~F.col("rejected")).select(
        restore_columns(docs, lang=F.col("lang_pred"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, recompute `n_chars`, and drop documents left empty.

    Documents are ordered by id (nulls first), then by text hash. All single-character lines are within edit distance 1
    of each other, so for source code or ideographic text call `dedup_lines` with a higher `min_chars`. Null and empty
    texts are unchanged, long texts are not truncated, and duplicate rows all get the same result. Extra columns pass
    through under any name; empty input gives empty output.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", *prefix_columns(docs)))
    retained_df = deduped_df.filter(
        (F.col("lines_kept") > 0) | (F.col("lines_removed") == 0)
    )
    return retained_df.select(
        restore_columns(docs, text=F.col("text"), n_chars=F.length("text").cast("long"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (five-word shingle similarity of at least 0.8).

    Line deduplication reduces a near-duplicate to only the lines that differ. So if the source directory contains the
    original documents, deduplicate on the original text first and then on the current text.

    Null and empty texts never match and are retained, and long texts are not truncated. A null id is retained only if
    its cluster has no other id, and duplicate rows collapse to one. Extra columns pass through under any name; empty
    input gives empty output.
    """
    originals_path = f"{sf_dir}/documents.parquet"
    if FileSystem(spark, originals_path).exists(originals_path):
        docs = drop_near_duplicates_by_original(
            docs, spark.read.parquet(originals_path)
        )
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source towards the square root of its share, then shuffle.

    Upsampled copies share a `doc_id`. Null is treated as a separate source. Null and empty texts do not count towards
    a source's size but are sampled normally, as are long texts and null ids; duplicate rows are sampled identically.
    Sources with no text are excluded. Extra columns pass through under any name; empty input gives empty output.
    """
    mixed_df = mix_by_temperature(
        docs.select("doc_id", "text", "source", *prefix_columns(docs))
    )
    return mixed_df.select(restore_columns(docs, text=F.col("text")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, `n_tokens`, and a `round_trip` flag for whether the ids decode back to the text.

    Null and empty texts have no tokens, and long texts are not truncated. Rows are encoded independently, so duplicate
    rows and null ids are allowed. Only `doc_id`, `lang` and `source` pass through; empty input gives empty output.
    """
    encoded_df = tokenize_documents(docs.select("doc_id", "lang", "source", "text"))
    round_trip = (F.col("decoded") == sanitize_text()).alias("round_trip")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents.parquet in `sf_dir`. Each result is written as Parquet and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stager = IterationStager(spark)
    for _, stage_fn in STAGES:
        with stager.next():
            docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
