"""Queries that run each corpus operator on a full table from a source directory, with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding, label) and `conversations` (conv_id, turn, role, text), each stored as TABLE.parquet.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import encode_and_decode
from tallyhouse.llm.bpe_vocabulary import Vocabulary
from tallyhouse.llm.chat_template import extract_loss_texts, parse_turns
from tallyhouse.llm.collocations import mine_collocations, top_collocations
from tallyhouse.llm.embedding_dedup import find_embedding_duplicates
from tallyhouse.llm.impact_search import build_index, search, quantize_vector
from tallyhouse.llm.language_id import identify_language, train_dictionaries
from tallyhouse.llm.language_model import score_against_baseline
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import find_near_duplicates
from tallyhouse.llm.minhash_signatures import MinHash
from tallyhouse.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    compute_temperature_weights,
)
from tallyhouse.llm.ngram_counts import count_ngrams
from tallyhouse.llm.periodic_runs import find_runs, most_repeated_run
from tallyhouse.llm.quality import fit_quality, score_quality
from tallyhouse.llm.reply_trees import to_reply_chains, format_reply_trees


def top_k_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20.

    Vectors are quantized in steps of 1/64.
    """
    embeddings = _read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 64).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search(build_index(vectors), queries, k=20, skip_own_id=True)


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        _read_table(spark, source_dir, "documents").select("doc_id", "text"),
        tokenizer_file,
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, linking pairs with cosine similarity of at least 0.98."""
    return find_embedding_duplicates(
        _read_table(spark, source_dir, "embeddings"), threshold=0.98
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return dedup_lines(
        _read_table(spark, source_dir, "documents").select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, upweighting small sources while roughly preserving the total character count."""
    return mix_by_temperature(_read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, trained with one of seven folds held out."""
    docs = _read_table(spark, source_dir, "documents").select(
        "doc_id", _in_fold(2, of=7).alias("held_out"), "text"
    )
    counts = count_ngrams(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(counts.tokens).cast("long").alias("train_tokens")
    scored = score_against_baseline(docs, counts)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's quality, training with one of five folds held out. Scores >= 0.3 are classed as good."""
    docs = _read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        _read_table(spark, source_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, training with one of five folds held out."""
    docs = _read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_language(
        docs.select("doc_id", "text"), train_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format every conversation for training, including the digests from `format_and_round_trip`."""
    return format_and_round_trip(_read_table(spark, source_dir, "conversations"))


def minhash_near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 4-word shingles have Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        _read_table(spark, source_dir, "documents"), MinHash(shingle_words=4)
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of 2 to 5 words that occur at least 100 times.

    `a` is the phrase count, `l` and `r` are the counts of its left and right parts at the weakest split, and `n` is the
    language's total word count.
    """
    ranked = top_collocations(
        mine_collocations(_read_table(spark, source_dir, "documents")),
        per_language=2000,
    )
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    return ranked.select(
        "lang", "rank", "phrase", *column_aliases, "score"
    ).withColumnsRenamed(column_aliases)


def periodic_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document's periodic runs of at least six words and four repeats. See `summarise_runs`."""
    return summarise_runs(_read_table(spark, source_dir, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its most repeated run, and digests of all runs and of the collapsed text."""
    with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "top", most_repeated_run(F.col("runs"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            _concat_fields(run, ",", "start", "length", "period"), F.lit("\n")
        ),
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `token_ids`, `n_tokens` and the `decoded` text. The default file is byte_bpe_50k.json in $TOKENIZER_DIR."""
    vocabulary = Vocabulary.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return encode_and_decode(docs, vocabulary).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def mix_by_temperature(docs: DataFrame) -> DataFrame:
    """Resample `docs` so that each source's character share is proportional to the square root of its current share."""
    sizes = compute_source_sizes(docs, F.length("text"))
    return mix_sources(
        docs,
        compute_sampling_rates(sizes, compute_temperature_weights(sizes, exponent=0.5)),
    )


def format_and_round_trip(turns: DataFrame) -> DataFrame:
    """Format linear conversations, adding counts and digests of the turns and loss text parsed back from the output."""
    formatted = format_reply_trees(to_reply_chains(turns))
    parsed = formatted.withColumns(
        {
            "turns": parse_turns(F.col("formatted")),
            "loss": F.array_join(
                extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
            ),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
    )


def _read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def _concat_fields(record: Column, separator: str, *fields: str) -> Column:
    return F.concat_ws(separator, *(record[name].cast("string") for name in fields))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
