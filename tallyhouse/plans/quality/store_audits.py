"""Drift and referential integrity checks for the two serving stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.merges import first_per_key
from tallyhouse.operators.relational import all_not_null
from tallyhouse.plans.reports.from_warehouse import get_totals_by_mode
from tallyhouse.plans.serving.documents import all_documents, current_documents
from tallyhouse.plans.serving.wide_rows import current_cells
from tallyhouse.plans.warehouse.build import open_warehouse
from tallyhouse.schema.serving import (
    DOCUMENTS,
    FACT_DOCUMENT_TYPE,
    VOTE_DOCUMENT_TYPE,
    WIDE_CELLS,
)
from tallyhouse.schema.source import REPORT_YEARS
from tallyhouse.schema.warehouse import FACT_VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Store


def wide_row_drift(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """Compare the wide-row store with the warehouse and list the 'missing', 'extra' or 'different' map entries."""
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, years=years
    )
    expected = get_totals_by_mode(warehouse, years).withColumnRenamed(
        "total_votes", "warehouse_total"
    )
    stored = (
        current_cells(Source(spark, source_dir), Store(spark, store_dir))
        .filter(F.col("edition_year").isin(list(years)))
        .withColumnRenamed("total_votes", "stored_total")
    )
    mismatch_type = _classify_mismatch("stored_total", "warehouse_total")
    return (
        stored.join(expected, list(WIDE_CELLS.key), "full")
        .withColumn("problem", mismatch_type)
        .filter(all_not_null("problem"))
    )


def document_drift(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    store_dir: str | None = None,
    years: Sequence[int] = REPORT_YEARS,
) -> DataFrame:
    """List the documents of the given editions that are 'missing' from the store, 'extra' in it or 'different'.

    The store is compared with what a migration would write now, by type, payload and links, ignoring link order.
    For each side, the result includes the total for vote documents and the link count for fact documents.
    """
    warehouse = open_warehouse(
        spark, source_dir, warehouse_dir, FACT_VOTES, years=years
    )
    generated = all_documents(get_totals_by_mode(warehouse, years))
    expected = first_per_key(
        generated, DOCUMENTS.key, ["data.vote_mode", "data.participant_name"]
    )
    stored = current_documents(Source(spark, source_dir), Store(spark, store_dir))

    content = F.struct(
        "type",
        F.col("data").withField("votes", F.sort_array("data.votes")).alias("data"),
    )
    joined = (
        stored.filter(F.col("id_year").isin(list(years)))
        .select("_id", content.alias("stored"))
        .join(expected.select("_id", content.alias("warehouse")), "_id", "full")
    )
    sides = ("stored", "warehouse")
    return joined.select(
        F.col("_id").alias("doc_id"),
        *(F.col(f"{side}.data.total_votes").alias(f"{side}_total") for side in sides),
        *(F.array_size(f"{side}.data.votes").alias(f"{side}_links") for side in sides),
        _classify_mismatch(*sides).alias("problem"),
    ).filter(all_not_null("problem"))


def document_link_audit(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the ids that violate link integrity: each vote document must be referenced once, by one fact document.

    `links` is the number of references to the id, and `facts` is the number of distinct fact documents referencing it.
    """
    documents = current_documents(Source(spark, source_dir), Store(spark, store_dir))
    link_counts = (
        documents.filter(F.col("type") == FACT_DOCUMENT_TYPE)
        .select("_id", F.explode("data.votes").alias("doc_id"))
        .filter(all_not_null("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("links"), F.count_distinct("_id").alias("facts"))
    )
    targets = documents.select(
        F.col("_id").alias("doc_id"),
        F.col("type").eqNullSafe(VOTE_DOCUMENT_TYPE).alias("is_vote"),
    )
    violation_type = (
        F.when(F.col("is_vote").isNull(), "dangling")
        .when(~F.col("is_vote") & (F.col("links") > 0), "wrong_type")
        .when(F.col("is_vote") & (F.col("links") == 0), "unlisted")
        .when(F.col("facts") > 1, "shared")
        .when(F.col("links") > 1, "repeated")
    )
    joined = link_counts.join(targets, "doc_id", "full").fillna(0, ["links", "facts"])
    return joined.select(
        "doc_id", violation_type.alias("problem"), "links", "facts"
    ).filter(all_not_null("problem"))


def _classify_mismatch(stored_col: str, expected_col: str) -> Column:
    """Return the mismatch type between the two sides of a full outer join, or null if they match."""
    return (
        F.when(F.col(stored_col).isNull(), "missing")
        .when(F.col(expected_col).isNull(), "extra")
        .when(F.col(stored_col) != F.col(expected_col), "different")
    )
