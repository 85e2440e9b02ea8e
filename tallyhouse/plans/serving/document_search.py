"""Search the document store and resolve links between documents."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.nesting import collect_map
from tallyhouse.operators.relational import all_not_null
from tallyhouse.plans.serving.documents import current_documents
from tallyhouse.plans.serving.wide_rows import unfold_cells
from tallyhouse.schema.serving import FACT_DOCUMENT_TYPE, VOTE_DOCUMENT_TYPE, WIDE_ROWS
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.store import Replace, Store

FACT_PATHS = ("_id", "data.participant_name", "data.edition_year", "data.votes")

FACT_MAPS = Table(
    "fact_maps", (Field("fact_id", "string"), *WIDE_ROWS.fields), key=("fact_id",)
)


def find_documents(
    documents: DataFrame, field: str, value: object, paths: Sequence[str]
) -> DataFrame:
    """Return the documents whose dotted `field` equals `value`, projected to the dotted `paths` with nesting preserved."""
    return documents.filter(F.col(field) == value).select(
        _build_projection([path.split(".") for path in paths])
    )


def fact_document_search(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    field: str = "type",
    value: str = FACT_DOCUMENT_TYPE,
    paths: Sequence[str] = FACT_PATHS,
    nested: bool = False,
) -> DataFrame:
    """Find documents across all years, by default the fact documents, and return the selected paths.

    Unless `nested` is set, paths are flattened into columns and links are exploded into rows with a 1-based
    `link_no`. A document without links produces one row with `link_no` 0.
    """
    documents = current_documents(Source(spark, source_dir), Store(spark, store_dir))
    matches = find_documents(documents, field, value, paths)
    if nested:
        return matches
    flattened = matches.select(*paths).withColumnsRenamed(
        {"_id": "doc_id", "type": "doc_type"}
    )
    if "votes" not in flattened.columns:
        return flattened
    links = flattened.select(
        "*", F.posexplode_outer("votes").alias("link_no", "vote_id")
    ).drop("votes")
    return links.withColumn("link_no", F.coalesce(F.col("link_no") + 1, F.lit(0)))


def documents_to_wide_rows(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Collect each fact document's linked vote documents into a map, write the maps and return their entries.

    Links that do not resolve to a vote document with a mode are skipped. For duplicate modes, the last link is used.
    """
    store = Store(spark, store_dir)
    documents = current_documents(Source(spark, source_dir), store)
    links = documents.filter(F.col("type") == FACT_DOCUMENT_TYPE).select(
        F.col("_id").alias("fact_id"),
        "data.edition_year",
        "data.participant_name",
        F.posexplode("data.votes").alias("link_no", "vote_id"),
    )
    totals = documents.filter(
        (F.col("type") == VOTE_DOCUMENT_TYPE) & all_not_null("data.vote_mode")
    ).select(F.col("_id").alias("vote_id"), "data.vote_mode", "data.total_votes")
    key_cols = ["fact_id", *WIDE_ROWS.key]
    cells = (
        links.join(totals, "vote_id")
        .groupBy(*key_cols, "vote_mode")
        .agg(F.max_by("total_votes", "link_no").alias("total_votes"))
    )
    store.commit(
        Replace(
            FACT_MAPS, collect_map(cells, key_cols, "vote_mode", "total_votes", "votes")
        )
    )
    return unfold_cells(store.read(FACT_MAPS))


def _build_projection(
    paths: Sequence[Sequence[str]], parent: Column | None = None
) -> list[Column]:
    """Build the columns that select only `paths` under `parent`. Null structs stay null."""
    subpaths_by_field = defaultdict(list)
    for name, *subpath in paths:
        subpaths_by_field[name].append(subpath)
    columns = []
    for name, subpaths in subpaths_by_field.items():
        child = F.col(name) if parent is None else parent[name]
        if all(subpaths):
            child = F.when(
                child.isNotNull(), F.struct(*_build_projection(subpaths, child))
            )
        columns.append(child.alias(name))
    return columns
