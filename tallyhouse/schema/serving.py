"""Serving-layer schemas for vote totals: wide rows with a map column, linked documents and a JSON export."""

from tallyhouse.schema.spec import Field, Table

# Document types. A vote document holds the total for one vote mode; a fact document references vote documents.
VOTE_DOCUMENT_TYPE = "vote"
FACT_DOCUMENT_TYPE = "fact"

PAYLOAD_SCHEMA = (
    "struct<edition_year: bigint, participant_name: string, vote_mode: string, total_votes: bigint, "
    "votes: array<string>>"
)

WIDE_ROWS = Table(
    "votes_by_participant",
    (
        Field("edition_year", "bigint"),
        Field("participant_name", "string"),
        Field("votes", "map<string, bigint>"),
    ),
    key=("edition_year", "participant_name"),
    partition_by="edition_year",
    hashed_by="participant_name",
    buckets=4,
    sort_by=("participant_name",),
)

# The last two columns are derived from `_id` and co-locate all documents for an edition and participant in one bucket.
DOCUMENTS = Table(
    "vote_docs",
    (
        Field("_id", "string"),
        Field("type", "string"),
        Field("data", PAYLOAD_SCHEMA),
        Field("id_year", "bigint"),
        Field("id_owner", "string"),
    ),
    key=("_id",),
    partition_by="id_year",
    hashed_by="id_owner",
    buckets=4,
    sort_by=("_id",),
)

# Each export line is either an envelope (the first three fields) or an unwrapped vote payload (the remaining fields).
DOCUMENT_EXPORT = Table(
    "document_export",
    (
        Field("_id", "string"),
        Field("type", "string"),
        Field("data", PAYLOAD_SCHEMA),
        Field("edition_year", "bigint"),
        Field("participant_name", "string"),
        Field("vote_mode", "string"),
        Field("total_votes", "bigint"),
    ),
)

# Extracts of legacy data from the wide-row and document stores.
WIDE_CELLS = Table(
    "wide_cells",
    (
        Field("edition_year", "bigint"),
        Field("participant_name", "string"),
        Field("vote_mode", "string"),
        Field("figure", "bigint"),
    ),
    key=("edition_year", "participant_name", "vote_mode"),
)

DOC_STORE = Table(
    "doc_store",
    (
        Field("doc_id", "string"),
        Field("doc_type", "string"),
        Field("doc_data", PAYLOAD_SCHEMA),
    ),
    key=("doc_id",),
)
