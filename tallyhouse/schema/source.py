"""Schemas for the contest's seven normalised source tables and the three raw feeds that update them."""

from tallyhouse.schema.spec import Domain, Field, ForeignKey, Table

# Allowed vote modes, scores and viewer categories.
VOTE_MODES = ("Phone", "Facebook", "Instagram", "Web")
SCORES = (1, 2, 3, 4, 5)
JURY = "Jury"
AUDIENCE = "Audience"

# Default editions for reports and migrations.
REPORT_YEARS = (2021, 2023)

# A ballot is the set of votes cast by one viewer with the same timestamp.
BALLOT_KEY = ("viewerid", "votedate")

AGEGROUP = Table(
    "agegroup",
    (Field("age_groupid", "bigint"), Field("age_group_desc", "string", max_length=50)),
    key=("age_groupid",),
)

COUNTY = Table(
    "county",
    (Field("countyid", "bigint"), Field("countyname", "string", max_length=50)),
    key=("countyid",),
)

EDITION = Table(
    "edition",
    (
        Field("edyear", "bigint"),
        Field("edpresenter", "string", max_length=255, required=True),
    ),
    key=("edyear",),
)

VIEWERCATEGORY = Table(
    "viewercategory",
    (Field("catid", "bigint"), Field("catname", "string", max_length=50)),
    key=("catid",),
    domains=(Domain("catname", (JURY, AUDIENCE), "bad_category"),),
)

PARTICIPANTS = Table(
    "participants",
    (Field("partname", "string", max_length=255), Field("countyid", "bigint")),
    key=("partname",),
    foreign_keys=(ForeignKey("countyid", COUNTY),),
)

VIEWERS = Table(
    "viewers",
    (
        Field("viewerid", "bigint"),
        Field("age_group", "bigint"),
        Field("county", "bigint"),
        Field("category", "bigint", default=1),
    ),
    key=("viewerid",),
    foreign_keys=(
        ForeignKey("age_group", AGEGROUP),
        ForeignKey("county", COUNTY),
        ForeignKey("category", VIEWERCATEGORY),
    ),
    hashed_by="viewerid",
    buckets=4,
)

VOTES = Table(
    "votes",
    (
        Field("viewerid", "bigint"),
        Field("votedate", "timestamp_ntz"),
        Field("votemode", "string", max_length=10),
        Field("vote", "int"),
        Field("edition_year", "bigint"),
        Field("partname", "string", max_length=50),
    ),
    key=("viewerid", "votedate", "partname"),
    domains=(
        Domain("votemode", VOTE_MODES, "bad_mode"),
        Domain("vote", SCORES, "bad_score"),
    ),
    foreign_keys=(
        ForeignKey("viewerid", VIEWERS, "unknown_viewer"),
        ForeignKey("edition_year", EDITION, "unknown_edition"),
        ForeignKey("partname", PARTICIPANTS, "unknown_participant"),
    ),
    partition_by="edition_year",
    dated_by="votedate",
    # Sort by the rest of the key after the name, so a popular participant's votes spread over many files.
    sort_by=("partname", "votedate", "viewerid"),
)

# Votes from disqualified viewers that have been deleted from the votes table.
ANNULLED_VOTES = Table(
    "annulled_votes", VOTES.fields, key=VOTES.key, dated_by="votedate"
)

# Tables in dependency order: foreign keys only reference tables in earlier tiers.
LOAD_TIERS = (
    (AGEGROUP, COUNTY, EDITION, VIEWERCATEGORY),
    (PARTICIPANTS, VIEWERS),
    (VOTES,),
)
SOURCE_TABLES = tuple(table for tier in LOAD_TIERS for table in tier)

# In every feed, rows that share a feed_id are exact duplicates of the same message.
VOTE_FEED = Table(
    "vote_feed",
    (
        Field("feed_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("viewerid", "bigint"),
        Field("votedate", "string"),
        Field("votemode", "string"),
        Field("vote", "int"),
        Field("edition_year", "bigint"),
        Field("partname", "string"),
    ),
    key=("feed_id",),
)

# Log of the votes inserted by streaming ingestion, each with the feed_id of its source message.
INGESTED_VOTES = Table(
    "ingested_votes", (*VOTES.fields, VOTE_FEED.field("feed_id")), key=VOTES.key
)

VIEWER_FEED = Table(
    "viewer_feed",
    (
        Field("feed_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("viewerid", "bigint"),
        Field("body", "string"),
    ),
    key=("feed_id",),
)

PARTICIPANT_FEED = Table(
    "participant_feed",
    (
        Field("feed_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("partname", "string"),
        Field("countyid", "bigint"),
    ),
    key=("feed_id",),
)

# Version tables track the latest record per viewer and the latest correction per participant processed by a store.
VIEWER_VERSIONS = Table(
    "viewer_versions",
    tuple(map(VIEWER_FEED.field, ("viewerid", "feed_id"))),
    key=VIEWERS.key,
    hashed_by="viewerid",
    buckets=4,
)

PARTICIPANT_VERSIONS = Table(
    "participant_versions",
    tuple(map(PARTICIPANT_FEED.field, ("partname", "received_at", "feed_id"))),
    key=PARTICIPANTS.key,
    hashed_by="partname",
)

VERSION_TABLE_BY_SOURCE = {VIEWERS: VIEWER_VERSIONS, PARTICIPANTS: PARTICIPANT_VERSIONS}
VERSION_TABLES = tuple(VERSION_TABLE_BY_SOURCE.values())
