"""Star schema definitions: five dimension tables and three fact tables.

`countyid` is always the surrogate key of `dim_county`, never a source ID, and always refers to the
participant's county. `totalvotes` counts the votes with a non-null score; it is not a sum of scores.
`voterows` also counts votes with a null score, so it can be used to detect groups with no votes left.
"""

from tallyhouse.schema.source import (
    COUNTY,
    PARTICIPANTS,
    VIEWERCATEGORY,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.spec import Field, ForeignKey, Table

DIM_EDITION = Table(
    "dim_edition",
    (Field("editionyear", "bigint"), Field("presentername", "string", max_length=100)),
    key=("editionyear",),
)

DIM_AGE = Table(
    "dim_age",
    (Field("age_groupid", "bigint"), Field("age_group_desc", "string", max_length=50)),
    key=("age_groupid",),
)

DIM_CATEGORY = Table(
    "dim_category",
    (Field("catid", "bigint"), Field("catname", "string", max_length=50)),
    key=("catid",),
    domains=VIEWERCATEGORY.domains,
)

DIM_COUNTY = Table(
    "dim_county",
    (
        Field("countyid", "bigint"),
        Field("countyname", "string", max_length=100, required=True),
    ),
    key=("countyid",),
)

DIM_PARTICIPANT = Table(
    "dim_participant",
    (Field("participantname", "string", max_length=100), Field("countyid", "bigint")),
    key=("participantname",),
    foreign_keys=(ForeignKey("countyid", DIM_COUNTY, "unknown_county"),),
    hashed_by="participantname",
)

FACT_VOTES = Table(
    "fact_votes",
    (
        Field("editionyear", "bigint"),
        Field("participantname", "string"),
        Field("votemode", "string"),
        Field("viewercat", "bigint"),
        Field("vieweragegrp", "bigint"),
        Field("totalvotes", "bigint"),
        Field("countyid", "bigint"),
        Field("voteincome", "decimal(10,2)"),
        Field("voterows", "bigint"),
    ),
    key=("editionyear", "participantname", "votemode", "viewercat", "vieweragegrp"),
    foreign_keys=(
        ForeignKey("editionyear", DIM_EDITION, "unknown_edition"),
        ForeignKey("participantname", DIM_PARTICIPANT, "unknown_participant"),
        ForeignKey("viewercat", DIM_CATEGORY, "unknown_category"),
        ForeignKey("vieweragegrp", DIM_AGE, "unknown_age_group"),
        ForeignKey("countyid", DIM_COUNTY, "unknown_county"),
    ),
    partition_by="editionyear",
    hashed_by="participantname",
)

FACT_VOTES_SUMMARY = Table(
    "fact_votes_summary",
    (
        Field("editionyear", "bigint"),
        Field("participantname", "string"),
        Field("countyname", "string"),
        Field("votemode", "string"),
        Field("vieweragegrp", "bigint"),
        Field("totalvotes", "bigint"),
    ),
    key=("editionyear", "participantname", "countyname", "votemode", "vieweragegrp"),
    partition_by="editionyear",
    hashed_by="participantname",
)

FACT_COUNTY_VOTES = Table(
    "fact_county_votes",
    (
        Field("editionyear", "bigint"),
        Field("countyid", "bigint"),
        Field("participantname", "string"),
        Field("viewercategory", "bigint"),
        Field("totalvotes", "bigint"),
        Field("voterows", "bigint"),
    ),
    key=("editionyear", "countyid", "participantname", "viewercategory"),
    foreign_keys=(
        ForeignKey("countyid", DIM_COUNTY, "unknown_county"),
        ForeignKey("participantname", DIM_PARTICIPANT, "unknown_participant"),
        ForeignKey("viewercategory", DIM_CATEGORY, "unknown_category"),
    ),
    partition_by="editionyear",
    hashed_by="participantname",
)

DIMENSIONS = (DIM_EDITION, DIM_AGE, DIM_CATEGORY, DIM_COUNTY, DIM_PARTICIPANT)
FACTS = (FACT_VOTES, FACT_VOTES_SUMMARY, FACT_COUNTY_VOTES)

# Dimension values that exceed their declared length. They are loaded without truncation and recorded here.
LONG_NAMES = Table("long_names")

# Old-to-new key and name of every county, for each warehouse version that renamed, merged or renumbered counties.
COUNTY_KEY_MAP = Table(
    "county_key_map",
    (
        Field("version", "bigint"),
        Field("old_countyid", "bigint"),
        Field("old_countyname", "string"),
        Field("countyid", "bigint"),
        Field("countyname", "string"),
    ),
)

# Change feed: for each version since the last rebuild, the participants and editions whose per-mode totals changed.
CHANGED_TOTALS = Table(
    "changed_totals",
    (
        Field("version", "bigint"),
        Field("editionyear", "bigint"),
        Field("participantname", "string"),
    ),
)

# True for votes merged in after the last rebuild.
MERGED_FIELD = Field("merged", "boolean")

# Counted votes, at the coarsest grain that still supports viewer and participant updates. Each merge appends rows.
VOTE_TALLIES = Table(
    "vote_tallies",
    (
        *map(VOTES.field, ("viewerid", "partname", "edition_year", "votemode")),
        MERGED_FIELD,
        Field("totalvotes", "bigint"),
        Field("voterows", "bigint"),
    ),
    hashed_by="viewerid",
    buckets=4,
    sort_by=("partname", "viewerid"),
)

# Keys of all votes in the tallies, used to avoid counting or retracting a vote twice.
COUNTED_KEYS = Table(
    "counted_keys",
    (*map(VOTES.field, VOTES.key), MERGED_FIELD),
    key=VOTES.key,
    dated_by="votedate",
)

# Snapshots of the counties, participants and viewers used to aggregate the facts. The digest is a hash of the
# last-seen source row, so a correction made in the warehouse persists until the source row itself changes.
SOURCE_DIGEST_FIELD = Field("source_digest", "bigint")
COUNTED_COUNTY = Table("counted_county", COUNTY.fields, key=COUNTY.key)
COUNTED_PARTICIPANTS = Table(
    "counted_participants",
    (*PARTICIPANTS.fields, SOURCE_DIGEST_FIELD),
    key=PARTICIPANTS.key,
    hashed_by="partname",
)
COUNTED_VIEWERS = Table(
    "counted_viewers",
    (*VIEWERS.fields, SOURCE_DIGEST_FIELD),
    key=VIEWERS.key,
    hashed_by="viewerid",
    buckets=4,
)

# Last-seen source counties, stored once counties are renamed in the warehouse so that renames persist in the same way.
SOURCE_COUNTY = Table("source_county", COUNTY.fields, key=COUNTY.key)
