"""Build the three fact tables of the star schema in a single pass over the votes."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import TARIFF_BY_PERIOD, tariff_from_json, unit_price
from tallyhouse.operators.constraints import FAULT_COLUMN, split_by_fault, with_fault
from tallyhouse.operators.hot_keys import SkewAwareShuffle
from tallyhouse.operators.merges import sum_by_key
from tallyhouse.operators.numbering import TEXT_COLUMN, SurrogateKeyMapping
from tallyhouse.operators.relational import all_of, clustered, all_not_null
from tallyhouse.schema.spec import Table
from tallyhouse.schema.warehouse import (
    DIM_COUNTY,
    DIM_PARTICIPANT,
    FACT_COUNTY_VOTES,
    FACT_VOTES,
    FACT_VOTES_SUMMARY,
    VOTE_TALLIES,
)
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Replace, Store

# The grain of each fact that is aggregated from individual votes, followed by the measure columns.
FACT_GRAINS = {
    FACT_VOTES: FACT_VOTES.key,
    FACT_COUNTY_VOTES: ("editionyear", "participantname", "viewercategory"),
}
MEASURES = ("totalvotes", "voterows")
HOME_MEASURES = ("homevotes", "homerows")
TALLY_GRAIN = [name for name in VOTE_TALLIES.columns if name not in MEASURES]

# Facts are partitioned and updated by edition and participant, and their totals are served by the same key.
EDITION_PARTICIPANT_KEY = ("editionyear", "participantname")

# The low-cardinality columns of the tallies.
_TALLY_VALUE_COLUMNS = ("edition_year", "votemode", *MEASURES)


def build_tallies(votes: DataFrame) -> DataFrame:
    """Aggregate votes to the tally grain. `votes` must include the `merged` flag."""
    return sum_by_key([_as_tallies(votes).select(VOTE_TALLIES.columns)], TALLY_GRAIN)


def build_tallies_and_counts(
    votes: DataFrame, viewers: DataFrame, participants: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Combine `build_tallies` and `count_votes`. Tallies are evenly partitioned, with most names in one partition."""
    name_shuffle = SkewAwareShuffle(votes, "partname")
    vote_rows = _as_tallies(votes).select(VOTE_TALLIES.columns)
    salted = name_shuffle.deal(
        clustered(vote_rows, ["partname"], _TALLY_VALUE_COLUMNS), "viewerid"
    )
    tallies = salted.groupBy(*TALLY_GRAIN, "_salt").agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    tallies = stage(
        tallies.select(VOTE_TALLIES.columns).sortWithinPartitions(
            *VOTE_TALLIES.sort_by
        ),
        compact=True,
    )
    return tallies, aggregate_tallies(tallies, viewers, participants)


def count_votes(
    votes: DataFrame, viewers: DataFrame, participants: DataFrame | None = None
) -> DataFrame:
    """Run `aggregate_tallies` on individual votes."""
    return aggregate_tallies(_as_tallies(votes), viewers, participants)


def aggregate_tallies(
    tallies: DataFrame,
    viewers: DataFrame,
    participants: DataFrame | None = None,
    weight: Column | int = 1,
) -> DataFrame:
    """Join tallies to `viewers` and sum `totalvotes` and `voterows`, multiplied by `weight`, by the main fact's key.

    If `participants` is given, also sum the votes from each participant's own county as `homevotes` and `homerows`.
    """
    # Names compress poorly when partitioned by viewer and would dominate the shuffle size, so use surrogate keys.
    name_mapping = SurrogateKeyMapping(tallies, "partname")
    encoded = name_mapping.numbered(
        tallies.select(*_TALLY_VALUE_COLUMNS, "viewerid", "partname")
    )
    enriched = clustered(encoded, _TALLY_VALUE_COLUMNS, ["viewerid"]).join(
        viewers, "viewerid"
    )
    return _aggregate_enriched_tallies(
        enriched,
        name_mapping,
        SkewAwareShuffle(encoded, "partname"),
        participants,
        weight,
    )


def aggregate_home_tallies(
    tallies: DataFrame, viewers: DataFrame, participants: DataFrame
) -> DataFrame:
    """Compute only the `homevotes` and `homerows` of `aggregate_tallies`, by `EDITION_PARTICIPANT_KEY` and `viewercat`.

    The viewer join filters out votes from other counties, so they are not shuffled again for the aggregation.
    """
    name_mapping = SurrogateKeyMapping(tallies, "partname")
    home_counties = stage(
        name_mapping.matched(
            participants.select("partname", F.col("countyid").alias("county"))
        )
    )
    with_county = name_mapping.numbered(
        tallies.select("edition_year", *MEASURES, "viewerid", "partname")
    ).join(home_counties, "partname")
    home_tallies = clustered(
        with_county, ["edition_year", *MEASURES], ["partname"]
    ).join(viewers, ["viewerid", "county"])
    grain = ["edition_year", "partname", "category"]
    decoded = sum_by_key([home_tallies.select(*grain, *MEASURES)], grain).join(
        name_mapping.texts, "partname"
    )
    return decoded.select("edition_year", TEXT_COLUMN, "category", *MEASURES).toDF(
        *EDITION_PARTICIPANT_KEY, "viewercat", *HOME_MEASURES
    )


def get_base_facts(facts: Collection[Table]) -> list[Table]:
    """Return the facts to aggregate from votes in order to build `facts`. The summary is derived from the main fact."""
    return [
        fact
        for fact in FACT_GRAINS
        if fact in facts or (fact is FACT_VOTES and FACT_VOTES_SUMMARY in facts)
    ]


def filter_counts_for_facts(counts: DataFrame, facts: Collection[Table]) -> DataFrame:
    """Filter the output of `count_votes` to the rows needed to build `facts`."""
    if get_base_facts(facts) != [FACT_COUNTY_VOTES]:
        return counts
    return counts.filter((F.col("homerows") != 0) | (F.col("homevotes") != 0))


def roll_up_to_fact_grain(counts: DataFrame, fact: Table) -> DataFrame:
    """Roll up the output of `count_votes` to the grain of `fact`."""
    if fact is FACT_VOTES:
        return counts.select(*FACT_VOTES.key, *MEASURES)
    home_counts = filter_counts_for_facts(counts, [fact])
    groups = home_counts.select(
        "editionyear", "participantname", "viewercat", "homevotes", "homerows"
    )
    return sum_by_key([groups.toDF(*FACT_GRAINS[fact], *MEASURES)], FACT_GRAINS[fact])


def join_on_fact_key(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the main fact's full key, but shuffle only by `EDITION_PARTICIPANT_KEY`.

    Each edition and participant has few rows. Keeping them together lets the repeated name compress, whereas
    shuffling by the full key would scatter them and send the name with every row.
    """
    right_aliases = {name: f"_right_{name}" for name in FACT_VOTES.key}
    key_pairs = {
        name: (F.col(name), F.col(alias)) for name, alias in right_aliases.items()
    }
    # Spark shuffles by every equi-join column, so compare the remaining key columns with `between`.
    conditions = [
        lhs == rhs if name in EDITION_PARTICIPANT_KEY else lhs.between(rhs, rhs)
        for name, (lhs, rhs) in key_pairs.items()
    ]
    value_columns = [
        name for name in (*left.columns, *right.columns) if name not in right_aliases
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), all_of(conditions), how)
    return joined.select(
        *(F.coalesce(*pair).alias(name) for name, pair in key_pairs.items()),
        *value_columns,
    )


def validate_fact_groups(groups: DataFrame, fact: Table, warehouse: Store) -> DataFrame:
    """Convert the groups of known participants to fact rows, with a `fault` column giving any rejection reason."""
    if fact is FACT_COUNTY_VOTES:
        with_county_key = groups.join(
            warehouse.read(DIM_PARTICIPANT), "participantname"
        )
        return with_fault(
            with_county_key.select(fact.columns),
            fact.trusting(*DIM_PARTICIPANT.columns),
            warehouse,
        )
    # Validate first, so the quarantine branch sends only its few invalid rows into the large participant join.
    validated = with_fault(
        with_vote_income(groups, warehouse),
        fact.without("countyid").trusting("participantname"),
        warehouse,
    )
    return validated.join(warehouse.read(DIM_PARTICIPANT), "participantname").select(
        *fact.columns, FAULT_COLUMN
    )


def build_valid_fact_rows(
    counts: DataFrame, fact: Table, warehouse: Store
) -> DataFrame:
    """Build the rows of `fact` from the output of `count_votes`, excluding rows that would be quarantined."""
    valid_rows, _ = split_by_fault(
        validate_fact_groups(roll_up_to_fact_grain(counts, fact), fact, warehouse)
    )
    return valid_rows


def with_vote_income(groups: DataFrame, warehouse: Store) -> DataFrame:
    """Set `voteincome` to the unit price under the warehouse's tariff."""
    tariff = (
        tariff_from_json(warehouse.notes["tariff"])
        if "tariff" in warehouse.notes
        else TARIFF_BY_PERIOD
    )
    return groups.withColumn(
        "voteincome", unit_price("editionyear", "votemode", tariff)
    )


def get_quarantine_table(fact: Table) -> Table:
    """Return the quarantine table for `fact`, bucketed by participant like the fact itself."""
    return replace(fact.quarantine, hashed_by=fact.hashed_by)


def write_fact(
    warehouse: Store, fact: Table, groups: DataFrame, with_summary: bool
) -> None:
    """Overwrite a fact and its quarantine table from `groups`. For the main fact, optionally rebuild the summary."""
    valid_rows, invalid_rows = split_by_fault(
        validate_fact_groups(groups, fact, warehouse)
    )
    warehouse.write(
        Replace(fact, valid_rows), Replace(get_quarantine_table(fact), invalid_rows)
    )
    if fact is FACT_VOTES and with_summary:
        warehouse.write(summary_change(warehouse))


def summary_change(warehouse: Store) -> Replace:
    """Return the change that rebuilds the summary fact from the stored main fact."""
    return Replace(
        FACT_VOTES_SUMMARY,
        build_summary_fact(warehouse.read(FACT_VOTES), warehouse.read(DIM_COUNTY)),
    )


def build_summary_fact(fact_votes: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Sum the main fact across viewer categories and add the county name. Participants with no county are dropped."""
    joined = fact_votes.repartition("participantname").join(dim_county, "countyid")
    return joined.groupBy(*FACT_VOTES_SUMMARY.key).agg(
        F.sum("totalvotes").alias("totalvotes")
    )


def _aggregate_enriched_tallies(
    enriched: DataFrame,
    name_mapping: SurrogateKeyMapping,
    name_shuffle: SkewAwareShuffle,
    participants: DataFrame | None,
    weight: Column | int,
) -> DataFrame:
    """Implement `aggregate_tallies` for tallies already joined to viewers and encoded with `name_mapping`."""
    clustered_tallies = clustered(
        enriched, [*_TALLY_VALUE_COLUMNS, "category"], ["age_group"], ["county"]
    )
    salted = name_shuffle.deal(
        clustered_tallies, "edition_year", "votemode", "category", "age_group"
    )
    measure_exprs = {name: F.col(name) * weight for name in MEASURES}
    if participants is not None:
        # Match on source county IDs: counties with the same name share a surrogate key but have different viewers.
        home_counties = participants.select("partname", F.col("countyid").alias("home"))
        home_county = F.col("home")
        salted = name_shuffle.join(
            salted,
            name_mapping.matched(home_counties),
            "left",
            F.col("county").between(home_county, home_county),
        )
        home_exprs = [
            F.when(home_county.isNotNull(), expr).otherwise(0)
            for expr in measure_exprs.values()
        ]
        measure_exprs |= dict(zip(HOME_MEASURES, home_exprs))
    groups = salted.groupBy(
        "edition_year", "partname", "votemode", "category", "age_group", "_salt"
    )
    sums = groups.agg(
        *(F.sum(expr).alias(name) for name, expr in measure_exprs.items())
    )
    decoded = name_shuffle.join(sums, name_mapping.texts, "left").withColumn(
        "partname", F.col(TEXT_COLUMN)
    )
    counts = decoded.drop("_salt", TEXT_COLUMN).toDF(*FACT_VOTES.key, *measure_exprs)
    # Sorting by participant greatly improves compression, both in files and in every downstream shuffle.
    return counts.sortWithinPartitions(
        "participantname",
        "editionyear",
        *FACT_VOTES.key[len(EDITION_PARTICIPANT_KEY) :],
    )


def _as_tallies(votes: DataFrame) -> DataFrame:
    return votes.withColumns(
        {"totalvotes": all_not_null("vote").cast("int"), "voterows": F.lit(1)}
    )
