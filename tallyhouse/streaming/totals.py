"""Running totals over the stream of votes.

The leaderboard is a stateful streaming aggregation whose changed rows are upserted. The wide-row and income jobs
must first join votes to viewers, and a stateful stream can neither split a skewed join key nor pre-aggregate
before the join, so they add each micro-batch's totals to the stored totals instead. The traffic job would
keep every minute in state indefinitely, so it appends each micro-batch's counts.

Viewers and categories are read from a snapshot taken when the stream starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.pricing import (
    AMOUNT_TYPE,
    TARIFF_BY_PERIOD,
    Tariff,
    total_cost,
    unit_price,
)
from tallyhouse.operators.merges import sum_by_key, upsert
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.relational import all_not_null
from tallyhouse.operators.table_changes import RowsByKey, plan_upsert
from tallyhouse.plans.selections import (
    filter_known_participants,
    read_viewers_in_category,
    count_votes_by_payer_county,
)
from tallyhouse.plans.serving.wide_rows import fold_cells, unfold_cells
from tallyhouse.schema.serving import WIDE_CELLS, WIDE_ROWS
from tallyhouse.schema.source import (
    AGEGROUP,
    AUDIENCE,
    EDITION,
    VIEWERCATEGORY,
    VIEWERS,
    VOTES,
)
from tallyhouse.schema.spec import Field, Table
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import (
    Append,
    Replace,
    Store,
    partition_filter,
    get_partition_values,
)
from tallyhouse.streaming.runner import (
    CATCH_UP_TRIGGER,
    StreamTrigger,
    get_last_batch_id,
    run_stream,
)

STANDINGS = Table(
    "standings",
    (
        Field("edition_year", "bigint"),
        Field("partname", "string"),
        Field("points", "bigint"),
        Field("total_votes", "bigint"),
    ),
    key=("edition_year", "partname"),
    partition_by="edition_year",
    hashed_by="partname",
    buckets=4,
)

LEADERBOARD = Table(
    "leaderboard",
    (
        Field("edition_year", "bigint"),
        Field("place", "int"),
        Field("partname", "string"),
        Field("points", "bigint"),
        Field("total_votes", "bigint"),
    ),
    key=("edition_year", "place"),
    partition_by="edition_year",
)

COUNTY_INCOME = Table(
    "county_income",
    (
        Field("edition_year", "bigint"),
        Field("countyid", "bigint"),
        Field("vote_rows", "bigint"),
        Field("totalincome", AMOUNT_TYPE),
    ),
    key=("edition_year", "countyid"),
)

# Holds partial counts: each micro-batch appends its own rows for the minutes it contains.
TRAFFIC_BY_MINUTE = Table(
    "traffic_by_minute",
    (
        Field("minute", "timestamp_ntz"),
        Field("votemode", "string"),
        Field("vote_rows", "bigint"),
        Field("scored_rows", "bigint"),
        Field("points", "bigint"),
    ),
)


def stream_wide_row_totals(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Keep the wide-row maps consistent with the warehouse's vote counts, and return the map entries as rows."""
    source = Source(spark, source_dir)
    store = Store(spark, store_dir)
    if store.has(WIDE_ROWS) and get_last_batch_id(store, WIDE_ROWS.name) < 0:
        raise ValueError(
            f"{store.path} holds migrated totals, and the stream would count their votes twice"
        )
    votes_df = (
        source.stream(VOTES, pace.batch_bytes)
        .filter(all_not_null("votemode"))
        .join(source.read(VIEWERS), "viewerid")
    )
    group_cols = ["edition_year", "partname", "votemode", "age_group", "category"]

    def count_votes(batch_df: DataFrame) -> DataFrame:
        return (
            filter_known_participants(
                batch_df.groupBy(*group_cols).agg(F.count("vote").alias("total_votes")),
                source,
            )
            .join(
                source.read(EDITION),
                F.col("edition_year") == F.col("edyear"),
                "left_semi",
            )
            .join(
                source.read(AGEGROUP),
                F.col("age_group") == F.col("age_groupid"),
                "left_semi",
            )
            .join(
                source.read(VIEWERCATEGORY),
                F.col("category") == F.col("catid"),
                "left_semi",
            )
            .selectExpr(
                "edition_year",
                "partname participant_name",
                "votemode vote_mode",
                "total_votes",
            )
        )

    def write_batch(batch_df: DataFrame) -> None:
        existing = RowsByKey(store, WIDE_ROWS, batch_df, WIDE_ROWS.key)
        store.write(
            existing.replaced_by(
                stage(
                    fold_cells(
                        sum_by_key(
                            [unfold_cells(existing.rows), batch_df], WIDE_CELLS.key
                        )
                    )
                )
            )
        )

    run_stream(
        WIDE_ROWS.name,
        votes_df.select(*group_cols, "vote"),
        store,
        write_batch,
        pace,
        count_votes,
    )
    return unfold_cells(store.read_or_empty(WIDE_ROWS))


def stream_leaderboard(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    places: int = 10,
) -> DataFrame:
    """Maintain and return each edition's top participants by points, breaking ties by name in ascending order.

    Totals are stored for all participants, so one can drop off the leaderboard and return. A micro-batch ranks only
    the current leaders and the participants it has votes for. Restarting with different `places` rebuilds every
    leaderboard.
    """
    source = Source(spark, source_dir)
    store = Store(spark, store_dir)
    totals_df = (
        source.stream(VOTES, pace.batch_bytes)
        .filter(all_not_null("vote", "edition_year"))
        .groupBy(*STANDINGS.key)
        .agg(F.sum("vote").alias("points"), F.count("*").alias("total_votes"))
    )

    def get_top_participants(standings_df: DataFrame) -> DataFrame:
        return top_per_group(
            standings_df, ["edition_year"], [F.desc("points"), "partname"], places
        )

    def write_batch(batch_df: DataFrame) -> None:
        updates_df = stage(filter_known_participants(batch_df, source))
        store.write(plan_upsert(store, STANDINGS, updates_df))
        store.write(
            Replace(
                LEADERBOARD,
                get_top_participants(_get_leaderboard_candidates(store, updates_df)),
                get_partition_values(LEADERBOARD, updates_df),
            )
        )

    if store.has(STANDINGS) and store.notes.get("places") != places:
        store.commit(
            Replace(LEADERBOARD, get_top_participants(store.read(STANDINGS))),
            places=places,
        )
    store.notes["places"] = places
    run_stream(LEADERBOARD.name, totals_df, store, write_batch, pace)
    return store.read_or_empty(LEADERBOARD)


def _get_leaderboard_candidates(store: Store, updates_df: DataFrame) -> DataFrame:
    """Return the standings of all participants who could be on a leaderboard after applying `updates_df`.

    An unchanged participant outside the leaderboard still ranks below everyone on it, unless a negative score has
    lowered a leader's total. Only then are the full standings for that edition read.
    """
    if not store.has(LEADERBOARD):
        return updates_df
    leaderboard_df = store.read(LEADERBOARD).select(STANDINGS.columns)
    key_cols = list(STANDINGS.key)
    candidates_df = upsert(leaderboard_df, updates_df, key_cols)
    updated_leaders_df = updates_df.join(
        leaderboard_df.select(*key_cols, F.col("points").alias("points_before")),
        key_cols,
    )
    if editions := get_partition_values(
        STANDINGS, updated_leaders_df.filter(F.col("points") < F.col("points_before"))
    ):
        needs_full_ranking = partition_filter(STANDINGS, editions)
        return candidates_df.filter(~needs_full_ranking).unionByName(
            store.read(STANDINGS).filter(needs_full_ranking)
        )
    return candidates_df


def stream_county_income(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    category: str = AUDIENCE,
    tariff: Tariff = TARIFF_BY_PERIOD,
) -> DataFrame:
    """Maintain and return the total charged to paying viewers by edition and county."""
    source = Source(spark, source_dir)
    store = Store(spark, store_dir)
    payers_df = read_viewers_in_category(source, category)
    votes_df = source.stream(VOTES, pace.batch_bytes).select(
        "viewerid", "edition_year", "votemode"
    )
    income = total_cost(
        unit_price("edition_year", "votemode", tariff), F.col("vote_rows")
    )

    def compute_income(batch_df: DataFrame) -> DataFrame:
        return (
            count_votes_by_payer_county(batch_df, payers_df)
            .withColumn("totalincome", income)
            .drop("votemode")
        )

    def write_batch(batch_df: DataFrame) -> None:
        store.write(
            Replace(
                COUNTY_INCOME,
                sum_by_key(
                    [store.read_or_empty(COUNTY_INCOME), batch_df], COUNTY_INCOME.key
                ),
            )
        )

    run_stream(
        COUNTY_INCOME.name,
        votes_df.filter(all_not_null("edition_year")),
        store,
        write_batch,
        pace,
        compute_income,
    )
    return store.read_or_empty(COUNTY_INCOME)


def stream_vote_traffic(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    pace: StreamTrigger = CATCH_UP_TRIGGER,
    window_minutes: int = 5,
) -> DataFrame:
    """Return the traffic for each vote mode in sliding windows that advance by one minute.

    The stream counts each vote once, in a one-minute tumbling window. The sliding windows are summed from those counts.
    """
    votes_df = (
        Source(spark, source_dir)
        .stream(VOTES, pace.batch_bytes)
        .select("votedate", "votemode", "vote")
    )
    store = Store(spark, store_dir)

    def aggregate_by_minute(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(
            F.window("votedate", "1 minute").start.alias("minute"), "votemode"
        ).agg(
            F.count("*").alias("vote_rows"),
            F.count("vote").alias("scored_rows"),
            F.sum(F.zeroifnull("vote")).alias("points"),
        )

    def write_batch(batch_df: DataFrame) -> None:
        store.write(Append(TRAFFIC_BY_MINUTE, batch_df))

    run_stream(
        TRAFFIC_BY_MINUTE.name, votes_df, store, write_batch, pace, aggregate_by_minute
    )
    window = F.window("minute", f"{window_minutes:d} minutes", "1 minute")
    windowed_df = (
        store.read_or_empty(TRAFFIC_BY_MINUTE)
        .withColumn("window_start", window.start)
        .drop("minute")
    )
    return sum_by_key([windowed_df], ["window_start", "votemode"])
