"""Test that warehouse jobs keep repeated long names and unaffected rows out of shuffles and output files."""

from pathlib import Path
from urllib.parse import urlparse
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import constraints, hot_keys, relational, table_changes
from tallyhouse.plans.models.scores import score_prediction
from tallyhouse.plans.quality import fact_audit
from tallyhouse.plans.warehouse import build, facts
from tallyhouse.plans.warehouse.corrections import fact_votes_reprice
from tallyhouse.schema.source import VOTE_FEED, VOTES
from tallyhouse.schema.warehouse import COUNTED_KEYS, FACT_VOTES
from tallyhouse.sources.extracts import Source
from tallyhouse.sources.staging import stage
from tallyhouse.sources.store import Replace, Store
from tests.support.failures import FORCE_SHUFFLE_SETTINGS
from tests.support.samples import parse_ts, make_small_contest
from tests.support.tables import (
    assert_rows_equal,
    collect_rows,
    settings,
    count_shuffled_bytes,
    count_shuffled_rows,
)


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        yield


def generate_votes(spark, num_rows, name_expr):
    """Generate votes one second apart from up to 1,000 viewers.

    `name_expr` is a SQL expression over `id` that produces the participant name.
    """
    return spark.range(0, num_rows, numPartitions=2).selectExpr(
        "id % 1000 viewerid",
        "timestamp_ntz'2023-05-27 20:00:00' + cast(id as interval second) votedate",
        "inline(array(('Web' as votemode, 1 as vote, 2023L as edition_year, false as merged)))",
        f"{name_expr} partname",
    )


@pytest.fixture
def viewers(spark):
    return spark.range(1000).selectExpr(
        "id viewerid", "1L age_group", "id % 2 county", "1L category"
    )


def test_count_votes_does_not_shuffle_long_names_per_vote(spark, viewers):
    votes_df = generate_votes(spark, 50_000, "sha2(string(id % 997), 512)")
    assert count_shuffled_bytes(facts.count_votes(votes_df, viewers)) < 40 * 50_000


def test_names_with_colliding_checksums_are_counted_separately(spark, viewers):
    assert crc32(b"plumless") == crc32(b"buckeroo") and crc32(b"codding") == crc32(
        b"gnu"
    )
    votes_df = generate_votes(
        spark,
        6,
        "array('plumless', 'buckeroo', 'gnu', 'buckeroo', null, 'plumless')[int(id)]",
    )
    participants_df = spark.sql(
        "from values ('plumless', 0), ('buckeroo', 1), ('codding', 0) t(partname, countyid)"
    )
    assert_rows_equal(
        facts.count_votes(votes_df, viewers, participants_df).select(
            "participantname", "totalvotes", "homevotes"
        ),
        [("plumless", 2, 1), ("buckeroo", 2, 2), ("gnu", 1, 0), (None, 1, 0)],
    )


@pytest.mark.parametrize("words", [1, 2**19], ids=["full bitmap", "sparse bitmap"])
def test_new_rows_are_deduplicated_without_full_shuffle(spark, monkeypatch, words):
    monkeypatch.setattr(relational, "_SIEVE_WORDS", words)
    store = Store(spark)
    votes_df = generate_votes(spark, 1000, "string(id)")
    store.write(Replace(COUNTED_KEYS, votes_df.filter("viewerid < 100")))
    duplicates_df = votes_df.filter("viewerid between 50 and 149").withColumn(
        "vote", F.lit(2)
    )
    incoming_df = duplicates_df.union(votes_df).withColumn(
        "viewerid", F.col("viewerid").cast("int")
    )
    new_df = table_changes.deduplicate_new_rows(
        store, COUNTED_KEYS, incoming_df, ["vote"]
    )
    assert_rows_equal(new_df, collect_rows(votes_df.filter("viewerid >= 100")))
    assert count_shuffled_rows(new_df) <= 150


@pytest.mark.parametrize("words", [1, 2**19], ids=["full bitmap", "sparse bitmap"])
def test_filter_valid_rows_matches_split_by_fault(
    spark, odd_source, monkeypatch, words
):
    monkeypatch.setattr(relational, "_SIEVE_WORDS", words)
    source = Source(spark, odd_source)
    valid_df, invalid_df = constraints.split_by_fault(
        constraints.with_fault(source.read(VOTE_FEED), VOTES, source)
    )
    expected = set(collect_rows(constraints.cast_to_schema(valid_df, VOTES)))
    assert expected and not invalid_df.isEmpty()
    assert (
        set(
            collect_rows(
                constraints.filter_valid_rows(source.read(VOTE_FEED), VOTES, source)
            )
        )
        == expected
    )


def test_rows_with_valid_foreign_keys_are_validated_without_shuffle(
    spark, small_source
):
    votes_df = generate_votes(spark, 5000, "if(id < 10, 'nobody', 'Bo')").withColumn(
        "viewerid", F.lit(1)
    )
    valid_df = constraints.filter_valid_rows(
        votes_df, VOTES, Source(spark, small_source)
    )
    assert valid_df.count() == 4990
    assert count_shuffled_rows(valid_df) < 100


@pytest.fixture
def groups(spark):
    """Return `FACT_VOTES` rows with eight groups for each of 1,000 long participant names."""
    return spark.range(0, 8000, numPartitions=2).selectExpr(
        "2023L editionyear",
        "sha2(string(id div 8), 512) participantname",
        "if(id % 2 = 0, 'Web', 'Phone') votemode",
        "1L viewercat",
        "id div 2 % 4 vieweragegrp",
        "inline(array((1L as totalvotes, 1L as countyid, 0.50 as voteincome, 1L as voterows)))",
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_join_on_fact_key_matches_plain_join_with_fewer_shuffled_bytes(groups, how):
    left_df = groups.filter("vieweragegrp > 0").select(*FACT_VOTES.key, "totalvotes")
    right_df = groups.filter("vieweragegrp < 3").select(*FACT_VOTES.key, "voterows")
    baseline_df = left_df.join(right_df, list(FACT_VOTES.key), how)
    joined_df = facts.join_on_fact_key(left_df, right_df, how)
    assert_rows_equal(joined_df, collect_rows(baseline_df))
    assert count_shuffled_bytes(joined_df) < 0.5 * count_shuffled_bytes(baseline_df)


@pytest.fixture(scope="module")
def crowded_warehouse(spark, make_source):
    """Return the path of a warehouse in which each of 500 viewers voted for a different participant."""
    contest = make_small_contest(
        participants=[(f"act {n}", 1) for n in range(500)],
        viewers=[(n, 1, 1, 2) for n in range(500)],
        votes=[
            (n, parse_ts("2023-05-27"), "Web", 1, 2023, f"act {n}") for n in range(500)
        ],
    )
    return build.rebuild_warehouse(
        Source(spark, make_source(**contest)), None, [FACT_VOTES]
    ).path


def test_delete_by_key_retains_unmatched_rows_without_shuffle(spark, groups):
    store = Store(spark)
    store.write(Replace(FACT_VOTES, groups))
    stored_df = store.read(FACT_VOTES)
    is_selected = F.col("participantname") < "1"
    lookup = table_changes.LargeRowsByKey(
        store,
        FACT_VOTES,
        stored_df.filter(is_selected).select(*facts.EDITION_PARTICIPANT_KEY),
    )
    assert_rows_equal(lookup.rows, collect_rows(stored_df.filter(is_selected)))
    assert_rows_equal(
        lookup.deleted().rows, collect_rows(stored_df.filter(~is_selected))
    )
    assert count_shuffled_rows(lookup.deleted().rows) < 200


def test_fact_audit_does_not_shuffle_names_per_group(groups):
    comparison_df = fact_audit._compare_fact_measures(
        FACT_VOTES, groups, groups.filter("vieweragegrp > 0")
    )
    assert_rows_equal(
        comparison_df.agg(F.sum("missing"), F.sum("extra"), F.sum("different")),
        [(0, 2000, 0)],
    )
    assert count_shuffled_bytes(comparison_df) < 50 * 14_000


def test_score_prediction_shuffles_latest_ballots_instead_of_all_votes(
    spark, make_source
):
    days = [parse_ts(f"2023-05-{day:02d}") for day in range(1, 31)]
    votes = [
        (n, day, "Web", 1 + n % 5, 2023, f"act {day.day % 7}")
        for n in range(100)
        for day in days
    ]
    predictions_df = score_prediction(
        spark, make_source(votes=[*votes, votes[-1]]), tolerance=0.1
    )
    assert_rows_equal(
        predictions_df.drop("predicted_score"),
        [(n, "act 2", 1 + n % 5) for n in (*range(100), 99)],
    )
    assert count_shuffled_rows(predictions_df) < len(votes) / 3


def test_filter_by_values_avoids_shuffling_unmatched_rows(spark):
    names_df = spark.range(100).selectExpr("string(id) partname")
    matched_df = relational.filter_by_values(
        generate_votes(spark, 20_000, "string(id % 2000)"), "partname", names_df
    )
    assert matched_df.count() == 1000
    assert count_shuffled_rows(matched_df) < 2000


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_stored_files_dictionary_encode_high_cardinality_names(spark):
    store = Store(spark)
    store.write(
        Replace(
            COUNTED_KEYS,
            generate_votes(
                spark, 200_000, "sha2(string(id div 2 % 20000), 512)"
            ).coalesce(1),
        )
    )
    assert (
        sum(file.stat().st_size for file in get_input_files(store.read(COUNTED_KEYS)))
        < 25 * 200_000
    )


def test_staged_tallies_are_smaller_than_plain_parquet(spark, viewers):
    votes_df = generate_votes(spark, 50_000, "sha2(string(id % 997), 256)").withColumn(
        "viewerid", F.hash("votedate") % 10**6
    )
    tallies_df, _ = facts.build_tallies_and_counts(votes_df, viewers, None)
    compact_bytes, plain_bytes = (
        sum(file.stat().st_size for file in get_input_files(df))
        for df in (tallies_df, stage(tallies_df))
    )
    assert compact_bytes < 0.8 * plain_bytes


def test_repricing_does_not_shuffle_names_per_group(spark, groups, tmp_path):
    store = Store(spark)
    store.commit(
        Replace(FACT_VOTES, groups),
        Replace(facts.get_quarantine_table(FACT_VOTES), groups.limit(0)),
    )
    comparison_df = fact_votes_reprice(spark, str(tmp_path), store.path)
    assert (
        comparison_df.filter(
            "old_voteincome = 0.5 and voteincome = 1 and income_change = 0.5"
        ).count()
        == 8000
    )
    assert count_shuffled_bytes(comparison_df) < 50 * 16_000


@pytest.mark.parametrize("count", [20_000, 60_000])
def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(hot_keys, "_TASK_ROWS", 1000)
    votes_df = generate_votes(spark, count, "string(id)")
    repartitioned_df = hot_keys.SkewAwareShuffle(votes_df, "partname").deal(
        votes_df, "viewerid"
    )
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == count and max(partition_sizes) < 1500


def test_county_fact_build_stages_only_groups_with_home_votes(
    spark, small_source, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        build, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    build.fact_county_votes_build(spark, small_source)
    (counts_df,) = staged_dfs
    assert counts_df.agg(F.min("homerows")).first()[0] > 0
