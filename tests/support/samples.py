"""Three sample contest datasets as plain tuples. All names, votes and corrupt records are synthetic."""

import json
from datetime import datetime, timedelta
from random import Random

parse_ts = datetime.fromisoformat


def make_small_contest(**overrides):
    """Build an eight-vote dataset whose totals can be checked by hand. County names sort in the opposite order to their IDs."""
    tables = {
        "county": [(1, "Dublin"), (2, "Cork"), (3, "Galway")],
        "agegroup": [(1, "18-24"), (2, "25-34")],
        "viewercategory": [(1, "Jury"), (2, "Audience")],
        "edition": [(2021, "Host A"), (2022, "Host B"), (2023, "Host C")],
        "participants": [("Ann", 1), ("Bo", 2)],
        "viewers": [
            (1, 1, 1, 2),
            (2, 2, 2, 2),
            (3, 1, 1, 1),
            (4, 2, 3, 2),
            (5, 1, None, 2),
        ],
        "votes": [
            (1, parse_ts("2021-05-22 21:00:00"), "Phone", 5, 2021, "Ann"),
            (1, parse_ts("2021-05-22 21:00:00"), "Phone", 2, 2021, "Bo"),
            (3, parse_ts("2021-05-22 21:05:00"), "Phone", 4, 2021, "Ann"),
            (2, parse_ts("2021-05-22 21:10:00"), "Facebook", None, 2021, "Bo"),
            (4, parse_ts("2022-05-28 21:00:00"), "Web", 3, 2022, "Ann"),
            (1, parse_ts("2023-05-27 21:00:00"), "Instagram", 1, 2023, "Ann"),
            (4, parse_ts("2023-05-27 21:05:00"), "Web", 5, 2023, "Ann"),
            (5, parse_ts("2023-05-27 21:10:00"), "Web", 3, 2023, "Bo"),
        ],
    }
    return {**tables, **overrides}


FINAL = parse_ts("2021-05-22 21:00:00")
MINUTE_LATER = parse_ts("2021-05-22 21:01:00")
NEW_YEAR = parse_ts("2022-01-01 00:00:00")
SECOND_FINAL = parse_ts("2022-05-28 21:00:00")
THIRD_FINAL = parse_ts("2023-05-27 21:00:00")


def make_worked_example_contest():
    """Build a 14-vote dataset with ties, nulls, unmatched foreign keys and late votes, for hand-computed results."""
    return make_small_contest(
        county=[(1, "Dublin"), (2, "Cork"), (3, None)],
        participants=[("Ann", 1), ("Bo", 2), ("Cy", None), ("ann", 3)],
        viewers=[(1, 1, 1, 2), (2, 1, 1, 1), (3, 2, 2, 2), (4, None, None, 2)],
        votes=[
            (1, FINAL, "Phone", 5, 2021, "Ann"),
            (1, FINAL, "Phone", 3, 2021, "Bo"),
            (1, FINAL, "Phone", 3, 2021, "Cy"),
            (1, MINUTE_LATER, "Web", 1, 2021, "Ann"),
            (2, FINAL, "Phone", 3, 2021, "Ann"),
            (2, FINAL, "Phone", 4, 2021, "Bo"),
            (2, FINAL, "Phone", 3, 2021, "ann"),
            (3, NEW_YEAR, "Facebook", 2, 2021, "Bo"),
            (3, NEW_YEAR, "Facebook", None, 2021, "Ann"),
            (1, SECOND_FINAL, "Phone", 4, 2022, "Ann"),
            (4, THIRD_FINAL, None, 2, 2022, "Bo"),
            (9, THIRD_FINAL, "Web", 5, 2022, "Ann"),
            (3, THIRD_FINAL, "Web", 1, 2023, "Nobody"),
            (3, THIRD_FINAL, "Web", 1, None, "Bo"),
        ],
        participant_feed=[
            (1, MINUTE_LATER, "Ann", 3),
            *[(2, MINUTE_LATER, "Ann", 2)] * 2,
            (3, NEW_YEAR, "Ann", 2),
            (4, SECOND_FINAL, "Ann", None),
            (5, FINAL, "Cy", None),
            (6, FINAL, "bo", 1),
            (7, THIRD_FINAL, "Bo", 1),
        ],
        viewer_feed=[
            (1, FINAL, 3, '{"age_group": 1, "county": 1, "category": 2}'),
            (2, FINAL, 9, '{"age_group": 2, "note": {"a": 1, "a": 2}}'),
            (3, FINAL, 3, '{"county": 2, "county": 2}'),
        ],
        vote_feed=[
            make_vote_feed_row(1, partname="Ann"),
            make_vote_feed_row(2, partname="Ann", viewerid=3, vote=None),
            make_vote_feed_row(3, partname="ann"),
            make_vote_feed_row(4, partname="Cy", edition_year=None),
            make_vote_feed_row(5, vote=6),
            make_vote_feed_row(6, partname="Ann", vote=1),
        ],
    )


def make_vote_feed_row(feed_id, batch_id=1, **overrides):
    """Build a vote feed row with optional field overrides. The defaults are valid for the small contest."""
    fields = {
        "received_at": parse_ts("2023-05-27 22:00:05"),
        "viewerid": 2,
        "votedate": "2023-05-27 22:00:00",
        "votemode": "Web",
        "vote": 4,
        "edition_year": 2023,
        "partname": "Bo",
    }
    return (feed_id, batch_id, *{**fields, **overrides}.values())


NAMES = [
    *("Ann", "Ann ", "ann", "", "A:B", 'O\'Neil, "Oz"', "two\nlines", "back\\slash"),
    *(
        "Élan",
        "ﬁn",
        "🎤 Mic",
        "🎤" * 50,
        "x" * 51,
        "y" * 101,
        "z" * 256,
        "padded" + " " * 60,
    ),
]
MODES = ["Phone", "Facebook", "Instagram", "Web"] * 6 + [
    None,
    "",
    "Web ",
    "web",
    "WhatsApp",
    "Carrier pigeon",
]
SCORES = [1, 2, 3, 4, 5] * 5 + [None, None, None, 0, -2, 9]
YEARS = [2021, 2023] * 5 + [2020, 2022, 2022, 2024, 2031, None]
VIEWER_IDS = [-7, 0, *range(1, 28), 2**40]

# With OFFSETS applied, the first crosses the Unix epoch and the second falls into a DST gap in some time zones.
SHOW_TIMES = [
    parse_ts("1969-12-31 23:50:00"),
    parse_ts("2021-03-14 01:55:00"),
    parse_ts("2021-12-31 23:55:00"),
    parse_ts("2023-11-05 01:30:00"),
]
OFFSETS = [
    0,
    0,
    0.5,
    1,
    59.999999,
    60,
    299,
    300,
    600,
    600.000001,
    1200,
    1200.000002,
    3600,
    3600.000001,
]

BAD_DATES = [
    *(
        None,
        "",
        "soon",
        "2023-02-29 10:00:00",
        "2023-5-7 21:00:00",
        "2023-05-27T21:00:00",
        "2023-05-27 24:00:00",
    ),
    *(
        "2023-05-27 21:00:60",
        " 2023-05-27 21:00:00",
        "2023-05-27 21:00:00\n",
        "2023-05-27 21:00:00.5",
        "2023-05-27",
    ),
    "0000-01-01 00:00:00",
]
BAD_BODIES = [
    *(
        None,
        "",
        "null",
        "7",
        '[{"county": 1}]',
        '{"county": 1',
        '{"county": 1} and more',
        "{'county': 1}",
    ),
    *(
        '{"county": "1"}',
        '{"county": 1.0}',
        '{"county": true}',
        '{"county": [1]}',
        '{"county": 9223372036854775808}',
    ),
]


def make_edge_case_contest(seed=1):
    """Build a random dataset from small pools of edge-case values, so that ties, key collisions and nulls are common."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(SHOW_TIMES) + timedelta(seconds=choice(OFFSETS))

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    county_ids = [1, 1, 1, 2, 3, 4, 5, 6, 9, None]
    age_group_ids = [1, 1, 2, 3, 4, 9, None]
    category_ids = [1, 2, 2, 2, 2, 3, 4, 9, None]
    voter_ids = [*VIEWER_IDS, 99]
    names = [*NAMES, "Nobody"]

    ballots = {
        (choice(voter_ids), random_timestamp()): rng.sample(
            names, choice([1, 1, 2, 3, 4, 9])
        )
        for _ in range(400)
    }
    ballots |= {
        (3, SHOW_TIMES[2] + timedelta(seconds=6.5 * step)): ["Ann"]
        for step in range(60)
    }
    votes = [
        (*ballot, choice(MODES), choice(SCORES), choice(YEARS), name)
        for ballot in ballots
        for name in ballots[ballot]
    ]
    for day, colluding_ids in enumerate([(5, 9), (9, 2), (2, 14, 99), (20, 21)]):
        voted_at = parse_ts("2022-06-01") + timedelta(days=day)
        votes += [
            (viewer_id, voted_at, choice(MODES), 5, 2022, name)
            for viewer_id in colluding_ids
            for name in NAMES[:3]
        ]

    def random_vote_feed_row(feed_id):
        voted_at = random_timestamp().replace(microsecond=0)
        received_at = voted_at + choice([1, 1, 1, -1]) * timedelta(
            seconds=choice(OFFSETS)
        )
        raw_date = choice(BAD_DATES) if rng.random() < 0.1 else str(voted_at)
        viewer_id = choice([*VIEWER_IDS[:4] * 6, 99, None])
        name = choice([*NAMES[:3] * 12, *names, None])
        return (
            feed_id,
            rng.randrange(300),
            received_at,
            viewer_id,
            raw_date,
            choice(MODES),
            choice(SCORES),
            choice(YEARS),
            name,
        )

    def random_json_body():
        fields = {
            "age_group": choice(age_group_ids),
            "county": choice(county_ids),
            "category": choice(category_ids),
        }
        fields |= {"Category": 3, "note": {"category": "x"}}
        return (
            choice(BAD_BODIES)
            if rng.random() < 0.25
            else json.dumps(dict(rng.sample(list(fields.items()), 3)))
        )

    row_keys = [
        (year, name) for year in (2012, 2021, 2023) for name in rng.sample(names, 8)
    ]
    map_keys = ["Phone", "Postal", "phone", "Web", "Facebook", "Instagram", ""]
    vote_ids = [
        f"{year}:vote:{name}:{initial}"
        for year, name in row_keys
        for initial in rng.sample("PWFI", 2)
    ]
    fact_ids = [f"{year}:fact:{name}" for year, name in row_keys] + ["no year"]

    def random_document(doc_id, doc_type):
        references = choice(
            [
                None,
                [],
                *[rng.choices([*vote_ids, *fact_ids[:3], "lost", None], k=4)] * 6,
            ]
        )
        payload = {
            "edition_year": choice([2012, 2021, None]),
            "participant_name": choice([*names, None]),
            "vote_mode": choice(["Web", "Phone", "SMS", None]),
            "total_votes": choice([0, 3, 8, None]),
            "votes": references and [*references, *choice([[], references[:1]])],
        }
        return (
            doc_id,
            choice([doc_type] * 8 + [doc_type.title(), None]),
            choice([payload] * 9 + [None]),
        )

    return {
        "agegroup": [(1, "young"), (2, "old"), (3, "old"), (4, None)],
        "county": [
            (1, "Vale"),
            (2, "Vale"),
            (3, "VALE"),
            (4, None),
            (5, "Árd"),
            (6, "c" * 51),
            (7, "Unused"),
        ],
        "edition": [
            (2020, "Host"),
            (2021, "Host"),
            (2022, "h" * 256),
            (2023, "h" * 101),
            (2024, ""),
            (2025, "Host"),
        ],
        "viewercategory": [(1, "Jury"), (2, "Audience"), (3, None), (4, "audience")],
        "participants": [(name, choice(county_ids)) for name in [*NAMES, "Unheard"]],
        "viewers": [
            (viewer_id, choice(age_group_ids), choice(county_ids), choice(category_ids))
            for viewer_id in [*VIEWER_IDS, 50]
        ],
        "votes": rng.sample(votes, len(votes)),
        "vote_feed": add_duplicates_and_shuffle(
            [random_vote_feed_row(feed_id) for feed_id in range(0, 1500, 3)]
        ),
        "viewer_feed": add_duplicates_and_shuffle(
            [
                (
                    feed_id,
                    random_timestamp(),
                    choice([*VIEWER_IDS[:8], *range(100, 115), None]),
                    random_json_body(),
                )
                for feed_id in range(160)
            ]
        ),
        "participant_feed": add_duplicates_and_shuffle(
            [
                (
                    feed_id,
                    random_timestamp(),
                    choice([*names[:9] * 2, "Nobody", None]),
                    choice(county_ids),
                )
                for feed_id in range(120)
            ]
        ),
        "wide_cells": [
            (*row_key, mode, rng.randrange(8))
            for row_key in row_keys
            for mode in rng.sample(map_keys, 4)
        ],
        "doc_store": [random_document(doc_id, "vote") for doc_id in vote_ids]
        + [random_document(doc_id, "fact") for doc_id in fact_ids],
    }
