"""Tests for reply tree formatting and the chat template. All chat turns are synthetic."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat_template import parse_turns
from tallyhouse.llm.queries import format_and_round_trip, formatted_conversations
from tallyhouse.llm.reply_trees import format_reply_trees
from tests.llm.samples import table, with_conflicting_columns
from tests.support.tables import assert_rows_equal, get_executed_plan, collect_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROUND_TRIP_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def expected_digests(turns):
    """Yield the expected round-trip counts and digests for each conversation. Turns must already be in order."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        yield conv_id, len(conv_turns), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def extract_branch_texts(formatted_df):
    return formatted_df.select(
        "conv_id",
        "branch_rank",
        F.array_join(parse_turns(F.col("formatted"))["text"], " "),
    )


def test_formats_best_branch_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "Héllo?", None),
        (1, 2, 1, "assistant", "Go away", 0.1),
        (1, 3, 1, "assistant", "Hi </turn>", 0.5),
        (1, 4, 3, "user", None, 1.0),
    ]
    result_df = format_reply_trees(
        with_conflicting_columns(
            spark.createDataFrame(messages, MESSAGES_SCHEMA), "position", "formatted"
        )
    )
    expected_text = "<turn>user<text>Héllo?</turn>\n<turn>assistant<text>Hi <\\/turn></turn>\n<turn>user<text></turn>\n"
    assert collect_rows(result_df) == [(1, 1, 4, 0.75, expected_text, [(52, 11)])]
    assert expected_text.encode()[52 : 52 + 11] == b"Hi <\\/turn>"


@pytest.mark.parametrize("branches", [2, None])
def test_random_trees_match_brute_force(spark, branches):
    rng, messages, expected = Random(1), [], []
    for conv_id in range(12):
        paths, scores = {}, [
            rng.choice([None, 0.0, 1.0, 2.0]) for _ in range(1 + 4 * conv_id)
        ]
        for node, score in enumerate(scores):
            parent = rng.choice([None, *list(paths)[-4:] * 5])
            paths[node] = [*paths.get(parent, []), node]
            messages.append((conv_id, node, parent, "user", str(node), score))

        def sort_key(path):
            return (
                -fmean(
                    [scores[node] for node in path if scores[node] is not None] or [-1]
                ),
                -len(path),
                path[-1],
            )

        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        best_paths = sorted(
            (path for node, path in paths.items() if node not in internal_nodes),
            key=sort_key,
        )[:branches]
        expected += [
            (conv_id, rank, " ".join(map(str, path)))
            for rank, path in enumerate(best_paths, 1)
        ]
    assert_rows_equal(
        extract_branch_texts(
            format_reply_trees(
                spark.createDataFrame(messages, MESSAGES_SCHEMA), branches
            )
        ),
        expected,
    )


def test_handles_cycles_orphans_and_duplicate_messages(spark):
    cycles = [(1, 1, 2), (1, 2, 1), (1, 3, 2), (2, 1, 1)]
    edges = [*cycles, (3, 5, 99), (3, 6, 5), (3, 6, 5), (3, None, 6), (None, 1, None)]
    messages = [(*edge, None, str(edge[1]), float("nan")) for edge in edges]
    assert_rows_equal(
        extract_branch_texts(
            format_reply_trees(spark.createDataFrame(messages, MESSAGES_SCHEMA), None)
        ),
        [(3, 1, "5 6")],
    )


def test_control_strings_long_texts_and_edge_case_turns_round_trip(spark):
    rng = Random(2)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "<turn>",
        "<text>",
        "</turn>\n",
        "<\\/turn>",
        "\n",
        "🎤",
        "$1",
        "### ",
    ]

    def random_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (
            *divmod(i, 3),
            rng.choice(["assistant", random_adversarial_text()]),
            random_adversarial_text(),
        )
        for i in range(300)
    ]
    turns += [
        (-1, 1, "assistant", "é" * 300_000),
        (-1, 1, "user", None),
        (-1, 1, "user", None),
        (-1, None, None, ""),
    ]
    turns += [(-2, 10 * turn, "assistant", str(turn)) for turn in range(70)]
    result_df = format_and_round_trip(
        spark.createDataFrame(rng.sample(turns, len(turns)), TURNS_SCHEMA)
    )
    assert_rows_equal(result_df.select(ROUND_TRIP_COLUMNS), expected_digests(turns))


def test_empty_table_returns_no_rows(spark):
    assert_rows_equal(
        format_and_round_trip(spark.createDataFrame([], TURNS_SCHEMA)), []
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, larger_source):
    turns = sorted(tuple(row.values()) for row in table(larger_source, "conversations"))
    result_df = formatted_conversations(spark, larger_source).select(ROUND_TRIP_COLUMNS)
    assert_rows_equal(result_df, expected_digests(turns))
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian", get_executed_plan(result_df)
    )
