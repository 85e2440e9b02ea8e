"""Select conversations from reply trees with iterative self-joins, using only DataFrame functions.

Uses pointer jumping: every message starts with a pointer to its parent, and each self-join doubles the pointer distance
while accumulating scores, so a tree of depth d needs log2(d) joins to trace every root-to-leaf path. The best paths are
then expanded from the same pointers, longest jump first. No step materializes a path as an array or shuffles text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.chat_template import format_turns
from tallyhouse.llm.support.execution import stage
from tallyhouse.operators.relational import all_not_null, union_all

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "branch_rank"]
_BRANCH_COLUMNS = ["leaf_id", "branch_score"]


def format_reply_trees(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Format the top `max_branches` root-to-leaf paths per `conv_id` (all if None), each as one conversation.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored. Paths
    are ranked by mean score (ignoring null and NaN), then by descending length, then by leaf id. The result has
    `conv_id`, `branch_rank`, `leaf_id`, `branch_score` and the columns of `format_turns`.

    A message with a null or missing parent is a root. Messages with a null `conv_id` or `message_id` are dropped, as
    are those whose ancestors form a cycle and so have no root. Rows are deduplicated on those two ids, keeping the
    first by parent, score, role and text. Text is never truncated, so a conversation must fit in one row. Empty input
    gives empty output.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    first_row = F.min(F.struct("parent_id", score, "role", "text")).alias("first")
    deduplicated = stage(
        messages.filter(all_not_null(*_MESSAGE_KEY))
        .groupBy(_MESSAGE_KEY)
        .agg(first_row)
        .select(*_MESSAGE_KEY, "first.*")
    )
    paths, pointers = _trace_to_roots(deduplicated)

    parents = deduplicated.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    leaves = paths.join(parents, _MESSAGE_KEY, "left_anti").withColumn(
        "branch_score", F.try_divide("total", "scored")
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("branch_score"), F.desc("length"), "message_id"
    )
    ranked = leaves.withColumns(
        {
            "branch_rank": F.row_number().over(rank_window),
            "leaf_id": F.col("message_id"),
        }
    )
    top_branches = (
        ranked
        if max_branches is None
        else ranked.filter(F.col("branch_rank") <= max_branches)
    )

    path_nodes = _expand_paths(
        top_branches.select(
            *_BRANCH_KEY,
            *_BRANCH_COLUMNS,
            "message_id",
            F.col("length").alias("position"),
        ),
        pointers,
    )
    return format_turns(
        path_nodes.join(deduplicated, _MESSAGE_KEY), _BRANCH_KEY, _BRANCH_COLUMNS
    )


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to unscored messages that each reply to the previous one.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = turns.select(
        "conv_id", "role", "text", F.row_number().over(turn_window).alias("message_id")
    )
    parent_id = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.withColumns(
        {"parent_id": parent_id, "score": F.lit(None).cast("double")}
    )


def _trace_to_roots(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return a summary of each root-to-message path, and for each n a table of the `ancestor` 2^n levels up.

    A summary holds the path's `length`, its `total` score and the number of `scored` messages on it.
    """
    parent_lookup = messages.select(
        "conv_id",
        F.col("message_id").alias("parent_id"),
        F.col("message_id").alias("ancestor"),
    )
    paths = messages.join(parent_lookup, ["conv_id", "parent_id"], "left").select(
        *_MESSAGE_KEY,
        "ancestor",
        F.lit(1).cast("long").alias("length"),
        F.coalesce("score", F.lit(0.0)).alias("total"),
        F.col("score").isNotNull().cast("long").alias("scored"),
    )
    sum_columns = ("length", "total", "scored")
    resolved = []
    pointers = []
    unresolved_count = None
    while True:
        paths = stage(paths)
        resolved.append(paths.filter(F.col("ancestor").isNull()))
        unresolved = paths.filter(F.col("ancestor").isNotNull())
        # Depths are contiguous, so if no path reached its root in this iteration, the rest all lead into cycles.
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return union_all(resolved), pointers
        pointers.append(unresolved.select(*_MESSAGE_KEY, "ancestor"))
        ancestor_paths = union_all([*resolved, unresolved]).select(
            "conv_id",
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", *sum_columns).alias("above"),
        )
        paths = unresolved.join(ancestor_paths, ["conv_id", "ancestor"]).select(
            *_MESSAGE_KEY,
            "above.ancestor",
            *[(F.col(name) + F.col("above")[name]).alias(name) for name in sum_columns],
        )


def _expand_paths(path_nodes: DataFrame, pointers: list[DataFrame]) -> DataFrame:
    """Expand each path from its leaf's `position` and `message_id` into one row per position."""
    for level, ancestors in reversed(list(enumerate(pointers))):
        current_node = F.struct("message_id", "position")
        ancestor_node = F.struct(
            F.col("ancestor").alias("message_id"),
            (F.col("position") - 2**level).alias("position"),
        )
        expanded_nodes = F.when(
            F.col("ancestor").isNull(), F.array(current_node)
        ).otherwise(F.array(current_node, ancestor_node))
        path_nodes = path_nodes.join(ancestors, _MESSAGE_KEY, "left").select(
            *_BRANCH_KEY, *_BRANCH_COLUMNS, F.inline(expanded_nodes)
        )
    return path_nodes
