r"""Chat template formatting and parsing, using only built-in DataFrame functions.

A turn is rendered as `<turn>ROLE<text>TEXT</turn>` followed by a newline. Any of these three markers in a role or text
is escaped by adding a backslash after its `<`, even if it already has some: `</turn>` becomes `<\/turn>`, which becomes
`<\\/turn>`. Nothing else changes. This prevents marker injection, and removing one backslash restores the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.support.columns import evaluate_once, sanitize_text

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def format_turns(
    turns: DataFrame,
    key_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    loss_role: str = "assistant",
) -> DataFrame:
    """Aggregate turns into one conversation per key. Each turn needs a `role`, `text` and `position` unique in its key.

    Returns the `formatted` conversation and its loss mask, `loss_spans`: the zero-based `start` and the `length`, in
    UTF-8 bytes, of each escaped text from `loss_role`. A null role or text is treated as empty. `passthrough_cols` are
    preserved and must be constant within each key.
    """
    header = F.concat(F.lit(_OPEN), escape(sanitize_text("role")), F.lit(_TEXT))
    body = escape(sanitize_text())
    parts_df = turns.select(
        *key_cols,
        *passthrough_cols,
        "position",
        "role",
        header.alias("head"),
        body.alias("body"),
    )
    rendered_turn = F.concat("head", "body", F.lit(_CLOSE))
    body_length = F.octet_length("body")
    end_offset = F.sum(F.octet_length(rendered_turn)).over(
        Window.partitionBy(*key_cols).orderBy("position")
    )
    span = F.struct(
        (end_offset - len(_CLOSE) - body_length).cast("int").alias("start"),
        body_length.alias("length"),
    )
    rendered_df = parts_df.withColumns(
        {"written": rendered_turn, "span": F.when(F.col("role") == loss_role, span)}
    )
    return rendered_df.groupBy(*key_cols).agg(
        *(F.first(name).alias(name) for name in passthrough_cols),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "written")))["written"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(rendered_turn: Column) -> Column:
        role = F.substr(
            F.substring_index(rendered_turn, _TEXT, 1), F.lit(len(_OPEN) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(rendered_turn, _TEXT, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(formatted, _CLOSE), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(data.substr(span["start"] + 1, span["length"]).cast("string"))

    return evaluate_once(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")
