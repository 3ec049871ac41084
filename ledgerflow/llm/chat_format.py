"""Training examples from conversations: each assistant reply with all turns before it as context."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Strings that this template or common others read as control marks; inside a text they are escaped.
CONTROL = (TURN, TEXT, "<|end|>", "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>",
           "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_INSIDE = r"([<\[])(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    """Break every control string with a backslash behind its first character; backslashes are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _INSIDE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def prefix_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                    text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """(conversation, example, context, reply): one row for every assistant turn, numbered by its position.

    ``context`` holds all turns before the reply, formatted, and the reply's
    header; ``reply`` is the only part to train on, with its end mark.  Turns
    behind the last reply form one more row, whose reply is null.  Turns of one
    number are ordered by role and text; null roles and texts count as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    speaker = F.coalesce(F.col(role), F.lit(""))
    ordered = turns.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), speaker.alias("role"), body.alias("text")).alias("t"))
    whole = ordered.groupBy(conversation).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = whole.select(
        conversation,
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).alias("heads"),
        F.transform("turns", lambda t: F.concat(escape(t["text"]), F.lit(END))).alias("bodies"),
        F.transform("turns", lambda t: t["role"] == trained_role).alias("trained"))
    places = F.filter(F.sequence(F.lit(1), F.size("trained")),
                      lambda i: F.element_at("trained", i) | (i == F.size("trained")))
    # Exploding positions, not texts, keeps a row no larger than its conversation.
    rows = whole.withColumn("example", F.explode(places))
    before = F.array_join(F.zip_with(F.slice("heads", 1, F.col("example") - 1),
                                     F.slice("bodies", 1, F.col("example") - 1), lambda h, b: F.concat(h, b)), "")
    head, last = F.element_at("heads", F.col("example")), F.element_at("bodies", F.col("example"))
    trained = F.element_at("trained", F.col("example"))
    return rows.select(
        conversation, "example",
        F.concat(before, head, F.when(trained, F.lit("")).otherwise(last)).alias("context"),
        F.when(trained, last).alias("reply"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    parts = F.split(formatted, re.escape(END))
    turns = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def read_reply(reply: Column) -> Column:
    """The text of a trained reply, without its end mark."""
    return unescape(F.substring_index(reply, END, 1))
