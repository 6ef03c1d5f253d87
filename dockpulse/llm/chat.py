"""Training examples from conversations: one for every assistant turn.

An example holds all turns before the reply as context; only the reply is
trained on.  Turns are marked with control strings, and what looks like one inside
a text is escaped so that it can be restored exactly.  Turns after the last reply,
and conversations without any, make a last example that trains nothing, so the
output holds every turn.

Only built-in column expressions are used.  Null texts and roles count as empty;
turns with equal numbers are ordered by role and text, and those without a number
come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
REPLIES = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, context, reply, closing)``, one per assistant turn of ``turns``.

    ``turn`` counts from 1 in the order of the conversation.  ``context``, ``reply``
    and ``closing`` joined are the formatted text; only ``reply`` is trained on, and it
    is null in an example that holds trailing turns.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    # A line break in a role would end it early, so it has a control string of its own.
    header = F.concat(F.lit(START), F.replace(escape(text("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    turn = F.struct("turn", text("role").alias("role"), text("text").alias("raw"), header.alias("header"), escape(text("text")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    closing = f"{END}\n"
    parts = whole.select("conv_id", F.transform("turns", lambda t: F.concat(t.header, t.text, F.lit(closing))).alias("parts"), F.posexplode("turns").alias("before", "own"))
    is_reply = F.col("own.role") == REPLIES
    examples = parts.filter(is_reply | (F.col("before") + 1 == F.size("parts")))
    return examples.select(
        "conv_id", (F.col("before") + 1).alias("turn"),
        F.concat(F.array_join(F.slice("parts", 1, F.col("before")), ""), F.col("own.header"), F.when(is_reply, "").otherwise(F.col("own.text"))).alias("context"),
        F.when(is_reply, F.col("own.text")).alias("reply"), F.lit(closing).alias("closing"),
    )


def read_turns(formatted: str | Column) -> Column:
    """Column ``array<struct<role, text>>``: the turns of a formatted text, unescaped."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")
    body = lambda part: F.substr(part, F.lit(len(START) + 1))
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(F.substring_index(body(part), "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(body(part), F.locate("\n", body(part)) + 1)).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its training examples hold: turns, trained text and size."""
    formatted = F.concat("context", F.coalesce("reply", F.lit("")), "closing")
    rows = examples.select("conv_id", "turn", unescape(F.col("reply")).alias("reply"), F.length(formatted).alias("chars"), formatted.alias("formatted"))
    last = rows.groupBy("conv_id").agg(
        F.max_by("formatted", "turn").alias("formatted"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("turn", "reply")))).alias("replies"),
    )
    read = last.select("conv_id", "formatted_chars", read_turns("formatted").alias("turns"), F.array_join("replies.reply", "").alias("trained"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long"),
    )
