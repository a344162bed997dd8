"""Training examples from conversations, one for each assistant turn.

An example holds all turns up to one reply, and only that reply is trained on.
Turns that no reply follows are kept as a last example without a target, so
the examples together hold the whole conversation.

    <s>[INST] question [/INST] reply</s>

``<s>`` opens a turn, ``[INST]`` and ``[/INST]`` enclose what is not a reply,
with the role after ``[INST]`` unless it is ``user``.  In texts, the characters
``<``, ``[`` and ``\\`` get a backslash before them, so no text can hold a mark,
and removing the backslashes restores it.

As each reply repeats its context, the output of a conversation grows with the
square of its turns.

Defined results: a null text counts as empty, a null role as ``user``.  Rows
are ordered by turn, then role and text; repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    """The text with a backslash before each character that begins a mark."""
    return F.regexp_replace(text, r"([\\<\[])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, example, text, target_start, target_end): the reply to train on lies
    between the two positions in code points; both are null without a reply."""
    role, text = F.coalesce(role_col, F.lit("user")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("id").orderBy("turn", "role", "text")
    # A reply closes an example, so the number of replies before a turn names its example.
    numbered = rows.withColumns({
        "n": F.row_number().over(in_order),
        "example": F.coalesce(F.count_if(F.col("role") == "assistant").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    })
    named = F.replace(F.replace("role", F.lit("\\"), F.lit("\\0")), F.lit("["), F.lit("\\1"))
    prefix = F.when(F.col("role") == "user", "").otherwise(F.concat(F.lit("{"), named, F.lit("[}")))
    marked = F.when(F.col("role") == "assistant", F.concat(F.lit("<s>"), escape(F.col("text")), F.lit("</s>"))).otherwise(
        F.concat(F.lit("<s>[INST]"), prefix, F.lit(" "), escape(F.col("text")), F.lit(" [/INST]</s>"))
    )
    parts = numbered.select("id", "example", "n", marked.alias("part"), (F.col("role") == "assistant").alias("reply"))
    grouped = parts.groupBy("id", "example").agg(F.sort_array(F.collect_list(F.struct("n", "part", "reply"))).alias("p"))
    segments = grouped.select("id", "example", F.array_join(F.col("p")["part"], "").alias("segment"), F.element_at("p", -1).alias("last"))
    so_far = Window.partitionBy("id").orderBy("example")
    examples = segments.select("id", "example", F.array_join(F.collect_list("segment").over(so_far), "").alias("text"), "last")
    size = F.char_length("text")
    return examples.select(
        F.col("id").alias(id_col), "example", "text",
        F.when(F.col("last.reply"), size - F.char_length("last.part") + len("<s>")).alias("target_start"),
        F.when(F.col("last.reply"), size - len("</s>")).alias("target_end"),
    )


def read_turns(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The conversations back from their examples: (id, turns, targets, formatted_chars),
    ``turns`` in order as (role, text), and ``targets`` the texts trained on."""
    target = F.when(F.col("target_start").isNotNull(), F.struct("example", F.substring("text", F.col("target_start") + 1, F.col("target_end") - F.col("target_start")).alias("text")))
    whole = examples.groupBy(id_col).agg(
        F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(target)).alias("targets"), F.sum(F.char_length("text")).alias("formatted_chars")
    )
    # In a text every "<" follows a backslash, so only the marks between turns match.
    pieces = F.split(F.expr("substring(text, 4, char_length(text) - 7)"), "</s><s>")

    def turn(p: Column) -> Column:
        inner = F.substr(p, F.lit(7), F.char_length(p) - 14)
        at = F.when(inner.startswith("{"), F.instr(inner, "[}") + 2).otherwise(1)
        named = F.replace(F.replace(F.substr(inner, F.lit(2), at - 4), F.lit("\\1"), F.lit("[")), F.lit("\\0"), F.lit("\\"))
        reply = ~p.startswith("[INST]")
        role = F.when(reply, "assistant").when(inner.startswith("{"), named).otherwise("user")
        return F.struct(role.alias("role"), unescape(F.when(reply, p).otherwise(F.substr(inner, at + 1))).alias("text"))

    return whole.select(id_col, F.transform(pieces, turn).alias("turns"), F.transform("targets", lambda t: unescape(t["text"])).alias("targets"), "formatted_chars")
