"""Chat conversations as training texts in which one reply counts.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trainable.  Users' and other turns stand between
``[INST]`` and ``[/INST]``, after their role; replies end with ``</s>``.  Where a
text has such a mark itself, a backslash breaks it, and backslashes are doubled,
so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"


def escaped(text: Column) -> Column:
    """The text with its backslashes doubled and its marks broken."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for mark in (OPEN, CLOSE, END):
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Return key, ``example``, ``text``, ``loss_start``, ``loss_chars`` and ``whole``: one row for each reply.

    ``example`` is the place of the last turn in the text, from 0; ``whole``
    marks the one example that holds all turns;
    ``loss_start`` counts code points from 0.  Turns come in the order of
    ``turn``, equal ones by role and text; repeated rows are turns too.  Null
    roles and texts count as empty, and a line end in a role becomes a space.
    Turns after the last reply make one more row, of which nothing is trainable.
    """
    who = F.replace(escaped(F.col(role)), F.lit("\n"), F.lit(" "))
    reply = F.coalesce(F.col(role) == "assistant", F.lit(False))
    said = F.when(reply, F.concat(escaped(F.col(text)), F.lit(END))).otherwise(
        F.concat(F.lit(OPEN), who, F.lit("\n"), escaped(F.col(text)), F.lit(CLOSE)))
    whole = turns.select(key, F.struct(F.col(turn).alias("at"), who.alias("who"), said.alias("said"), reply.alias("reply")).alias("one")).groupBy(
        key).agg(F.sort_array(F.collect_list("one")).alias("every"))
    rows = whole.select(key, "every", F.posexplode("every.reply").alias("example", "trainable")).where(
        F.col("trainable") | (F.col("example") == F.size("every") - 1))
    before = F.array_join(F.slice("every.said", F.lit(1), F.col("example")), "")
    whole_text = (F.col("example") == F.size("every") - 1).alias("whole")
    rows = rows.select(key, "example", "trainable", whole_text, before.alias("before"), F.get("every.said", F.col("example")).alias("last"))
    return rows.select(
        key, "example", F.concat("before", "last").alias("text"), F.char_length("before").alias("loss_start"),
        F.when(F.col("trainable"), F.char_length("last") - len(END)).otherwise(0).alias("loss_chars"), "whole")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    marks = [m.replace("[", r"\[") for m in (OPEN, CLOSE, END)]
    found = F.regexp_extract_all(text, F.lit(rf"(?s){marks[0]}.*?{marks[1]}|.*?{marks[2]}"), F.lit(0))

    def turn(said: Column) -> Column:
        inner = F.substring(said, F.lit(len(OPEN) + 1), F.char_length(said) - len(OPEN) - len(CLOSE))
        role = F.substring_index(inner, "\n", 1)
        own = F.substring(inner, F.char_length(role) + 2, F.char_length(inner))
        reply = F.substring(said, F.lit(1), F.char_length(said) - len(END))
        return F.when(said.startswith(OPEN), F.struct(unescaped(role).alias("role"), unescaped(own).alias("text"))).otherwise(
            F.struct(F.lit("assistant").alias("role"), unescaped(reply).alias("text")))

    return F.transform(found, turn)


def trainable(text: Column, start: Column, chars: Column) -> Column:
    """The reply that counts in an example."""
    return unescaped(F.substring(text, start + 1, chars))
