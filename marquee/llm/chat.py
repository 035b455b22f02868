"""Conversations as training examples, one per assistant turn.

Each reply becomes an example of its own: all turns before it are the context and only the reply
is trained on. Turns are marked by control strings; where a text or role contains something like a
control string, a backslash is put into it, and taken out again on reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLIES = "assistant"


def escaped(text: Column) -> Column:
    """No control string is left: ``<|`` gets a backslash in the middle, and more where there are some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def one_line(role: Column) -> Column:
    """A role with its line breaks and backslashes written out."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def original_role(line: Column) -> Column:
    marked = F.replace(line, F.lit("\\\\"), F.lit("\x00"))
    return F.replace(F.replace(marked, F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``example`` (its place in the conversation, from 1), the formatted
    ``text``, and ``loss_start`` and ``loss_chars``, the span of the text that is trained on.
    Turns after the last reply, or a conversation without one, give an example with an empty span,
    so no turn is lost. Turns are ordered by ``turn`` (NULL first), equal ones by role and text;
    repeated rows all count. NULL roles and texts count as empty; NULL is a ``conv_id`` like any
    other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    head = F.concat(F.lit(START), escaped(one_line(F.col("role"))), F.lit("\n"))
    placed = said.select(
        "conv_id", "turn", "role", "text",
        head.alias("head"),
        escaped(F.col("text")).alias("body"),
        F.row_number().over(order).alias("example"),
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
    ).withColumn("formatted", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    context = F.array_join(F.collect_list("formatted").over(before), "")
    is_reply = F.col("role") == REPLIES
    return (
        placed.withColumn("context", context)
        .where(is_reply | F.col("last"))
        .select(
            "conv_id",
            "example",
            F.concat("context", "formatted").alias("text"),
            (F.length("context") + F.length("head")).cast("long").alias("loss_start"),
            F.when(is_reply, F.length("body")).otherwise(0).cast("long").alias("loss_chars"),
        )
    )


def turns_of(text: Column) -> Column:
    """The turns of a formatted example as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            original_role(unescaped(F.regexp_extract(p, r"^<\|im_start\|>([^\n]*)\n", 1))).alias("role"),
            unescaped(F.regexp_replace(p, r"^<\|im_start\|>[^\n]*\n", "")).alias("text"),
        ),
    )


def trained_text(examples: DataFrame) -> Column:
    """The text under the loss mask of an example."""
    return unescaped(F.substring(examples["text"], (examples["loss_start"] + 1).cast("int"), examples["loss_chars"].cast("int")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from them, to compare with its source.

    ``n_turns`` and ``turns_sha256`` cover all turns; ``loss_chars`` and ``loss_sha256`` the texts
    trained on, in order; ``formatted_chars`` is the length of all examples together.
    """
    read = examples.select("conv_id", "example", "text", trained_text(examples).alias("trained"))
    gathered = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    trained = F.array_join("trained.trained", "")
    turns = turns_of(F.col("whole"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return gathered.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
