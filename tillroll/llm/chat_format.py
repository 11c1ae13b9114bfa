"""Rebuilding conversations from event logs and rendering them for chat training.

A log holds what a chat service recorded: whole messages, streamed pieces,
edits and regenerated answers.  Folding the events in order gives the final
messages, which are then rendered in one template with a loss mask over the
assistant's words.  All of it is DataFrame expressions and windows over the
events of one conversation, sorted by sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Texts cannot spell control strings: each ``<``, backslashes, ``|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, place, role, text) of a log of events.

    ``events`` has conv_id, seq, message_id, kind, role and text.  Kinds:

    - ``message``: a whole message.  With a null message_id it stands alone.
    - ``delta``: a piece appended to its message.
    - ``edit``: replaces what its message said so far; later deltas append.
    - ``regenerate``: like an edit, and also drops the messages that had
      begun after this one, since they answered the old text.

    A message stands where its first event stood and has that event's role.
    Events without seq come last; those with equal seq are taken by message_id, kind, role and text; null
    texts and roles are empty; a null kind counts as ``message``.  Rows with
    a null conv_id form one conversation.  An empty log has no messages.
    """
    log = events.select(
        "conv_id",
        "seq",
        "message_id",
        F.coalesce("kind", F.lit("message")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("seq"), "message_id", "kind", "role", "text")
    log = log.withColumn("place", F.row_number().over(in_order))
    alone = F.when(F.col("message_id").isNull(), F.col("place"))
    message = Window.partitionBy("conv_id", "message_id", "alone")
    restarts = F.when(F.col("kind").isin("edit", "regenerate"), F.col("place"))
    log = log.withColumn("alone", alone).select(
        "*",
        F.min("place").over(message).alias("first"),
        F.coalesce(F.max(restarts).over(message), F.lit(0)).alias("restart"),
    )
    later = Window.partitionBy("conv_id").orderBy("place").rowsBetween(1, Window.unboundedFollowing)
    regenerated = F.min(F.when(F.col("kind") == "regenerate", F.col("first"))).over(later)
    log = log.withColumn("dropped", (F.col("place") == F.col("first")) & (regenerated < F.col("first")))
    pieces = F.array_sort(
        F.collect_list(F.when(F.col("place") >= F.col("restart"), F.struct("place", "text")))
    )
    return (
        log.groupBy("conv_id", "first")
        .agg(
            F.max(F.when(F.col("place") == F.col("first"), F.col("role"))).alias("role"),
            F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"),
            F.bool_or(F.coalesce("dropped", F.lit(False))).alias("dropped"),
        )
        .where(~F.col("dropped"))
        .select("conv_id", F.col("first").alias("place"), "role", "text")
    )


def render_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: its ``formatted`` text and the ``loss`` spans to learn from.

    Each message reads START role MIDDLE text END, with role and text
    escaped, so the output can be split back into the same messages.  ``loss``
    lists (start, length) in code points, over the texts whose role is
    ``learn_from``, without the marks around them.
    """
    marked = messages.select(
        "conv_id",
        "place",
        F.concat(F.lit(START), escape(F.col("role")), F.lit(MIDDLE)).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == learn_from).alias("learn"),
    )
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("body") + F.lit(len(END))
    start = F.coalesce(F.sum(length).over(before), F.lit(0)) + F.length("head")
    turn = F.struct(
        "place",
        F.concat("head", "body", F.lit(END)).alias("turn"),
        F.when(F.col("learn"), F.struct(F.col("start"), F.length("body").cast("bigint").alias("length"))).alias("span"),
    )
    return (
        marked.withColumn("start", start)
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
            F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, unescaped."""
    marked = F.split(formatted, r"<\|im_start\|>")

    def turn(marks: Column) -> Column:
        halves = F.split(marks, r"<\|im_sep\|>")
        body = F.get(halves, F.lit(1))
        return F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"),
            unescape(F.substring(body, F.lit(1), F.length(body) - len(END))).alias("text"),
        )

    return F.transform(F.slice(marked, F.lit(2), F.size(marked)), turn)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined with nothing between."""
    parts = F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))
    return F.array_join(parts, "")
