"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds one row per event: a streamed ``delta`` adds text to a message, an ``edit``
replaces what the message holds so far, and a ``regenerate`` discards it and starts again
with its own text. The final messages are rendered with control strings around them:

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|end|>

Every control string starts with ``<|``. Inside roles and texts, ``<|`` becomes ``<\\|`` and
any longer run such as ``<\\|`` gains one more backslash, so a text can never hold a control
string and the exact text is restored by taking one backslash away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (place of the message in its conversation),
    ``seq`` (order of events), ``kind``, ``role`` and ``text``. Texts from the last edit or
    regeneration on are joined in order; earlier ones are dropped. A null text is empty, an
    unknown or null kind counts as a delta, and the role is that of the last event which
    names one. Events that tie in ``seq`` are taken by kind, then text.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        "seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("text", F.lit("")).alias("text"), "role")))
    restart = F.expr(f"array_max(transform(events, (e, i) -> IF(e.kind IN ('{EDIT}', '{REGENERATE}'), i + 1, 1)))")
    final = F.slice(F.col("events"), restart, F.size("events"))
    roles = F.filter("events.role", lambda r: r.isNotNull())
    return (events.groupBy("conv_id", "message").agg(ordered.alias("events"))
            .select("conv_id", "message", F.try_element_at(roles, F.lit(-1)).alias("role"),
                    F.array_join(final.getField("text"), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One training text per conversation, with the places that the loss covers.

    Columns: ``conv_id``, ``formatted`` and ``loss_spans``, an array of ``(start, length)`` in
    code points that covers the text of each assistant message. A null role is empty. A
    conversation is one training text, so its messages meet in one task.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    in_order = Window.partitionBy("conv_id").orderBy("message")
    turns = (messages.select("conv_id", "message", (F.col("role") == "assistant").alias("loss"),
                             head.alias("head"), escape(F.col("text")).alias("body"))
             .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(in_order)))
    span = F.when(F.col("loss"), F.struct((F.col("end") - len(END) - F.length("body")).cast("int").alias("start"),
                                          F.length("body").alias("length")))
    return (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("message", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
                 F.sort_array(F.collect_list(span)).alias("loss_spans"))
            .select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered text: an array of ``(role, text)``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """Digests of what rendered conversations hold, read back from the rendered text.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_sha256``
    covers the unescaped text under the loss spans, in order.
    """
    under_loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substr(F.col("formatted"), s.start + 1, s.length))), "")
    return (rendered.withColumn("turns", parse(F.col("formatted"))).withColumn("under_loss", under_loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("under_loss").cast("long").alias("loss_chars"),
                    F.sha2("under_loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def format_log(events: DataFrame) -> DataFrame:
    """Rendered conversations of an event log."""
    return render(fold_events(events))
