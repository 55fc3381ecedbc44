"""Chats of typed content parts as one training text each.

A turn holds parts: text, or an attachment such as an image, audio or a
document. Text is escaped so that nothing in it can look like a mark of the
template; attachments leave a placeholder and are listed in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "text"

# Roles whose text is learnt from.
LOSS_ROLES = ("assistant",)

TURN_END = "</turn>"

# Characters that marks are made of, and how they are written inside a text.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))

PART = "struct<type: string, text: string, ref: string, tokens: int>"


def escape(text: Column) -> Column:
    """The text without any character that marks are made of."""
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """A turn's parts when it has nothing but one text; null counts as empty."""
    nothing = F.lit(None)
    return F.array(F.struct(
        F.lit(TEXT).alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        nothing.alias("ref"), nothing.alias("tokens"))).cast(f"array<{PART}>")


def _flatten(part: Column) -> Column:
    """What a part puts into the text: its own text, or a placeholder by type."""
    return F.when(part["type"] == TEXT, escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(F.coalesce(part["type"], F.lit("unknown"))), F.lit("|>")))


def format_chats(
    turns: DataFrame,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    loss_roles: tuple[str, ...] = LOSS_ROLES,
) -> DataFrame:
    """Return ``key, formatted, loss, attachments, attached_tokens`` per chat.

    Each turn is written ``<role>content</turn>``. ``loss`` lists the spans to
    learn from as ``turn`` (from 0), ``start`` and ``end`` in that turn's text.
    ``attachments`` lists ``type, ref, tokens`` in the order of the placeholders;
    ``attached_tokens`` is how many tokens they expand to, null counts none.

    Turns with an equal number are ordered by role, then content, null first;
    repeated rows stay repeated. Null roles and contents are empty. Rows with a
    null key form one chat.
    """
    parts = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = F.transform(
        F.filter(parts, lambda p: ~p["type"].eqNullSafe(F.lit(TEXT))),
        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    rows = turns.select(
        F.col(key).alias("key"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.array_join(F.transform(parts, _flatten), "").alias("content"),
            attached.alias("attachments"),
        ).alias("turn"))
    chats = rows.groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    head = lambda t: F.concat(F.lit("<"), escape(t["role"]), F.lit(">"))
    written = F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(TURN_END)))
    spans = F.transform("turns", lambda t, i: F.struct(
        i.alias("turn"), F.length(head(t)).alias("start"),
        (F.length(head(t)) + F.length(t["content"])).alias("end"),
        t["role"].isin(*loss_roles).alias("learnt")))
    spans = F.transform(F.filter(spans, lambda s: s["learnt"]), lambda s: s.dropFields("learnt"))
    listed = F.flatten(F.transform("turns", lambda t: t["attachments"]))
    tokens = F.aggregate(listed, F.lit(0).cast("long"), lambda n, a: n + F.coalesce(a["tokens"], F.lit(0)))
    return chats.select(
        F.col("key").alias(key), F.array_join(written, "").alias("formatted"), spans.alias("loss"),
        listed.alias("attachments"), tokens.alias("attached_tokens"))


def _written_turns(formatted: Column) -> Column:
    return F.filter(F.split(formatted, TURN_END), lambda t: t != "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat as structs ``role, text``, placeholders as written."""

    def read(turn: Column) -> Column:
        end = F.locate(">", turn)
        return F.struct(
            unescape(F.substring(turn, F.lit(2), end - 2)).alias("role"),
            unescape(F.substring(turn, end + 1, F.length(turn))).alias("text"))

    return F.transform(_written_turns(formatted), read)


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """All text to learn from, joined in order."""
    turns = _written_turns(formatted)
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(F.get(turns, s["turn"]), s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format chats of ``conv_id, turn, role, text`` and sum up what the result reads as."""
    formatted = format_chats(turns.withColumn("parts", text_part(F.col("text"))))
    read = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
