"""Chat transcripts as training text, with typed content parts.

A turn is written as ``<|turn|>role<|text|>content<|end|>``. Content is a list
of parts: text is escaped, and an image, audio clip or document becomes a
placeholder such as ``<|image|>``, whose reference and number of model tokens
are kept beside the text. Strings that a chat template could take for its own
marks get a backslash after their first character, and backslashes are
doubled, so that reading back gives exactly the texts that went in. A backslash
between two texts of one turn breaks marks that only their join would make.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "array<struct<type: string, text: string, ref: string, tokens: long>>"
ATTACHMENTS = ("image", "audio", "document")
#: The first character of every control string: <| and the marks <s> </s> <<SYS>> <</SYS>> [INST] [/INST].
_MARK = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"


def escape(text: Column) -> Column:
    """Text without any control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _MARK, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _visit(part: Column) -> Column:
    """A part as it stands in the transcript; null parts and unknown types leave their text."""
    placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
    return F.when(part["type"].isin(*ATTACHMENTS), placeholder).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _content(parts: Column) -> Column:
    """A turn's parts as one text."""
    def joined(part: Column, i: Column) -> Column:
        after_text = (i > 0) & ~F.coalesce(F.get(parts, i - 1)["type"].isin(*ATTACHMENTS), F.lit(False))
        is_text = ~F.coalesce(part["type"].isin(*ATTACHMENTS), F.lit(False))
        # No mark goes on with a backslash, and two in a row would stand for one of the text.
        goes_on = F.coalesce(part["text"].rlike(r"^[^\\]"), F.lit(False))
        return F.concat(F.when(after_text & is_text & goes_on, "\\").otherwise(""), _visit(part))

    return F.array_join(F.transform(parts, joined), "")


def format_chats(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One transcript for each conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (of type
    PARTS); other columns are ignored. Returns ``conv_id``, ``formatted``,
    ``loss_spans`` (``start`` and ``end`` of the contents written by
    ``loss_role``, in characters, end exclusive), ``attachments`` (``type``,
    ``ref`` and ``tokens``, in the order of their placeholders) and
    ``attached_tokens``, their sum.

    Turns with the same number are ordered by role, then content; repeated
    rows are repeated turns. A null role or text is empty, a null list has no
    parts, a null token count is 0, and rows without a conv_id are one
    conversation.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), _content(parts).alias("content"),
        F.transform(F.filter(parts, lambda p: p["type"].isin(*ATTACHMENTS)),
                    lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))).alias("attached"))
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    turns = turns.withColumn("head", head).withColumn("piece", F.concat("head", "content", F.lit("<|end|>")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    start = F.col("at") + F.length("head")
    span = F.when(F.col("role") == loss_role, F.struct(start.alias("start"), (start + F.length("content")).alias("end")))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "piece", span.alias("span"), "attached"))).alias("turns"))
    attachments = F.flatten("turns.attached")
    return whole.select(
        "conv_id", F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda x: x.isNotNull()).alias("loss_spans"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, x: total + x["tokens"]).alias("attached_tokens"))


def read_turns(formatted: Column) -> Column:
    """The roles and contents (``role``, ``text``) that a transcript holds; placeholders stay in the text."""
    def turn(piece: Column) -> Column:
        sides = F.split(F.substring_index(piece, "<|turn|>", -1), r"<\|text\|>", -1)
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    pieces = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations (``conv_id``, ``turn``, ``role``, ``text``) and read them back.

    The digests are taken from the transcripts, so they equal those of the
    source texts only if formatting loses nothing.
    """
    text = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("tokens"))
    chats = format_chats(conversations.select("conv_id", "turn", "role", F.array(text).alias("parts")))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(F.expr(
        r"transform(loss_spans, x -> regexp_replace(substring(formatted, int(x.start) + 1, int(x.end - x.start)), r'\\(\\?)', '$1'))"), "").alias("loss"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
