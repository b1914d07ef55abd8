"""Chat turns written as training text, with typed content parts and a loss mask.

A turn's content is a list of typed parts.  Text goes in as it is; an image, audio clip or document becomes a numbered
placeholder, and its reference and the tokens it will expand to are recorded beside the text.  Turns are
marked by control strings, and the same strings inside a text are escaped, so no text can open or close a turn
and everything can be read back.

Turns follow their number, and ties the order of role and text; a null number comes first.  A null role or text
counts as empty, a part of unknown type as text.  A conversation becomes one row, so it must fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# What an attachment's size counts, and how many of it make one token.
UNITS_PER_TOKEN = {"image": 784.0, "audio": 0.04, "document": 0.002}  # pixels, seconds, pages
PARTS = "array<struct<type:string,text:string,reference:string,size:double>>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more into every ``<\\|`` that was there before."""
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit("<$1|"))


def text_parts(text: Column) -> Column:
    """A plain text as a content of one part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("size"))).cast(PARTS)


def is_attachment(part: Column) -> Column:
    return F.coalesce(part["type"].isin(*UNITS_PER_TOKEN), F.lit(False))


def attachments(parts: Column) -> Column:
    """The attached parts in order: type, reference and the tokens each expands to."""

    def tokens(part: Column) -> Column:
        units = F.coalesce(*[F.when(part["type"] == kind, F.lit(n)) for kind, n in UNITS_PER_TOKEN.items()])
        return F.ceil(F.coalesce(part["size"], F.lit(0.0)) / units).cast("long")

    return F.transform(
        F.filter(parts, is_attachment),
        lambda p: F.struct(p["type"].alias("type"), p["reference"].alias("reference"), tokens(p).alias("tokens")),
    )


def content(parts: Column) -> Column:
    """The parts as one text, attachments as placeholders that count from 0 within the turn.

    Neighbouring texts are joined before they are escaped, so that no control string can form where two of them meet.
    """

    def add(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), so_far["attached"].cast("string"), F.lit("|>"))
        attached = F.struct(
            F.concat(so_far["done"], escape(so_far["open"]), placeholder).alias("done"),
            F.lit("").alias("open"),
            (so_far["attached"] + 1).alias("attached"),
        )
        text = F.concat(so_far["open"], F.coalesce(part["text"], F.lit("")))
        return F.when(is_attachment(part), attached).otherwise(
            F.struct(so_far["done"].alias("done"), text.alias("open"), so_far["attached"].alias("attached"))
        )

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open"), F.lit(0).alias("attached"))
    return F.aggregate(parts, nothing, add, lambda end: F.concat(end["done"], escape(end["open"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``formatted`` is the text; ``loss_spans`` has the start (from 0) and length, in code points, of what
    the assistant says, which alone is trained on; ``attachments`` lists those of all turns in order.
    """
    blocks = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        content(F.coalesce("parts", F.array().cast(PARTS))).alias("content"),
        attachments(F.coalesce("parts", F.array().cast(PARTS))).alias("attachments"),
    ).withColumn("head", F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")))
    length = F.char_length("head") + F.char_length("content") + len(END) + 1
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = blocks.withColumn("begin", F.sum(length).over(so_far) - length)
    ordered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "head", "content", "role", "attachments"))).alias("blocks")
    )
    spans = F.transform(
        F.filter("blocks", lambda b: b["role"] == "assistant"),
        lambda b: F.struct(
            (b["begin"] + F.char_length(b["head"])).cast("int").alias("start"), F.char_length(b["content"]).alias("length")
        ),
    )
    return ordered.select(
        "conv_id",
        F.array_join(F.transform("blocks", lambda b: F.concat(b["head"], b["content"], F.lit(f"{END}\n"))), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.flatten(F.transform("blocks", lambda b: b["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """Role and text of each turn, read back from a formatted text."""
    after_mark = F.split(formatted, f"\\Q{START}\\E")

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        rest = F.char_length(role) + 2
        text = F.substring(block, rest, F.char_length(block) - rest - len(END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(after_mark, 2, F.greatest(F.size(after_mark) - 1, F.lit(0))), turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, joined without anything between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what is read back from the result, to prove that nothing is lost."""
    turns = conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts"))
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
