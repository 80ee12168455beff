"""Turn conversations with typed content parts into training text with a loss mask.

A turn's content is a list of parts: text, image, audio or document. Text is
escaped so that it can never be read as a control string; every other part
becomes a placeholder, in order, and its attachment is recorded with the number
of tokens it will expand to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


START, END = "<|im_start|>", "<|im_end|>"
PARTS = "array<struct<kind:string,text:string,ref:string,amount:double>>"
# Tokens that one unit of a part expands to: an image tile, a second of audio, a document page.
EXPANSION = {"image": 256, "audio": 25, "document": 512}


def text_part(text: Column) -> Column:
    """The content of a turn that is only text (null: empty)."""
    empty = F.lit(None)
    return F.array(
        F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"), empty.cast("string").alias("ref"), empty.cast("double").alias("amount"))
    )


def escape(text: Column) -> Column:
    """Break every ``<|`` in a text with a backslash; breaks that are there already gain one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _flatten(part: Column) -> Column:
    """One part as it stands in the formatted text."""
    return F.when(part["kind"].isin(list(EXPANSION)), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _tokens(part: Column) -> Column:
    """The number of tokens an attachment expands to; at least one unit counts."""
    unit = F.lit(0)
    for kind, tokens in EXPANSION.items():
        unit = F.when(part["kind"] == kind, tokens).otherwise(unit)
    return (unit * F.ceil(F.greatest(F.coalesce(part["amount"], F.lit(1.0)), F.lit(1.0)))).cast("bigint")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Format the rows (conv_id, turn, role, parts) of each conversation, in turn order.

    Returns ``conv_id``, ``formatted``, ``loss`` (start and length, in characters
    from 0, of each ``loss_role`` content) and ``attachments`` (kind, reference
    and expanded tokens, in the order of their placeholders). Parts of an
    unknown kind are read as text; null roles, parts and texts are empty; rows
    with equal turns are ordered by role and content, and repeated rows stay;
    rows without a conv_id form one conversation.
    """
    parts = F.coalesce(F.col("parts"), F.from_json(F.lit("[]"), PARTS))
    attachments = F.transform(
        F.filter(parts, lambda p: p["kind"].isin(list(EXPANSION))),
        lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _tokens(p).alias("n_tokens")),
    )
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col("role"), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _flatten), "").alias("content"),
        attachments.alias("attachments"),
    ).withColumn("head", F.concat(F.lit(START), _role_out(F.col("role")), F.lit("\n")))
    # Where each turn's content starts is a running sum over the turns before it; it also puts them in order.
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attachments").rowsBetween(Window.unboundedPreceding, 0)
    size, tail = F.char_length("content"), len(END) + 1
    start = (F.sum(F.char_length("head") + size + tail).over(so_far) - size - tail).cast("int")
    placed = rows.select("conv_id", F.struct(start.alias("start"), size.alias("length"), "role", "head", "content", "attachments").alias("t"))
    learned = F.filter("turns", lambda t: t["role"] == loss_role)
    return (
        placed.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END + "\n"))), "").alias("formatted"),
            F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"),
            F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")

    def turn(x: Column) -> Column:
        cut = F.instr(x, "\n")
        return F.struct(
            _role_in(F.substring(x, F.lit(1), cut - 1)).alias("role"),
            unescape(F.substring(x, cut + 1, F.char_length(x) - cut - len(END) - 1)).alias("text"),
        )

    return F.transform(pieces, turn)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from the text and its loss mask.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` the unescaped text under the loss mask, in order.
    """
    learned = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), ""
    )
    rows = formatted.select("conv_id", "formatted", "attachments", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return rows.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        F.size("attachments").cast("bigint").alias("n_attachments"),
    )
