"""Chat formatting: every assistant turn becomes a training example of its own, with all turns before it as context and
only that reply trainable.

The template is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line feed for each turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Make control strings in a text harmless: ``<|`` becomes ``<\|``, and one with backslashes gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role fills one line, so its line feeds are written as ``%0A`` and its percent signs as ``%25``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the formatted ``text`` and ``replies``, the code-point spans of the assistant texts.

    Turns are ordered by ``turn``, then by role and text; repeated rows are turns of their own.  A null text or role
    is empty, a null turn comes first and null conversation ids form one conversation.  A conversation is one training
    text, so one row holds it.  Only ``conv_id``, ``turn``, ``role`` and ``text`` are read.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("_t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_t")).alias("_turns"))

    def head(t: Column) -> Column:
        return F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))

    parts = ordered.select(
        "conv_id",
        F.transform(
            "_turns",
            lambda t: F.struct(
                F.concat(head(t), escape(t["text"]), F.lit(END)).alias("text"),
                F.char_length(head(t)).alias("head"),
                (t["role"] == TRAINED_ROLE).alias("trained"),
            ),
        ).alias("_parts"),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(s: Column, p: Column) -> Column:
        after = s["at"] + F.char_length(p["text"])
        span = F.struct((s["at"] + p["head"]).alias("start"), (after - len(END)).alias("end"))
        spans = F.when(p["trained"], F.array_append(s["spans"], span)).otherwise(s["spans"])
        return F.struct(after.alias("at"), spans.alias("spans"))

    return parts.select(
        "conv_id",
        F.array_join(F.col("_parts.text"), "").alias("text"),
        F.aggregate("_parts", start, add)["spans"].alias("replies"),
    )


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """Explode formatted conversations into training examples.

    One row per assistant turn: ``conv_id``, ``example`` (from 0), ``text`` (all turns up to and with that reply) and
    the code-point span ``loss_start`` to ``loss_end`` that is trained.  Turns after the last reply make one more
    example with an empty span, so that every conversation can be read back in full; leave it out of training with
    ``loss_end > loss_start``.  Texts are cut while rows stream by, never held together.
    """
    whole = F.char_length("text")
    last = F.element_at("replies", -1)["end"]
    tail = F.array(F.struct(whole.alias("start"), whole.alias("end")))
    ends = F.when((F.size("replies") > 0) & (last + len(END) == whole), F.col("replies")).otherwise(
        F.concat("replies", tail)
    )
    spans = conversations.select("conv_id", "text", F.posexplode(ends).alias("example", "_s"), F.size(ends).alias("_n"))
    upto = F.least(F.col("_s.end") + len(END), F.char_length("text"))
    return spans.select(
        "conv_id", "example", F.substring("text", F.lit(1), upto).alias("text"),
        F.col("_s.start").alias("loss_start"), F.col("_s.end").alias("loss_end"),
        (F.col("example") == F.col("_n") - 1).alias("last"),
    )


def read_examples(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples.

    One row per conversation: ``turns`` (roles and texts, unescaped), ``trained`` (the text under all loss spans, in
    order) and ``formatted_chars`` (code points of the longest example, which holds the whole conversation).
    """
    length = F.col("loss_end") - F.col("loss_start")
    part = F.struct("example", unescape(F.substring("text", F.col("loss_start") + 1, length)).alias("text"))
    whole = F.max(F.when(F.col("last"), F.col("text")))
    read = examples.groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("_p"), whole.alias("_text"))
    pieces = F.filter(F.split("_text", r"<\|im_start\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        line = F.locate("\n", piece)
        text = F.substring(piece, line + 1, F.char_length(piece) - line - len(END))
        role = unescape_role(F.substring(piece, F.lit(1), line - 1))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return read.select(
        "conv_id", F.transform(pieces, turn).alias("turns"), F.array_join(F.col("_p.text"), "").alias("trained"),
        F.char_length("_text").cast("long").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the examples back and digest what they say.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed for each
    turn), ``loss_chars`` and ``loss_sha256`` (the trained text) and ``formatted_chars``.
    """
    read = read_examples(prefix_examples(format_conversations(turns)))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
