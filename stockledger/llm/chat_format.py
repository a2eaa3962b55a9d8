"""Formats conversations as training texts with a loss mask, and reads them back.

Everything is relational: the turns of a conversation are collected and sorted,
adjacent turns of one role are merged into a block, and marks and texts are
concatenated, all by Spark's own expressions.  A formatted conversation looks
like this, without the line breaks::

    <s>[SYS]Be brief.[/SYS]
    [INST]Hello[NEXT]Are you there?[/INST]
    [OUT]Yes.</s>

Turns of any other role stand in ``[ROLE]name[AS]...[/ROLE]``.  Where a text
itself contains one of these marks, a backslash goes in after its first
character, so a text can neither open nor close a turn, and reading removes just
that backslash again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opening and closing mark of each role's blocks.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")}
OTHER_OPENS, OTHER_TEXT, OTHER_CLOSES = "[ROLE]", "[AS]", "[/ROLE]"
START, NEXT = "<s>", "[NEXT]"

# What follows the first character of a mark.  Marks have "<" or "[" nowhere else,
# so a text and the mark beside it never form another mark.
_REST = r"(?:/?s>|/?(?:SYS|INST|ROLE)\]|(?:OUT|AS|NEXT)\])"
_EDGES = rf"(?<=[<\[]{_REST})|(?=[<\[]{_REST})"
_BLOCK_STARTS = r"(?=\[(?:SYS|INST|OUT|ROLE)\])"


def escape(text: Column) -> Column:
    """``text`` without marks; :func:`unescape` gives the text back."""
    return F.regexp_replace(text, rf"([<\[])(\\*{_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_REST})", "$1$2")


def _merged(turns: Column) -> Column:
    """Blocks of adjacent turns with one role: ``role`` and the array of their ``texts``."""
    n = F.size(turns)

    def role(at: Column) -> Column:
        return F.get(turns, at)["role"]

    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    ends = F.concat(F.slice(starts, 2, n), F.array(n))
    return F.zip_with(starts, ends, lambda a, b: F.struct(
        role(a).alias("role"), F.transform(F.slice(turns, a + 1, b - a), lambda t: t["text"]).alias("texts")))


def _pieces(block: Column) -> Column:
    """A block's marks and escaped texts in order; the assistant's texts bear loss."""
    role = block["role"]

    def piece(text: Column | str, loss: Column | None = None) -> Column:
        return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"),
                        (F.lit(False) if loss is None else loss).alias("loss"))

    opening = F.array(piece(OTHER_OPENS), piece(escape(role)), piece(OTHER_TEXT))
    closing = F.array(piece(OTHER_CLOSES))
    for name, (opens, closes) in MARKS.items():
        opening = F.when(role == name, F.array(piece(opens))).otherwise(opening)
        closing = F.when(role == name, F.array(piece(closes))).otherwise(closing)
    texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
        piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit(""))),
        piece(escape(text), role == "assistant"))))
    return F.concat(opening, texts, closing)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation, with the mask of what a model should learn.

    Reads ``conv_id, turn, role, text``; other columns are ignored.  Returns
    ``conv_id``, ``formatted`` and ``loss_mask``, the lengths in characters of
    the text's consecutive parts and whether each bears loss.  Turns are ordered by
    ``turn`` (missing ones first), then role and text; repeated rows are turns of
    their own.  A null role or text is an empty one, and rows without conv_id form
    one conversation.  A conversation is one value, so its turns meet in one row.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    blocks = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
              .select("conv_id", _merged(F.col("turns")).alias("blocks")))
    parts = blocks.select("conv_id", F.filter(
        F.flatten(F.transform("blocks", _pieces)), lambda p: p["text"] != "").alias("parts"))
    return parts.select(
        "conv_id",
        F.concat(F.lit(START), F.array_join(F.transform("parts", lambda p: p["text"]), "")).alias("formatted"),
        F.concat(F.array(F.struct(F.lit(len(START)).alias("chars"), F.lit(False).alias("loss"))),
                 F.transform("parts", lambda p: F.struct(F.char_length(p["text"]).alias("chars"),
                                                         p["loss"].alias("loss")))).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    def turns_of(block: Column) -> Column:
        name = F.substring_index(F.substring(block, len(OTHER_OPENS) + 1, F.char_length(block)), OTHER_TEXT, 1)
        role, opens, closes = unescape(name), F.char_length(name) + len(OTHER_OPENS + OTHER_TEXT), F.lit(
            len(OTHER_CLOSES))
        for known, marks in MARKS.items():
            own = F.startswith(block, F.lit(marks[0]))
            role = F.when(own, F.lit(known)).otherwise(role)
            opens, closes = (F.when(own, F.lit(len(mark))).otherwise(other)
                             for mark, other in zip(marks, (opens, closes)))
        body = F.substring(block, opens + 1, F.char_length(block) - opens - closes)
        return F.transform(F.split(body, r"\[NEXT\]", -1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(F.substring(formatted, len(START) + 1, F.char_length(formatted)), _BLOCK_STARTS, -1)
    return F.flatten(F.transform(blocks, turns_of))


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its parts.

    A mask whose lengths are not those of the text's parts is an error.
    """
    def learned(part: Column, run: Column) -> Column:
        fits = F.coalesce(F.char_length(part) == run["chars"], F.lit(False))
        return (F.when(~fits, F.raise_error(F.lit("loss mask does not fit its text")).cast("string"))
                .when(run["loss"], unescape(part)).otherwise(F.lit("")))

    parts = F.filter(F.split(formatted, _EDGES, -1), lambda part: part != "")
    return F.array_join(F.zip_with(parts, loss_mask, learned), "")
