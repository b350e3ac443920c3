"""Rebuild conversations from messages that quote each other.

Lines that start with ``>`` are quotations, one level per sign. What a message
quotes at a level is hashed, whole and by paragraph, line and sentence, and meets
the same passages of earlier messages of the thread. So each message finds what it
replies to, and the conversation can be read in reply order with the quotations
taken out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinodex.session import staged

#: Possessive, so that a line of any number of signs needs no deeper stack.
QUOTE = r"^((?:\s*+>)*+)"
ATTRIBUTION = r"^On .+ wrote:\s*$"
#: An attribution that a mail program broke before "wrote:" or before the address.
WRAPPED = r"(?m)^([> \t]*+On [^\r\n]*+)\r?\n[> \t]*+((?:<[^<>\s]*+>[ \t]*+)?wrote:)(?=[ \t\r]*+$)"
#: White space after a closing sign, but not after the number of a list item; nothing need follow a full-width sign.
SENTENCE_END = r"""(?<=[.!?…]["'”’)]{0,2})(?<!^\s{0,9}\d{1,3}\.)\s+|(?<=[。！？])"""


def passages(text: Column) -> Column:
    """The text, its paragraphs, lines and sentences, without regard to case and white space.

    A sentence may run over several lines or end with its line. Parts without a
    letter or digit don't count, but a whole text may be a mere sign.
    """
    paragraphs, lines = F.split(text, r"\n\s*\n"), F.split(text, r"\n")
    sentences = [F.flatten(F.transform(parts, lambda part: F.split(part, SENTENCE_END))) for parts in (paragraphs, lines)]
    parts = F.filter(F.concat(paragraphs, lines, *sentences), lambda part: part.rlike(r"[\p{L}\p{N}]"))
    plain = F.transform(F.concat(F.array(text), parts), lambda part: F.lower(F.regexp_replace(part, r"\s+", "")))
    return F.array_distinct(F.filter(plain, lambda part: part != ""))


def quote_levels(text: Column) -> Column:
    """Lines of a text as ``(level, line)``, quotation signs taken off."""
    return F.transform(
        F.split(F.regexp_replace(F.coalesce(text, F.lit("")), WRAPPED, "$1 $2"), r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), r"\s", "")).alias("level"),
            F.regexp_replace(line, QUOTE + " ?", "").alias("line"),
        ),
    )


def at_level(lines: Column, level: Column) -> Column:
    """The text of one quotation level, without lines that announce a quotation; level 0 is the message's own."""
    return F.btrim(F.array_join(F.transform(F.filter(lines, written_at(level)), lambda x: x["line"]), "\n"), F.lit(" \t\r\n"))


def spaced_at_level(lines: Column, level: Column) -> Column:
    """Like at_level, with empty lines in place of all others, so that they part paragraphs."""
    held = written_at(level)
    return F.array_join(F.transform(lines, lambda x: F.when(held(x), x["line"]).otherwise("")), "\n")


def written_at(level: Column) -> Callable[[Column], Column]:
    return lambda x: (x["level"] == level) & ~x["line"].rlike(ATTRIBUTION)


def linked_replies(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, reply_to, quote_level)`` without quotations in the text.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``reply_to`` is the
    turn that wrote what the message quotes at its lowest level found. The longest
    passage found there decides, so a stock phrase doesn't outweigh the rest; of
    several turns with that passage, it is the latest before the message. It is null
    for messages that quote nothing known. Null texts count as empty. Repeated
    rows stay, and are linked alike.
    """
    parsed = messages.select("conv_id", "turn", "role", quote_levels(F.col("text")).alias("lines"))
    own = parsed.select("conv_id", "turn", "role", at_level(F.col("lines"), F.lit(0)).alias("text"))
    held = (
        parsed.where("conv_id is not null and turn is not null")
        .select("conv_id", "turn", "lines", F.explode(F.array_distinct(F.transform("lines", lambda x: x["level"]))).alias("level"))
        .select("conv_id", "turn", "level", F.explode(passages(spaced_at_level(F.col("lines"), F.col("level")))).alias("passage"))
        .select("conv_id", "turn", "level", F.length("passage").alias("size"), F.unhex(F.sha2("passage", 256)).alias("passage"))
    )
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    links = staged(
        held.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
        .where("level > 0 and source is not null")
        .groupBy("conv_id", "turn")
        .agg(F.min_by(F.struct("level", "source"), F.struct("level", -F.col("size"), -F.col("source"))).alias("link")),
        "replies",
    )
    return (
        own.join(links, ["conv_id", "turn"], "left")
        .select("conv_id", "turn", "role", "text", F.col("link.source").alias("reply_to"), F.col("link.level").alias("quote_level"))
    )


def reply_order(replies: DataFrame) -> DataFrame:
    """Messages with ``root`` (the turn that began their exchange) and ``depth`` (replies since then).

    Reading a conversation by root, depth and turn puts every message after the one
    it answers. Each pass doubles how far back a message looks, until it sees the
    beginning.
    """
    far = staged(
        replies.where("conv_id is not null and turn is not null")
        .groupBy("conv_id", "turn")
        .agg(F.min(F.coalesce("reply_to", "turn")).alias("root"))
        .withColumn("depth", (F.col("root") != F.col("turn")).cast("long"))
        .withColumn("open", F.col("depth") > 0),
        "depths",
    )
    while not far.where("open").isEmpty():
        back = far.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("further"), F.col("depth").alias("more"))
        moved = far.where("open").join(back, ["conv_id", "root"])
        steps = moved.select("conv_id", "turn", F.col("further").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("open"))
        far = staged(far.where("not open").union(steps), "depths")
    return replies.join(far.drop("open"), ["conv_id", "turn"], "left").select(*replies.columns, "root", "depth")


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Conversations without quotations, each message with its place in reply order."""
    return reply_order(staged(linked_replies(messages), "linked"))
