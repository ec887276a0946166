"""Conversations from messages that quote each other.

Lines of a message that start with ``>`` are quotes; the number of signs is their level. Every line, without
its signs, in lower case and with single spaces, is a passage. A quoted passage is looked up among
the unquoted passages of earlier messages, and stands for the latest message that holds it. The message
that the nearest quote level points to, by most characters, is the one replied to. Replies then form
trees, and each tree is a conversation, told in order without its quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

SPAN = 1 << 16  # ids in one stretch of time
QUOTED = "^[ \\t]*>[> \\t]*"


def parse_lines(messages: DataFrame) -> DataFrame:
    """Every line of every message: message_id, level (0: own words), passage (a hash, null if blank), length."""
    lines = messages.select("message_id", F.explode(F.split("text", "\r?\n")).alias("line"))
    signs = F.regexp_extract("line", QUOTED, 0)
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", QUOTED, "")), "\\s+", " "))
    return lines.select("message_id", F.length(F.regexp_replace(signs, "[^>]", "")).alias("level"),
                        F.when(words != "", F.xxhash64(words)).alias("passage"), F.length(words).alias("length"))


def latest_before(quotes: DataFrame, own: DataFrame) -> DataFrame:
    """``quotes`` with ``source``, the latest earlier message that holds the passage itself.

    Time is cut into stretches of ids. Within a stretch, passages are followed in order; what earlier stretches
    hold comes from one row per passage and stretch. So even the most common passage is spread over many tasks.
    """
    stretch = F.floor(F.col("message_id") / SPAN)
    rows = own.select("message_id", "passage", F.lit(None).alias("level"), F.lit(None).alias("length")).distinct()
    rows = quotes.select("message_id", "passage", "level", "length").union(rows).withColumn("stretch", stretch)
    source = F.when(F.col("level").isNull(), F.col("message_id"))
    earlier = Window.partitionBy("passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("passage", "stretch").agg(F.max(source).alias("newest"))
              .select("passage", "stretch", F.max("newest").over(earlier).alias("older")))
    within = Window.partitionBy("passage", "stretch").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("newer", F.max(source).over(within)).where("level is not null").join(before, ["passage", "stretch"])
            .withColumn("source", F.coalesce("newer", "older")).where("source is not null").drop("newer", "older", "stretch"))


def reply_links(messages: DataFrame) -> DataFrame:
    """The message that each reply answers: message_id, parent_id."""
    lines = parse_lines(messages).where("passage is not null")
    found = latest_before(lines.where("level > 0"), lines.where("level = 0"))
    votes = found.groupBy("message_id", "source", "level").agg(F.sum("length").alias("length"))
    best = F.max_by("source", F.struct(-F.col("level"), "length", "source"))
    return votes.groupBy("message_id").agg(best.alias("parent_id"))


def own_words() -> Column:
    """The message without quoted lines and without the lines that introduce them."""
    rest = F.filter(F.split("text", "\r?\n"), lambda line: ~line.rlike(QUOTED) & ~line.rlike("^On .* wrote:\\s*$"))
    return F.trim(F.array_join(rest, "\n"))


def place_in_conversation(rows: DataFrame) -> DataFrame:
    """``rows`` with ``position`` from 0 in the order of message_id, numbered by stretches of time."""
    stretched = rows.withColumn("stretch", F.floor(F.col("message_id") / SPAN))
    keys = ["conversation_id", "stretch"]
    earlier = Window.partitionBy("conversation_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    shifts = stretched.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("message_id")) - 1
    return stretched.withColumn("place", place).join(shifts, keys).withColumn("position", F.col("place") + F.col("shift")).drop("place", "shift", "stretch")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages as conversations: message_id, parent_id, conversation_id, position, text (without quotes).

    ``messages`` has message_id, which rises with time, and text. ``conversation_id`` is the first message of the
    tree and parent_id is null for it, as for messages whose quotes match nothing. ``position`` follows
    time, so every reply comes after what it answers. A null text is an empty message. Rows without an id are
    left out, and rows that repeat an id count once, with the greatest text. Other columns are ignored.
    """
    once = stored(messages.where("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id"))
                  .agg(F.coalesce(F.max("text"), F.lit("")).alias("text")))
    links = stored(reply_links(once))
    trees = connected_components(links.select(F.col("message_id").alias("a"), F.col("parent_id").alias("b")))
    rows = (once.join(links, "message_id", "left").join(trees.withColumnRenamed("node", "message_id"), "message_id", "left")
            .select("message_id", "parent_id", F.coalesce("component", "message_id").alias("conversation_id"), own_words().alias("text")))
    return place_in_conversation(rows).select("message_id", "parent_id", "conversation_id", "position", "text")
