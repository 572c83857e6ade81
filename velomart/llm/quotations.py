"""Conversations rebuilt from messages that quote each other.

Mail and forum replies carry what they answer as quoted lines, one ``>`` for
each level.  Replies often quote only a part, so quotations and originals are
cut into passages: the whole, paragraphs, lines and sentences, and the whole
with the deeper levels it quotes.  Each quoted passage is looked up by hash for
the latest message before the reply that has it, and of the messages found, the
one that shares most passages is answered.  The links make trees, and each
message gets its conversation and its place in reply order, without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.common import stored

#: Quote marks at the start of a line, and attribution lines such as "On Monday, Ann wrote:".
MARKS = r"^(?:\s?>)+"
ATTRIBUTION = r"(?i)^\s*(?:on\b.{0,200}\bwrote|.{0,80}\bschrieb|le\b.{0,200}\ba écrit|.{0,200}\bescribió)\s*:\s*$"

#: Spans of time by which the uses of one passage are spread over tasks.
SPANS = 200
#: Share of a quotation's passages that the answered message must have.  Lines and sentences overlap, and either may be cut.
SHARE = 0.25


def _normalised(text: Column) -> Column:
    """Words in lower case, single spaces between."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def _at_level(level: Column) -> Column:
    """The lines of one level; where others stand between them, a blank line."""
    return F.array_join(F.transform("lines", lambda line: F.when(line["level"] == level, line["words"]).otherwise("")), "\n")


def _passages(outer: int) -> Column:
    """Hashes of the passages at level ``outer``, and of all of it with each number of deeper levels."""
    text = _at_level(F.lit(outer))
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n"), F.split(text, r"(?<=[.!?])\s+|\n\s*\n"))
    parts = F.array_distinct(F.filter(F.transform(parts, _normalised), lambda part: part != ""))
    levels = F.array_sort(F.array_distinct(F.filter("lines", lambda line: (line["level"] >= outer) & (F.trim(line["words"]) != ""))["level"]))
    nested = F.transform(levels, lambda level: F.concat_ws(" ", (level - outer).cast("string"), _normalised(_at_level(level))))
    more = F.slice(F.sequence(F.lit(1), F.size(nested) + 1), F.lit(2), F.greatest(F.size(nested) - 1, F.lit(0)))
    return F.concat(F.transform(parts, lambda part: F.xxhash64(part)), F.transform(more, lambda n: F.xxhash64(F.slice(nested, F.lit(1), n))))


def _parsed(messages: DataFrame) -> DataFrame:
    """Own text, its time span, and the passages that the message has and quotes."""
    bounds = [row[0] for row in messages.select("message_id").orderBy(F.xxhash64("message_id")).limit(SPANS).collect()]
    span = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col("message_id"))) if bounds else F.lit(0)
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda line: ~F.regexp_replace(line, MARKS, "").rlike(ATTRIBUTION))
    levels = F.transform(lines, lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, MARKS + r"\s?", "").alias("words")))
    own = F.array_join(F.filter("lines", lambda line: line["level"] == 0)["words"], "\n")
    parsed = messages.select("message_id", span.alias("span"), levels.alias("lines"))
    return parsed.select("message_id", "span", own.alias("own"), _passages(0).alias("said"), _passages(1).alias("quoted"))


def _latest_before(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``origin``: for each passage it quotes, the latest earlier message that has it."""
    said = parsed.select("message_id", "span", F.explode("said").alias("passage"))
    quoted = parsed.select("message_id", "span", F.explode("quoted").alias("passage"))
    uses = said.withColumn("origin", F.col("message_id")).unionByName(quoted.withColumn("origin", F.lit(None)))
    # A message's quotations come before its own words, so that it never answers itself.
    so_far = Window.partitionBy("passage", "span").orderBy("message_id", F.col("origin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = uses.withColumn("latest", F.max("origin").over(so_far)).where("origin is null").drop("origin")
    found = stored(found, "quoted-passages")
    # The rest look in earlier spans, where one message for each span is enough.
    rest = found.where("latest is null").drop("latest")
    last = said.groupBy("passage", F.col("span").alias("earlier")).agg(F.max("message_id").alias("last"))
    wanted = rest.select("passage", "span").distinct()
    before = wanted.join(last, "passage").where("earlier < span").groupBy("passage", "span").agg(F.max("last").alias("origin"))
    near = found.where("latest is not null").select("message_id", F.col("latest").alias("origin"))
    return near.union(rest.join(before, ["passage", "span"]).select("message_id", "origin")).distinct()


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id``, ``parent_id`` (the message it answers, or null) and ``text`` without quotes.

    Of messages that share equally many passages the latest before the reply is answered.
    """
    parsed = stored(_parsed(messages), "messages")
    pairs = _latest_before(parsed).join(parsed.select("message_id", "quoted"), "message_id")
    pairs = pairs.join(parsed.select(F.col("message_id").alias("origin"), "said"), "origin")
    pairs = pairs.withColumn("shared", F.size(F.array_intersect("quoted", "said"))).where(F.col("shared") >= SHARE * F.size("quoted"))
    parents = pairs.groupBy("message_id").agg(F.max(F.struct("shared", "origin"))["origin"].alias("parent_id"))
    return parsed.join(parents, "message_id", "left").select("message_id", "parent_id", F.trim("own").alias("text"))


def conversations(messages: DataFrame) -> DataFrame:
    """Every message with its ``conversation_id`` and ``depth`` in reply order, quotes removed.

    ``messages`` has ``message_id``, which rises with time, and ``text``.  A
    conversation is named by its first message; ordered by ``depth`` and
    ``message_id``, answers come after what they answer.  A message that quotes
    nothing known starts one.  Null and empty texts are messages without words.
    Rows with a null id are left out, and of rows that share an id one stays.
    """
    unique = messages.where("message_id is not null").groupBy("message_id").agg(F.max("text").alias("text"))
    links = stored(reply_links(unique), "reply-links")
    open_ends = links.select("message_id", F.col("parent_id").alias("above"), F.lit(1).cast("long").alias("steps")).where("above is not null")
    done = links.where("parent_id is null").select("message_id", F.col("message_id").alias("root"), F.lit(0).cast("long").alias("depth"))
    # Each round doubles how far up a message looks, so long conversations take few rounds.
    while not open_ends.isEmpty():
        ends = open_ends.join(done.select(F.col("message_id").alias("above"), "root", "depth"), "above", "left")
        ends = stored(ends, "reply-ends")
        found = ends.where("root is not null").select("message_id", "root", (F.col("steps") + F.col("depth")).alias("depth"))
        done = stored(done.union(found), "placed-messages")
        left = ends.where("root is null").select("message_id", "above", "steps")
        up = left.select(F.col("message_id").alias("above"), F.col("above").alias("higher"), F.col("steps").alias("more"))
        open_ends = stored(
            left.join(up, "above", "left").select(
                "message_id", F.coalesce("higher", "above").alias("above"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
            ),
            "open-replies",
        )
    return done.join(links, "message_id").select(F.col("root").alias("conversation_id"), "depth", "message_id", "parent_id", "text")
