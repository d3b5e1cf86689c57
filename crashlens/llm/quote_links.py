"""Conversations rebuilt from messages that quote each other.

Replies in a mail or forum archive repeat what they answer behind ``>`` marks,
once more for every earlier reply. Quotes are normalised, hashed and joined to the
messages that wrote them: as a whole and paragraph by paragraph, where greetings and
signatures count little as many messages have them. The links give every message
its place in a conversation, and the quotes themselves are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.sets import join_group_values
from crashlens.sources.tables import stored

#: The marks before a line, such as ``> >``; each mark is one level.
MARKS = r"^(?:[ ]{0,3}>)*"
TEMPLATE = "<|%s|>\n%s\n"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), " ", ""))


def _lines(text: Column) -> Column:
    """Each line's quote level, and its text without marks."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(
        quote_level(line).alias("level"),
        F.when(quote_level(line) > 0, F.regexp_replace(line, MARKS + "[ ]?", "")).otherwise(line).alias("text")))


def _own_text(lines: Column) -> Column:
    own = F.filter(lines, lambda x: x["level"] == 0)
    return F.btrim(F.array_join(F.transform(own, lambda x: x["text"]), "\n"), F.lit(" \n\r\t"))


def _passages(lines: Column) -> Column:
    """Paragraphs of one level each: (level, hash). Blank lines and changes of level end a paragraph.

    Letter case and white space don't count.
    """
    def marked(x: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        started = F.concat(x["level"].cast("string"), F.lit(">"), x["text"])
        return (F.when(i == 0, started)
                .when((before["level"] != x["level"]) | (F.trim(before["text"]) == ""), F.concat(F.lit("\n"), started))
                .otherwise(x["text"]))

    parts = F.filter(F.split(F.array_join(F.transform(lines, marked), "\n"), "\n{2,}"), lambda p: F.regexp_like(p, F.lit(r"(?s)^\d+>.*\S")))
    return F.transform(parts, lambda p: F.struct(
        F.regexp_extract(p, r"^(\d+)>", 1).cast("int").alias("level"),
        F.sha2(F.btrim(F.regexp_replace(F.lower(F.regexp_replace(p, r"^\d+>", "")), r"\s+", " ")), 256).alias("hash")))


def _traces(passages: Column, archive: Column) -> Column:
    """What a message shares with those that quote it: (level, extent, key).

    The extent is 1 for a paragraph, 2 for all paragraphs of a level, and 3 for
    these together with the next level, which tells short answers apart.
    """
    def whole(level: Column) -> Column:
        return F.array_join(F.transform(F.filter(passages, lambda p: p["level"] == level), lambda p: p["hash"]), " ")

    def trace(level: Column, extent: int, text: Column) -> Column:
        name = F.to_json(F.struct(archive.alias("archive"), F.lit(extent).alias("extent"), text.alias("text")))
        return F.struct(level.alias("level"), F.lit(extent).alias("extent"), F.unhex(F.md5(name)).alias("key"))

    levels = F.array_distinct(F.transform(passages, lambda p: p["level"]))
    deeper = F.filter(levels, lambda n: F.array_contains(levels, n + 1))
    return F.concat(F.array_distinct(F.transform(passages, lambda p: trace(p["level"], 1, p["hash"]))),
                    F.transform(levels, lambda n: trace(n, 2, whole(n))),
                    F.transform(deeper, lambda n: trace(n, 3, F.concat_ws("|", whole(n), whole(n + 1)))))


def _answered(parsed: DataFrame) -> DataFrame:
    """Each message (id) that quotes an earlier one, and that one (reply_to)."""
    found = parsed.select("id", "sent", F.explode(_traces(F.col("passages"), F.col("archive"))).alias("t")).select("id", "sent", "t.*")
    quoted = stored(found.where("level > 0"), "quotes")
    written = found.where("level = 0").groupBy("key").agg(F.min(F.struct("sent", "id")).alias("first"), F.count("*").alias("writers"))
    asked = quoted.groupBy("key").agg(F.count("*").alias("asked"))
    known = join_group_values(quoted, stored(written.join(asked, "key"), "quoted-texts"), ["key"], "asked")
    return (known.where("first.sent < sent").groupBy("id", "level", "first")
            .agg(F.max(F.col("writers") == 1).alias("sure"), F.max("extent").alias("extent"), F.sum(1 / F.col("writers")).alias("weight"))
            .groupBy("id").agg(F.max(F.struct("sure", (-F.col("level")).alias("near"), "extent", "weight", "first")).alias("best"))
            .select("id", F.col("best.first.id").alias("reply_to")))


def _threads(parents: DataFrame) -> DataFrame:
    """Root and depth of every message.

    Each step doubles how far up a message has looked; only those that have not
    reached the first message of their conversation take part.
    """
    first = F.col("reply_to").isNull().alias("done")
    above = parents.select(F.col("id").alias("reply_to"), first)
    state = (parents.where("reply_to IS NOT NULL").join(above, "reply_to")
             .select("id", F.col("reply_to").alias("root"), F.lit(1).alias("depth"), "done")
             .unionByName(parents.where("reply_to IS NULL").select("id", F.col("id").alias("root"), F.lit(0).alias("depth"), first)))
    state = stored(state, "thread-steps")
    while not state.where("NOT done").isEmpty():
        above = state.select(F.col("id").alias("root"), F.col("root").alias("up"), F.col("depth").alias("more"),
                             F.col("done").alias("end"))
        further = (state.where("NOT done").join(above, "root")
                   .select("id", F.col("up").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
                           F.col("end").alias("done")))
        state = stored(state.where("done").unionByName(further), "thread-steps")
    return state.drop("done")


def link_quotes(messages: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per message: conversation, depth, sent, id, reply_to, role, text, chat.

    ``messages`` has id (string), archive, sent (long), role and text; links stay
    inside an archive. A message answers the earlier message that it quotes at the
    lowest level. Text that only one message wrote decides before text that several
    wrote, then a whole quote before single paragraphs, and these count the more the
    fewer messages wrote them. Texts that nothing tells apart belong to the message
    that wrote them first. Sorted by conversation,
    depth, sent and id, every message follows the one it answers. ``text`` is
    without quotes; ``chat`` is the text in the template with its role.

    Messages that share an id count as one, the one that was sent first (then the
    least text). A NULL id is replaced by a hash of the row; a NULL text is
    empty, a NULL role is ``user``, a NULL time comes before all others. Quotes of
    unknown messages are left out, too. Other columns are ignored.
    """
    one = messages.select(
        F.coalesce("id", F.sha2(F.to_json(F.struct("archive", "sent", "role", "text")), 256)).alias("id"),
        F.struct(F.coalesce("sent", F.lit(-(1 << 63))).alias("sent"), F.coalesce("text", F.lit("")).alias("text"),
                 F.coalesce("role", F.lit("user")).alias("role"), "archive").alias("m"))
    one = one.groupBy("id").agg(F.min("m").alias("m")).select("id", "m.*").withColumn("lines", _lines(F.col("text")))
    parsed = stored(one.select("id", "archive", "sent", "role", _own_text(F.col("lines")).alias("text"),
                               _passages(F.col("lines")).alias("passages")), "parsed-messages")

    parents = stored(parsed.select("id").join(_answered(parsed), "id", "left"), "replies")
    placed = parents.join(_threads(parents), "id")
    return (parsed.join(placed, "id")
            .select(F.col("root").alias("conversation"), "depth", "sent", "id", "reply_to", "role", "text",
                    F.format_string(template, "role", "text").alias("chat")))
