"""Conversations from messages that quote each other.

Mail and forum messages carry what they answer as quoted lines (``> text``, ``> > older text``).  Each
message is parted into its own lines and passages by quote level.  Normalised passages, and all passages of a
level together, are hashed and joined to the latest earlier message that wrote them.  A message answers the one
that so wrote most of what it quotes, where rare passages count for more than common ones; following the answers to their start gives conversations, in reply order and without the quotes.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm.storage import stored
from adlytics.llm.vectors import ranked


def with_passages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``own_text``, the lines that quote nothing, and ``passages``, an array of level
    and hash for each run of lines of one level, and for all runs of a level together; a blank line ends a run."""
    mark = lambda line: F.regexp_extract(line, r"^(?: ?>)*", 0)
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(mark(line), "[^>]", "")).alias("level"),
        F.regexp_replace(line, r"^(?: ?>)+ ?", "").alias("words")))
    step = messages.withColumn("_lines", lines)
    line, blank = (lambda i: F.get("_lines", i)), (lambda x: F.trim(x["words"]) == "")
    step = step.withColumn("_starts", F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), lambda i: (i == 0) | (
        line(i)["level"] != line(i - 1)["level"]) | blank(line(i)) | blank(line(i - 1))))
    run = lambda start, k: F.slice("_lines", start + 1, F.coalesce(F.get("_starts", k + 1), F.size("_lines")) - start)
    plain = lambda words: F.trim(F.regexp_replace(F.lower(F.array_join(words, " ")), r"[^\p{L}\p{N}]+", " "))
    passages = F.transform("_starts", lambda start, k: F.struct(
        line(start)["level"].alias("level"), plain(F.transform(run(start, k), lambda x: x["words"])).alias("words")))
    hashed = F.transform(F.filter(passages, lambda p: p["words"] != ""), lambda p: F.struct(
        p["level"].alias("level"), F.md5(p["words"].cast("binary")).alias("hash")))
    whole = lambda level: F.struct(level.alias("level"), F.md5(F.array_join(F.transform(F.filter(
        "_hashed", lambda p: p["level"] == level), lambda p: p["hash"]), " ").cast("binary")).alias("hash"))
    levels = F.array_distinct(F.transform("_hashed", lambda p: p["level"]))
    own = F.array_join(F.transform(F.filter("_lines", lambda x: x["level"] == 0), lambda x: x["words"]), "\n")
    return step.withColumn("own_text", F.regexp_replace(own, r"^\s+|\s+$", "")).withColumn("_hashed", hashed).withColumn(
        "passages", F.concat("_hashed", F.transform(levels, whole))).drop("_lines", "_starts", "_hashed")


def answered_messages(parted: DataFrame, period: int) -> DataFrame:
    """``message_id, parent_id``: the earlier message that wrote most of the lowest quote level found.

    Each quoted passage speaks for the latest earlier message that wrote it, by one over the number of messages
    that ever did; of equal ones the later message counts.  A passage that very many messages hold is looked up
    period by period, never in one task."""
    all_passages = parted.select("message_id", "sent", F.explode("passages").alias("p")).select(
        "message_id", "sent", F.floor(F.col("sent") / period).alias("period"), "p.level", "p.hash").distinct()
    written = F.when(F.col("level") == 0, F.struct("sent", "message_id"))
    near = Window.partitionBy("hash", "period").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    looked = stored(all_passages.withColumn("source", F.max(written).over(near)), "quotes")
    # What earlier periods hold: one row per passage and period.
    before = Window.partitionBy("hash").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    older = looked.groupBy("hash", "period").agg(F.max(written).alias("last"), F.count(written).alias("n")).select(
        "hash", "period", F.max("last").over(before).alias("older"), F.sum("n").over(Window.partitionBy("hash")).alias("writers"))
    found = looked.where("level > 0").join(older, ["hash", "period"]).withColumn("source", F.coalesce("source", "older"))
    # Whole millionths add up to the same in any order.
    score = F.sum(F.floor(1_000_000 / F.col("writers")))
    return (found.where(F.col("source").isNotNull()).groupBy("message_id", "level", "source").agg(score.alias("score"))
            .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "score", "source.sent", "source.message_id")).alias("best"))
            .select("message_id", F.col("best.message_id").alias("parent_id")))


def _roots(links: DataFrame) -> DataFrame:
    """``message_id, conversation_id, depth`` from parent links; every round doubles the steps taken.

    Only messages that may have further to go are looked up again."""
    answers = F.col("parent_id").isNotNull()
    state = stored(links.select("message_id", F.coalesce("parent_id", "message_id").alias("at"),
                                answers.cast("bigint").alias("depth"), answers.alias("open")), "roots")
    while state.where("open").limit(1).count():
        ahead = state.where("depth > 0").select(F.col("message_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"))
        moved = state.where("open").join(ahead, "at", "left").select(
            "message_id", F.coalesce("next", "at").alias("at"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("open"))
        state = stored(state.where("not open").unionByName(moved), "roots")
    return state.select("message_id", F.col("at").alias("conversation_id"), "depth")


def conversations(messages: DataFrame, period: int = 86_400) -> DataFrame:
    """``conversation_id, position, message_id, parent_id, depth, role, text, formatted``, one row per message.

    ``messages`` has ``message_id, sent`` (a number that grows with time, in the unit of ``period``)``, role``
    and ``text``.  A message answers an earlier one if it quotes it; ``conversation_id`` is the first message
    that the answers lead to, ``position`` counts from 0 in order of time, so answers follow what they answer.
    ``text`` is without quotes, ``formatted`` has it between turn marks.  Repeated message ids keep one row,
    null ids none; null texts become empty, and null times quote and answer nothing."""
    single = messages.select("message_id", F.col("sent").cast("bigint").alias("sent"), "role", "text").where(
        "message_id is not null").dropDuplicates(["message_id"])
    parted = stored(with_passages(single), "parted")
    parents = answered_messages(parted.where("sent is not null"), period)
    links = stored(parted.select("message_id", "sent", "role", "own_text").join(parents, "message_id", "left"), "answers")
    placed = ranked(links.join(_roots(links), "message_id"), "conversation_id", "sent", "message_id")
    starts = placed.groupBy("conversation_id").agg(F.min("rank").alias("start"))
    return placed.join(starts, "conversation_id").select(
        "conversation_id", (F.col("rank") - F.col("start")).alias("position"), "message_id", "parent_id", "depth", "role",
        F.col("own_text").alias("text"), chat_turn(F.col("role"), F.col("own_text")).alias("formatted"))


def chat_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup; an unknown role counts as the user's."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"), text, F.lit("<|im_end|>\n"))
