"""How people listen over time: sessions, weekly charts, retention, and songs
that the same listeners play.

Plays have ``play_id, user_id, song_id, played_at, rating``. Rows with the same
``play_id`` are copies of one play. Days and weeks are those of UTC, whatever
the session's time zone, and weeks begin on Monday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30
CHART_SIZE = 100
#: Of a busy account's songs, about so many are paired with all others at a time.
PAIR_BLOCK = 1000


def distinct_plays(plays: DataFrame, apart: Column | None = None, *of_copies: Column) -> DataFrame:
    """One row per play. Rows that differ in ``apart`` are no copies, and
    ``of_copies`` are aggregates over a play's copies to add."""
    if apart is None:
        return plays.select("play_id", "user_id", "song_id", "played_at", "rating").dropDuplicates(["play_id"])
    columns = [F.first(c).alias(c) for c in ("user_id", "song_id", "played_at", "rating")]
    return plays.groupBy("play_id", apart).agg(*columns, *of_copies)


def utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def week_start(at: Column) -> Column:
    """The Monday, as a date, of the week that a timestamp lies in."""
    return F.date_sub(F.next_day(utc_day(at), "Mon"), 7)


def listening_sessions(plays: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``(user_id, started_at, ended_at, plays, songs, rated_plays)``: each
    listener's plays, split where one begins more than ``pause_minutes`` after
    the one before.

    Plays in one slot of time no longer than the pause always belong together. So
    sessions are worked out from the first and last play of each slot, and no task
    has to sort all plays of a busy account.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    at = F.unix_micros("played_at")
    slot = (at - F.pmod(at, F.lit(max(pause_minutes * 60_000_000, 1)))).alias("slot")
    by_user = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("end").over(by_user)
    starts = (
        # Copies of a play have the same listener and time, so they change nothing here.
        plays.groupBy("user_id", slot).agg(F.min("played_at").alias("begin"), F.max("played_at").alias("end"))
        .withColumn("opened_at", F.when(before.isNull() | (F.col("begin") > before + pause), F.col("begin")))
        .select("user_id", "slot", "end", F.last("opened_at", True).over(by_user).alias("started_at"))
    )
    return distinct_plays(plays).select("*", slot).join(starts, ["user_id", "slot"]).groupBy("user_id", "started_at").agg(
        F.max("end").alias("ended_at"), F.count("*").alias("plays"),
        F.count_distinct("song_id").alias("songs"), F.count("rating").alias("rated_plays"))


def weekly_song_chart(plays: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """``(week_start, song_id, position, plays, previous_position,
    weeks_on_chart)``: every song at position ``size`` or better in its week.

    Songs with equally many plays share a position, so positions are worked out
    per number of plays; a week has few different ones, however many its songs.
    """
    counts = distinct_plays(plays).groupBy(week_start(F.col("played_at")).alias("week_start"), "song_id").agg(
        F.count("*").alias("plays"))
    above = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        counts.groupBy("week_start", "plays").agg(F.count("*").alias("songs"))
        .select("week_start", "plays", (F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1).cast("int").alias("position"))
        .where(F.col("position") <= size)
    )
    weeks = Window.partitionBy("song_id").orderBy("week_start")
    last_week = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return counts.join(levels, ["week_start", "plays"]).select(
        "week_start", "song_id", "position", "plays",
        F.when(last_week, F.lag("position").over(weeks)).alias("previous_position"),
        F.row_number().over(weeks).alias("weeks_on_chart"))


def listener_retention(plays: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_after, listeners, active, retention)``: of the
    listeners whose first play was in ``cohort_week``, how many played in each
    later week up to the last one of the table."""
    active = (
        plays.select("user_id", week_start(F.col("played_at")).alias("week")).distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    )
    # From here on there is a row per cohort, each with an entry per week.
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("by_week"), F.max("week").alias("last"))
    weeks = F.date_diff(F.max("last").over(Window.partitionBy(F.lit(0))), "cohort_week") / 7
    listeners = F.col("by_week")[F.col("cohort_week")]
    return (
        cohorts.withColumn("weeks", weeks.cast("int"))
        .select("cohort_week", "by_week", listeners.alias("listeners"), F.explode(F.sequence(F.lit(0), "weeks")).alias("weeks_after"))
        .withColumn("active", F.coalesce(F.col("by_week")[F.date_add("cohort_week", F.col("weeks_after") * 7)], F.lit(0)))
        .select("cohort_week", "weeks_after", "listeners", "active", (F.col("active") / F.col("listeners")).alias("retention"))
    )


def songs_played_together(plays: DataFrame, least_percent: int = 1) -> DataFrame:
    """``(song_id, other_song_id, listeners, confidence, lift)`` for all pairs
    of songs that at least ``least_percent`` percent of all listeners have both
    played.

    Both songs of such a pair have at least so many listeners themselves, so all
    others are left out before pairs are made. The songs of busy accounts are dealt
    into blocks, so that no task has to make all pairs of one account.
    """
    total = plays.agg(F.count_distinct("user_id")).scalar()
    played = plays.select("user_id", "song_id").distinct()
    songs = played.groupBy("song_id").agg(F.count("*").alias("known")).where(100 * F.col("known") >= least_percent * total)
    played = played.join(songs.select("song_id"), "song_id")
    users = played.groupBy("user_id").agg(F.ceil(F.count("*") / PAIR_BLOCK).alias("blocks"))
    dealt = played.join(users, "user_id")
    one = dealt.select("user_id", "song_id", F.pmod(F.xxhash64("song_id"), "blocks").alias("block"))
    other = dealt.select("user_id", F.col("song_id").alias("other_song_id"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    # Few rows make very many pairs. With a fixed number of partitions, Spark does
    # not put them together in one task for being small.
    tasks = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    one, other = (x.repartition(tasks, "user_id", "block") for x in (one, other))
    pairs = (
        one.join(other, ["user_id", "block"]).where("song_id < other_song_id")
        .groupBy("song_id", "other_song_id").agg(F.count("*").alias("listeners"))
        .where(100 * F.col("listeners") >= least_percent * total)
        .join(songs, "song_id")
        .join(songs.select(F.col("song_id").alias("other_song_id"), F.col("known").alias("other_known")), "other_song_id")
    )
    both = F.inline(F.array(
        F.struct("song_id", "other_song_id", "listeners", "known", "other_known"),
        F.struct(F.col("other_song_id").alias("song_id"), F.col("song_id").alias("other_song_id"), "listeners",
                 F.col("other_known").alias("known"), F.col("known").alias("other_known"))))
    return pairs.select(both).select(
        "song_id", "other_song_id", "listeners", (F.col("listeners") / F.col("known")).alias("confidence"),
        (F.col("listeners") / F.col("known") / (F.col("other_known") / total)).alias("lift"))


def royalty_statement(plays: DataFrame) -> DataFrame:
    """``(month, song_id, plays, listeners, pool_share, listener_share)``: each
    song's part of a month's subscription money.

    ``pool_share`` divides one pool by all plays. ``listener_share`` divides what
    each listener pays by their own plays, so a busy account weighs no more than
    any other. Both add up to 1 in every month.
    """
    month = F.trunc(utc_day(F.col("played_at")), "month").alias("month")
    songs = distinct_plays(plays).groupBy(month, "user_id", "song_id").agg(F.count("*").alias("n"))
    users = songs.groupBy("month", "user_id").agg(F.sum("n").alias("of_user"))
    months = users.groupBy("month").agg(F.sum("of_user").alias("all_plays"), F.count("*").alias("all_listeners"))
    return (
        songs.join(users, ["month", "user_id"]).groupBy("month", "song_id")
        .agg(F.sum("n").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("n") / F.col("of_user")).alias("parts"))
        .join(months, "month")
        .select("month", "song_id", "plays", "listeners", (F.col("plays") / F.col("all_plays")).alias("pool_share"),
                (F.col("parts") / F.col("all_listeners")).alias("listener_share"))
    )
