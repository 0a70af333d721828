"""How likely active listeners are to stop, learned from who stopped before.

The table is looked at as it stood at the end of every past week. Listeners who
were active then either went on in the two weeks after or did not, and a logistic
model learns to tell which from how they had listened up to that time.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.listening import distinct_plays, utc_day
from playlytics.workdir import shared_dir

#: Weeks without a play after which a listener has stopped.
STOP_WEEKS = 2
#: Weeks before a look that count as recent habits, and how many looks teach the model.
HABIT_WEEKS = 6
LOOKS = 26
FEATURES = ["days_since", "days_1", "days_2", "days_before", "plays_2", "weeks_known", "weeks_active"]


def looks(plays: DataFrame, count: int = LOOKS) -> DataFrame:
    """One row per listener and look at which they were active: ``user_id, look``,
    what the model uses, and ``stopped``. Look 0 is now, the midnight (UTC) after
    the latest play; each further one is a week earlier. ``stopped`` is null for
    looks whose two weeks are not over.

    Plays are first added up by day, so a busy account has few rows.
    """
    day = utc_day(F.col("played_at"))
    now = F.date_add(plays.agg(F.max(day)).scalar(), 1)
    days = distinct_plays(plays).groupBy("user_id", day.alias("day")).agg(F.count("*").alias("plays")).withColumn(
        "age", F.date_diff(now, "day"))
    # Days of the week before look k are of week k. Those after a look tell only whether the listener stopped.
    week = F.floor((F.col("age") - 1) / 7).cast("int")
    upto = F.least(week + STOP_WEEKS, F.lit(count))
    each = days.select("*", week.alias("week"), F.explode(F.sequence(F.lit(0), upto)).alias("look"))
    since, back = F.col("age") - 7 * F.col("look"), F.col("week") - F.col("look")

    def number(where, what=F.lit(1)):
        return F.coalesce(F.sum(F.when(where, what)), F.lit(0))

    before = back >= 0
    seen = each.groupBy("user_id", "look").agg(
        F.min(F.when(before, since)).alias("days_since"), number(back == 0).alias("days_1"),
        number(before & (back < STOP_WEEKS)).alias("days_2"), number((back >= STOP_WEEKS) & (back < HABIT_WEEKS)).alias("days_before"),
        number(before & (back < STOP_WEEKS), F.col("plays")).alias("plays_2"), F.max(F.when(before, back + 1)).alias("weeks_known"),
        F.count_distinct(F.when(before, back)).alias("weeks_active"), number(~before).alias("after"))
    return seen.where("days_2 > 0").withColumn("stopped", F.when(F.col("look") >= STOP_WEEKS, (F.col("after") == 0).cast("int"))).drop("after")


def stop_probabilities(plays: DataFrame) -> DataFrame:
    """``(user_id, stop_probability)`` for everyone who played in the last two
    weeks. Without any past look to learn from, it is one half for all."""
    shared_dir(plays.sparkSession)
    features = [F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        looks(plays).select("user_id", "look", "stopped", *features)).drop(*FEATURES).checkpoint()
    known, now = rows.where("stopped is not null"), rows.where("look = 0")
    outcomes = {r.stopped: r.n for r in known.groupBy("stopped").agg(F.count("*").alias("n")).collect()}
    if len(outcomes) < 2:
        # All did the same, or none are known: the rule of succession.
        share = (outcomes.get(1, 0) + 1) / (sum(outcomes.values()) + 2)
        return now.select("user_id", F.lit(share).alias("stop_probability"))
    model = LogisticRegression(labelCol="stopped", regParam=0.01, probabilityCol="chances").fit(known)
    return model.transform(now).select("user_id", vector_to_array("chances")[1].alias("stop_probability"))
