"""When users and kiosks were active, and how busy kiosks will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.times import event_day, event_time
from encore.operators.features import as_date, plays_in_horizon

ACTIVE_SPANS = (("active_1", 0), ("active_7", 7), ("active_30", 30))


def active_users_by_day(plays: DataFrame, logins: DataFrame) -> DataFrame:
    """Per date with activity: distinct users who played or logged in on it, and in the 7 and 30 days up to it.

    After a day of activity a user counts for the length of a span, or until the
    next active day takes over. So each active day adds a user once and removes
    them once per span, and the counts are running sums over the calendar.
    """
    played = plays.select("uid", event_day(F.col("datetimes")).alias("day"))
    seen = played.union(logins.select("uid", event_day(F.col("login_tm")))).dropna().distinct()
    following = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))

    def change(day, **counts):
        return F.struct(day.alias("day"), *[F.lit(counts.get(name, 0)).alias(name) for name, _ in ACTIVE_SPANS])

    comes = change(F.col("day"), **{name: 1 for name, _ in ACTIVE_SPANS})
    leaves = [change(F.least("next", F.date_add("day", n + 1)), **{name: -1}) for name, n in ACTIVE_SPANS]
    changes = seen.withColumn("next", following).select(F.explode(F.array(comes, *leaves)).alias("c")).select("c.*")
    # One row per date is left, so the running sums fit one task.
    daily = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name, _ in ACTIVE_SPANS])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", *[F.sum(name).over(so_far).alias(name) for name, _ in ACTIVE_SPANS]).filter("active_1 > 0")


def _period_of_times(times: DataFrame, gap_minutes: int) -> DataFrame:
    """``started`` of the period that each distinct ``times(mid, at)`` belongs to.

    Every day of a kiosk is scanned apart, so no task holds more than the
    seconds of one day. What a day needs from the days before it, their last
    play and their last start, comes from one row per kiosk and day.
    """
    times = times.withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy("mid", "day").orderBy("at")
    days_before = Window.partitionBy("mid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ends = times.groupBy("mid", "day").agg(F.max("at").alias("last")).withColumn("last", F.max("last").over(days_before))
    before = F.coalesce(F.lag("at").over(in_day), "last")
    opens = before.isNull() | (F.col("at") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    marked = times.join(ends, ["mid", "day"]).withColumn("opened", F.when(opens, F.col("at")))
    starts = marked.groupBy("mid", "day").agg(F.max("opened").alias("carried")).withColumn("carried", F.max("carried").over(days_before))
    started = F.coalesce(F.max("opened").over(in_day), "carried")
    return marked.join(starts, ["mid", "day"]).select("mid", "at", started.alias("started"))


def kiosk_busy_periods(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Periods of unbroken use per kiosk: a play at most ``gap_minutes`` after the one before it continues its period."""
    played = plays.select("mid", event_time(F.col("datetimes")).alias("at"), "uid", "songid").dropna(subset=["mid", "at"])
    periods = _period_of_times(played.select("mid", "at").distinct(), gap_minutes)
    return played.join(periods, ["mid", "at"]).groupBy("mid", "started").agg(
        F.max("at").alias("ended"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("uid").alias("users"),
        F.count_distinct("songid").alias("songs"),
    )


def kiosk_play_forecast(plays: DataFrame, report_date: str | dt.date, ahead: int = 7, weeks: int = 4) -> DataFrame:
    """Expected plays of every kiosk on each of the ``ahead`` days after ``report_date``.

    A kiosk's plays a day over the last ``weeks`` weeks, or since its first play if
    that is later, times the share that the weekday has in the plays of all kiosks.
    A kiosk without a play in these weeks is expected to stay idle.
    """
    d = as_date(report_date)
    span = 7 * weeks
    until = plays.filter(F.col("datetimes") < F.lit((d + dt.timedelta(days=1)).isoformat()))
    day = event_day(F.col("datetimes"))
    recent = day > F.lit(d - dt.timedelta(days=span))
    kiosks = (
        until.filter(F.col("mid").isNotNull() & day.isNotNull())
        .groupBy("mid")
        .agg(F.count_if(recent).alias("plays"), F.min(day).alias("first_day"))
        .withColumn("rate", F.col("plays") / F.least(F.lit(span), F.date_diff(F.lit(d), "first_day") + 1))
    )
    # At most seven rows.
    weekdays = plays_in_horizon(plays, d, span - 1).filter("mid is not null").groupBy(F.dayofweek("day").alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    weekdays = weekdays.select("weekday", (7 * F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    coming = F.explode(F.sequence(F.lit(d + dt.timedelta(days=1)), F.lit(d + dt.timedelta(days=ahead))))
    return (
        kiosks.select("mid", "rate", coming.alias("day"))
        .withColumn("weekday", F.dayofweek("day"))
        .join(F.broadcast(weekdays), "weekday", "left")
        .select("mid", "day", (F.col("rate") * F.coalesce("share", F.lit(0.0))).alias("forecast"))
    )
