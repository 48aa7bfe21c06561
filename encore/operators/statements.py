"""Statements of plays for the companies that license songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.catalog import licensor_name
from encore.functions.times import event_time


def licensor_play_statement(plays: DataFrame, versions: DataFrame) -> DataFrame:
    """Plays and songs per month and licensor, by the catalog version that was valid when each play began.

    Rows of ``plays`` that are equal in every column are one play. ``unlisted``
    counts the plays without a valid version. Plays are counted per song and
    second, then meet only the versions valid in their month, so a song with
    many plays and many versions stays in proportion.
    """
    timed = plays.distinct().select("songid", event_time(F.col("datetimes")).alias("at")).filter("at is not null")
    played = timed.groupBy("songid", "at").agg(F.count(F.lit(1)).alias("plays")).withColumn("month", F.trunc("at", "month"))
    text = F.col("datetimes")
    # Parsable times sort like their text; this single row only bounds the months a version is listed under.
    first, last = plays.filter(event_time(text).isNotNull()).agg(F.min(text), F.max(text)).first()
    since = F.greatest("valid_from", F.lit(first).cast("timestamp"))
    until = F.least("valid_to", F.lit(last).cast("timestamp"))
    licensed = (
        versions.filter("valid_from is not null and (valid_to is not null or not ended)")
        .withColumn("licensor", licensor_name(F.get_json_object("after_json", "$.authorized_company")))
        .filter(since <= until)
        .withColumn("month", F.explode(F.sequence(F.trunc(since, "month"), F.trunc(until, "month"), F.expr("interval 1 month"))))
        .select(F.col("source_id").alias("songid"), "month", "version", "licensor", "valid_from", "valid_to")
    )
    p, v = played.alias("p"), licensed.alias("v")
    valid = (F.col("v.valid_from") <= F.col("p.at")) & (F.col("v.valid_to").isNull() | (F.col("p.at") < F.col("v.valid_to")))
    found = p.join(v, (F.col("p.songid") == F.col("v.songid")) & (F.col("p.month") == F.col("v.month")) & valid, "left")
    by_time = found.groupBy("p.songid", "p.month", "p.at", "p.plays").agg(F.max(F.struct("v.version", "v.licensor")).alias("of"))
    return by_time.groupBy(F.date_format("month", "yyyy-MM").alias("month"), F.col("of.licensor").alias("licensor")).agg(
        F.sum("plays").alias("plays"),
        F.count_distinct("songid").alias("songs"),
        F.coalesce(F.sum(F.when(F.col("of.version").isNull(), F.col("plays"))), F.lit(0)).alias("unlisted"),
    )
