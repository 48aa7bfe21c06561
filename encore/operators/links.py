"""Ids that point to nothing, per link between two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Source table, its id column, and what the ids must be found in.
LINKS = [
    ("plays", "songid", "song"),
    ("plays", "mid", "kiosk"),
    ("plays", "uid", "user"),
    ("user_logins", "mid", "kiosk"),
    ("user_logins", "uid", "user"),
    ("user_signups", "reg_mid", "kiosk"),
    ("user_signups", "loc_id", "area"),
    ("mac_locations", "mid", "kiosk"),
    ("mac_stores", "mid", "kiosk"),
    ("mac_stores", "store_id", "store"),
    ("mac_admin", "scene_prvc_id", "province"),
    ("mac_admin", "scene_cty_id", "city"),
    ("mac_admin", "scene_area_id", "area"),
]
# Tables and columns that hold the ids of each kind; geographic names carry their kind themselves.
TARGETS = {
    "song": [("song_docs", "source_id")],
    "kiosk": [("mac_devices", "mid"), ("mac_admin", "mid")],
    "user": [("user_signups", "uid")],
    "store": [("store_info", "id")],
}
LINK_TABLES = sorted({t for t, *_ in LINKS} | {t for found in TARGETS.values() for t, _ in found} | {"geo_names"})


def _stacked(frames: list[DataFrame]) -> DataFrame:
    whole, *others = frames
    for frame in others:
        whole = whole.unionByName(frame)
    return whole


def linked_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(link, id, n, found): every distinct id of every link, its rows, and whether its target exists.

    Each table is read once for all of its links, and rows are counted per id
    before they meet the targets, so a hot id is one row in the join.
    """
    counted = []
    for table in sorted({t for t, *_ in LINKS}):
        ids = [
            F.struct(F.lit(f"{table}.{column}").alias("link"), F.lit(kind).alias("kind"), F.col(column).cast("string").alias("id"))
            for t, column, kind in LINKS
            if t == table
        ]
        rows = tables[table].select(F.explode(F.array(*ids)).alias("l")).select("l.*")
        counted.append(rows.groupBy("link", "kind", "id").agg(F.count(F.lit(1)).alias("n")))
    targets = [
        tables[table].select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("id"))
        for kind, found in TARGETS.items()
        for table, column in found
    ]
    targets.append(tables["geo_names"].select(F.col("level").alias("kind"), F.col("geo_id").cast("string").alias("id")))
    known = _stacked(targets).distinct().withColumn("found", F.lit(True))
    return _stacked(counted).join(known, ["kind", "id"], "left").select("link", "id", "n", F.coalesce("found", F.lit(False)).alias("found"))


def broken_ids(ids: DataFrame) -> DataFrame:
    """(link, id, n) of the ids that point to nothing; a blank id is none."""
    return ids.filter("id <> '' and not found").select("link", "id", "n")


def broken_links_report(ids: DataFrame) -> DataFrame:
    """Rows, blank ids, broken ids and distinct broken ids per link; a link of an empty table has zeros."""
    links = ids.sparkSession.createDataFrame([(f"{t}.{c}",) for t, c, _ in LINKS], "link string")
    blank = F.coalesce(F.col("id") == "", F.lit(True))
    broken = ~blank & ~F.col("found")
    counts = ids.groupBy("link").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(blank, F.col("n"))).alias("blank"),
        F.sum(F.when(broken, F.col("n"))).alias("broken"),
        F.count_if(broken).alias("broken_ids"),
    )
    return links.join(counts, "link", "left").na.fill(0)
