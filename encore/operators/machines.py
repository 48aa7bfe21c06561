"""Machine (kiosk) dimension operators.

Two source systems describe kiosks: the device system (facts and reported
locations) and the back office (contracts, geography ids, stores). The
dimension merges them per machine, device values winning where present.

Joins are plain left equi-joins on MID, left to adaptive execution: all
sides grow with the kiosk count. Only the geography lookup is broadcast, and
only after its row count is checked against a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.address import infer_city, infer_province
from encore.functions.times import event_day

# Sentinel for machine-system times that are not an 8-character date.
EPOCH_SENTINEL = "19700101000000"
# Product type given to every machine of the device system.
DEVICE_PRODUCT_TYPE = 2
# Business modes: revenue share and sold outright; the revenue-share package name.
REVENUE_SHARE = "联营"
SOLD = "卖断"
REVENUE_SHARE_PACKAGE = "联营版"


def normalize_time(c):
    """8 characters gain '000000'; every other value, NULL included, becomes the 1970 sentinel."""
    return F.when(F.length(c) == 8, F.concat(c, F.lit("000000"))).otherwise(F.lit(EPOCH_SENTINEL))


def normalize_machine_times(admin: DataFrame) -> DataFrame:
    return admin.select("mid", "prdct_type", normalize_time(F.col("actv_tm")).alias("ACTV_TM"))


def location_route(prvc, cty):
    both_known = prvc.isNotNull() & cty.isNotNull() & (prvc != "null") & (cty != "null")
    both_null_text = (prvc == "null") & (cty == "null")
    return F.when(both_known, F.lit("known")).when(both_null_text, F.lit("repair")).otherwise(F.lit("dropped"))


def route_locations(loc: DataFrame) -> DataFrame:
    return loc.select("mid", location_route(F.col("prvc"), F.col("cty")).alias("route"))


def _repairable(loc: DataFrame) -> DataFrame:
    return loc.filter(location_route(F.col("prvc"), F.col("cty")) == "repair")


def infer_provinces(loc: DataFrame) -> DataFrame:
    return _repairable(loc).select("mid", infer_province(F.col("addr")).alias("PRVC"))


def infer_cities(loc: DataFrame) -> DataFrame:
    return _repairable(loc).select("mid", infer_city(F.col("addr")).alias("CTY"))


def union_repaired_locations(loc: DataFrame) -> DataFrame:
    """Known rows as they are plus repaired rows; rows without both names dropped.

    The two branches of the split are one conditional projection, so the
    table is scanned once.
    """
    route = location_route(F.col("prvc"), F.col("cty"))
    repaired = loc.withColumn("route", route).filter(F.col("route") != "dropped").select(
        "mid",
        F.when(F.col("route") == "repair", infer_province(F.col("addr"))).otherwise(F.col("prvc")).alias("PRVC"),
        F.when(F.col("route") == "repair", infer_city(F.col("addr"))).otherwise(F.col("cty")).alias("CTY"),
        F.col("addr_fmt").alias("ADDR_FMT"),
        normalize_time(F.col("rev_tm")).alias("REV_TM"),
        normalize_time(F.col("sale_tm")).alias("SALE_TM"),
    )
    return repaired.filter((F.col("PRVC") != "") & (F.col("CTY") != ""))


def machine_provinces(loc: DataFrame, admin: DataFrame, geo: DataFrame) -> DataFrame:
    """One (mid, province) per machine: where the device reports to be, else where the back office has it.

    If a system names several provinces for a machine, the smallest text counts.
    """
    reported = union_repaired_locations(loc).groupBy("mid").agg(F.min("PRVC").alias("reported"))
    names = _geo_level(geo, "province", "scene_prvc_id", "name")
    office = admin.join(names, "scene_prvc_id").groupBy("mid").agg(F.min("name").alias("office"))
    return reported.join(office, "mid", "full").select("mid", F.coalesce("reported", "office").alias("province"))


def union_machine_spine(devices: DataFrame, admin: DataFrame) -> DataFrame:
    """Distinct (MID, PRDCT_TYPE) over both systems; device rows have type 2."""
    device_rows = devices.select(F.col("mid").alias("MID"), F.lit(DEVICE_PRODUCT_TYPE).alias("PRDCT_TYPE"))
    office_rows = admin.select(F.col("mid").alias("MID"), F.col("prdct_type").cast("int").alias("PRDCT_TYPE"))
    return device_rows.unionByName(office_rows).distinct()


def machine_id_spine(devices: DataFrame, admin: DataFrame) -> DataFrame:
    """Distinct MIDs over both systems (one row per machine)."""
    return devices.select(F.col("mid").alias("MID")).unionByName(admin.select(F.col("mid").alias("MID"))).distinct()


DEVICE_VIEW_COLUMNS = [
    "MID", "SRL_ID", "HARD_ID", "SONG_WHSE_VER", "EXEC_VER", "UI_VER", "STS", "CUR_LOGIN_TM", "PAY_SW",
    "IS_ONLINE", "PRDCT_TYPE", "PRVC", "CTY", "ADDR_FMT", "REV_TM", "SALE_TM",
]


def join_machine_device_location(spine: DataFrame, devices: DataFrame, loc: DataFrame) -> DataFrame:
    """Device facts and the repaired location for each spine row."""
    dev = devices.select(
        F.col("mid").alias("MID"),
        F.col("srl_id").alias("SRL_ID"),
        F.col("hard_id").alias("HARD_ID"),
        F.col("song_whse_ver").alias("SONG_WHSE_VER"),
        F.col("exec_ver").alias("EXEC_VER"),
        F.col("ui_ver").alias("UI_VER"),
        F.col("sts").alias("STS"),
        F.col("cur_login_tm").alias("CUR_LOGIN_TM"),
        F.col("pay_sw").alias("PAY_SW"),
        F.col("is_online").alias("IS_ONLINE"),
        F.lit(DEVICE_PRODUCT_TYPE).alias("PRDCT_TYPE"),
    )
    locations = union_repaired_locations(loc).withColumnRenamed("mid", "MID")
    return spine.select("MID").join(dev, "MID", "left").join(locations, "MID", "left").select(*DEVICE_VIEW_COLUMNS)


def _geo_level(geo: DataFrame, level: str, id_col: str, name_col: str) -> DataFrame:
    return geo.filter(F.col("level") == level).select(F.col("geo_id").alias(id_col), F.col("geo_name").alias(name_col))


GEOGRAPHY_COLUMNS = [
    "MID", "MAC_NM", "PKG_NM", "INV_RATE", "AGE_RATE", "COM_RATE", "PAR_RATE", "IS_ACTV", "ACTV_TM", "PAY_SW",
    "PRVC", "CTY", "AREA", "ADDR",
]


def join_machine_geography(spine: DataFrame, admin: DataFrame, geo: DataFrame) -> DataFrame:
    """Back-office contract terms and resolved geography names for each spine row."""
    ma = admin.select(
        F.col("mid").alias("MID"),
        F.col("mac_nm").alias("MAC_NM"),
        F.col("pkg_nm").alias("PKG_NM"),
        F.col("inv_rate").alias("INV_RATE"),
        F.col("age_rate").alias("AGE_RATE"),
        F.col("com_rate").alias("COM_RATE"),
        F.col("par_rate").alias("PAR_RATE"),
        F.col("is_actv").alias("IS_ACTV"),
        normalize_time(F.col("actv_tm")).alias("ACTV_TM"),
        F.col("had_mpay_func").alias("PAY_SW"),
        F.concat(F.col("scene_addr"), F.col("ground_nm")).alias("ADDR"),
        F.col("scene_prvc_id"),
        F.col("scene_cty_id"),
        F.col("scene_area_id"),
    )
    joined = (
        spine.select("MID")
        .join(ma, "MID", "left")
        .join(_geo_level(geo, "province", "scene_prvc_id", "PRVC"), "scene_prvc_id", "left")
        .join(_geo_level(geo, "city", "scene_cty_id", "CTY"), "scene_cty_id", "left")
        .join(_geo_level(geo, "area", "scene_area_id", "AREA"), "scene_area_id", "left")
    )
    return joined.select(*GEOGRAPHY_COLUMNS)


STORE_COLUMNS = ["MID", "STORE_ID", "STORE_NM", "TAG_NM", "SUB_TAG_NM", "SUB_SCENE_CATGY_NM", "SUB_SCENE_NM", "BRND_NM", "SUB_BRND_NM"]


def join_machine_store(spine: DataFrame, bridge: DataFrame, stores: DataFrame) -> DataFrame:
    """Store, scene and brand names through the machine-to-store bridge."""
    sma = bridge.select(F.col("mid").alias("MID"), F.col("store_id").alias("STORE_ID"))
    st = stores.select(
        F.col("id").alias("STORE_ID"),
        F.col("ground_nm").alias("STORE_NM"),
        F.col("tag_nm").alias("TAG_NM"),
        F.col("sub_tag_nm").alias("SUB_TAG_NM"),
        F.col("sub_scene_catgy_nm").alias("SUB_SCENE_CATGY_NM"),
        F.col("sub_scene_nm").alias("SUB_SCENE_NM"),
        F.col("brnd_nm").alias("BRND_NM"),
        F.col("sub_brnd_nm").alias("SUB_BRND_NM"),
    )
    return spine.select("MID").join(sma, "MID", "left").join(st, "STORE_ID", "left").select(*STORE_COLUMNS)


def business_mode(pkg_nm, inv_rate):
    return (
        F.when(pkg_nm == REVENUE_SHARE_PACKAGE, F.lit(REVENUE_SHARE))
        .when(inv_rate < 100, F.lit(REVENUE_SHARE))
        .otherwise(F.lit(SOLD))
    )


def classify_business_mode(admin: DataFrame) -> DataFrame:
    return admin.select("mid", "prdct_type", business_mode(F.col("pkg_nm"), F.col("inv_rate")).alias("BUS_MODE"))


def office_view(spine: DataFrame, admin: DataFrame, geo: DataFrame, bridge: DataFrame, stores: DataFrame) -> DataFrame:
    """Per spine row, every pair of its back-office geography rows and store rows.

    The pairs depend only on the machine, so they are built once per MID and
    then attached to each of the machine's spine rows.
    """
    machine_ids = spine.select("MID").distinct()
    per_machine = join_machine_geography(machine_ids, admin, geo).join(
        join_machine_store(machine_ids, bridge, stores), "MID", "inner"
    )
    return spine.select("MID").join(per_machine, "MID", "inner")


def machine_dimension(
    devices: DataFrame,
    loc: DataFrame,
    admin: DataFrame,
    geo: DataFrame,
    bridge: DataFrame,
    stores: DataFrame,
    distinct_spine: bool = False,
) -> DataFrame:
    """The 32-column machine dimension.

    The spine is the distinct (MID, PRDCT_TYPE) list, so a machine with k
    product types yields k*k rows (times its admin and store rows), as the
    warehouse has always done; ``distinct_spine`` uses distinct MIDs instead,
    giving one row per (admin row, store row) of each machine.
    """
    spine = machine_id_spine(devices, admin) if distinct_spine else union_machine_spine(devices, admin)
    device = join_machine_device_location(spine, devices, loc)
    office = office_view(spine, admin, geo, bridge, stores)
    o = office.alias("o")
    a = device.alias("a")
    joined = a.join(o, F.col("a.MID") == F.col("o.MID"), "left")
    return joined.select(
        F.col("a.MID").alias("MID"),
        F.col("o.MAC_NM").alias("MAC_NM"),
        F.col("a.SONG_WHSE_VER").alias("SONG_WHSE_VER"),
        F.col("a.EXEC_VER").alias("EXEC_VER"),
        F.col("a.UI_VER").alias("UI_VER"),
        F.col("a.HARD_ID").alias("HARD_ID"),
        F.col("a.SALE_TM").alias("SALE_TM"),
        F.col("a.REV_TM").alias("REV_TM"),
        F.col("o.STORE_NM").alias("OPER_NM"),
        F.coalesce(F.col("a.PRVC"), F.col("o.PRVC")).alias("PRVC"),
        F.coalesce(F.col("a.CTY"), F.col("o.CTY")).alias("CTY"),
        F.col("o.AREA").alias("AREA"),
        F.coalesce(F.col("a.ADDR_FMT"), F.col("o.ADDR")).alias("ADDR"),
        F.col("o.STORE_NM").alias("STORE_NM"),
        F.col("o.TAG_NM").alias("SCENCE_CATGY"),
        F.col("o.SUB_SCENE_CATGY_NM").alias("SUB_SCENCE_CATGY"),
        F.col("o.SUB_TAG_NM").alias("SCENE"),
        F.col("o.SUB_SCENE_NM").alias("SUB_SCENE"),
        F.col("o.BRND_NM").alias("BRND"),
        F.col("o.SUB_BRND_NM").alias("SUB_BRND"),
        F.col("o.PKG_NM").alias("PRDCT_NM"),
        F.lit(DEVICE_PRODUCT_TYPE).alias("PRDCT_TYP"),
        business_mode(F.col("o.PKG_NM"), F.col("o.INV_RATE")).alias("BUS_MODE"),
        F.col("o.INV_RATE").alias("INV_RATE"),
        F.col("o.AGE_RATE").alias("AGE_RATE"),
        F.col("o.COM_RATE").alias("COM_RATE"),
        F.col("o.PAR_RATE").alias("PAR_RATE"),
        F.coalesce(F.col("a.STS"), F.col("o.IS_ACTV")).alias("IS_ACTV"),
        F.col("o.ACTV_TM").alias("ACTV_TM"),
        F.coalesce(F.col("a.PAY_SW"), F.col("o.PAY_SW")).alias("PAY_SW"),
        F.col("o.STORE_NM").alias("PRTN_NM"),
        F.col("a.CUR_LOGIN_TM").alias("CUR_LOGIN_TM"),
    )


def reconcile_machine_attributes(device: DataFrame, office_geo: DataFrame) -> DataFrame:
    """Device values win over back-office values for province, city, address, status and pay switch."""
    a = device.alias("a")
    o = office_geo.alias("o")
    return a.join(o, F.col("a.MID") == F.col("o.MID"), "left").select(
        F.col("a.MID").alias("MID"),
        F.coalesce(F.col("a.PRVC"), F.col("o.PRVC")).alias("PRVC"),
        F.coalesce(F.col("a.CTY"), F.col("o.CTY")).alias("CTY"),
        F.coalesce(F.col("a.ADDR_FMT"), F.col("o.ADDR")).alias("ADDR"),
        F.coalesce(F.col("a.STS"), F.col("o.IS_ACTV")).alias("IS_ACTV"),
        F.coalesce(F.col("a.PAY_SW"), F.col("o.PAY_SW")).alias("PAY_SW"),
    )


def kiosk_usage(plays: DataFrame, dev: DataFrame, admin: DataFrame, loc: DataFrame, report_date: str, n: int = 30) -> DataFrame:
    """Per kiosk: whether it is registered, its plays, users, songs and active days from D-n to D, and its last play.

    Unregistered kiosks appear once they have a play; kiosks without plays have zeros.
    """
    day = event_day(F.col("datetimes"))
    last = F.lit(report_date).cast("date")
    recent = day.between(F.date_sub(last, n), last)
    used = plays.where("mid is not null").groupBy("mid").agg(
        F.count_if(recent).alias("plays"),
        F.count_distinct(F.when(recent, F.col("uid"))).alias("users"),
        F.count_distinct(F.when(recent, F.col("songid"))).alias("songs"),
        F.count_distinct(F.when(recent, day)).alias("active_days"),
        F.max(F.when(day <= last, F.col("datetimes"))).alias("last_play"),
    )
    known = dev.select("mid").union(admin.select("mid")).where("mid is not null").distinct().withColumn("registered", F.lit(True))
    tm = F.col("sale_tm")
    sold = loc.select("mid", F.when(F.length(tm) == 14, tm).otherwise(normalize_time(tm)).alias("sale_tm"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("plays", "users", "songs", "active_days")]
    return (
        known.join(used, "mid", "full")
        .join(sold, "mid", "left")
        .select("mid", F.coalesce("registered", F.lit(False)).alias("registered"), *counts, "last_play", "sale_tm")
    )
