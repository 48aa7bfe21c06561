"""Machine rules: address inference, time normalisation, routing and the k-squared spine."""

from pyspark.sql import functions as F

from encore.functions.address import infer_city, infer_province
from encore.operators import machines as m

# Made-up kiosk addresses for the test.
ADDRESSES = [
    ("广西壮族自治区南宁市青秀区", "广西", "南宁"),
    ("新疆维吾尔自治区乌鲁木齐市", "新疆", "乌鲁木齐"),
    ("新疆维吾尔自治区喀什地区", "新疆", "喀什地"),
    ("新疆维吾尔自治区昌吉州", "新疆", "昌吉"),
    ("北京市朝阳区", "北京", "朝阳"),
    ("重庆市奉节县", "重庆", "奉节"),
    ("天津市蓟县", "天津", ""),
    ("广东省深圳市南山区", "广东", "深圳"),
    ("云南省大理白族自治州", "云南", "大理白"),
    ("西藏自治区拉萨市", "西藏", ""),
    ("unknown", "", ""),
    (None, "", ""),
]


def test_address_rules(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _, _) in enumerate(ADDRESSES)], "i int, a string")
    got = [(r[0], r[1]) for r in df.orderBy("i").select(infer_province(F.col("a")), infer_city(F.col("a"))).collect()]
    assert got == [(p, c) for _, p, c in ADDRESSES]


def test_times_and_routes(spark):
    df = spark.createDataFrame([("20220401",), ("20220401123000",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(m.normalize_time(F.col("t"))).collect()] == [
        "20220401000000", "19700101000000", "19700101000000", "19700101000000"
    ]
    loc = spark.createDataFrame(
        [(1, "广东", "深圳"), (2, "null", "null"), (3, "null", "深圳"), (4, None, "x"), (5, "", "")],
        "mid bigint, prvc string, cty string",
    )
    routes = {r["mid"]: r["route"] for r in m.route_locations(loc).collect()}
    assert routes == {1: "known", 2: "repair", 3: "dropped", 4: "dropped", 5: "known"}


def test_spine_squares_product_types(spark):
    devices = spark.createDataFrame([(1,)], "mid bigint").select(
        "mid", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("srl_id", "string"), ("hard_id", "string"), ("song_whse_ver", "string"), ("exec_ver", "string"),
            ("ui_ver", "string"), ("sts", "int"), ("cur_login_tm", "string"), ("pay_sw", "int"), ("is_online", "int")]]
    )
    admin = spark.createDataFrame(
        [(1, 1, "K1", "联营版", 100.0, 1.0, 1.0, 1.0, 1, "20220401", 0, "a", "b", None, None, None),
         (2, 3, "K2", None, None, None, None, None, 0, None, 1, None, "b", None, None, None)],
        "mid bigint, prdct_type int, mac_nm string, pkg_nm string, inv_rate double, age_rate double, com_rate double, "
        "par_rate double, is_actv int, actv_tm string, had_mpay_func int, scene_addr string, ground_nm string, "
        "scene_prvc_id bigint, scene_cty_id bigint, scene_area_id bigint",
    )
    loc = spark.createDataFrame([], "mid bigint, prvc string, cty string, addr string, addr_fmt string, rev_tm string, sale_tm string")
    geo = spark.createDataFrame([], "geo_id bigint, level string, geo_name string")
    bridge = spark.createDataFrame([], "mid bigint, store_id bigint")
    stores = spark.createDataFrame([], "id bigint, ground_nm string, tag_nm string, sub_tag_nm string, sub_scene_catgy_nm string, sub_scene_nm string, brnd_nm string, sub_brnd_nm string")
    dim = m.machine_dimension(devices, loc, admin, geo, bridge, stores)
    counts = {r["MID"]: r["count"] for r in dim.groupBy("MID").count().collect()}
    # Machine 1 has types {2, 1}: 2 spine rows squared; machine 2 is back-office only.
    assert counts == {1: 4, 2: 1}
    modes = {r["MID"]: r["BUS_MODE"] for r in dim.collect()}
    assert modes == {1: "联营", 2: "卖断"}
    addr = {r["MID"]: r["ADDR"] for r in dim.collect()}
    assert addr[1] == "ab" and addr[2] is None
    distinct = m.machine_dimension(devices, loc, admin, geo, bridge, stores, distinct_spine=True)
    assert {r["MID"]: r["count"] for r in distinct.groupBy("MID").count().collect()} == {1: 1, 2: 1}
