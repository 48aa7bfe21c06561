"""Song catalog cleaning rules on hand-built documents, including malformed ones."""

from pyspark.sql import functions as F

from encore.functions import catalog as cat
from encore.functions.times import lenient_datetime_text


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_album_names(spark):
    got = one_col(
        spark,
        ['[{"name":"Blue"},{"name":"Red"}]', '[{"id":1}]', "选自《春天》专辑", "[]", "", "junk", None, "》x《y》z"],
        cat.album_name,
    )
    assert got == ["Blue", None, "《春天》", "暂无专辑", "暂无专辑", "暂无专辑", "暂无专辑", "《y》"]


def test_singers(spark):
    df = spark.createDataFrame(
        [(0, '[{"name":"A","id":7},{"name":"B","id":"8"}]'), (1, '[{"name":"A"}]'), (2, "[]"), (3, "junk"), (4, None)],
        "i int, s string",
    )
    f = cat.singer_fields(F.col("s"))
    rows = df.orderBy("i").select(f["SINGER1"], f["SINGER1ID"], f["SINGER2"], f["SINGER2ID"]).collect()
    assert [tuple(r) for r in rows] == [
        ("A", "7", "B", "8"),
        ("A", None, "", ""),
        ("", "", "", ""),
        ("", "", "", ""),
        ("", "", "", ""),
    ]


def test_licensor(spark):
    got = one_col(spark, ['{"name":"Acme"}', "{}", "", "junk", None, "[1]"], cat.licensor_name)
    assert got == ["Acme", None, "乐心曲库", "乐心曲库", "乐心曲库", "乐心曲库"]


def test_publish_targets(spark):
    got = one_col(spark, ["[1.0, 2.9]", "1,2,", " ", "[]", None, "1,x,2", "3"], cat.publish_targets)
    assert got == [[1, 2], [1, 2], None, None, None, [1, 2], [3]]


def test_release_times(spark):
    got = one_col(
        spark,
        ["2020-1-2 3:4:5", "2020-01-02 03:04:05.0", "2020-13-01 00:00:00", "1.5E12", "20200102", "2020-01-02", "junk", None, ""],
        lenient_datetime_text,
    )
    assert got == [
        "2020-01-02 03:04:05",
        "2020-01-02 03:04:05",
        "2021-01-01 00:00:00",
        "2017-07-14 02:40:00",
        "1970-01-01 05:36:40",
        "",
        "",
        "",
        "",
    ]


def test_song_dimension_shape(spark, sf0001):
    from encore.operators.songs import SONG_DIMENSION_COLUMNS, song_dimension
    from encore.sources.tables import read_table

    docs = read_table(spark, sf0001, "song_docs")
    dim = song_dimension(docs)
    assert dim.columns == SONG_DIMENSION_COLUMNS
    expected = docs.filter(F.col("source_id").isNotNull() & (F.col("source_id") != "")).count()
    assert dim.count() == expected
    assert dict(dim.dtypes)["PRDCT_TYPE"] == "array<int>"
