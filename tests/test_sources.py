"""Readers: warehouse tables by name, and document indexes with a fixed schema."""

from encore.plans.common import tables
from encore.sources.schemas import SONG_DOC
from encore.sources.tables import scan_catalog_table, scan_document_index


def test_document_index_keeps_its_columns(spark, tmp_path):
    # Documents without some fields, as an index returns them when no document has them.
    docs = spark.createDataFrame([("d1", "", 3), ("d2", None, None)], "doc_id string, name string, duration int")
    docs.write.parquet(str(tmp_path / "song_docs.parquet"))
    (read,) = tables(spark, str(tmp_path), "song_docs")
    assert read.schema == SONG_DOC
    assert sorted((r.doc_id, r.name, r.duration, r.album) for r in read.collect()) == [("d1", "", 3, None), ("d2", None, None, None)]
    docs.write.json(str(tmp_path / "as_json"))
    assert scan_document_index(spark, str(tmp_path / "as_json"), SONG_DOC, "json").filter("name = ''").count() == 1


def test_catalog_table(spark, tmp_path):
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "t")).saveAsTable("default.made_up_machines")
    assert scan_catalog_table(spark, "default", "made_up_machines").count() == 3
    spark.sql("DROP TABLE default.made_up_machines")
