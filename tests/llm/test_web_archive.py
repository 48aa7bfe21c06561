import base64
import hashlib
import random

from encore.llm import web_archive
from encore.llm.web_archive import read_archives, write_archives
from encore.session import run_dir


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "SAMPLE_BYTES", 20_000)
    pick = random.Random(1)
    words = ["<p>", "</p>", "alpha", "béta", "\r\n\r\n", "日本", "WARC/1.1"]
    html = ["".join(pick.choices(words, k=pick.choice([1, 50, 900]))) for _ in range(120)]
    html += [None, "", "", html[3], html[3], "x" * 300_000]
    rows = [(i, pick.choice([None, f"http://a.example/{i}?q=é x\n"]), h, "r", 1) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string, digest int")
    folder = run_dir(spark, "archive-test")
    got = {r.page_id: r for r in read_archives(write_archives(pages, folder), folder).collect()}
    assert len(got) == len(rows)
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        own = (h or "").encode()
        digest = base64.b32encode(hashlib.sha1(own).digest()).decode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(own), digest)
        response = last[h or ""] == i
        assert got[i].record_type == ("response" if response else "revisit")
        assert got[i].refers_to == (None if response else last[h or ""])
        assert got[i].payload == (own if response else None)


def test_empty_table(spark):
    folder = run_dir(spark, "archive-test")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, folder), folder).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a"), (5, "a"), (9, "a"), (5, "b"), (None, "a"), (None, None), (7, "c"), (7, "c")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    folder = run_dir(spark, "archive-test")
    got = read_archives(write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in got) == [
        (0, 0, "response", 0),
        (0, 1, "response", 0),
        (5, 1, "response", 0),
        (5, 1, "revisit", 9),
        (5, 1, "revisit", 9),
        (7, 1, "response", 0),
        (7, 1, "response", 0),
        (9, 1, "response", 0),
    ]
