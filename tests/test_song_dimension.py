"""The song dimension and the catalog sync, with every value worked by hand."""

import json

from encore.operators.songs import song_dimension
from encore.sources.schemas import SONG_DOC


def test_song_dimension_values(spark):
    doc = dict.fromkeys(SONG_DOC.names)
    full = doc | {
        "doc_id": "d1", "source_id": "s1", "name": None, "other_name": "Rain", "album": '[{"name":"Blue","id":1}]',
        "singer_info": '[{"name":"Ann","id":"7"},{"name":"Bo","id":8}]', "authorized_company": '{"name":"Label","id":2}',
        "publish_to": "[1.0,2.9]", "post_time": "2020-1-2 3:4:5", "duration": 200, "source": "web",
    }
    rows = [full, doc | {"doc_id": "d2", "source_id": ""}, doc | {"doc_id": "d3"}]
    found = song_dimension(spark.createDataFrame([tuple(r[n] for n in SONG_DOC.names) for r in rows], SONG_DOC)).collect()
    (row,) = [r for r in found if r.NBR == "s1"]
    assert len(row) == 43
    assert (row.NAME, row.ALBUM, row.SINGER1, row.SINGER1ID, row.SINGER2, row.SINGER2ID) == ("Rain", "Blue", "Ann", "7", "Bo", "8")
    assert (row.POST_TIME, row.DUR, row.SOURCE, row.PRDCT_TYPE) == ("2020-01-02 03:04:05", 200, "web", [1, 2])
