"""Strict message decoding: a value counts only if the whole of it is one JSON object."""

import json

from pyspark.sql import functions as F

from encore.functions.json_text import is_json_object, parsed_json_object
from encore.operators.logs import PLAY_MESSAGE_TYPE, parse_play_payloads, payload_digits, payload_number
from encore.operators.messages import decode_play_messages

# Message values made up for these tests, most of them deliberately broken.
OBJECTS = ["{}", ' {"a": 1}\n', '{"a": {"b": [1, {"c": "} x"}]}}', '{"a": "\\"}{"}', '{"a": 1, "a": 2}']
OTHERS = [
    None, "", " ", "null", "3", '"{}"', "[]", "[{}]", '{"a": 1', '{"a": 1} junk', '{"a": 1}{"a": 2}', "{}}", '{}, "x": 1',
    '{"a": 1},', '{} {"value": 1}', '{"a": 1}}, {"b": 2', "junk {}", '{a b}',
]


def test_whole_objects(spark):
    rows = spark.createDataFrame(list(enumerate(OBJECTS + OTHERS)), "i int, text string")
    found = {r.text for r in rows.where(is_json_object(F.col("text"))).collect()}
    assert found == set(OBJECTS)


def test_numbers_in_any_notation(spark):
    values = ['{"uid": 30.0, "mid": 2e2, "play_time": "7", "dur_time": 1.5, "songid": "s"}', '{"uid": "x"} tail']
    messages = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
    decoded, rejects = decode_play_messages(messages, keep=["offset"])
    (row,) = decoded.collect()
    assert (row.uid, row.mid, row.play_time, row.dur_time, row.songid, row.pkg_id) == (30, 200, 7, None, "s", None)
    assert [(r.offset, r.value) for r in rejects.collect()] == [(1, values[1])]


def log_lines(spark, payloads, file="/logs/20240430/k1.log"):
    lines = [f"1714435200000&host&{PLAY_MESSAGE_TYPE}" + ("" if p is None else f"&{p}") for p in payloads]
    return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], "log_file string, line_no long, line string")


def test_payload_with_text_after_the_object_is_rejected(spark):
    from encore.operators.logs import filter_log_by_type

    good = json.dumps({n: 1 for n in ["mid", "uid", "optrate_type", "consume_type", "play_time", "dur_time", "session_id", "pkg_id"]})
    parsed = parse_play_payloads(filter_log_by_type(log_lines(spark, [good, good + " junk", good + good, None])))
    assert [r.reason for r in parsed.orderBy("line_no").collect()] == [None, "bad_json", "bad_json", "no_payload"]


def test_a_message_is_parsed_once(spark):
    messages = spark.createDataFrame([('{"id": "a", "mid": "3e1"}',)], "value string")
    events, _ = decode_play_messages(messages)
    assert events.first().mid == 30
    assert events._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_one_reading_checks_and_parses_a_message(spark):
    # Made-up messages: whole objects, objects followed by other text, and a false mark of the end.
    values = ['{"a":"x"}', ' {"a":{"b":1}} ', '{"a":"x"},{"a":"y"}', '{"a":"x"}]', '{"a":"x"},{"_mark":"0"}]', "null", "{'a':'x'}", '{"a":NaN}', '{"a":"']
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    got = rows.select("k", F.explode(parsed_json_object(F.col("v"), ["a"])).alias("p"), is_json_object(F.col("v")).alias("whole")).orderBy("k").collect()
    assert [r.p.is_object for r in got] == [r.whole for r in got] == [True, True, False, False, False, False, True, False, False]
    assert [r.p.fields.a for r in got if r.whole] == ["x", '{"b":1}', "x"]


def test_plain_digits_and_other_notations_agree(spark):
    texts = ["0", "7", "-7", "007", "123456789012345678", "1234567890123456789", "3e1", "3.5", "5\n", " 5", "", "x", None]
    rows = spark.createDataFrame([(texts,)], "t array<string>")
    digits = rows.select(payload_digits(F.col("t"))).first()[0]
    one_by_one = rows.select(F.explode("t").alias("t")).select(payload_number(F.col("t"), "string")).collect()
    assert digits == [r[0] for r in one_by_one]


def test_numbers_of_a_message_follow_one_rule(spark):
    # Made-up numbers, quoted or not: alone in a message of digits, and beside a number in another notation.
    texts = ["0", "7", "-7", '"007"', '"1,2"', '""', '" 5"', "3e1", "3.5", "2147483648", "9223372036854775808", "null"]
    expected = [0, 7, -7, 7, None, None, None, 30, None, None, None, None]
    for other, uid in (("8", 8), ("8.0", 8)):
        values = [f'{{"play_time": {t}, "uid": {other}}}' for t in texts]
        messages = spark.createDataFrame(list(enumerate(values)), "offset long, value string")
        decoded, rejects = decode_play_messages(messages, keep=["offset"])
        assert [(r.play_time, r.uid) for r in decoded.orderBy("offset").collect()] == [(e, uid) for e in expected]
        assert rejects.count() == 0


def test_messages_are_neither_hashed_nor_parsed_for_rejects(spark):
    # Made-up messages; the second is cut short.
    messages = spark.createDataFrame([('{"id": "a"}',), ('{"id": ',)], "value string")
    events, rejects = decode_play_messages(messages)
    assert ([r.id for r in events.collect()], [r.value for r in rejects.collect()]) == (["a"], ['{"id": '])
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (events, rejects)]
    assert not any("sha2" in p for p in plans) and "from_json" not in plans[1]
