"""Annotated texts to triples: marker priority, fallback, duplicate ids and rejects."""

from encore.operators import annotations as ann
from encore.sources.schemas import ANNOTATED_DOC

MARKERS = ["NOTE", "PS"]


def e(i, start, end):
    return (i, f"L{i}", start, end)


def docs(spark):
    rows = [
        (1, "Ann met Bob. NOTE x#1", [e(1, 0, 3), e(2, 8, 11)], [(1, 2, "met")]),
        (2, "Ann PS Bob NOTE x#1", [e(1, 0, 3), e(2, 7, 10)], [(1, 2, "met")]),
        (3, "Ann NOTE Bob#1", [e(1, 0, 3), e(2, 9, 12)], [(1, 2, "met")]),
        (4, "Ann#1", [e(1, 0, 3)], []),
        (5, "Ann#1", [e(1, 0, 3)], [(1, 9, "met")]),
        (6, "Ann Bob#1", [e(1, 0, 3), e(1, 4, 7)], [(1, 1, "is")]),
        (7, "Ann#1", [e(1, 0, 30)], []),
        (8, "Ann NOTE Bob#1", [e(1, 0, 12), e(1, 0, 3)], []),
    ]
    return spark.createDataFrame(rows, ANNOTATED_DOC)


def test_triples(spark):
    resolved = ann.resolve_documents(docs(spark), MARKERS)
    triples = {r["doc_id"]: (r["text"], [tuple(s) for s in r["spo_list"]]) for r in ann.relation_triples(resolved).collect()}
    assert triples[1] == ("Ann met Bob. ", [("met", "L2", "L1", "Bob", "Ann")])
    assert triples[2] == ("Ann PS Bob ", [("met", "L2", "L1", "Bob", "Ann")])
    assert triples[3] == ("Ann NOTE Bob", [("met", "L2", "L1", "Bob", "Ann")])
    assert triples[4] == ("Ann", [])
    assert triples[8] == ("Ann NOTE Bob", [])
    assert triples[6] == ("Ann Bob", [("is", "L1", "L1", "Bob", "Bob")])
    rejects = {r["doc_id"]: r["reason"] for r in ann.rejected_documents(resolved).collect()}
    assert rejects == {5: "missing_entity", 7: "span_out_of_range"}
    spans = {(r["doc_id"], r["entity_id"]): r["span"] for r in ann.entity_spans(resolved).collect()}
    assert spans[(6, 1)] == "Bob" and spans[(5, 1)] == "Ann" and (7, 1) not in spans


def test_training_lines_round_trip(spark, tmp_path):
    resolved = ann.resolve_documents(docs(spark), MARKERS)
    back = ann.write_training_lines(
        ann.relation_triples(resolved), ann.rejected_documents(resolved), str(tmp_path / "out"), str(tmp_path / "rej")
    )
    assert sorted(r["text"] for r in back.collect()) == sorted(r["text"] for r in ann.relation_triples(resolved).collect())
    for line in (p.read_text() for p in (tmp_path / "out").glob("*.json")):
        for row in line.splitlines():
            assert row.startswith("{") and row.endswith("}")
