import random

from encore.llm import components
from encore.llm.components import connected_components


def found(spark, links):
    table = spark.createDataFrame(links, "a long, b long").repartition(5)
    return {r.id: r.component for r in connected_components(table).collect()}


def test_long_chain_and_hub(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 4)
    chain = list(range(100, 140))
    random.Random(3).shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(7, i) for i in range(8, 40)] + [(50, 51), (50, 51), (60, 60)]
    got = found(spark, links)
    assert got == {i: 100 for i in chain} | {i: 7 for i in range(7, 40)} | {50: 50, 51: 50}


def test_no_links(spark):
    assert found(spark, []) == {}
