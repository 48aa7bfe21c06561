import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from encore.llm import jaccard_join
from encore.llm.jaccard_join import drop_similar, merge_skip, similar_documents, similar_families
from encore.llm.shingles import shingle_sets


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and either and 100 * both >= 75 * either and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_documents():
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ß", "Ab", "aB"]
    passage = " ".join(pick.choices(vocabulary, k=60))
    rows = []
    for _ in range(25):
        base = pick.choices(vocabulary, k=pick.choice([3, 8, 30, 90, 200]))
        for _ in range(pick.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 1, 2, 3])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            rows.append(" ".join(copy[pick.choice([0, 0, 5]) :]))
    rows += [passage + " " + " ".join(pick.choices(vocabulary, k=k)) for k in (5, 10, 15, 20, 60, 60, 200)]
    rows += [None, "", " \n\t", "One two", "one\x0bTWO", "one\xa0two", rows[0], rows[0], "x" * 50_000, "a b c d e", "b c d e"]
    return list(enumerate(rows, 10))


def test_shingle_sets_are_whole_and_distinct():
    texts = [t for _, t in made_up_documents()]
    hashes = list(shingle_sets(pa.array([None, *texts]).slice(1)))
    names = {}
    for text, own in zip(texts, hashes):
        assert len(own) == len(shingles(text))
        for other, theirs in names.values():
            assert len(set(own.tolist()) & theirs) == len(shingles(text) & other)
        names[text] = (shingles(text), set(own.tolist()))


def test_merge_skip_equals_counting():
    pick = random.Random(4)
    for _ in range(300):
        lists = [sorted(pick.sample(range(30), pick.randint(1, 20))) for _ in range(pick.randint(1, 9))]
        least = pick.randint(1, 10)
        held = Counter(v for own in lists for v in own)
        assert list(zip(*merge_skip(lists, least))) == sorted((v, n) for v, n in held.items() if n >= least)


def test_merging_long_lists_costs_little_more_than_reading_them():
    pick = np.random.default_rng(5)
    lists = [np.flatnonzero(pick.random(4000) < 0.5) for _ in range(300)]

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    sorting = min(seconds(lambda: np.sort(np.concatenate(lists), kind="heapsort")) for _ in range(3))
    assert min(seconds(lambda: merge_skip(lists, 150)) for _ in range(3)) < sorting


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = made_up_documents()
    table = spark.createDataFrame([(i, t, 1, "z") for i, t in rows], "doc_id long, text string, need int, family string")
    for size in (1 << 20, 300):
        monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", size)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table).collect()}
        assert got == brute_force(rows)
    kept = drop_similar(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, g) in brute_force(rows).items() if i == g}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_common_phrase_does_not_join_families(spark, tmp_path):
    # Pairs of documents with ten tokens in common; each pair shares one more token with the next pair.
    rows = [(2 * k + side, 5, t) for k in range(30) for side in (0, 1) for t in [*range(100 * k, 100 * k + 10), 100 * k + 50, 100 * k + 150]]
    # Fifty documents with common tokens only.
    rows += [(100 + d, 5, -t) for d in range(50) for t in range(1, 8)]
    suspects = spark.createDataFrame(rows, "doc_id long, need int, token long")
    got = {r.doc_id: r.family for r in similar_families(suspects, str(tmp_path / "families")).collect()}
    assert got == {d: d - d % 2 for d in range(60)} | {100 + d: 100 for d in range(50)}
