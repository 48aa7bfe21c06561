import hashlib
import random

import numpy as np
import pytest

from encore.llm.periodic_runs import collapse_runs, find_runs, run_report


def brute_force(words, min_words=24, min_periods=3):
    """Every maximal stretch by trying all periods at all places."""
    found, n = [], len(words)
    for q in range(1, n // min_periods + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smallest = not any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, q))
            if length >= max(min_words, min_periods * q) and smallest:
                found.append((start, length, q))
            i += 1
    return sorted(found)


def repetitive(pick):
    words = []
    while len(words) < pick.choice([20, 60, 200]):
        block = [pick.randrange(pick.choice([1, 2, 3, 8])) for _ in range(pick.randint(1, 30))]
        words += block * pick.choice([1, 1, 2, 3, 4, 7]) + block[: pick.randrange(len(block))]
    return words


def test_equals_brute_force():
    pick = random.Random(11)
    for _ in range(800):
        words, min_words = repetitive(pick), pick.choice([24, 24, 3, 5, 40])
        assert find_runs(np.array(words), min_words) == brute_force(words, min_words)


def test_very_long_repetitions_stay_sparse():
    block = np.append(np.zeros(100, int), 1)
    runs = find_runs(np.tile(block, 2000))
    assert runs[:2] == [(0, 100, 1), (0, 202_000, 101)] and len(runs) == 2001


def test_reports_every_row(spark):
    pick = random.Random(12)
    texts = [None, "", " \n\t ", "one two", " ".join("ab" * 12), "a\xa0b " * 40, "x " * 24 + "y " * 24]
    texts += [" ".join(map(str, repetitive(pick))) for _ in range(60)]
    rows = [(i, t, "r", 1) for i, t in enumerate(texts)] + [(6, texts[6], "r", 1)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int"))
    got = sorted(map(tuple, run_report(found).collect()), key=lambda r: r[0])
    expected = []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        runs = brute_force(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        listed = "".join("%d,%d,%d\n" % run for run in runs)
        milli = 1000 * best[1] // best[2] if runs else None
        digests = hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest()
        expected.append((i, len(runs), *best, milli, *digests))
    assert got == expected
    assert got[6][1:6] == (2, 0, 24, 1, 24_000)


def test_empty_table_and_too_few_periods(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert run_report(collapse_runs(empty)).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(empty, min_periods=2)
