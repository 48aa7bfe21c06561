import random
import re
from collections import Counter

from encore.llm.quality_rules import keep_good_text, lowest_passing, score_quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    found, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def made_up_documents():
    """Invented good texts, and bad ones of rare words with symbols."""
    pick = random.Random(9)
    common = [f"word{i}" for i in range(60)]
    good = [" ".join(pick.choices(common, k=120)) for _ in range(60)]
    bad = [" ".join(f"z{pick.randrange(10**6)}#" for _ in range(120)) for _ in range(20)]
    odd = [None, "", "a\x0bb\xa0c", "x y z " * 40, "same line\nsame line\n\n \nother", "é 𝔘 " * 9, "one " * 3000, good[0]]
    return good, bad, odd


def test_counts_and_verdicts(spark):
    good, bad, odd = made_up_documents()
    texts = good + bad + odd
    docs = spark.createDataFrame([(i, t, "w", True) for i, t in enumerate(texts)], "doc_id long, text string, note string, t boolean")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    for r in score_quality(docs, trusted).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        if r.doc_id < 40:
            assert r.kept
        elif len(good) <= r.doc_id < len(good) + len(bad) or r.base_failed:
            assert not r.kept
    kept = keep_good_text(docs, trusted)
    assert kept.columns == docs.columns and 40 <= kept.count() <= len(good) + 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_quality(docs, docs.select("doc_id")).collect() == []


def test_every_trusted_document_counts(spark):
    # Where all documents are trusted, the two multinomials are the same and every ratio is 0.
    docs = spark.range(4500).selectExpr("id as doc_id", "concat_ws(' ', id, id * 7, id % 50) as text")
    ratios = [r.ratio for r in score_quality(docs, docs.select("doc_id")).select("ratio").collect()]
    assert len(ratios) == 4500 and max(map(abs, ratios)) < 1e-9


def test_threshold_is_an_exact_percentile(spark):
    pick = random.Random(5)
    for n in (1, 7, 3000):
        values = [round(pick.gauss(-0.1, 0.2), 4) for _ in range(n)]
        scores = spark.createDataFrame([(v,) for v in values], "ratio double")
        for below in (0.0, 0.002, 0.5, 1.0):
            exact = scores.selectExpr(f"percentile_disc({below}) within group (order by ratio)").first()[0]
            assert lowest_passing(scores, below) == exact
    assert lowest_passing(scores.limit(0), 0.5) == float("-inf")
