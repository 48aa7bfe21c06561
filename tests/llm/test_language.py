import random

import numpy as np

from encore.llm.language import (
    ByteNetwork,
    document_languages,
    identify_languages,
    keep_identified,
    padded,
    split_words,
    train_language_model,
)


def test_gradients_equal_differences():
    network = ByteNetwork(["a", "b", "c"], seed=1)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    text, mask = padded([b"ab", b"wxyz", b"q"])
    target = np.array([0, 2, 1])

    def loss():
        chances = network.positions(text, mask)[0][:, np.arange(3), target]
        return -(np.log(chances) * mask).sum() / mask.sum()

    found = network.gradients(text, mask, target)
    for name, at in [("on_state", (3, 5)), ("on_state", (2, 40)), ("back_in", (32, 4)), ("back_state", (1, 20)), ("out", (7, 1))]:
        before = network.weights[name][at]
        network.weights[name][at] = before + 1e-2
        above = loss()
        network.weights[name][at] = before - 1e-2
        slope = (above - loss()) / 2e-2
        network.weights[name][at] = before
        assert abs(slope - found[name][at]) < 1e-4 + 0.02 * abs(slope)


def test_held_out_accuracy(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark):
    texts = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, None), ("", "en"), ("123 !?", None), ("w" * 60_000, None)]
    docs = spark.createDataFrame([(i, t, g, 1.0) for i, (t, g) in enumerate(texts)], "doc_id long, text string, lang string, score double")
    network = train_language_model(docs)
    found = {r.doc_id: r.language for r in identify_languages(docs, network).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = keep_identified(docs, network)
    assert kept.columns == docs.columns and {0, 1} <= {r.doc_id for r in kept.collect()} <= {0, 1, 5}
    empty = docs.where("doc_id < 0")
    assert identify_languages(empty, train_language_model(empty)).collect() == []


def test_scripts_without_spaces(spark):
    pick = random.Random(4)
    # Invented sentences of common words that share many characters.
    common = {"zh": "我们 今天 学校 学生 中国 大学 时间 电话 不是 的 在 和".split(), "ja": "私達 今日 学校 学生 中国 大学 時間 電話 です の に と".split()}
    rows = [(i, "".join(pick.choices(common[lang], k=60)), lang) for i, lang in enumerate(["zh", "ja"] * 60)]
    for _, text, _ in rows:
        read = [piece.decode() for piece in split_words(text)]
        assert all(b[:3] in a for a, b in zip(read, read[1:]))
        assert text.startswith(read[0]) and text.endswith(read[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 80"), train_language_model(docs.where("doc_id < 80"))).collect()
    assert len(found) == 40 and sum(r.language.lang_pred == r.lang for r in found) >= 38


def test_prediction_keeps_no_gates():
    network = ByteNetwork(["en", "fr"])
    text, mask = padded([b"word", b"mot"])
    chances, _, gates = network.positions(text, mask)
    assert chances.shape == (6, 2, 2)
    assert gates == {"on": [], "back": []}
