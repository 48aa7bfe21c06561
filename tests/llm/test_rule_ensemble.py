import numpy as np
import pytest

from encore.llm.rule_ensemble import document_quality_scores, fit_rules, score_texts, text_statistics, train_quality_rules


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in document_quality_scores(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.93 * len(rows)


def test_column_equals_plain_evaluation(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["a", "bb!", "#x", "C\n", "dd."], k)) for k in rng.integers(0, 60, 200)] + [None, ""]
    x = np.array([text_statistics(t) for t in texts])
    ensemble = fit_rules(x, (x[:, 7] < 0.2).astype(float))
    assert 0 < len(ensemble.rules)
    table = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, n_words double")
    for r in score_texts(table, ensemble).collect():
        total = ensemble.constant + sum(
            w for w, rule in ensemble.rules if all((x[r.doc_id, j] > t) == above for j, above, t in rule)
        )
        assert r.quality_score == pytest.approx(1 / (1 + np.exp(-total)))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    ensemble = train_quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.quality_score for r in score_texts(docs, ensemble).collect()] == [0.5, 0.5]
