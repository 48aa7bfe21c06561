"""Text quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root
becomes a rule, a conjunction of thresholds; a lasso-penalised logistic fit
keeps the few rules that matter. The fitted ensemble is one Spark column
expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from encore.sources.tables import read_table

# Labelled documents used for training at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4000
TREES = 40
DEPTH = 3
PENALTY = 0.002
PREDICTED_FROM = 0.3
STATISTICS = [
    "n_words",
    "mean_word",
    "distinct_words",
    "distinct_pairs",
    "repeated_lines",
    "words_per_line",
    "symbols",
    "exclamations",
    "bars",
    "capitals",
    "digits",
    "stops",
]
_upper, _digits = bytes(range(65, 91)), bytes(range(48, 58))


def text_statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; shares are per word or per byte, and 0 for an empty text."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(letters: bytes) -> float:
        return (len(data) - len(data.translate(None, letters))) / size

    return [
        float(len(words)),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / max(1, n - 1),
        1 - len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
        share(b"#*$%&<>"),
        data.count(b"!") / n,
        data.count(b"|") / n,
        share(_upper),
        share(_digits),
        (data.count(b".") + data.count(b",")) / n,
    ]


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def statistics_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS, dtype=float)


Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold), all of which must hold


def _grow(x: np.ndarray, residue: np.ndarray, path: Rule, rng: np.random.Generator, rules: list[Rule]) -> None:
    """Splits where the squared error of ``residue`` falls most, and notes each side's path."""
    if len(path) == DEPTH or len(x) < 10:
        return
    best = (1e-9, 0, 0.0)
    for j in rng.choice(x.shape[1], size=min(6, x.shape[1]), replace=False):
        order = np.argsort(x[:, j], kind="stable")
        value, total = x[order, j], np.cumsum(residue[order])
        k = np.arange(1, len(x))
        gain = total[:-1] ** 2 / k + (total[-1] - total[:-1]) ** 2 / (len(x) - k) - total[-1] ** 2 / len(x)
        gain[(value[1:] == value[:-1]) | (k < 5) | (len(x) - k < 5)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], int(j), float((value[at] + value[at + 1]) / 2))
    if best[1:] == (0, 0.0):
        return
    _, j, threshold = best
    above = x[:, j] > threshold
    for side in (True, False):
        own = (*path, (j, side, threshold))
        rules.append(own)
        _grow(x[above == side], residue[above == side], own, rng, rules)


def _holds(x: np.ndarray, rule: Rule) -> np.ndarray:
    return np.logical_and.reduce([(x[:, j] > t) == above for j, above, t in rule])


@dataclass
class RuleEnsemble:
    """Weighted rules and a constant; without rules the score is the share of good labels."""

    constant: float
    rules: list[tuple[float, Rule]]

    def score(self, statistics: str = "statistics") -> Column:
        total = F.lit(self.constant)
        for weight, rule in self.rules:
            parts = [F.col(f"{statistics}.{STATISTICS[j]}") > t for j, _, t in rule]
            holds = F.lit(True)
            for part, (_, above, _) in zip(parts, rule):
                holds = holds & (part if above else ~part)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, good: np.ndarray, seed: int = 5) -> RuleEnsemble:
    """Grows boosted trees on random halves of the rows, then fits the lasso by accelerated proximal steps."""
    if len(good) == 0:
        return RuleEnsemble(0.0, [])
    rng = np.random.default_rng(seed)
    share = float(np.clip(good.mean(), 0.01, 0.99))
    found: list[Rule] = []
    chance = np.full(len(good), share)
    for _ in range(TREES):
        pick = rng.random(len(good)) < 0.5
        grown: list[Rule] = []
        _grow(x[pick], (good - chance)[pick], (), rng, grown)
        found += grown
        for rule in (r for r in grown if len(r) == DEPTH):
            at = _holds(x, rule)
            if at.any():
                chance[at] += 0.1 * (good[at].mean() - chance[at])
    found = list(dict.fromkeys(found))
    if not found:
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    held = np.stack([_holds(x, r) for r in found], axis=1).astype(float)
    rate = 4 / (np.linalg.norm(held, 2) ** 2 / len(good) + 1)
    weights, constant = np.zeros(len(found)), float(np.log(share / (1 - share)))
    ahead, momentum = weights, 1.0
    for _ in range(600):
        error = 1 / (1 + np.exp(-(held @ ahead + constant))) - good
        step = ahead - rate * (held.T @ error) / len(good)
        new = np.sign(step) * np.maximum(np.abs(step) - rate * PENALTY, 0)
        constant -= rate * error.mean()
        next_momentum = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / next_momentum * (new - weights)
        weights, momentum = new, next_momentum
    return RuleEnsemble(constant, [(float(w), r) for w, r in zip(weights, found) if w])


def train_quality_rules(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Fits the ensemble to at most ``limit`` rows of ``labels(doc_id, quality)`` and the texts of their documents."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", statistics_of("text").alias("s"))
        .orderBy("doc_id")
        .collect()
    )
    x = np.array([list(r.s) for r in rows], float).reshape(len(rows), len(STATISTICS))
    return fit_rules(x, np.array([float(r.quality) for r in rows]))


def score_texts(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Adds ``quality_score`` (0 to 1) to every row of ``docs``; a null text is scored as an empty one."""
    return (
        docs.withColumn("_statistics", statistics_of("text"))
        .withColumn("quality_score", ensemble.score("_statistics"))
        .drop("_statistics")
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth id by checksum is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ensemble = train_quality_rules(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_texts(docs, ensemble).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )
