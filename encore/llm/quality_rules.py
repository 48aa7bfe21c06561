"""Rule-based quality filter with a hashed n-gram likelihood ratio, in SQL expressions only.

Fixed rules reject texts that are too short or mostly repeat themselves. The
rest are scored by the log-likelihood ratio of their hashed words and word
pairs between two multinomials, one counted over trusted documents and one over
the whole corpus, divided by the number of n-grams. A text is kept when its
score reaches what nearly all trusted documents reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import settled
from encore.session import run_dir
from encore.sources.tables import read_table

GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BUCKETS = 4096
# Share of the trusted documents that may fall below the threshold.
TRUSTED_BELOW = 0.002
# Parts into which the range of scores is cut while the exact threshold is looked for.
SCORE_STEPS = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often the expression names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, GAPS), "")


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more (windows are compared by 64-bit hash)."""

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda a, x: a + x)

    def repeated(pairs: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(pairs, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(pairs, i + 1)["h"] == x["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(pairs, again), lambda x: x["i"]))

    def count(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(let(pairs, repeated), covered)
        )

    def windows(w: Column) -> Column:
        return F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
        )

    return let(words, lambda w: let(windows(w), count))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Adds ``words`` and the counts the fixed rules use; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("words", words_of(text)).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": (F.octet_length(text) - F.octet_length(plain)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("words")).cast("long"),
        }
    )


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.hash(*parts), F.lit(BUCKETS))


def _grams(words: Column) -> Column:
    """Bucket of every word and of every pair of neighbouring words."""

    def grams(w: Column) -> Column:
        pairs = F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), lambda first, i: _bucket(first, F.get(w, i + 1))
        )
        return F.concat(F.transform(w, lambda x: _bucket(x)), pairs)

    return let(words, grams)


def ratio_model(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: per bucket the log ratio of its trusted and its corpus share.

    ``trusted(doc_id)`` holds each id once. Each bucket starts with one count in
    the trusted multinomial, spread as in the corpus, so an unseen bucket has no
    weight of its own.
    """
    def buckets_of(texts: DataFrame, name: str) -> DataFrame:
        grams = texts.select(F.explode(_grams(words_of(F.col("text")))).alias("bucket"))
        return grams.groupBy("bucket").agg(F.count("*").alias(name))

    # Only this join moves texts. The hint keeps one plan at every size of the list of trusted documents.
    known = docs.select("doc_id", "text").join(trusted.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    counts = buckets_of(docs, "n").join(buckets_of(known, "t"), "bucket", "left").na.fill(0, ["t"])
    # Read twice below, so the n-grams are counted once and kept.
    counts = settled(counts, run_dir(docs.sparkSession, "quality-rules"), "buckets")
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("t").alias("all_t"))
    share = F.col("n") / F.col("all_n")
    ratio = F.log((F.col("t") + BUCKETS * share) / (F.col("all_t") + BUCKETS)) - F.log(share)
    buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    # Both sides have at most one row per bucket, and the totals are one row.
    each = buckets.join(counts, "bucket", "left").join(F.broadcast(totals)).select("bucket", F.coalesce(ratio, F.lit(0.0)).alias("ratio"))
    return each.agg(F.sort_array(F.collect_list(F.struct("bucket", "ratio")))["ratio"].alias("ratios"))


def ratio_score(words: Column, ratios: Column) -> Column:
    """Mean log ratio over the n-grams of ``words``; 0 for none."""

    def total(w: Column) -> Column:
        def at(x: Column, i: Column) -> Column:
            pair = F.when(i < F.size(w) - 1, F.get(ratios, _bucket(x, F.get(w, i + 1)))).otherwise(0.0)
            return F.get(ratios, _bucket(x)) + pair

        return F.aggregate(F.transform(w, at), F.lit(0.0), lambda a, b: a + b)

    return F.when(F.size(words) == 0, 0.0).otherwise(let(words, total) / (2 * F.size(words) - 1))


def lowest_passing(scores: DataFrame, below: float) -> float:
    """The smallest ``ratio`` that at least the share ``below`` of all rows does not exceed; minus infinity for no rows.

    The range that holds it is cut into steps again and again, and only the
    counts of ``SCORE_STEPS`` steps leave the tasks each time.
    """
    total, low, high = scores.agg(F.count("*"), F.min("ratio"), F.max("ratio")).first()
    if not total:
        return float("-inf")
    rank = max(1, math.ceil(below * total))
    while low < high:
        step = F.floor((F.col("ratio") - low) / (high - low) * SCORE_STEPS)
        steps = scores.where(F.col("ratio").between(low, high)).groupBy(step.alias("step"))
        for _, n, low, high in sorted(map(tuple, steps.agg(F.count("*"), F.min("ratio"), F.max("ratio")).collect())):
            if rank <= n:
                break
            rank -= n
    return low


def score_quality(docs: DataFrame, trusted: DataFrame, below: float = TRUSTED_BELOW) -> DataFrame:
    """``docs(doc_id, text)`` without the text, with the text counts, base_failed, ratio (double) and kept.

    ``trusted(doc_id)`` names documents known to be good; all of them are used.
    Without any, only the fixed rules decide. A null text is empty and fails.
    """
    root = run_dir(docs.sparkSession, "quality-rules")
    trusted = settled(trusted.select("doc_id").distinct(), root, "trusted")
    # One number per bucket, whatever the corpus holds.
    ratios = F.lit(np.array(ratio_model(docs.select("doc_id", "text"), trusted).first()["ratios"]))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    measured = with_text_counts(docs).withColumns({"base_failed": base_failed, "ratio": ratio_score(F.col("words"), ratios)})
    measured = settled(measured.drop("words", "text"), root, "measured")
    reached = measured.where(F.col("n_words") >= MIN_WORDS).select("doc_id", "ratio").join(trusted, "doc_id", "left_semi")
    # A score that some trusted document has, so that the lowest one passes where they are few.
    threshold = lowest_passing(settled(reached, root, "reached"), below)
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents that reviewers marked as good and harmless."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def keep_good_text(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without those the fixed rules or the likelihood ratio reject."""
    whole = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    return score_quality(whole, trusted).where("kept").select("doc.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, trusted_documents(read_table(spark, data_dir, "labels"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
    )
