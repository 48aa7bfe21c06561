"""Licences in whole texts, found through a positional index of rare licence words.

Naming phrases ("mit license") are counted wherever their words stand together.
Licence texts are found by passage: every occurrence of a passage's rarest words,
by their document frequency over the corpus, is looked up in its postings. A
passage is found where most of them lie at one relative position. The passage
that grants the licence must be found, and its key phrase must stand in the text
word by word, so prose that only names or quotes a licence gets no label for it.
Each passage has its own words, so licences in one text do not displace one
another. Everything is a DataFrame expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import settled
from encore.llm.licence_texts import LICENCES
from encore.llm.quality_rules import let
from encore.session import run_dir
from encore.sources.tables import read_table

# Phrases that name a licence, with the label each gives.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Words a passage is looked up by, and the share of them that must lie in place.
RAREST_WORDS = 8
FOUND_SHARE = 0.7
# Words inserted or left out may shift a passage's words against each other by up to this many places.
SHIFT = 4
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# One of these words stands in every naming phrase and every key phrase.
ANCHORS = ["license", "restriction", "purpose", "redistribution", "misrepresented", "commons", "cc", "unencumbered"]


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


class Passage(NamedTuple):
    licence: int
    label: str
    words: list[str]
    phrase: str | None  # the licence's key phrase, where this passage holds it


def _passages() -> list[Passage]:
    found = []
    for i, (label, phrase, text) in enumerate(LICENCES):
        for line in text.splitlines():
            words = _words(line)
            found.append(Passage(i, label, words, phrase if f" {phrase} " in f" {' '.join(words)} " else None))
    return found


PASSAGES = _passages()


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rarest_postings(frequency: dict[str, int]) -> list[tuple[str, int, int]]:
    """(word, passage, place) of the words each passage is looked up by, given the documents each word occurs in.

    A passage whose words mostly occur nowhere stands in no document and has no postings.
    """
    rows = []
    for p, passage in enumerate(PASSAGES):
        known = sorted(set(passage.words) & frequency.keys(), key=lambda w: (frequency[w], w))
        if len(known) < FOUND_SHARE * len(set(passage.words)):
            continue
        chosen = known[:RAREST_WORDS]
        rows += [(w, p, i) for i, w in enumerate(passage.words) if w in chosen]
    return rows


def _places(words: Column, phrase: str, label: str) -> Column:
    """(start, label) of every place where the words of ``phrase`` stand together."""
    first, *others = phrase.split()

    def start(word: Column, i: Column) -> Column:
        holds = word == first
        for k, other in enumerate(others, 1):
            holds = holds & F.coalesce(F.get(words, i + k) == other, F.lit(False))
        return F.when(holds, F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    return F.filter(F.transform(words, start), lambda x: x.isNotNull())


def _named(words: Column) -> Column:
    return let(words, lambda w: F.concat(*(_places(w, phrase, label) for phrase, label in NAMES.items())))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """n_words, n_base, first_word, last_word, base_labels, labels and score for every row of ``docs(doc_id, text)``.

    A-Z are lower-cased and words are runs of letters, digits and non-ASCII
    characters. ``score`` is 1 for a text that names a licence, else the largest
    share of the rare words of one licence it holds that lie in place. A null text is empty.
    """
    spark = docs.sparkSession
    vocabulary = F.array(*map(F.lit, sorted({w for p in PASSAGES for w in p.words})))
    words = F.array_remove(F.split(_lower(F.coalesce("text", F.lit(""))), BREAKS), "")
    counted = docs.select("doc_id", words.alias("words"))
    counted = counted.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", F.array_intersect("words", vocabulary).alias("known"))
    anchored = F.arrays_overlap("known", F.array(*map(F.lit, ANCHORS)))
    counted = counted.withColumn("words", F.when(anchored, F.col("words")).otherwise(F.array().cast("array<string>")))
    counted = counted.withColumn("named", _named(F.col("words"))).withColumn("row", F.monotonically_increasing_id())
    counted = settled(counted, run_dir(spark, "licences"), "words")

    # At most one row per word of the licence texts.
    frequency = counted.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    postings = spark.createDataFrame(rarest_postings({r["word"]: r["n"] for r in frequency}), "word string, passage int, place int")
    held = counted.where(F.size("words") > 0)
    # Overlapping stretches of relative positions, so words shifted a little still meet in one.
    stretch = F.floor((F.col("at") - F.col("place")) / SHIFT)
    aligned = (
        held.select("row", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(postings), "word")
        .select("row", "passage", "word", F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        .groupBy("row", "passage", "stretch")
        .agg(F.count_distinct("word").alias("n"))
        .groupBy("row", "passage")
        .agg(F.max("n").alias("n"))
    )
    sizes = [min(RAREST_WORDS, len(set(p.words))) for p in PASSAGES]
    whole = [sum(size for size, other in zip(sizes, PASSAGES) if other.licence == p.licence) for p in PASSAGES]
    passages = spark.createDataFrame(
        [(i, p.licence, p.label, p.phrase and f" {p.phrase} ", sizes[i], whole[i]) for i, p in enumerate(PASSAGES)],
        "passage int, licence int, label string, phrase string, size int, whole int",
    )
    found = (
        aligned.join(F.broadcast(passages), "passage")
        .where(F.col("n") >= FOUND_SHARE * F.col("size"))
        .groupBy("row", "licence", "label")
        .agg(F.max("phrase").alias("phrase"), (F.sum("n") / F.max("whole")).alias("share"))
        .where("phrase is not null")
    )
    noticed = (
        found.join(held.select("row", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("joined")), "row")
        .where(F.contains("joined", "phrase"))
        .groupBy("row")
        .agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share"))
    )
    base = F.array_distinct("named.label")
    every = F.array_union(base, F.coalesce("noticed", F.array().cast("array<string>")))
    return counted.drop("words", "known").join(noticed, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(every), ",").alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence report of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
