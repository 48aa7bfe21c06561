"""Turns raw documents into packed training sequences, one stage after another.

Every stage works on all that the one before it kept. Stage results are written
as Parquet to the shared folder and read again, so a lost executor costs at most
the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import jaccard_join, language, packing, personal_data, quality_rules
from encore.llm.components import settled
from encore.session import run_dir
from encore.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without a recognisable language."""
    return language.keep_identified(docs, language.train_language_model(docs))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or are unlike trusted text."""
    trusted = quality_rules.trusted_documents(read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good_text(docs, trusted)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return jaccard_join.drop_similar(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets in the text by their kind."""
    return personal_data.redact(docs, personal_data.train_span_field(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the tokenised documents out in sequences of at most 1024 tokens, with the token ids of every piece."""
    return packing.pack_documents(docs, packing.tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", keep_identified_languages),
    ("quality_rules", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    root = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), root, name)
    return docs
