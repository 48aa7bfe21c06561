"""Annotated texts to subject-predicate-object triples.

A document has ``text``, ``entities`` (id, label, start_offset, end_offset;
0-based, end-exclusive, in code points) and ``relations`` (from_id, to_id,
type). The text is cut before the first marker, in list order, that occurs
in it (no marker: drop the last 2 characters). If an entity ends beyond the
cut text, the whole text minus its last 2 characters is used instead. For a
repeated entity id the last one wins. A span still out of range, or a
relation naming a missing id, rejects the document.

Everything is a per-row higher-order expression: no shuffle, no Python.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.sinks.tables import overwrite_table

SPO_TYPE = "array<struct<predicate:string,object_type:string,subject_type:string,object:string,subject:string>>"

OUT_OF_RANGE = "span_out_of_range"


def _without_last_two(text: Column) -> Column:
    n = F.length(text)
    return F.when(n > 2, text.substr(F.lit(1), n - 2)).otherwise(F.lit(""))


def trim_at_marker(text: Column, markers: list[str]) -> Column:
    """Text before the first occurrence of the first marker (in list order) that occurs."""
    cut = None
    for m in markers:
        pos = F.instr(text, m)
        piece = F.when(pos > 0, text.substr(F.lit(1), pos - 1))
        cut = piece if cut is None else F.coalesce(cut, piece)
    fallback = _without_last_two(text)
    return fallback if cut is None else F.coalesce(cut, fallback)


def _last_wins(entities: Column) -> Column:
    """Entities with later duplicates of the same id removed (the last one wins)."""
    return F.filter(
        entities,
        lambda e, i: ~F.exists(
            F.slice(entities, i + 2, F.greatest(F.size(entities) - i - 1, F.lit(0))), lambda x: x["id"] == e["id"]
        ),
    )


def resolve_documents(docs: DataFrame, markers: list[str]) -> DataFrame:
    """Adds ``trimmed``, ``base``, resolved ``spans`` and a reject ``reason`` per document."""
    entities = F.coalesce(F.col("entities"), F.array().cast(docs.schema["entities"].dataType))
    staged = docs.withColumn("trimmed", trim_at_marker(F.col("text"), markers)).withColumn("_ents", _last_wins(entities))
    # An entity that a later one with its id replaces still counts here.
    overflow = F.exists(entities, lambda e: e["end_offset"] > F.length(F.col("trimmed")))
    staged = staged.withColumn("base", F.when(overflow, _without_last_two(F.col("text"))).otherwise(F.col("trimmed")))
    base = F.col("base")

    def in_range(e: Column) -> Column:
        return (
            e["start_offset"].isNotNull()
            & e["end_offset"].isNotNull()
            & (e["start_offset"] >= 0)
            & (e["end_offset"] >= e["start_offset"])
            & (e["end_offset"] <= F.length(base))
        )

    spans = F.transform(
        F.col("_ents"),
        lambda e: F.struct(
            e["id"].alias("entity_id"),
            e["label"].alias("label"),
            F.when(in_range(e), base.substr(e["start_offset"] + 1, e["end_offset"] - e["start_offset"])).alias("span"),
        ),
    )
    staged = staged.withColumn("spans", spans)
    relations = F.coalesce(F.col("relations"), F.array().cast(docs.schema["relations"].dataType))
    ids_known = F.forall(
        relations,
        lambda r: F.exists(F.col("_ents"), lambda e: e["id"] == r["from_id"])
        & F.exists(F.col("_ents"), lambda e: e["id"] == r["to_id"]),
    )
    reason = F.when(~F.forall(F.col("_ents"), in_range), F.lit(OUT_OF_RANGE)).when(
        ~ids_known, F.lit("missing_entity")
    )
    return staged.withColumn("_relations", relations).withColumn("reason", reason).drop("_ents")


def entity_spans(resolved: DataFrame) -> DataFrame:
    """One row per distinct entity id of every document whose spans all lie inside its base text."""
    ok = resolved.filter(~F.col("reason").eqNullSafe(OUT_OF_RANGE))
    return ok.select("doc_id", "base", F.explode("spans").alias("s")).select(
        "doc_id", F.col("s.entity_id").alias("entity_id"), F.col("s.label").alias("label"), F.col("s.span").alias("span"), "base"
    )


def relation_triples(resolved: DataFrame) -> DataFrame:
    """Per accepted document: ``text`` = base and ``spo_list`` in relation order."""
    ok = resolved.filter(F.col("reason").isNull())

    def entity(entity_id: Column) -> Column:
        return F.filter(F.col("spans"), lambda s: s["entity_id"] == entity_id)[0]

    spo = F.transform(
        F.col("_relations"),
        lambda r: F.struct(
            r["type"].alias("predicate"),
            entity(r["to_id"])["label"].alias("object_type"),
            entity(r["from_id"])["label"].alias("subject_type"),
            entity(r["to_id"])["span"].alias("object"),
            entity(r["from_id"])["span"].alias("subject"),
        ),
    )
    return ok.select("doc_id", F.col("base").alias("text"), spo.cast(SPO_TYPE).alias("spo_list"))


def rejected_documents(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.col("reason").isNotNull()).select("doc_id", "text", "reason")


def extract_entity_spans(docs: DataFrame, markers: list[str], out_root: str) -> DataFrame:
    """Writes the entity spans, and the documents with a span out of range as rejects; returns the spans read back."""
    staged = staged_resolution(docs, markers, os.path.join(out_root, "resolved"))
    rejected_documents(staged).filter(F.col("reason") == OUT_OF_RANGE).write.mode("overwrite").parquet(
        os.path.join(out_root, "rejects")
    )
    return overwrite_table(entity_spans(staged), os.path.join(out_root, "spans"))


def write_training_lines(triples: DataFrame, rejects: DataFrame, path: str, rejects_path: str) -> DataFrame:
    """Writes one JSON object {text, spo_list} per line, and the rejects with their reason."""
    triples.select("text", "spo_list").write.mode("overwrite").json(path)
    rejects.write.mode("overwrite").json(rejects_path)
    return triples.sparkSession.read.schema(f"text string, spo_list {SPO_TYPE}").json(path)


def staged_resolution(docs: DataFrame, markers: list[str], path: str) -> DataFrame:
    """Resolves documents once and stores the result.

    Accepted and rejected documents are both read from the stored table.
    Without it, Spark pushes the accept/reject filter below the projections
    and re-derives the cut text inside every per-entity test.
    """
    resolve_documents(docs, markers).write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


def annotations_to_triples(docs: DataFrame, markers: list[str], out_root: str) -> DataFrame:
    """Annotated documents to JSON-lines training data plus a rejects folder; returns the lines read back."""
    staged = staged_resolution(docs, markers, os.path.join(out_root, "resolved"))
    return write_training_lines(
        relation_triples(staged), rejected_documents(staged), os.path.join(out_root, "triples"), os.path.join(out_root, "rejects")
    )
