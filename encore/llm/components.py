"""Connected components of a link table, and the small union step used inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import run_dir

# Links a task holds before it contracts them.
LINKS_AT_ONCE = 1 << 21


def settled(df: DataFrame, root: str, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``root`` and reads it back, so later steps never redo its work."""
    path = os.path.join(root, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merges the groups of positions ``a[i]`` and ``b[i]``; each position's root is its group's smallest."""
    while True:
        ra, rb = roots[a], roots[b]
        if np.array_equal(ra, rb):
            return roots
        low = np.minimum(ra, rb)
        merged = roots.copy()
        np.minimum.at(merged, ra, low)
        np.minimum.at(merged, rb, low)
        while not np.array_equal(merged, merged[merged]):
            merged = merged[merged]
        roots = merged


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links a task holds by one link from each id to the smallest id it reaches through them."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        u = np.concatenate([b["u"].to_numpy() for b in held])
        ids, at = np.unique(np.concatenate([u, *(b["v"].to_numpy() for b in held)]), return_inverse=True)
        roots = local_roots(np.arange(len(ids)), at[: len(u)], at[len(u) :])
        low = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.record_batch({"u": ids[low], "v": ids[roots[low]]})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LINKS_AT_ONCE:
            held = [stars(held)]
            if held[0].num_rows >= LINKS_AT_ONCE // 2:
                yield held.pop()
    if held:
        yield stars(held)


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; component is the smallest id reachable.

    Tasks first contract the links they hold. While ids still have several
    links, the large-star and small-star steps follow: each is a map-side
    combined minimum and a join that adaptive execution can split, so a hub
    with very many links never has to fit in one task. Every round is written
    to the shared folder. Links of an id to itself are ignored.
    """
    root = run_dir(links.sparkSession, "components")
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").cast("long").alias("u"), F.least("a", "b").cast("long").alias("v"))
        .distinct()
    )
    for turn in range(max_rounds):
        edges = settled(edges.mapInArrow(_contract, "u long, v long").distinct(), root, f"round-{turn}")
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionByName(
            edges.select(F.col("v").alias("id"), F.lit(0).alias("up"))
        )
        ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
        if ends.where("up > 1 or (up = 1 and n > 1)").isEmpty():
            leaders = edges.select("v").distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                leaders.select(F.col("v").alias("id"), F.col("v").alias("component"))
            )
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(low.select("u", F.col("m").alias("v")))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
