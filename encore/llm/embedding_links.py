"""Near-duplicate embeddings within each label, by quantised tile products.

Equal vectors are first folded into one row with a count. The distinct vectors
of a label are dealt into blocks of bounded size, and each pair of blocks is
one task. A task multiplies 8-bit codes, bounds each product's error from the
rounding residue of the two vectors, and computes the cosine in double
precision only where the bound leaves the answer open. It returns one row per
linked vector (its number of links and its group's smallest id), never pairs.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components, local_roots, settled
from encore.session import run_dir
from encore.sources.tables import read_table

BLOCK_VECTORS = 2048
STRIP = 256
# Products of 8-bit codes are summed exactly in single precision up to this many dimensions.
EXACT_DIMENSIONS = 1040
ROUNDING = 1e-9


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, the length of the rounding residue and of the decoded vector."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None])
    decoded = codes * scale[:, None]
    return (
        codes.astype(np.int8),
        scale,
        np.linalg.norm(unit - decoded, axis=1),
        np.linalg.norm(decoded, axis=1),
    )


def _code_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = 0.0
    for k in range(0, a.shape[1], EXACT_DIMENSIONS):
        part = slice(k, k + EXACT_DIMENSIONS)
        total = total + (a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T).astype(np.float64)
    return total


def linked_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float):
    """Yields arrays (i, j) of positions with cosine >= threshold, i from ``left`` and j from ``right``.

    With x = decoded x + residue x, the true product differs from the decoded one
    by at most |residue x| * |decoded y| + |residue y|, because |x| is 1.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    codes, scale, residue, length = quantise(unit)
    same = left is right
    for k in range(0, len(left), STRIP):
        rows = left[k : k + STRIP]
        near = _code_product(codes[rows], codes[right]) * scale[rows][:, None] * scale[right]
        slack = residue[rows][:, None] * length[right] + residue[right] + ROUNDING
        i, j = np.nonzero(near + slack >= threshold)
        sure = near[i, j] - slack[i, j] >= threshold
        i, j = rows[i], right[j]
        if same:
            sure, i, j = sure[i < j], i[i < j], j[i < j]
        open_at = np.flatnonzero(~sure)
        for o in range(0, len(open_at), 1 << 16):
            at = open_at[o : o + (1 << 16)]
            x, y = vectors[i[at]], vectors[j[at]]
            cosine = np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
            sure[at] = cosine >= threshold
        yield i[sure], j[sure]


def _search_tile(threshold: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table["id"].to_numpy()
        copies = table["copies"].to_numpy()
        block = table["block"].to_numpy()
        flat = pa.concat_arrays(table["embedding"].chunks).flatten().to_numpy(zero_copy_only=False)
        vectors = flat.astype(np.float64).reshape(len(ids), -1)
        # Scaling by the largest component first keeps the squares of tiny or huge vectors finite.
        vectors = vectors / np.abs(vectors).max(axis=1)[:, None]
        left = np.flatnonzero(block == table["i"][0].as_py())
        right = left if table["i"][0] == table["j"][0] else np.flatnonzero(block == table["j"][0].as_py())
        links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for a, b in linked_pairs(vectors, left, right, threshold):
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = local_roots(roots, a, b)
        at = np.flatnonzero(links)
        return pa.table({"id": ids[at], "links": links[at], "root": ids[roots[at]]})

    return search


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id, kept for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors link when their labels are equal and their cosine is at least
    ``threshold``. A null label, and a vector that is null, empty, zero or
    holds a null or non-finite component, links with nothing; vectors of
    different length do not link. Rows repeated with one vec_id count as copies.
    """
    root = run_dir(vectors.sparkSession, "embedding-links")
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    classes = (
        vectors.where(sound)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    classes = settled(classes, root, "classes")
    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / F.lit(BLOCK_VECTORS)).cast("int").alias("n"))
    tiles = (
        classes.join(blocks, ["label", "size"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .select("label", "size", "i", "j", "block", "id", "copies", "embedding")
    )
    found = tiles.groupBy("label", "size", "i", "j").applyInArrow(
        _search_tile(threshold), "id long, links long, root long"
    )
    found = settled(found, root, "links")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(links, "id", "left").join(components, "id", "left")
    return (
        vectors.join(known, ["label", "embedding"], "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component", "id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate report over the whole embeddings table."""
    return near_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))
