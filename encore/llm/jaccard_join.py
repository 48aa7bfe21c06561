"""Exact Jaccard self-join of documents on word shingles, as connected groups.

1. Each document's smallest shingle hashes go into a token table. Two similar
   documents must share a known number of them, so a document that shares too
   few with any other drops out, and with it nearly all of the corpus.
2. The few left are counted pair by pair: two of them belong to one family if
   they share enough tokens with each other, not just with anybody. Tokens with
   many holders are not paired; they tie all documents that could be similar by
   such tokens alone. Families are dealt into blocks of bounded size.
3. In each pair of blocks a T-occurrence search over an inverted index finds
   every document that reaches the overlap the similarity needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components, settled
from encore.llm.shingles import few_rows, shingle_sets
from encore.session import run_dir
from encore.sources.tables import read_table

PERCENT = 75
BLOCK_SHINGLES = 1 << 20
# Documents per token up to which all their pairs are counted.
PAIRED_HOLDERS = 32


def _least_overlap(n: int, percent: int) -> int:
    """Shingles a set of ``n`` must share with any partner."""
    return -(-n * percent // 100)


def _spare(n: int, percent: int) -> int:
    """Tokens beyond the first that two prefixes must share; grows with the set, so larger prefixes filter harder.

    Small sets get more than their share, as one common phrase would otherwise make any two of them suspect.
    """
    return max(n // 16, min(24, _least_overlap(n, percent) - 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        n, first, second = [], [], []
        for own in shingle_sets(batch["text"]):
            n.append(len(own))
            first.append(np.bitwise_xor.reduce(own).view(np.int64))
            second.append((own * (own >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "s1": pa.array(first, pa.int64()), "s2": pa.array(second, pa.int64())}
        )


def _prefixes(percent: int):
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            need, parts = [], []
            for own in shingle_sets(batch["text"]):
                n = len(own)
                least = _least_overlap(n, percent)
                parts.append(own[: n - least + 1 + _spare(n, percent)])
                # The smallest possible partner has `least` shingles, and its prefix allows for no more.
                need.append(1 + _spare(least, percent))
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            flat = np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.record_batch({"doc_id": batch["doc_id"], "need": pa.array(need, pa.int32()), "tokens": tokens})

    return prefixes


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = pa.array([own.tobytes() for own in shingle_sets(batch["text"])], pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "family": batch["family"], "blocks": batch["blocks"], "tokens": sets})


def merge_skip(lists: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Values standing in at least ``least`` of the ascending ``lists``, and in how many; those in fewer are skipped."""
    counts = np.bincount(np.concatenate(lists))
    found = np.flatnonzero(counts >= least)
    return found, counts[found]


def t_occurrence_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of a root it is linked with, over links of Jaccard >= percent / 100.

    For one query set the inverted lists of its tokens are merged by counting,
    which costs no more than reading all tokens of ``sets`` once, however alike
    the sets are. Sets already in the first query's group need no query of their
    own, because any set outside that group is itself a query against all.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    heads = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    ends = np.append(heads[1:], len(tokens))
    lengths = ends - heads
    values = tokens[heads]
    roots = np.arange(len(sets))

    def root(x: int) -> int:
        while roots[x] != x:
            roots[x] = roots[roots[x]]
            x = roots[x]
        return x

    mass = np.bincount(owner, np.repeat(lengths, lengths))
    pivot = int(np.argmax(mass))
    for x in [pivot, *range(len(sets))]:
        if x != pivot and root(x) == root(pivot):
            continue
        own = np.searchsorted(values, sets[x])
        near, count = merge_skip([owner[heads[t] : ends[t]] for t in own], _least_overlap(len(own), percent))
        for y in near[100 * count >= percent * (len(own) + sizes[near] - count)]:
            a, b = root(x), root(int(y))
            roots[max(a, b)] = min(a, b)
    return np.array([root(x) for x in range(len(sets))])


def _search_blocks(percent: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["tokens"]]
        roots = t_occurrence_groups(sets, percent)
        at = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"a": ids[at], "b": ids[roots[at]]})

    return search


def similar_families(suspects: DataFrame, root: str, paired_holders: int = PAIRED_HOLDERS) -> DataFrame:
    """(doc_id, family) over ``suspects(doc_id, need, token)``; documents that share ``need`` tokens are in one family.

    A token of few documents counts for each pair of them. Of two similar
    documents, either some shared token has few holders, so their pair is
    counted, or all have many; then the rarest is not among the last
    ``need - 1`` such tokens of either, and ties both to its first holder.
    """
    holders = suspects.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = (
        suspects.join(holders, "token")
        .groupBy("doc_id")
        .agg(F.min("need").alias("need"), F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared"))
        .where(F.size("shared") >= F.col("need"))
        .select(
            "doc_id",
            "need",
            F.filter("shared", lambda t: t["holders"] <= paired_holders)["token"].alias("rare"),
            F.filter("shared", lambda t: t["holders"] > paired_holders)["token"].alias("common"),
        )
    )
    shared = settled(shared, root, "shared")
    # What common tokens may add to a pair's count is taken off beforehand.
    rare = shared.select("doc_id", (F.col("need") - F.size("common")).alias("need"), F.explode("rare").alias("token"))
    other = rare.select("token", F.col("doc_id").alias("b"), F.col("need").alias("need_b"))
    pairs = (
        rare.join(other, "token")
        .where(F.col("doc_id") < F.col("b"))
        .groupBy(F.col("doc_id").alias("a"), "b")
        .agg(F.count("*").alias("n"), F.max(F.greatest("need", "need_b")).alias("need"))
        .where("n >= need")
        .select("a", "b")
    )
    common = shared.where(F.size("common") >= F.col("need")).select(
        "doc_id", F.explode(F.slice("common", F.lit(1), F.size("common") - F.col("need") + 1)).alias("token")
    )
    firsts = common.groupBy("token").agg(F.min("doc_id").alias("first"))
    ties = common.join(firsts, "token").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(pairs.unionByName(ties)).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs(doc_id, text)``.

    Documents link when the Jaccard similarity of their sets of 5-word shingles
    is at least ``percent`` / 100; component_id is the smallest doc_id reachable
    through links. A null or wordless text has no shingles and links with
    nothing. Documents with equal sets are handled once, by the smallest id.
    """
    root = run_dir(docs.sparkSession, "similar-documents")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signs = settled(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, s1 long, s2 long"), root, "signatures")
    same = ["n_shingles", "s1", "s2"]
    classes = signs.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("leader"))
    members = settled(signs.join(classes, same, "left").select("doc_id", "n_shingles", "leader"), root, "members")

    prefixes = docs.mapInArrow(_prefixes(percent), "doc_id long, need int, tokens array<long>")
    postings = prefixes.select("doc_id", "need", F.explode("tokens").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    suspects = (
        postings.join(shared, "token")
        .groupBy("doc_id")
        .agg(F.min("need").alias("need"), F.collect_list("token").alias("tokens"))
        .where(F.size("tokens") >= F.col("need"))
        .join(members.where("doc_id = leader").select("doc_id"), "doc_id")
        .select("doc_id", "need", F.explode("tokens").alias("token"))
    )
    families = similar_families(settled(suspects, root, "suspects"), root)
    chosen = families.join(members.where("doc_id = leader"), "doc_id")
    sizes = (
        chosen.groupBy("family")
        .agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
        .where("n > 1")
        .drop("n")
    )
    chosen = settled(chosen.join(sizes, "family").select("doc_id", "family", "blocks"), root, "chosen")

    # Always a merge join: the list has no bound that would allow a broadcast, however short it may be.
    sets = docs.join(chosen.hint("merge"), "doc_id").mapInArrow(_sets, "doc_id long, family long, blocks int, tokens binary")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # With several blocks, each pair of different ones also covers the links inside both.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    tiles = (
        sets.withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "doc_id", "tokens")
    )
    links = tiles.groupBy("family", "i", "j").applyInArrow(_search_blocks(percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "leader")
    return members.join(groups, "leader", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "leader", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, of each group of similar ones."""
    extra = similar_documents(docs, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_extra"))
    return docs.join(extra, docs["doc_id"] == F.col("_extra"), "left_anti")


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-document groups over the whole documents table."""
    return similar_documents(read_table(spark, data_dir, "documents"))
