"""Packs tokenised documents into fixed-length training sequences, as few as possible.

Which document goes where depends only on the lengths, and there are at most
``capacity`` of them. So the corpus is counted by length, the bins are planned
once on those counts (large-item matching, then best fit), and every piece
finds its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.components import settled
from encore.llm.shingles import few_rows
from encore.session import run_dir
from encore.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
REMEMBERED_WORDS = 500_000
# Pieces of one length are numbered in groups of about this many.
PIECES_PER_GROUP = 1 << 20
# The words a byte-level tokenizer merges within.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same words for texts of Latin-1 characters, dashes and quotation marks, which the plain module splits twice as fast.
LATIN_LETTERS, LATIN_NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾"
LATIN_WORDS = rf" ?[{LATIN_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{LATIN_NUMBERS}]+| ?[^\s{LATIN_LETTERS}{LATIN_NUMBERS}]+|\s+(?!\S)|\s+"
BEYOND_LATIN = r"[^\x00-\xff\u2010-\u2027]"


class WordCache(dict):
    """Token ids of whole texts from a byte-level tokenizer, each word encoded once while it is remembered."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Texts with special tokens, or with characters that only one side takes for white space, are encoded whole.
        self.unlike = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + list("\x1c\x1d\x1e\x1f\x85")
        self.words = regex.compile(BYTE_LEVEL_WORDS)
        self.latin_words, self.beyond_latin = re.compile(LATIN_WORDS), re.compile(BEYOND_LATIN)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._whole(word)
        if len(self) < REMEMBERED_WORDS and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if any(s in text for s in self.unlike):
            return self._whole(text)
        words = self.words if self.beyond_latin.search(text) else self.latin_words
        return b"".join(map(self.__getitem__, words.findall(text)))


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of bins, lengths in each) for ``counts`` pieces of each length.

    Pieces above a third of the capacity fit at most twice in a bin: each takes
    the longest such partner that fits. The shorter ones then go, longest first,
    to the smallest gap that holds them.
    """
    left = {n: k for n, k in counts.items() if k}
    bins: list[tuple[int, list[int]]] = []
    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        a = large[-1]
        at = bisect_left(large, capacity - a + 1) - 1
        b = large[at] if at >= 0 else None
        if b == a and left[a] == 1:
            b = large[at - 1] if at else None
        if b is None:
            bins.append((left[a], [a]))
            left[a] = 0
        else:
            pairs = left[a] // 2 if a == b else min(left[a], left[b])
            bins.append((pairs, [a, b]))
            left[a] -= pairs
            left[b] -= pairs
        large = [n for n in large if left[n]]

    gaps: list[tuple[int, int, list[int]]] = []  # (gap, bins, contents), ascending
    for k, held in bins:
        insort(gaps, (capacity - sum(held), k, held))
    for n in sorted((n for n in left if left[n]), reverse=True):
        while left[n]:
            at = bisect_left(gaps, (n,))
            gap, k, held = gaps.pop(at) if at < len(gaps) else (capacity, left[n], [])
            times = min(gap // n, left[n])
            used = min(k, left[n] // times)
            insort(gaps, (gap - times * n, used, held + [n] * times))
            left[n] -= used * times
            if k > used and held:
                insort(gaps, (gap, k - used, held))
    return [(k, held) for _, k, held in gaps]


def _slots(bins: list[tuple[int, list[int]]]) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """Per length its places: (first piece number, pieces, first sequence, offset)."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    numbered: dict[int, int] = {}
    sequence = 0
    for k, held in bins:
        offset = 0
        for n in held:
            places.setdefault(n, []).append((numbered.get(n, 0), k, sequence, offset))
            numbered[n] = numbered.get(n, 0) + k
            offset += n
        sequence += k
    return sorted(places.items())


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32) of at most ``capacity`` tokens, optionally with their ids.

    Each document ends with ``END_OF_TEXT``. Of a longer one only the first piece may be short.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(tokenizer_file)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in few_rows(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = cache.encode(text or "") + end
                total = len(ids) // 4
                start, stop, piece = 0, (total - 1) % capacity + 1, 0
                while start < total:
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own if with_ids else None))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = dict(zip(schema.names, map(pa.array, zip(*rows), schema.types)))
            yield pa.record_batch(columns)

    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()}
    schema = pa.schema(types)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )
    return found if with_ids else found.drop("ids")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of every row of ``docs(doc_id, text)`` with the sequence_id and offset they are packed at.

    A null or empty text still has its end token. Sequences have no gap between
    pieces; repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    pieces = settled(tokenised_pieces(docs, tokenizer_file, capacity, with_ids), run_dir(spark, "packing"), "pieces")
    # At most one row per length.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    groups = 16 + sum(counts.values()) // PIECES_PER_GROUP
    places = spark.createDataFrame(
        _slots(plan_bins(counts, capacity)), "length long, places array<struct<first:long,n:long,sequence:long,offset:long>>"
    )
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    parts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(parts, ["length", "part"])
    number = F.col("earlier") + F.col("number")
    place = F.filter("places", lambda p: (p["first"] <= number) & (number < p["first"] + p["n"]))[0]
    return (
        numbered.join(F.broadcast(places), "length")
        .withColumn("place", place)
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("place.sequence") + number - F.col("place.first")).alias("sequence_id"),
            "place.offset",
            *(["ids"] if with_ids else []),
        )
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of at most 1024 tokens over the whole documents table."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
