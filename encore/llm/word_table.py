"""Byte-pair encoding of a corpus through a table of its distinct words, and decoding back.

Documents are dealt into blocks. Every block lists its distinct words in order,
dealt over the parts of the corpus-wide word table. A part encodes each of its
distinct words once and answers every block with ids alone, in the order of the
block's list, so ids and words meet again by position. Decoding looks the ids up
among the tokenizer's pieces.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm.packing import tokenizer_path
from encore.sources.tables import read_table

# Text bytes in a block, about; one block's text and words are held by one task.
BLOCK_BYTES = 48 << 20
ENCODED_AT_ONCE = 1 << 16


def open_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses each text for the shuffle; null texts become empty."""
    compress = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        texts = [compress((t or "").encode("utf-8", "replace")) for t in batch["text"].to_pylist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "block": batch["block"], "text": pa.array(texts, pa.binary())})


def _by_part(words: set[bytes], parts: int) -> dict[int, list[bytes]]:
    """The words of a block in ascending order, dealt to the parts of the word table; a word has one part everywhere."""
    dealt: dict[int, list[bytes]] = {}
    for word in sorted(words):
        dealt.setdefault(zlib.crc32(word) % parts, []).append(word)
    return dealt


def _words_of_blocks(parts: int):
    """(block, part, words) for the distinct words of every block; words are split at ASCII white space, which no token crosses."""

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, compress = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(3).compress
        held: dict[int, set[bytes]] = {}
        for batch in batches:
            for block, text in zip(batch["block"].to_pylist(), batch["text"].to_pylist()):
                held.setdefault(block, set()).update(unpack(text).split())
        for block, words in held.items():
            dealt = _by_part(words, parts)
            lists = [compress(b" ".join(part)) for part in dealt.values()]
            yield pa.record_batch(
                {
                    "block": pa.array([block] * len(dealt), pa.int32()),
                    "part": pa.array(list(dealt), pa.int32()),
                    "words": pa.array(lists, pa.binary()),
                }
            )

    return words_of


def _encode_part(tokenizer_file: str):
    """Encodes each distinct word of one part once; every block gets the ids of its words in the order it sent them."""

    def encode(table: pa.Table) -> pa.Table:
        tokenizer = open_tokenizer(tokenizer_file)
        unpack, compress = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(3).compress
        lists = [unpack(words).split() for words in table["words"].to_pylist()]
        distinct = list({word for words in lists for word in words})
        found = {}
        for k in range(0, len(distinct), ENCODED_AT_ONCE):
            some = distinct[k : k + ENCODED_AT_ONCE]
            encoded = tokenizer.encode_batch([w.decode() for w in some], add_special_tokens=False)
            found.update((word, np.array([len(e.ids), *e.ids], "<u4").tobytes()) for word, e in zip(some, encoded))
        ids = [compress(b"".join(map(found.__getitem__, words))) for words in lists]
        return pa.table({"block": table["block"], "part": table["part"], "ids": pa.array(ids, pa.binary())})

    return encode


def _join_by_position(tokenizer_file: str, parts: int, with_text: bool):
    def join(docs: pa.Table, encoded: pa.Table) -> pa.Table:
        tokenizer = open_tokenizer(tokenizer_file)
        pieces = {i: piece for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        unpack = zstandard.ZstdDecompressor().decompress
        texts = docs["text"].to_pylist()
        words = _by_part({word for text in texts for word in unpack(text).split()}, parts)
        numbers, decoded_words, sizes = {}, {}, {}
        for part, packed in zip(encoded["part"].to_pylist(), encoded["ids"].to_pylist()):
            ids, at = np.frombuffer(unpack(packed), "<u4").tolist(), 0
            for word in words[part]:
                own = ids[at + 1 : at + 1 + ids[at]]
                at += 1 + ids[at]
                if own:
                    numbers[word] = " ".join(map(str, own))
                    decoded_words[word] = " ".join(map(pieces.__getitem__, own))
                    sizes[word] = len(own)
        rows = []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), texts):
            own = [w for w in unpack(text).split() if w in sizes]
            ids, decoded = " ".join(map(numbers.__getitem__, own)), " ".join(map(decoded_words.__getitem__, own))
            digests = (hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
            kept = (ids, decoded) if with_text else (None, None)
            rows.append((doc_id, sum(map(sizes.__getitem__, own)), *digests, *kept))
        names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 4]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, types)})

    return join


def encode_documents(docs: DataFrame, tokenizer_file: str, with_text: bool = True) -> DataFrame:
    """n_tokens, ids and decoded text of every row of ``docs(doc_id, text)``, with a SHA-256 of each.

    ``ids`` are decimal numbers joined by spaces and ``decoded`` is what the
    tokenizer decodes them to, special tokens included; without ``with_text``
    both are null. The tokenizer must join pieces with spaces when it decodes,
    and must not merge across white space. A null text is empty.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = 1 + size // BLOCK_BYTES
    spread = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"),
        "text",
    )
    packed = spread.mapInArrow(_packed, "doc_id long, block int, text binary").repartition("block")
    # As many parts as blocks, so a part's lists together are about as long as those of one block.
    parts = blocks
    words = packed.mapInArrow(_words_of_blocks(parts), "block int, part int, words binary")
    encoded = words.groupBy("part").applyInArrow(_encode_part(tokenizer_file), "block int, part int, ids binary")
    return (
        packed.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(
            _join_by_position(tokenizer_file, parts, with_text),
            "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids string, decoded string",
        )
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, tokenizer_path("word_bpe_49k.json"), with_text=False).drop("ids", "decoded")
