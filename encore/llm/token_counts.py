"""Counts the tokens of texts by byte-pair merging, without building the tokens themselves.

A word starts as a linked list of symbols. A heap holds the rank of every
adjacent pair; the lowest-ranked pair is merged until none is left. Each merge
removes one symbol, so the count is the initial symbols minus the merges. Words
are counted once per task while they are remembered.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.packing import tokenizer_path
from encore.llm.word_table import open_tokenizer
from encore.sources.tables import read_table

CONTEXT_TOKENS = 2048
REMEMBERED_WORDS = 500_000
# Longer words are rare, so they are counted anew each time.
REMEMBERED_BYTES = 64


class WordCounts(dict):
    """Tokens per word (UTF-8 bytes between ASCII white space), filled as words are looked up."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("byte_fallback"):
            raise ValueError(f"{tokenizer_file} is not a plain byte-pair tokenizer")
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
        self.word_end = model.get("end_of_word_suffix") or ""
        # Its own rules for letters and word limits; the merging is done here.
        tokenizer = open_tokenizer(tokenizer_file)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        if len(self.split(self.normalize("a b"))) != 2 or self.split(self.normalize("a b"))[1][0] != "b":
            raise ValueError(f"{tokenizer_file} keeps white space, so its words cannot be counted apart")

    def merged_count(self, symbols: list[str]) -> int:
        """Symbols left when no adjacent pair can be merged any more."""
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        waiting = [
            (rank, at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := self.ranks.get(pair)) is not None
        ]
        heapq.heapify(waiting)
        merges = 0
        while waiting:
            _, at, (left, right) = heapq.heappop(waiting)
            other = after[at]
            # An entry is out of date when either symbol has been merged since.
            if symbols[at] != left or other >= len(symbols) or symbols[other] != right:
                continue
            merges += 1
            symbols[at], symbols[other] = left + right, ""
            following = after[at] = after[other]
            if following < len(symbols):
                before[following] = at
            for first, second in ((before[at], at), (at, following)):
                if first >= 0 and second < len(symbols):
                    pair = symbols[first], symbols[second]
                    if pair in self.ranks:
                        heapq.heappush(waiting, (self.ranks[pair], first, pair))
        return len(symbols) - merges

    def count(self, text: str) -> int:
        """Tokens of a text; the strings of special tokens count as one each."""
        total = len(self.special.findall(text))
        for part in self.special.split(text) if total else [text]:
            for piece, _ in self.split(self.normalize(part)) if part else ():
                total += self.merged_count([*piece[:-1], piece[-1] + self.word_end])
        return total

    def __missing__(self, word: bytes) -> int:
        n = self.count(word.decode())
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs(doc_id, text)``.

    Counts are those of the tokenizer for the whole text, without tokens added
    around it. The tokenizer must drop white space. A null text is empty.
    Repeated rows stay; other columns are ignored.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordCounts(tokenizer_file)
        for texts in batches:
            yield pd.Series([sum(map(known.__getitem__, t.encode("utf-8", "replace").split())) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
