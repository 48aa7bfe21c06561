import os
import random

import pytest
from tokenizers import Tokenizer

from encore.llm import token_counts
from encore.llm.token_counts import WordCounts, count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILE = os.path.join(FOLDER, "word_bpe_49k.json")


def test_equals_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 50)
    pick = random.Random(13)
    # Made-up fragments: case rules, marks, numbers, special tokens and unusual white space.
    parts = ["The", "STRASSE", "ß", "İ", "Σίσυφος", "é", "́", "it's", "42½", "日本", "!!", "𝔘", "don'", "lowlower", "\x00"]
    parts += ["<|endoftext|>", "<|endoftext|><|startoftext|>", "<|ENDOFTEXT|>", "\xa0", "\x1c", "\x85"]
    texts = [None, "", " \n", "x" * 20_000, "word " * 2048, "word " * 2049]
    texts += ["".join(pick.choice(parts) + pick.choice(["", " ", "\n"]) for _ in range(pick.choice([1, 5, 80]))) for _ in range(300)]
    rows = [(i, t, 7, "w") for i, t in enumerate(texts)] + [(4, texts[4], 7, "w")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes string")
    tokenizer = Tokenizer.from_file(FILE)
    expected = []
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 2048))
    assert sorted(map(tuple, count_tokens(table, FILE).collect())) == sorted(expected)


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_refuses_a_tokenizer_that_keeps_white_space():
    with pytest.raises(ValueError):
        WordCounts(os.path.join(FOLDER, "byte_bpe_50k.json"))
