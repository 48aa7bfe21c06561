import hashlib
import os
import random

from tokenizers import Tokenizer

from encore.llm import word_table
from encore.llm.word_table import encode_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_equals_whole_text_encoding(spark, monkeypatch):
    monkeypatch.setattr(word_table, "BLOCK_BYTES", 4000)
    pick = random.Random(6)
    spaces = [" ", "  ", "\n", "\t", "\xa0", " ", " ", "\x1c", "\x85", "\x00", "​", "\r\n"]
    parts = ["The", "STRASSE", "ß", "İ", "Σίσυφος", "é", "́", "it's", "42½", "<|endoftext|>", "日本", "!!", "𝔘", "don'", "t"]
    texts = [None, "", " \n", "x" * 20_000]
    texts += ["".join(pick.choice(parts) + pick.choice(["", *spaces]) for _ in range(pick.choice([1, 5, 80]))) for _ in range(300)]
    rows = [(i, t, 7, "w") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, block int, word string")
    got = {r.doc_id: r for r in encode_documents(table, FILE).collect()}
    assert len(got) == len(rows)
    tokenizer = Tokenizer.from_file(FILE)
    for i, t, *_ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].ids, got[i].decoded) == (len(ids), " ".join(map(str, ids)), decoded), repr(t)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []
