import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from encore.llm import packing
from encore.llm.packing import WordCache, pack_documents, plan_bins

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def best_fit(counts, capacity):
    bins = []
    for n in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        at = min((i for i in range(len(bins)) if bins[i] >= n), key=lambda i: bins[i], default=None)
        if at is None:
            bins.append(capacity - n)
        else:
            bins[at] -= n
    return len(bins)


def test_plan_holds_every_piece_and_is_no_worse_than_best_fit():
    pick = random.Random(2)
    for _ in range(300):
        capacity = pick.choice([7, 30, 100])
        counts = {n: pick.choice([0, 1, 2, 9]) for n in range(1, capacity + 1) if pick.random() < 0.4}
        bins = plan_bins(counts, capacity)
        held = {}
        for k, own in bins:
            assert k > 0 and 0 < sum(own) <= capacity
            for n in own:
                held[n] = held.get(n, 0) + k
        assert held == {n: k for n, k in counts.items() if k}
        assert sum(k for k, _ in bins) <= best_fit(counts, capacity) + 1


def test_cache_equals_the_tokenizer():
    tokenizer, cache = Tokenizer.from_file(FILE), WordCache(FILE)
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace() or i < 0x21 or 0x7E < i < 0xC0 or i > 0x1FFF and i < 0x2070]
    texts = ["", " ", "it's  we'LL\n\n x", "a<|endoftext|>b", "ß é 𝔘 日本 ½²", "  lead", "trail  "]
    texts += [f"a{c}b {c}{c} 1{c}" for c in spaces]
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(cache.encode(text), "<u4").tolist() == expected, repr(text)


def test_documents_fill_sequences_without_gaps(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["one", "two", "three"], k=pick.choice([0, 3, 9, 20, 70]))) for _ in range(150)]
    rows = [(i, t, "x", 1) for i, t in enumerate([None, "", *texts, texts[0], texts[0]])] + [(5, "again", "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length string, n int")
    got = pack_documents(table, FILE, capacity=32, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(FILE)
    whole, sequences = {}, {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece, r.start)):
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        assert r.length == 32 or r.piece == 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id != 5:
            whole.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert whole == {i: tokenizer.encode(t or "").ids + [2] for i, t, *_ in rows if i != 5}
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 32


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


def test_latin_texts_split_alike():
    pick = random.Random(2)
    cache = packing.WordCache(packing.tokenizer_path("byte_bpe_50k.json"))
    for _ in range(3000):
        text = "".join(pick.choice("ab'sé²1 \n\t\xa0—’_.llre日\x85") for _ in range(pick.randint(0, 30)))
        assert cache.encode(text) == cache._whole(text)
