import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm.packing import END_OF_TEXT, tokenizer_path


def test_packed_corpus_holds_the_token_ids(spark):
    texts = ["one two three", "four", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    packed = {r.doc_id: r for r in corpus_pipeline.pack_sequences(spark, docs, "").collect()}
    for i, text in enumerate(texts):
        assert np.frombuffer(packed[i].ids, "<u4").tolist() == tokenizer.encode(text or "").ids + [END_OF_TEXT]
