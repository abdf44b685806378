"""Word encoding against the tokenizers library, text by text."""

from __future__ import annotations

import os
import random

import tokenizers
from made_up import ODD_TEXTS, corpus

from marten.llm.words import decode_ids, default_model, encode_and_decode, encode_texts


def test_same_ids_and_texts_as_the_library(spark, small_dir):
    library = tokenizers.Tokenizer.from_file(default_model())
    rng = random.Random(8)
    odd = ["I'll he's DON'T 'S", "<|endoftext|>a <|startoftext|><|ENDOFTEXT|>", "Straße ΣΑΣ İstanbul É é ½ ²x", "a" * 5000, "aB" * 900 + " c"]
    odd += ["x\r\n\ty\x1c\x85z", "</w> a</w>", "�", "🎉🎉" * 300, "naïve‐café “quoted” 12,345", "word " * 100_000]
    odd += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF), 32, 39])) for _ in range(200)) for _ in range(80)]
    given = [r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()]
    texts = [*ODD_TEXTS, *odd, *(t for _, t in corpus()), *given]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    encoded = encode_texts(df, default_model())
    rows = decode_ids(encoded.withColumnRenamed("text", "given"), default_model()).collect()
    for row in rows:
        ids = library.encode(row.given or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.given
        assert row.text == library.decode(ids, skip_special_tokens=False), row.given
    assert len(rows) == len(texts) and encode_texts(df.limit(0), default_model()).count() == 0
    both = encode_and_decode(df, default_model()).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(map(tuple, both)) == sorted((r.doc_id, r.token_ids, r.text) for r in rows)


def test_null_ids_give_an_empty_text(spark):
    df = spark.createDataFrame([(None,), ([],), ([0, 256],)], "token_ids array<int>")
    assert [r.text for r in decode_ids(df, default_model()).collect()] == ["", "", "! !</w>"]
