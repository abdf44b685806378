"""Piece encoding against the sentencepiece library, text by text."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece
from made_up import ODD_TEXTS, corpus

from marten.llm.pieces import decode_ids, default_model, encode_and_decode, encode_texts


def test_same_ids_and_texts_as_the_library(spark, small_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rng = random.Random(8)
    odd = ["  two  spaces ", "▁mark ▁", "́x", "a" * 3000, "ab" * 900 + " c", "<s> </s> <unk> <0x41>", "x\r\n\ty", "�", "🎉🎉" * 300]
    odd += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(160, 0x2FFF), 32])) for _ in range(200)) for _ in range(60)]
    given = [r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("text").collect()]
    texts = [*ODD_TEXTS, *odd, *(t for _, t in corpus()), *given]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string")
    encoded = encode_texts(df, default_model())
    decoded = decode_ids(encoded.withColumnRenamed("text", "given"), default_model())
    for row in decoded.collect():
        ids = library.encode(row.given or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.given
        assert row.text == library.decode(ids), row.given
    assert len(texts) == decoded.count() and encode_texts(df.limit(0), default_model()).count() == 0
    both = encode_and_decode(df, default_model()).select("doc_id", "token_ids", "decoded").collect()
    assert sorted(map(tuple, both)) == sorted((r.doc_id, r.token_ids, r.text) for r in decoded.collect())
