"""Repeated byte strings against a count of all strings, one by one."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from made_up import corpus

from marten.llm import suffixes
from marten.llm.repeats import Passages, byte_values
from marten.llm.suffixes import cut_repeated_strings, remove_repeated_strings, repeated_starts


def by_hand(rows, length):
    raw = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(r[i : i + length] for r in raw.values() for i in range(len(r) - length + 1))
    out = {}
    for doc_id, r in raw.items():
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if counts[r[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(np.frombuffer(r, np.uint8)[~gone[:-1]])
        out[doc_id] = (kept, len(r), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    return out


def found(spark, rows, string):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = remove_repeated_strings(df, string).collect()
    assert len(out) == len(rows)
    return {r.doc_id: (bytes(r.kept), r.units, sum(s.end - s.start for s in r.spans), len(r.spans)) for r in out if r.doc_id is not None}


@pytest.mark.parametrize("together", [4_000, 2])
def test_same_as_counting_every_string(spark, monkeypatch, together):
    monkeypatch.setattr(suffixes, "SORTED_TOGETHER", together)
    rows = corpus()
    for length, anchor in ((30, 9), (64, 16)):
        assert found(spark, rows, Passages(byte_values, length, anchor)) == by_hand([r for r in rows if r[0] is not None], length)


def test_long_periodic_texts_and_an_empty_table(spark):
    rows = [(1, "ab" * 3000), (2, "x" * 5000), (3, "é" * 500), (4, "ab" * 300)]
    assert found(spark, rows, suffixes.STRING) == by_hand(rows, 400)
    assert found(spark, [], suffixes.STRING) == {}


def test_suffixes_with_common_prefixes_of_the_length():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 4):
        stretches = [bytes(rng.integers(97, 97 + letters, rng.integers(12, 90), np.uint8)) for _ in range(12)]
        counts = Counter(s[i : i + 12] for s in stretches for i in range(len(s) - 11))
        again = repeated_starts(stretches, 12)
        assert [x.tolist() for x in again] == [[counts[s[i : i + 12]] > 1 for i in range(len(s) - 11)] for s in stretches]


def test_cut_documents_keep_their_columns(spark):
    passage = "".join(f"é{i}ü" for i in range(130))
    rows = [(1, "first " + passage + "end", "en"), (2, passage, None), (3, None, "de"), (None, passage, "fr"), (4, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, marks string")
    assert sorted(map(tuple, cut_repeated_strings(df).collect()), key=str) == sorted(
        [(1, "first end", "en"), (2, "", None), (3, None, "de"), (None, passage, "fr"), (4, "", "x")], key=str
    )
