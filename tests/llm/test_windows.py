"""Repeated word windows against a count of all windows, one by one."""

from __future__ import annotations

import re

from made_up import corpus, sentence

from marten.llm.repeats import Passages, word_values
from marten.llm.windows import remove_repeated_windows


def by_hand(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        out[doc_id] = (" ".join(w for w, g in zip(words, gone, strict=True) if not g), len(words), sum(gone))
    return out


def found(spark, rows, window):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string")
    out = remove_repeated_windows(df, window).collect()
    return {r.doc_id: (r.kept, r.units, sum(s.end - s.start for s in r.spans)) for r in out if r.doc_id is not None}, len(out)


def test_same_as_counting_every_window(spark):
    rows = corpus()
    for length, anchor in ((6, 3), (9, 2), (20, 6)):
        got, count = found(spark, rows, Passages(word_values, length, anchor))
        assert got == by_hand([r for r in rows if r[0] is not None], length)
        assert count == len(rows)


def test_long_text_of_one_word_and_an_empty_table(spark):
    rows = [(1, "same " * 70_000), (2, "same " * 25), (3, sentence(__import__("random").Random(1), 90_000))]
    got, _ = found(spark, rows, Passages(word_values, 20, 6))
    assert got == by_hand(rows, 20)
    assert found(spark, [], Passages(word_values, 20, 6)) == ({}, 0)
