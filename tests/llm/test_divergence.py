"""Differences of sources against a plain sum over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from made_up import ODD_TEXTS, corpus, sentence

from marten.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        own = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(own)
        docs[lang or ""].update(set(own))
    out = set()
    for lang, held in docs.items():
        kept = [t for t, n in held.items() if n >= 10]

        def share(n, kept=kept):
            whole = sum(n[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 2) // whole for t in kept}

        sources = {s: share(n) for (own, s), n in counts.items() if own == lang}
        q = share(sum((n for (own, _), n in counts.items() if own == lang), Counter()))
        for source, p in sources.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // (p[t] + o[t]) for t in kept), s) for s, o in sources.items() if s != source]
            terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def found(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    got = [tuple(r) for r in divergence.compare_sources(df).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got))
    return set(got)


def made_up_rows(size=300):
    rng = random.Random(3)
    names = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}é" for i in range(80)]
    texts = [sentence(rng, rng.randint(1, 60), names[: rng.choice([5, 30, 80])]).upper() for _ in range(size)]
    texts += [*ODD_TEXTS, *(t for _, t in corpus()), "word " * 100_000]
    return [(t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["a", "b", "c", "é", None])) for t in texts] + [(None, "xx", "only"), ("rare", "yy", "a"), ("", "yy", "b")]


def test_same_as_a_plain_sum(spark, monkeypatch):
    rows = made_up_rows()
    assert found(spark, rows) == by_hand(rows)
    monkeypatch.setattr(divergence, "TREE_CELLS", 60)  # many small ranges
    monkeypatch.setattr(divergence, "HELD_PAIRS", 50)
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 500)
    assert found(spark, rows) == by_hand(rows)


def test_empty_table(spark):
    assert found(spark, []) == set()


def test_trees_compare_like_plain_rows():
    counts = np.random.default_rng(2).integers(0, 3, (5, 21))
    trees = divergence.CountTrees(counts)
    other, a, b, places = trees.leaf_pairs(1, np.array([2, 4]))
    got = Counter({(o, x, y): n for o, x, y, n in zip(other.tolist(), trees.counts[a].tolist(), trees.counts[b].tolist(), places.tolist(), strict=True) if x >= 0})
    assert got == Counter((o, x, y) for o in (2, 4) for x, y in zip(counts[1].tolist(), counts[o].tolist(), strict=True))
