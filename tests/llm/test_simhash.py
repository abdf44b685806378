"""Near-duplicate groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
from made_up import ODD_TEXTS, corpus, sentence
from xxhash import xxh64_intdigest

from marten.llm import simhash
from marten.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links


def fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(codes, radius=3):
    """The smallest index that links reach, for each code."""
    top = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= radius and top[j] < top[i]:
                    top[i], changed = top[j], True
    return top


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(2)
    long = [sentence(rng, 400, [f"w{i}" for i in range(5000)]) for _ in range(6)]
    near = [t.replace(" ", "  ", 5) + (" Tail" if i % 2 else "") for i, t in enumerate(long)]
    rows = [*((i, t) for i, t in corpus() if i is not None), *enumerate([*long, *near, *map(str.upper, long)], 1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(df).collect()}
    ids = sorted(got)
    texts = dict(rows)
    codes = [fingerprint(texts[i]) for i in ids]
    assert got == {i: (c, ids[t]) for i, c, t in zip(ids, codes, classes(codes), strict=True)}


def test_links_over_crowded_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 10)
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 12, np.uint64)
    codes = {int(b) ^ sum(1 << int(k) for k in rng.integers(0, 64, n)) for b in base for n in (0, 1, 2, 4, 6, 9)}
    codes = sorted(c - (1 << 64) if c >= 1 << 63 else c for c in codes)
    links = near_links(spark.createDataFrame([(c,) for c in codes], "fingerprint long")).collect()
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 64 for a, b in links)
    top = {c: c for c in codes}
    for _ in codes:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    expected = classes([c % (1 << 64) for c in codes])
    assert [top[c] for c in codes] == [codes[t] for t in expected]


def test_one_document_of_each_group_stays(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(90, "a", "y"), (None, "a", "z"), (90, "a", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    assert None in ids and 0 in ids and 1 not in ids and 90 not in ids
    assert drop_near_duplicates(df.limit(0)).count() == 0
