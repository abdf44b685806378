"""Benchmark items in documents against the edit distance to every part of the text."""

from __future__ import annotations

import random

from made_up import sentence

from marten.llm.leaks import ItemFinder, best_match, drop_leaked_documents, find_items


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (c != t)))
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at] = rng.choice(["", "q", chars[at] + "z"])
    return "".join(chars)


def test_same_as_comparing_everywhere(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, rng.randint(1, 12)).capitalize()) for i in range(12)] + [(50, ""), (51, None), (None, "zz"), (3, "river")]
    docs = [(i, sentence(rng, 20)) for i in range(8)]
    for i in range(40):
        text = edited(rng, rng.choice(items[:12])[1], rng.randint(0, 5))
        docs.append((100 + i, sentence(rng, 4) + " " + text.upper() + rng.choice(["", " tail"])))
    docs += [(900, None), (901, ""), (902, "é" * 40), (None, "river"), (900, "river")]
    found = find_items(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    )
    got = {(r.doc_id, r.item_id, r.edits) for r in found.collect()}
    expected = set()
    for doc_id, text in docs:
        for item_id, item in items:
            if text and item:
                edits = fewest_edits(item.lower(), text.lower())
                if edits <= int(len(item) * 0.05):
                    expected.add((doc_id, item_id, edits))
    assert got == expected and len(got) > 30


def test_distance_to_the_best_part():
    rng = random.Random(1)
    for _ in range(50):
        item, text = sentence(rng, 3), sentence(rng, 9)
        assert best_match(item, text)[0] == fewest_edits(item, text)


def test_leaked_documents_go(spark):
    item = "What is the capital of the country that lies north of the great lake?"
    docs = spark.createDataFrame(
        [(1, "so: " + item.replace("great", "grxat")), (2, "What is the capital?"), (None, "x"), (3, None)], "doc_id long, text string"
    )
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in drop_leaked_documents(docs, items).collect()} == {2, None, 3}
    assert drop_leaked_documents(docs, items.limit(0)).count() == 4 and find_items(docs.limit(0), items).count() == 0


def test_edit_in_the_first_of_two_equal_phrases():
    item = "the quick fox. the quick fox. jumps over my lazy dog at noon"
    finder = ItemFinder([(1, item)], 0.05)
    assert finder.find("so " + item.replace("quick", "quack", 1) + " they say") == [(0, 1, 3 + len(item))]
    rng = random.Random(2)
    for _ in range(300):
        item = sentence(rng, 12, ["ab", "abab", "ba"])
        text = sentence(rng, 5, ["ab", "ba"]) + edited(rng, item, 2) + sentence(rng, 5, ["ab", "ba"])
        edits = fewest_edits(item, text)
        assert [hit[1] for hit in ItemFinder([(1, item)], 0.05).find(text)] == [edits] * (edits <= int(len(item) * 0.05))
