"""Small corpora that the tests build: all texts are made up, some are deliberately odd."""

from __future__ import annotations

import random

WORDS = "river stone candle market window garden letter silver yellow morning bridge copper".split()
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "é", "one two", "\x00\x1f", "word " * 60, "日本語のテキスト 🎉", "a b c d"]


def sentence(rng: random.Random, words: int, vocabulary: list[str] = WORDS) -> str:
    return " ".join(rng.choice(vocabulary) for _ in range(words))


def corpus(seed: int = 5, size: int = 40) -> list[tuple[int | None, str | None]]:
    """(doc_id, text): fresh texts, copies, shared passages, texts that repeat themselves, and odd ones."""
    rng = random.Random(seed)
    shared = [sentence(rng, 12) for _ in range(3)]
    texts = list(ODD_TEXTS)
    for i in range(size):
        text = sentence(rng, rng.randint(1, 60))
        if i % 3 == 0:
            text += " " + rng.choice(shared) + "  " + sentence(rng, 5)
        if i % 7 == 0:
            text += "\n" + text
        texts += [text] * (1 + (i % 10 == 0))
    rng.shuffle(texts)
    return [*enumerate(texts, 3), (None, texts[-1]), (None, None)]
