"""Terms of whole texts as numbers, and how often each text holds them."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


def term_bytes(kept: str) -> bytes:
    """A table for bytes.translate: A-Z in lower case, and a space for every ASCII character that no term holds."""
    return bytes(b if b > 127 or chr(b) in kept else 32 for b in range(256)).lower()


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def term_counts(texts: list[str], table: bytes, number: Callable[[bytes], int]) -> tuple[np.ndarray, ...]:
    """(text, term, count) of each term of each text, and the number of terms of each text with repeats.

    Terms without a number (-1) count for the last one alone.
    """
    terms = [t.encode().translate(table).split() for t in texts]
    sizes = np.array([len(t) for t in terms], np.int64)
    numbers = np.fromiter(map(number, chain.from_iterable(terms)), np.int64, sizes.sum())
    known = numbers >= 0
    keys, counts = np.unique((np.repeat(np.arange(len(texts)), sizes) << 32 | numbers)[known], return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts, sizes
