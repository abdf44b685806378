"""SentencePiece encoding and decoding with a byte-pair vocabulary, many words at a time.

A text is cut before every run of spaces, since no vocabulary piece reaches over such a cut. Each
task keeps the ids of the words it has seen; new words are merged together in rounds over flat
arrays: every round merges the best-ranked pair of each word, leftmost first, and closes the gaps.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.blocks import in_blocks, with_round_trip

SPACE = "▁"
#: Symbols of characters without a piece are the code point plus this.
UNKNOWN = 1 << 20
NO_RANK = 1 << 30
WORD = re.compile(r" *[^ ]+| +")
#: Words with more characters are merged one by one with a heap, in n log n steps.
LONG_WORD = 256
CACHED_WORDS = 100_000

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCoder:
    """Encodes and decodes with the vocabulary of a sentencepiece BPE model without a normaliser.

    pieces, scores: by id; kinds: by id, "n" for normal pieces, "b" for bytes and "c" for others.
    """

    def __init__(self, pieces: list[str], scores: list[float], kinds: str, begin: int, end: int):
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (begin, end))
        normal = {p: i for i, p in enumerate(pieces) if kinds[i] == "n"}
        self.byte_ids = np.zeros(256, np.int64)
        for i, p in enumerate(pieces):
            if kinds[i] == "b":
                self.byte_ids[int(p[1:-1], 16)] = i
        self.symbols = np.arange(0x110000, dtype=np.int64) + UNKNOWN
        for p, i in normal.items():
            if len(p) == 1:
                self.symbols[ord(p)] = i
        ranks = {s: r for r, s in enumerate(sorted({scores[i] for i in normal.values()}, reverse=True))}
        pairs = {}
        for p, i in normal.items():
            for cut in range(1, len(p)):
                left, right = (normal.get(x, UNKNOWN + ord(x) if len(x) == 1 else None) for x in (p[:cut], p[cut:]))
                if left is not None and right is not None:
                    pairs[left << 22 | right] = (ranks[scores[i]], i)
        self.pairs = pairs
        self.keys = np.array(sorted(pairs) or [-1], np.int64)
        self.ranks, self.merged = np.array([pairs.get(k, (NO_RANK, 0)) for k in self.keys.tolist()], np.int64).T
        self.surfaces = [
            p.replace(SPACE, " ").encode() if k == "n" else bytes([int(p[1:-1], 16)]) if k == "b" else b""
            for p, k in zip(pieces, kinds, strict=True)
        ]
        self.seen: dict[str, bytes] = {}

    @classmethod
    def load(cls, model: bytes) -> PieceCoder:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.vocab_size())
        kinds = "".join("b" if sp.is_byte(i) else "c" if sp.is_control(i) or sp.is_unknown(i) else "n" for i in ids)
        return cls([sp.id_to_piece(i) for i in ids], [sp.get_score(i) for i in ids], kinds, sp.bos_id(), sp.eos_id())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, with the begin and end ids around them."""
        split = [WORD.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self.seen) > CACHED_WORDS:
            self.seen.clear()
        new = list({w for words in split for w in words if w not in self.seen})
        short = [w for w in new if len(w) <= LONG_WORD]
        self.seen.update(zip(short, self._merge_rounds(short), strict=True))
        long = {w: self._merge_long(w) for w in new if len(w) > LONG_WORD}
        if not long:
            return [self.begin + b"".join(map(self.seen.__getitem__, words)) + self.end for words in split]
        return [self.begin + b"".join(long.get(w) or self.seen[w] for w in words) + self.end for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; each byte that is no valid UTF-8 becomes a replacement character."""
        out = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return out.removeprefix(b" ").decode("utf-8", "each_byte")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left << 22 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK), self.merged[at]

    def _merge_rounds(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        codes = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        symbol = self.symbols[codes]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, merged = self._rank(symbol, np.append(symbol[1:], 0))
        rank[np.append(word[1:] != word[:-1], True)] = NO_RANK
        done = []
        while len(symbol):
            first = np.append(True, word[1:] != word[:-1])
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            live = best >> 32 < NO_RANK
            at = best[live] & 0xFFFFFFFF
            keep = np.repeat(live, np.diff(np.append(starts, len(symbol))))
            done.append((word[~keep], symbol[~keep]))
            symbol[at] = merged[at]
            rank[at] = -1
            keep[at + 1] = False
            last = np.append(word[1:] != word[:-1], True)
            last[at] = last[at + 1]
            symbol, word, rank, merged, last = (x[keep] for x in (symbol, word, rank, merged, last))
            at = np.flatnonzero(rank == -1)
            at = np.union1d(at, at[at > 0] - 1)
            rank[at], merged[at] = self._rank(symbol[at], symbol[np.minimum(at + 1, len(symbol) - 1)])
            rank[at[last[at]]] = NO_RANK
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        return self._ids(symbol[order], ends)

    def _merge_long(self, word: str) -> bytes:
        symbol = self.symbols[[ord(c) for c in word.replace(" ", SPACE)]].tolist()
        after, before = [*range(1, len(symbol)), -1], [*range(-1, len(symbol) - 1)]
        heap = [(*self.pairs[k], i, k) for i in range(len(symbol) - 1) if (k := symbol[i] << 22 | symbol[i + 1]) in self.pairs]
        heap = [(rank, i, merged, k) for rank, merged, i, k in heap]
        heapq.heapify(heap)
        while heap:
            _, i, merged, key = heapq.heappop(heap)
            j = after[i]
            if symbol[i] < 0 or j < 0 or symbol[i] << 22 | symbol[j] != key:
                continue
            symbol[i], symbol[j], after[i] = merged, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0 and (k := symbol[left] << 22 | symbol[after[left]]) in self.pairs:
                    rank, m = self.pairs[k]
                    heapq.heappush(heap, (rank, left, m, k))
        out = np.array([s for s in symbol if s >= 0], np.int64)
        return self._ids(out, np.array([len(out)]))[0]

    def _ids(self, symbols: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Symbols as ids, cut at the given ends; characters without a piece become their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= UNKNOWN)
        if len(unknown):
            coded = [chr(c).encode() for c in (symbols[unknown] - UNKNOWN).tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(c) for c in coded]
            at = np.concatenate(([0], np.cumsum(sizes)))
            symbols, ends = np.repeat(symbols, sizes), at[ends]
            symbols[symbols >= UNKNOWN] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        data, cuts = symbols.astype("<u4").tobytes(), (ends * 4).tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One coder for each model and Python process, so that tasks share the words seen."""
    return PieceCoder.load(model)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The rows with the ids of each whole text in a binary column (little-endian 32-bit integers).

    A null text counts as empty and gives the begin and end ids alone. Other columns stay; a column
    named like `ids` is replaced. Rows are independent, so repeated ones get equal results.
    """
    return _with_column(docs, text, ids, pa.binary(), model_path, PieceCoder.encode)


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """The rows with the decoded text of each id sequence; null ids give an empty text."""
    return _with_column(encoded, ids, text, pa.string(), model_path, lambda c, rows: [c.decode(x or b"") for x in rows])


def encode_and_decode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """What `encode_texts` and then `decode_ids` give, in one step that needs half their Python processes."""
    model = open(model_path, "rb").read()
    return with_round_trip(docs, text, ids, decoded, pa.binary(), lambda texts: coder(model).encode(texts), lambda own: coder(model).decode(own))


def _with_column(df: DataFrame, source: str, target: str, kind: pa.DataType, model_path: str, work: Callable[[PieceCoder, list], list]) -> DataFrame:
    model = open(model_path, "rb").read()
    return df.withColumn(target, in_blocks(kind, lambda rows: work(coder(model), rows))(F.col(source)))


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    model_path = model_path or default_model()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, model_path).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_model() -> str:
    """The 32k byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
