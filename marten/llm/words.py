"""Byte-pair encoding and decoding of whole texts with a vocabulary that marks word ends.

A word is a doubly linked list of symbols, and a priority queue holds the ranks of all neighbouring pairs
that the vocabulary merges. The best pair is merged where it stands; entries whose pair has changed since
are skipped. Words repeat, so each Python process keeps the ids of those it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marten.llm.blocks import in_blocks

#: Texts of these characters alone are in normal form C, and all libraries agree on which of them are letters.
PLAIN = re.compile(r"[\0-ɏ‐-‧]*")
#: Characters of the words that a process remembers.
CACHED_CHARS = 6_000_000
DECODED_ROWS = 500
IDS = pa.list_(pa.int32())


def byte_characters() -> str:
    """The character that stands for each byte in the vocabulary: itself if it is printable, else the next from U+0100."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b if b in shown else 256 + hidden.index(b)) for b in range(256))


def plain_pattern(pattern: str) -> re.Pattern:
    """The pattern for lower-cased plain texts, with its classes of characters written out, as that runs twice as fast."""
    plain = "".join(sorted(set("".join(c for c in map(chr, range(0x2028)) if PLAIN.fullmatch(c)).lower())))
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(kind, re.escape("".join(regex.findall(kind, plain))))
    return re.compile(pattern)


class WordCoder:
    """Encodes and decodes like the tokenizers library with a vocabulary file of lower-case words and word ends."""

    def __init__(self, model: str):
        import tokenizers

        library, parts = tokenizers.Tokenizer.from_str(model), json.loads(model)
        bpe, added = parts["model"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer[0].pre_tokenize_str
        self.plain_word = plain_pattern(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        vocabulary = bpe["vocab"]
        self.within = [vocabulary[c] for c in byte_characters()]
        self.last = [vocabulary[c + bpe["end_of_word_suffix"]] for c in byte_characters()]
        self.ranks = {vocabulary[a] << 20 | vocabulary[b]: rank for rank, (a, b) in enumerate(bpe["merges"])}
        self.merged = [vocabulary[a + b] for a, b in bpe["merges"]]
        self.seen: dict[str, bytes] = {}
        self.held = 0
        self.ids_of_added = {t: np.array([i], np.int32).tobytes() for t, i in added.items()}

    def merge(self, word: str) -> bytes:
        """The ids of one word as 32-bit integers."""
        raw, rank_of, within = word.encode(), self.ranks.get, self.within
        symbol = [within[b] for b in raw]
        symbol[-1] = self.last[raw[-1]]
        size = len(symbol)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # the rank of each symbol and the next, or None
        ranks = [rank_of(a << 20 | b) for a, b in zip(symbol, symbol[1:], strict=False)]
        ranks.append(None)
        queue = [rank << 32 | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            best = heappop(queue)
            i, rank = best & 0xFFFFFFFF, best >> 32
            if ranks[i] != rank:
                continue
            gone = after[i]
            symbol[i] = new = self.merged[rank]
            symbol[gone] = -1
            ranks[gone] = ranks[i] = None
            after[i] = right = after[gone]
            if right < size:
                before[right] = i
                ranks[i] = rank = rank_of(new << 20 | symbol[right])
                if rank is not None:
                    heappush(queue, rank << 32 | i)
            left = before[i]
            if left >= 0:
                ranks[left] = rank = rank_of(symbol[left] << 20 | new)
                if rank is not None:
                    heappush(queue, rank << 32 | left)
        return array("i", [s for s in symbol if s >= 0]).tobytes()

    def _words(self, text: str) -> list[str]:
        if PLAIN.fullmatch(text):
            return self.plain_word.findall(text.lower())
        return [word for word, _ in self.split(self.normalize(text))]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of added tokens in it stand for themselves."""
        out, seen = [], self.seen
        if self.held > CACHED_CHARS:
            seen.clear()
            self.held = 0
        for part in filter(None, self.added.split(text)):
            if part in self.ids_of_added:
                out.append(self.ids_of_added[part])
                continue
            words = self._words(part)
            for word in set(words).difference(seen):
                seen[word] = self.merge(word)
                self.held += len(word)
            out += map(seen.__getitem__, words)
        return np.frombuffer(b"".join(out), np.int32)


@lru_cache(maxsize=2)
def coder(model: str) -> WordCoder:
    """One coder for each vocabulary and Python process, so that tasks share the words seen."""
    return WordCoder(model)


@lru_cache(maxsize=2)
def strings(model: str) -> pa.Array:
    """The vocabulary string of each id."""
    parts = json.loads(model)
    by_id = {i: s for s, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    return pa.array(map(by_id.get, range(max(by_id) + 1)), pa.string())


def decode(ids: pa.ListArray, model: str) -> pa.Array:
    """The text of each id sequence: its vocabulary strings with a space between them; null ids have none."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings(model).take(ids.values)), " ")


def _read(model_path: str) -> str:
    with open(model_path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The rows with the ids of each whole text in a column of integer arrays.

    Texts lose letter case and white space, as the vocabulary has neither. A null or empty text has no
    ids. Other columns stay; one named like `ids` is replaced. Rows are independent, so repeated ones
    get equal results, and a text may have any length.
    """
    model = _read(model_path)
    return docs.withColumn(ids, in_blocks(IDS, lambda texts: list(map(coder(model).encode, texts)))(F.col(text)))


def decode_ids(encoded: DataFrame, model_path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """The rows with the decoded text of each id sequence: its vocabulary strings with a space between them.

    Null ids give an empty text.
    """
    model = _read(model_path)

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            slices = [column.slice(at, DECODED_ROWS) for at in range(0, len(column), DECODED_ROWS)]
            yield pa.concat_arrays([pa.array([], pa.string()), *(decode(part, model) for part in slices)])

    return encoded.withColumn(text, decoded.asNondeterministic()(ids))


def encode_and_decode(docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """What `encode_texts` and then `decode_ids` give, in one step that needs half their Python processes."""
    model = _read(model_path)

    def work(texts: list[str]) -> pa.StructArray:
        found = [coder(model).encode(t) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        own = pa.ListArray.from_arrays(ends, np.concatenate(found))
        return pa.StructArray.from_arrays([own, decode(own, model)], ["ids", "text"])

    coded = docs.withColumn("__coded", in_blocks(pa.struct([("ids", IDS), ("text", pa.string())]), work)(F.col(text)))
    return coded.withColumns({ids: F.col("__coded.ids"), decoded: F.col("__coded.text")}).drop("__coded")


def default_model() -> str:
    """The 49k vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    model_path = model_path or default_model()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, model_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
