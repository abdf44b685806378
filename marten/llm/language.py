"""Language identification by cross-parsing: the language whose text explains a document in the fewest phrases.

For each language a suffix automaton holds every substring of a labelled sample. A document is
parsed greedily into the longest phrases that occur in the sample; text of the same language needs
fewer of them. Parsing steps through many blocks of text at once, one table lookup per character.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marten.llm.blocks import row_blocks

#: Labelled texts that each language's automaton learns from, and the characters that it takes of each.
SAMPLE_DOCS = 200
SAMPLE_CHARS = 80
#: Parsing starts anew after so many characters, for all languages alike.
BLOCK = 256
UNDETERMINED = "und"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings, for each state by character; state 1 starts, state 0 is none."""
    to, link, length, last = [{}, {}], [0, 0], [0, 0], 1
    for c in codes:
        new, p = len(to), last
        to.append({})
        link.append(1)
        length.append(length[last] + 1)
        while p and c not in to[p]:
            to[p][c] = new
            p = link[p]
        if p:
            q = to[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(to)
                to.append(dict(to[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p and to[p].get(c) == q:
                    to[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return to


def interleaved(to: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, owner, target): all transitions in one table, whose size doesn't grow with states times characters.

    That of state s by character c stands at place[s] + c, and only there `owner` is place[s]; `target` is
    the place of the next state.
    """
    size = 4 * (len(to) + sum(map(len, to)))
    place, owner, target = [0] * len(to), [-1] * (size + width), [0] * (size + width)
    rng, taken = random.Random(0), set()
    for state in sorted(range(1, len(to)), key=lambda s: -len(to[s])):
        at = rng.randrange(size)
        while at in taken or any(owner[at + c] >= 0 for c in to[state]):
            at = rng.randrange(size)
        taken.add(at)
        place[state] = at
        for c in to[state]:
            owner[at + c] = at
    for state, steps in enumerate(to):
        for c, following in steps.items():
            target[place[state] + c] = place[following]
    return np.array(place, np.int32), np.array(owner, np.int32), np.array(target, np.int32)


class PhraseCounter:
    """Counts the phrases of texts against one automaton for each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for s in samples.values() for c in s.lower()})
        self.code = np.ones(0x110000, np.int32)  # 0 pads, 1 is a character that no sample has
        self.code[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self.width = len(letters) + 2
        self.tables = [self._table(samples[x].lower()) for x in self.languages]

    def _table(self, sample: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(owner, target, first): the transitions, and where a new phrase stands after each character that begins it."""
        to = suffix_automaton(self._codes(sample).tolist())
        place, owner, target = interleaved(to, self.width)
        return owner, target, place[[to[1].get(c, 1) for c in range(self.width)]]

    def _codes(self, text: str) -> np.ndarray:
        return self.code[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        lowered = [t.lower() for t in texts]
        blocks = np.array([-(-len(t) // BLOCK) for t in lowered], np.int64)
        lanes = np.zeros((int(blocks.sum()), BLOCK), np.int32)
        lengths = np.array([len(t) for t in lowered], np.int64)
        starts = (np.cumsum(blocks) - blocks) * BLOCK
        at = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        lanes.ravel()[at] = self._codes("".join(lowered))
        lanes = np.ascontiguousarray(lanes.T)
        text = np.repeat(np.arange(len(texts)), blocks)
        begun = 1 - np.count_nonzero(lanes == 0, axis=0)  # as padding counts as phrases below
        counts = []
        for owner, target, first in self.tables:
            row, count = np.full(lanes.shape[1], first[0], np.int32), begun.copy()
            for column in lanes:
                at = row + column
                new = owner[at] != row
                row = np.where(new, first[column], target[at])
                count += new
            counts.append(np.bincount(text, count, len(texts)))
        return np.stack(counts, axis=1)


def sample_texts(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """For each language one stretch, at a place chosen by hash, of each of SAMPLE_DOCS texts.

    Equal stretches count once. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text <> ''")
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    stretches = rows.select("lang", F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("part")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("part"), "part")
    few = stretches.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS)
    parts: dict[str, list[str]] = {}
    for row in few.orderBy("lang", "n").collect():
        parts.setdefault(row.lang, []).append(row.part)
    return {k: "\n".join(v) for k, v in parts.items()}


def identify_language(docs: DataFrame, samples: dict[str, str], *keep: str | Column, text: str = "text") -> DataFrame:
    """The `keep` columns of every row with `lang_pred` and `score`.

    lang_pred is the language that needs the fewest phrases for the whole text (the first by name in
    a tie), "und" where the text is null or has no letter. score is 1 less the phrases' ratio to
    those of the next best language, so 0 in a tie; without any language the prediction is "und".
    """
    rows = docs.select(*keep, F.col(text).alias("__text"))
    kept = rows.drop("__text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", lang_pred string, score double"
    model = rows.sparkSession.sparkContext.broadcast(PhraseCounter(samples)) if samples else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in row_blocks(batches, "__text"):
            lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            known = np.flatnonzero([any(map(str.isalpha, t)) for t in texts])
            if model and len(known):
                counts = model.value.phrases([texts[i] for i in known])
                best = counts.argmin(axis=1)
                low = counts[np.arange(len(known)), best]
                counts[np.arange(len(known)), best] = np.inf
                lang[known] = np.array(model.value.languages, object)[best]
                score[known] = 1 - low / counts.min(axis=1)
            columns = [batch.column(i) for i in range(batch.num_columns - 1)] + [pa.array(lang, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "lang_pred", "score"])

    return rows.mapInArrow(run, schema)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_language(docs, sample_texts(docs.where(~held_out)), "doc_id", held_out.alias("held_out"))
