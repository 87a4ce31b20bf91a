"""Language identification with hyperdimensional n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.texts import is_fold, read_documents

DIMENSIONS = 1024
GRAM = 3
SEED = 5
UNDETERMINED = "und"
SPACE = 32
CODE_POINTS = 0x110000
CHARACTERS_AT_ONCE = 500_000
GRAMS_AT_ONCE = 4096
# Profiles are sent to every task; a label column with more values than this holds no languages.
MAX_LANGUAGES = 10_000


class Bundler:
    """Turns texts into hypervectors.

    Each letter has a random vector of +1 and -1, fixed by ``SEED`` and its code point. An n-gram
    is the product of its letters' vectors, each rotated by its place, and a text is the sum of
    its n-grams. Texts are lower-cased; whatever lies between two words counts as one space.
    """

    def __init__(self) -> None:
        self.is_letter = np.fromiter((chr(p).isalpha() for p in range(CODE_POINTS)), bool, CODE_POINTS)
        self.letters: dict[int, np.ndarray] = {}

    def _letter(self, point: int) -> np.ndarray:
        if point not in self.letters:
            bits = np.random.default_rng((SEED, point)).integers(0, 2, DIMENSIONS, np.int8)
            self.letters[point] = 2 * bits - 1
        return self.letters[point]

    def _gram_vectors(self, grams: np.ndarray) -> np.ndarray:
        bound = np.ones((len(grams), DIMENSIONS), np.int8)
        for place in range(GRAM):
            points, which = np.unique(grams >> 21 * place & 0x1FFFFF, return_inverse=True)
            bound *= np.stack([np.roll(self._letter(int(p)), place) for p in points])[which]
        return bound.astype(np.float32)

    def _grams(self, pieces: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
        """The row and the packed letters of every n-gram of the pieces."""
        padded = [f" {text.lower()} " for _, text in pieces]
        sizes = np.array([len(t) for t in padded])
        points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4")
        letter = self.is_letter[points]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        keep[np.cumsum(sizes) - sizes] = True
        symbols = np.where(letter, points, SPACE)[keep].astype(np.int64)
        piece = np.repeat(np.arange(len(pieces)), sizes)[keep]
        count = len(symbols) - GRAM + 1
        if count < 1:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        grams = sum(symbols[k:k + count] << 21 * (GRAM - 1 - k) for k in range(GRAM))
        whole = piece[:count] == piece[GRAM - 1:]
        return np.array([row for row, _ in pieces])[piece[:count][whole]], grams[whole]

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """One unit vector per text; zero for a text without letters."""
        found = np.zeros((len(texts), DIMENSIONS), np.float32)
        for pieces in _pieces(texts):
            first, last = pieces[0][0], pieces[-1][0] + 1
            rows, grams = self._grams(pieces)
            codes, distinct = pd.factorize(grams)
            for start in range(0, len(distinct), GRAMS_AT_ONCE):
                some = distinct[start:start + GRAMS_AT_ONCE]
                inside = (codes >= start) & (codes < start + len(some))
                cells = (rows[inside] - first) * len(some) + codes[inside] - start
                counts = np.bincount(cells, minlength=(last - first) * len(some)).reshape(-1, len(some))
                found[first:last] += counts.astype(np.float32) @ self._gram_vectors(some)
        length = np.linalg.norm(found, axis=1, keepdims=True)
        return found / np.where(length > 0, length, 1)


def _pieces(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """The texts with their row numbers, in lists of bounded size; a very long text is cut."""
    held: list[tuple[int, str]] = []
    size = 0
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), CHARACTERS_AT_ONCE):
            piece = text[start:start + CHARACTERS_AT_ONCE]
            if held and size + len(piece) > CHARACTERS_AT_ONCE:
                yield held
                held, size = [], 0
            held.append((row, piece))
            size += len(piece)
    if held:
        yield held


def train_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector per ``lang``: the bundle of its documents' vectors.

    Tasks add up their documents first, so each sends one vector per language.
    """
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler, sums = Bundler(), {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            vectors = bundler.vectors(batch["text"].to_pylist())
            for language in set(languages):
                sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0, dtype=float)
        for language, total in sums.items():
            yield pa.record_batch([pa.array([language] * DIMENSIONS, pa.string()),
                                   pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)], ["lang", "place", "value"])

    rows = (labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .filter("lang is not null and text is not null")
            .mapInArrow(summed, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .limit(MAX_LANGUAGES * DIMENSIONS + 1).toPandas())
    if len(rows) > MAX_LANGUAGES * DIMENSIONS:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    profiles = {}
    for language, part in rows.groupby("lang"):
        total = part.sort_values("place")["value"].to_numpy()
        if total.any():
            profiles[language] = (total / np.linalg.norm(total)).astype(np.float32)
    return profiles


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], *carried: str) -> DataFrame:
    """``doc_id``, the ``carried`` columns, ``lang_pred`` and ``score`` per row.

    ``score`` is the cosine with the nearest profile, at least zero; equal cosines go to the
    language first in the alphabet. A text that is null or has no letter is ``und`` with score
    zero, and so is every text when there are no profiles.
    """
    languages = sorted(profiles)
    matrix = np.stack([profiles[x] for x in languages]) if languages else None

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler = Bundler()
        for batch in batches:
            vectors = bundler.vectors(batch["text"].to_pylist())
            names, scores = [UNDETERMINED] * len(vectors), np.zeros(len(vectors))
            if matrix is not None:
                cosines = vectors @ matrix.T
                known = vectors.any(axis=1)
                names = np.where(known, np.array(languages, object)[cosines.argmax(axis=1)], UNDETERMINED)
                scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float)
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(names, pa.string()), pa.array(scores)],
                                  [*kept, "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), *carried, F.col("text").cast("string"))
    schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes if n != "text")
    return rows.mapInArrow(judged, f"{schema}, lang_pred string, score double")


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in? Learns from two thirds of the labelled documents."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", is_fold(F.col("doc_id"), 3).alias("held_out"))
    return predict(docs, train_profiles(docs.filter("not held_out")), "held_out")
