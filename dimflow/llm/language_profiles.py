"""Language identification by rank-order profiles of letter n-grams.

Each language's profile lists its most frequent n-grams of two and three
letters in order. A text's own list is compared with every profile: each
n-gram adds how far it is out of place, and the language with the smallest sum
wins. Profiles are learned from all texts whose language is known.

Defined cases: a text that is null or has no letter is ``und`` with score 0,
and so is every text when no language is known; ties go to the language that
sorts first; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dimflow.llm.texts import text_slices

PROFILE_SIZE = 400  # n-grams per language and per text
_BITS = 22  # n-grams are hashed to so many bits
_U = np.uint64
_SPREAD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)  # odd factors that spread an n-gram's letters over 64 bits


@dataclass(frozen=True)
class Profiles:
    languages: list[str]
    ngrams: np.ndarray  # all n-grams of any profile, sorted
    ranks: np.ndarray  # languages x ngrams; PROFILE_SIZE where a profile lacks one


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower case of each code point that is a letter, 0 for all others."""
    table = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_keys(data: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """Every n-gram occurrence of the texts as ``text << 22 | n-gram``, sorted."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    letters = _letters()[points]
    text = np.repeat(np.arange(len(offs) - 1, dtype=np.uint64), np.diff(before[offs]))
    parts = [letters * _U(odd) for odd in _SPREAD]
    owner = text << _U(_BITS)
    out = []
    for n in (2, 3):
        code = parts[0][:len(letters) - n + 1]
        for k in range(1, n):
            code = code + parts[k][k:len(letters) - n + 1 + k]
        # Anything but a letter counts as a blank; a pair needs a letter, a triple one in its middle.
        real = letters[1:-1] != 0 if n == 3 else (letters[1:] | letters[:-1]) != 0
        real &= text[:len(real)] == text[n - 1:]
        out.append((owner[:len(real)] | (code >> _U(64 - _BITS)))[real])
    return np.sort(np.concatenate(out))


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys of a sorted array and their numbers, or the sums of ``counts``."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first)


def ranked_ngrams(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, n-gram and rank of each text's most frequent n-grams."""
    keys, counts = counted(ngram_keys(data, offs))
    text = (keys >> _U(_BITS)).astype(np.int64)
    order = np.lexsort((keys, -counts, text)) if len(keys) and counts.max() >= 1 << 20 else np.argsort(
        (keys & ~_U((1 << _BITS) - 1)) << _U(20) | (_U((1 << 20) - 1) - counts.astype(np.uint64)), kind="stable")
    text = text[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    top = rank < PROFILE_SIZE
    return text[top], (keys[order] & _U((1 << _BITS) - 1))[top].astype(np.int64), rank[top]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        known = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], np.uint64)
        for i, _, data, offs in text_slices(batch.column("text")):
            more, n = counted(ngram_keys(data, offs))
            more = known[i + (more >> _U(_BITS)).astype(np.int64)] << _U(_BITS) | more & _U((1 << _BITS) - 1)
            keys, counts = np.concatenate([keys, more]), np.concatenate([counts, n])
            order = np.argsort(keys, kind="stable")
            keys, counts = counted(keys[order], counts[order])
    by_number = np.array(list(names), object)
    for i in range(0, len(keys), 100_000):
        k = keys[i:i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(by_number[(k >> _U(_BITS)).astype(np.int64)], pa.string()),
                                          pa.array((k & _U((1 << _BITS) - 1)).astype(np.int64)), pa.array(counts[i:i + 100_000])],
                                         ["lang", "ngram", "n"])


def _ended(text: str) -> Column:
    """The text and a blank, so that even a single letter forms an n-gram."""
    return F.concat(F.coalesce(F.col(text), F.lit("")), F.lit(" ")).alias("text")


def learn_profiles(known: DataFrame, lang: str = "lang", text: str = "text") -> Profiles:
    """Profiles from every row of ``known`` that has a language; only the profiles reach the driver."""
    rows = known.where(F.col(lang).isNotNull()).select(_ended(text), F.col(lang).alias("lang"))
    counts = (rows.mapInArrow(_count_batches, "lang string, ngram long, n long")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE).toPandas()
    languages = sorted(top["lang"].unique())
    ngrams = np.unique(top["ngram"].to_numpy(np.int64))
    ranks = np.full((len(languages), len(ngrams)), PROFILE_SIZE, np.int32)
    ranks[np.searchsorted(languages, top["lang"]) if len(top) else [], np.searchsorted(ngrams, top["ngram"].to_numpy(np.int64))] = top["rank"] - 1
    return Profiles(languages, ngrams, ranks)


def identify(data: np.ndarray, offs: np.ndarray, profiles: Profiles) -> tuple[np.ndarray, np.ndarray]:
    """Index of the closest language per text (-1 without letters) and a score from 0 to 1."""
    n = len(offs) - 1
    text, ngram, rank = ranked_ngrams(data, offs)
    listed = np.bincount(text, minlength=n)
    if not len(profiles.languages) or not len(text):
        return np.full(n, -1), np.zeros(n)
    at = np.minimum(np.searchsorted(profiles.ngrams, ngram), len(profiles.ngrams) - 1)
    found = profiles.ngrams[at] == ngram
    distance = np.array([np.bincount(text, np.where(found, np.abs(np.where(ranks[at] < PROFILE_SIZE, ranks[at] - rank, PROFILE_SIZE)),
                                                    PROFILE_SIZE), n) for ranks in profiles.ranks])
    best = distance.argmin(axis=0)
    score = 1 - distance.min(axis=0) / np.maximum(listed * PROFILE_SIZE, 1)
    return np.where(listed > 0, best, -1), np.where(listed > 0, np.clip(score, 0, 1), 0.0)


def predict_languages(docs: DataFrame, profiles: Profiles, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score``; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    others = [f for f in docs.schema.fields if f.name not in (text, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch in batches:
            found = [identify(data, offs, shared.value) for _, _, data, offs in text_slices(batch.column(0))]
            if found:
                best, score = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names[best], pa.string()), pa.array(score)],
                                                 [*(f.name for f in others), "lang_pred", "score"])

    schema = StructType([*others, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.select(_ended(text), *[F.col(f"`{f.name}`") for f in others]).mapInArrow(run, schema)
