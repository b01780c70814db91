"""Language identification by multinomial naive Bayes over hashed character n-grams.

N-gram counts per language are summed over all labelled texts. Their log
probabilities, a matrix of bounded size, are broadcast, and each batch of texts
is scored by adding up the matrix rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.workers import release

UNDETERMINED = "und"
BUCKETS = 1 << 16
SIZES = (1, 2, 3)
_PART = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their log shares, and log probabilities by n-gram bucket."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _batches(texts: Iterable[tuple[int, str]]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts by number, in batches of bounded size; long texts come in parts."""
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for owner, text in texts:
        for at in range(0, len(text), _PART):
            parts.append(text[at : at + _PART + max(SIZES) - 1])
            owners.append(owner)
            size += len(parts[-1])
            if size >= _PART:
                yield np.array(owners), parts
                owners, parts, size = [], [], 0
    if parts:
        yield np.array(owners), parts


def _buckets(parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size of n-gram, their buckets in all parts, and which part each is from.

    Letters are in lower case; whatever else is ASCII counts as one space.
    """
    spaced = [f" {part.lower()} " for part in parts]
    c = np.frombuffer("".join(spaced).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, spaced), np.int64, len(parts)))
    c[(c < 97) | ((c > 122) & (c < 128))] = 32
    kept = np.r_[True, (c[1:] != 32) | (c[:-1] != 32) | (owner[1:] != owner[:-1])]
    c, owner = c[kept], owner[kept]
    gram = np.zeros(len(c), np.uint64)
    for n in range(1, max(SIZES) + 1):
        gram = (gram[: len(c) - n + 1] + c[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        if n in SIZES:
            whole = owner[: len(gram)] == owner[n - 1 :]
            yield (gram[whole] >> np.uint64(48)).astype(np.int64), owner[: len(gram)][whole]


def train(labelled: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """A model of all rows with a label and a text; no rows give a model without languages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch.column(1).unique().to_pylist():
                texts = batch.column(0).filter(pc.equal(batch.column(1), name))
                n = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                n[BUCKETS] += len(texts)
                for _, parts in _batches((0, t.as_py()) for t in texts):
                    for found, _ in _buckets(parts):
                        n[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
        for name, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])], ["l", "b", "n"])

    rows = labelled.select(F.col(text), F.col(label)).dropna()
    found = rows.mapInArrow(count, "l string, b long, n long").groupBy("l", "b").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["l"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[found["b"], np.searchsorted(languages, found["l"])] = found["n"]
    grams, texts = counts[:BUCKETS] + 1.0, counts[BUCKETS]
    return LanguageModel(
        languages, np.log(texts / max(1.0, texts.sum())), np.log(grams / grams.sum(axis=0)).astype(np.float32)
    )


def has_letter(text: Column) -> Column:
    """Whether a text has a letter, without which its language is undetermined."""

    @F.arrow_udf("boolean")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([_has_letter(body.as_py()) for body in texts], pa.bool_())

    return run(text)


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, the likeliest language of ``text``, and ``score``, its probability.

    A text that is NULL or has no letter is undetermined, with the score 0. Of equally
    likely languages the first by name is given; repeated rows get equal answers.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def guess(texts: pa.Array) -> pa.Array:
        m = shared.value
        release()
        total = np.tile(m.prior, (len(texts), 1))
        known = np.zeros(len(texts), bool)

        def with_letters() -> Iterator[tuple[int, str]]:
            for i, value in enumerate(texts):
                body = value.as_py()
                if m.languages and _has_letter(body):
                    known[i] = True
                    yield i, body

        for owners, parts in _batches(with_letters()):
            for found, part in _buckets(parts):
                present, first = np.unique(part, return_index=True)
                if len(first):
                    sums = np.add.reduceat(m.weights[found], first, axis=0, dtype=np.float64)
                    np.add.at(total, owners[present], sums)
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if known.any():
            best = total[known].max(axis=1, keepdims=True)
            langs[known] = np.array(m.languages, object)[total[known].argmax(axis=1)]
            scores[known] = 1.0 / np.exp(total[known] - best).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return guess(text)
