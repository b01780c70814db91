"""Word vectors that divide a class's probability among its words, by the two words before.

A word's share in its class follows its count. The vectors of the words before
and of the word itself change that share: by a factor of ``exp(hidden . word)``,
after which the shares of the class are normalised again. They are trained by
noise-contrastive estimation: words that follow a context are told from words of
the same class, drawn by their share.

Spark trains them over all training texts. Each task starts from the vectors of
the last pass and learns from its own texts; then the tasks' vectors are
averaged, weighted by how often each word occurred.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 16
#: Words drawn for each class and batch; every text place of the class is told from all of them.
NOISE = 16
RATE = 0.2
#: Longest vector of a mean, so that no factor leaves the range of 32-bit numbers.
LONGEST = 6.0
#: Text places learned from at once, those whose words are held, and cells of a class's table.
_BATCH, _HELD, _CELLS = 2**14, 2**16, 2**21


@dataclass(frozen=True)
class ClassShares:
    """The class of each word, and the word's share in it. Shares of a class sum to one."""

    classes: np.ndarray
    shares: np.ndarray

    @cached_property
    def by_class(self) -> tuple[np.ndarray, np.ndarray]:
        """Words ordered by class, and where each class begins and the last ends."""
        order = np.argsort(self.classes, kind="stable")
        n = int(self.classes.max(initial=-1)) + 1
        return order, np.searchsorted(self.classes[order], np.arange(n + 1))


def _places(texts: Iterable[np.ndarray], start: int) -> Iterator[np.ndarray]:
    """Three rows, with the words two before, one before and at each place; ``start`` stands before a text.

    Texts are put together until they have many places.
    """
    held, n = [], 0
    for words in itertools.chain(texts, [None]):
        if words is not None:
            padded = np.concatenate([[start, start], words])
            held.append(np.stack([padded[:-2], padded[1:-1], padded[2:]]))
            n += len(words)
        if held and (n >= _HELD or words is None):
            yield np.concatenate(held, axis=1)
            held, n = [], 0


def new_vectors(n: int, seed: int = 1) -> np.ndarray:
    """Vectors of ``n`` words and the start as the word two before, as the one before, and as the word predicted."""
    vectors = np.random.default_rng(seed).normal(0, 0.3, (3, n + 1, SIZE)).astype(np.float32)
    vectors[2] = 0
    return vectors


def log_factors(shares: ClassShares, vectors: np.ndarray, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Natural logarithms of the factors by which contexts change the shares of the words that follow them."""
    members, first = shares.by_class
    factors = np.zeros(len(words), np.float32)
    classes = shares.classes[words]
    places = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[places], np.arange(len(first)))
    for k in np.flatnonzero((np.diff(first) > 1) & (np.diff(ends) > 0)):
        here = members[first[k] : first[k + 1]]
        predicted, share = vectors[2][here].T, shares.shares[here].astype(np.float32)
        step = max(1, _CELLS // len(here))
        for at in range(ends[k], ends[k + 1], step):
            part = places[at : min(at + step, ends[k + 1])]
            hidden = vectors[0].take(contexts[0, part], axis=0) + vectors[1].take(contexts[1, part], axis=0)
            own = np.einsum("ij,ij->i", hidden, vectors[2].take(words[part], axis=0))
            table = hidden @ predicted
            factors[part] = own - np.log(np.exp(table, out=table) @ share)
    return factors


def text_factors(shares: ClassShares, vectors: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """The sums of :func:`log_factors` over each of some texts, which all have words."""
    if not texts:
        return np.zeros(0)
    found = [log_factors(shares, vectors, p[:2], p[2]) for p in _places(texts, len(shares.classes))]
    first = np.cumsum([0, *map(len, texts[:-1])])
    return np.add.reduceat(np.concatenate(found), first, dtype=float)


def _add(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """Move rows of a table along their summed slopes, by less the more they moved before."""
    order = np.argsort(rows)
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    found, slope = rows[first], np.add.reduceat(slopes.take(order, axis=0), first)
    squares[found] += np.square(slope).mean(axis=1)
    table[found] += RATE * slope / np.sqrt(squares[found] + 1e-6)[:, None]


def learner(shares: ClassShares, vectors: np.ndarray, seed: int = 1) -> Callable[[np.ndarray, np.ndarray], None]:
    """A function that improves ``vectors`` in place by contexts and the words that follow them."""
    rng = np.random.default_rng(seed)
    members, first = shares.by_class
    several = np.diff(first) > 1
    # Each class's shares run up from its number to the next one.
    sums = np.cumsum(shares.shares[members])
    sums = np.minimum(sums - np.r_[0.0, sums][first[shares.classes[members]]], 1) + shares.classes[members]
    squares = np.zeros(vectors.shape[:2], np.float32)
    chance = np.float32(np.log(NOISE))

    def learn(contexts: np.ndarray, words: np.ndarray) -> None:
        classes = shares.classes[words]
        places = np.flatnonzero(several[classes])
        if not len(places):
            return
        places = places[np.argsort(classes[places], kind="stable")]
        classes, words, contexts = classes[places], words[places], contexts[:, places]
        hidden = vectors[0].take(contexts[0], axis=0) + vectors[1].take(contexts[1], axis=0)
        own = vectors[2].take(words, axis=0)
        missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) - chance))[:, None]
        back = missed * own
        known, starts = np.unique(classes, return_index=True)
        drawn = np.searchsorted(sums, known[:, None] + rng.random((len(known), NOISE)), side="right")
        drawn = members[np.minimum(drawn, first[known + 1][:, None] - 1)]
        slopes = [missed * hidden]
        for noise, at, end in zip(drawn, starts, [*starts[1:], len(words)]):
            other = vectors[2][noise]
            taken = np.exp(chance - hidden[at:end] @ other.T)
            np.reciprocal(np.add(taken, 1, out=taken), out=taken)
            back[at:end] -= taken @ other
            slopes.append(-taken.T @ hidden[at:end])
        _add(vectors[2], squares[2], np.r_[words, drawn.ravel()], np.concatenate(slopes))
        for place in (0, 1):
            _add(vectors[place], squares[place], contexts[place], back)

    return learn


def train(texts: DataFrame, numbers: Callable[[], Callable[[bytes | None], np.ndarray]], shares: ClassShares, passes: int = 1) -> np.ndarray:
    """Vectors learned from all texts of the binary column ``text``.

    ``numbers()`` is called once in each task, for the function from a text to its
    words' numbers. A task returns at most three vectors for each word.
    """
    n = len(shares.classes)
    vectors = new_vectors(n)
    names = [f"v{i}" for i in range(SIZE)]
    for _ in range(passes):
        sent = texts.sparkSession.sparkContext.broadcast((shares, vectors))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, start = sent.value
            mine, seen = start.copy(), np.zeros(start.shape[:2], np.int64)
            learn, numbered = learner(known, mine), numbers()
            words = (numbered(text.as_py()) for batch in batches for text in batch.column(0))
            for places in _places(words, n):
                for at in range(0, places.shape[1], _BATCH):
                    learn(places[:2, at : at + _BATCH], places[2, at : at + _BATCH])
                seen += [np.bincount(side, minlength=n + 1) for side in places]
            rows = np.flatnonzero(seen)
            for part in np.array_split(rows, len(rows) // 10_000 + 1):
                columns = [pa.array(c) for c in mine.reshape(-1, SIZE)[part].T.copy()]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen.ravel()[part]), *columns], ["row", "n", *names])

        learned = texts.select("text").mapInArrow(run, ", ".join(["row long", "n long", *(f"{c} float" for c in names)]))
        means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).cast("float").alias(c) for c in names]
        found = learned.groupBy("row").agg(*means).toArrow()
        mean = np.stack([found[c].to_numpy() for c in names], axis=1)
        length = np.linalg.norm(mean, axis=1, keepdims=True)
        vectors = vectors.copy()
        vectors.reshape(-1, SIZE)[found["row"].to_numpy()] = mean * np.minimum(1, LONGEST / np.maximum(length, LONGEST))
        sent.unpersist()
    return vectors
