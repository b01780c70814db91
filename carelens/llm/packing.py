"""Packing tokenised documents into fixed-length sequences as a cutting-stock problem.

Documents are cut at multiples of the sequence length, so that only what is
left over needs packing. Lengths are put into classes of equal width, and the
histogram of the classes, which has a fixed size, is what the driver sees. A
linear program over patterns (which classes share a sequence) is solved by
column generation: a knapsack recursion prices new patterns. Rounded down, the
patterns say how often each is laid; the few pieces beyond are fitted one by
one. Pieces are ranked within their class by Spark and take the places of the
patterns in that order.
"""

from __future__ import annotations

import array
import itertools
import json
import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.tables import numbered
from carelens.llm.workers import worker_value

CLASSES = 256
_CACHED_WORDS = 1_000_000
_WORDS_AT_ONCE = 1000
_TEXTS_AT_ONCE = 100


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space and ignores the case of A-Z.

    Each word is encoded once and remembered, up to a bound.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends[[i for piece, i in vocabulary.items() if suffix and piece.endswith(suffix)]] = True

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # Special tokens begin with "<|" and are only recognised as they are written.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self._known) > _CACHED_WORDS:
            # Frequent words were met first.
            self._known = dict(itertools.islice(self._known.items(), _CACHED_WORDS // 2))
        self._learn(set().union(*split).difference(self._known))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _learn(self, words: set[bytes]) -> None:
        letters, other, marked = set(), set(), []
        for word in words:
            text = word.decode("utf-8")
            if text.isalpha():
                letters.add(word)
            elif text[-1] in string.punctuation and text[:-1].isalpha():
                # A mark after letters is always a token of its own.
                marked.append(word)
                letters.add(word[:-1])
                other.add(word[-1:])
            else:
                other.add(word)
        plain = list(letters.difference(self._known))
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            other |= self._learn_letters(plain[at : at + _WORDS_AT_ONCE])
        rest = list(other.difference(self._known))
        found = self._tokenizer.encode_batch_fast([w.decode("utf-8") for w in rest], add_special_tokens=False)
        self._known.update((word, array.array("I", f.ids).tobytes()) for word, f in zip(rest, found))
        for word in marked:
            self._known[word] = self._known[word[:-1]] + self._known[word[-1:]]

    def _learn_letters(self, words: list[bytes]) -> set[bytes]:
        """Encode words of letters as one text, cut where a token ends a word; returns them if that is ambiguous."""
        ids = np.array(self._tokenizer.encode(b" ".join(words).decode("utf-8"), add_special_tokens=False).ids, np.uint32)
        ends = 4 * (np.flatnonzero(self._ends[ids]) + 1)
        if len(ends) != len(words):
            return set(words)
        written, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self._known[word] = written[start:end]
            start = end
        return set()


def _word_tokenizer(definition: str) -> WordTokenizer:
    """One for all tasks of a worker process, with the words they have met.

    Spark keeps every core busy, so threads of the tokenizer's own would only take memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return worker_value(("tokenizer", definition), lambda: WordTokenizer(definition))


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's tokens and ``end_id``, cut every ``length`` tokens.

    ``tokenizer`` is a tokenizer's definition in JSON. Rows: ``key``, ``start``,
    ``length``, ``ids_crc32`` and ``doc_tokens``. A NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = array.array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokenizer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows, starts, sizes, digests, totals = [], [], [], [], []
                for row, ids in enumerate(encoder.encode([t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()])):
                    ids += end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start : start + 4 * length]
                        rows.append(row)
                        starts.append(start // 4)
                        sizes.append(len(piece) // 4)
                        digests.append(zlib.crc32(piece))
                        totals.append(len(ids) // 4)
                columns = [part.column(0).take(pa.array(rows))]
                columns += [pa.array(c, pa.int64()) for c in (starts, sizes, digests, totals)]
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


@dataclass(frozen=True)
class Plan:
    """``counts[p]`` sequences hold ``patterns[p, s]`` pieces of class ``s + 1`` each."""

    patterns: np.ndarray
    counts: np.ndarray


def _dearest_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price: an unbounded knapsack by recursion over its filling."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for filled in range(1, capacity + 1):
        best[filled], last[filled] = best[filled - 1], -1
        n = int(np.searchsorted(sizes, filled, side="right"))
        if n:
            totals = best[filled - sizes[:n]] + prices[:n]
            top = int(totals.argmax())
            if totals[top] > best[filled] + 1e-12:
                best[filled], last[filled] = totals[top], top
    pattern, left = np.zeros(len(sizes)), capacity
    while left > 0:
        if last[left] < 0:
            left -= 1
        else:
            pattern[last[left]] += 1
            left -= sizes[last[left]]
    return float(best[capacity]), pattern


def plan_patterns(demand: np.ndarray, tolerance: float = 1e-4) -> Plan:
    """Patterns for ``demand[s]`` pieces of each size ``s + 1`` in sequences of size ``len(demand)``.

    The linear program is solved to within ``tolerance`` of its bound.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    wanted = demand[sizes - 1].astype(float)
    if not len(sizes):
        return Plan(np.zeros((0, capacity), int), np.zeros(0, int))
    basis = np.diag(capacity // sizes).astype(float)  # one pattern in each column
    inverse = np.diag(1 / np.diag(basis))
    step = 0
    while True:
        used = inverse @ wanted
        value, pattern = _dearest_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + tolerance:
            break
        direction = inverse @ pattern
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = np.where(direction > 1e-9, np.maximum(used, 0) / direction, np.inf)
        out = int(ratios.argmin())
        basis[:, out] = pattern
        step += 1
        if step % 50:
            row = inverse[out] / direction[out]
            inverse -= np.outer(direction, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(basis)
    counts = np.floor(np.maximum(inverse @ wanted, 0) + 1e-6).astype(int)
    patterns = basis.T.astype(int)
    # Rounding errors must not lay more pieces than there are.
    while (over := counts @ patterns - demand[sizes - 1] > 0).any():
        counts[np.flatnonzero((patterns[:, over].sum(axis=1) > 0) & (counts > 0))[0]] -= 1
    rest = np.repeat(np.arange(len(sizes)), (demand[sizes - 1] - counts @ patterns).astype(int))[::-1]
    free, extra = np.zeros(0, int), []
    for item in rest:
        fits = np.flatnonzero(free >= sizes[item])
        if len(fits):
            at = fits[free[fits].argmin()]
        else:
            at, free = len(free), np.append(free, capacity)
            extra.append(np.zeros(len(sizes), int))
        free[at] -= sizes[item]
        extra[at][item] += 1
    if extra:
        patterns, counts = np.vstack([patterns, *extra]), np.append(counts, np.ones(len(extra), int))
    full = np.zeros((len(patterns), capacity), int)
    full[:, sizes - 1] = patterns
    return Plan(full[counts > 0], counts[counts > 0])


def pack_pieces(pieces: DataFrame, length: int, classes: int = CLASSES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``length`` is at most ``length``.

    ``length`` must be a multiple of ``classes``, which bounds the linear
    program and what the driver holds: sizes are rounded up to that grid.
    """
    width = length // classes
    rows = numbered(pieces.withColumn("_class", F.ceil(F.col("length") / width).cast("int")), ["_class"], "_rank")
    demand = np.zeros(classes, np.int64)
    for row in rows.groupBy("_class").count().collect():
        demand[row["_class"] - 1] = row["count"]
    plan = plan_patterns(demand)
    first = np.concatenate(([0], np.cumsum(plan.counts)))
    # For each class, the ranks at which the places of another pattern begin.
    places = {}
    for c in range(classes):
        used = np.flatnonzero(plan.patterns[:, c])
        begin = np.concatenate(([0], np.cumsum(plan.patterns[used, c] * plan.counts[used])))
        places[c + 1] = (begin[:-1], first[used], plan.counts[used])

    @F.pandas_udf("long")
    def sequence(kinds: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.zeros(len(kinds), np.int64)
        of, at = kinds.to_numpy(), ranks.to_numpy()
        for kind in np.unique(of):
            mine = of == kind
            begin, base, count = places[int(kind)]
            p = np.searchsorted(begin, at[mine], side="right") - 1
            out[mine] = base[p] + (at[mine] - begin[p]) % count[p]
        return pd.Series(out)

    before = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("_class"), "_rank")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn("sequence_id", sequence("_class", "_rank"))
        .withColumn("offset", F.sum("length").over(before) - F.col("length"))
        .drop("_class", "_rank")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of all documents, each with its sequence and its offset there.

    Returns one row per piece. Every row of ``docs`` has tokens of its own,
    ``end_id`` at least, also if it repeats or lacks a key or a text; further
    columns are left out.
    """
    return pack_pieces(token_pieces(docs, tokenizer, end_id, length, key, text), length)
