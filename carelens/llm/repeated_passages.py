"""Passages that repeat across documents, found with a sparse suffix array.

A suffix array over all words would hold every position of the corpus. Here a
document keeps only the suffixes at minimisers: positions whose next words have
the smallest hash among their neighbours. As the words alone decide, copies of
a passage keep the same suffixes, and any passage of the wanted length keeps
one at least that has enough words after it.

The suffixes are sorted by the hash of their first words and then by the words
that follow. Suffixes that begin alike thus become neighbours. Each is compared
with all of them from earlier in the corpus, and their common words are extended
to the right and to the left. Beginnings that occur once are left out before any
text is moved.

A beginning that very many suffixes share would need too many comparisons.
Around those, every run of the wanted length is looked up by a 64-bit hash
instead: all but its earliest occurrence repeat. Equal runs keep the same
suffixes, so each run is found whole in one way or the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.tables import free_name, stored
from carelens.llm.workers import release

_MASK = (1 << 64) - 1
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 64, 256, np.uint64, endpoint=False)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES[_SPACES] = 0
#: Up to how many suffixes with one beginning are compared in pairs.
_ALL_PAIRS = 16


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words between ASCII white space begin and end."""
    inside = ~_SPACES[np.frombuffer(text, np.uint8)]
    turns = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    return turns[::2], turns[1::2]


def word_hashes(text: bytes, starts: np.ndarray) -> np.ndarray:
    """A hash of each word of a text."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUES[np.frombuffer(text, np.uint8)[starts[0] :]]
    lengths = np.diff(np.r_[starts, len(text)])
    powers = np.cumprod(np.full(lengths.max(), _BYTE_BASE, np.uint64))
    offsets = np.arange(len(values)) - np.repeat(starts - starts[0], lengths)
    return np.add.reduceat(values * powers[offsets], starts - starts[0])


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive hashes, put together from halves."""
    n = len(hashes) - length + 1
    total, done, size, part = np.zeros(n, np.uint64), 0, 1, hashes
    while True:
        if length & size:
            total += part[done : done + n] * np.uint64(pow(_WORD_BASE, done, _MASK + 1))
            done += size
        if done == length:
            break
        part = part[:-size] + part[size:] * np.uint64(pow(_WORD_BASE, size, _MASK + 1))
        size *= 2
    total ^= total >> np.uint64(32)
    total *= np.uint64(_BYTE_BASE)
    return total ^ (total >> np.uint64(29))


def _sliding(values: np.ndarray, length: int, extreme: np.ufunc) -> np.ndarray:
    """The extreme of every ``length`` consecutive values."""
    size = 1
    while 2 * size <= length:
        values = extreme(values[:-size], values[size:])
        size *= 2
    return extreme(values[: len(values) - (length - size)], values[length - size :]) if size < length else values


def minimisers(words: np.ndarray, head: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, hashes) of the words that begin a kept suffix, from the hashes of all words.

    Of every ``span`` neighbouring places those are kept whose next ``head``
    words have the smallest hash.
    """
    if len(words) < head + span - 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _window_hashes(words, head)
    lowest = np.pad(_sliding(hashes, span, np.minimum), span - 1)
    kept = np.flatnonzero(_sliding(lowest, span, np.maximum) == hashes)
    return kept, hashes[kept]


def _common(one: list[bytes], other: list[bytes]) -> int:
    """How many words two lists have in common from the start."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(one, other)))


class _Suffix:
    """A suffix's place in the corpus with the words before and after its beginning."""

    __slots__ = ("after", "at", "before", "row")

    def __init__(self, row: tuple):
        self.row = row
        self.at = (row[1], row[2])
        self.before = row[3].split(b" ")[::-1] if row[3] else []
        self.after = row[4].split(b" ") if row[4] else []

    def match(self, earlier: _Suffix, head: int) -> tuple[int, int]:
        """(first word, words) of the passage shared with an earlier suffix."""
        left = _common(self.before, earlier.before)
        return self.at[1] - left, left + head + _common(self.after, earlier.after)


def _shared(block: list[_Suffix], head: int, min_words: int, full: int) -> Iterator[tuple]:
    """(document, first word, words, earlier document) of the passages around suffixes that begin alike."""
    block = sorted(block, key=lambda suffix: suffix.at)
    for i, suffix in enumerate(block):
        start, end, earlier = suffix.at[1] + head, 0, None
        for partner in block[:i]:
            if partner.at == suffix.at:
                break
            first, n = suffix.match(partner, head)
            if n >= min_words:
                start, end = min(start, first), max(end, first + n)
                earlier = partner.at[0] if earlier is None else earlier
            if n == full:
                break
        if end:
            yield suffix.at[0], start, end - start, earlier


def _joined_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Rows of document, first word, words and earlier document, with each that overlaps the one before joined to it."""
    last: tuple | None = None
    for doc, start, n, earlier in rows:
        if last and doc == last[0] and last[1] <= start <= last[1] + last[2]:
            last = (doc, last[1], max(last[2], start + n - last[1]), min(earlier, last[3]))
            continue
        if last:
            yield last
        last = (doc, start, n, earlier)
    if last:
        yield last


def repeated_passages(
    docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Passages of at least ``min_words`` words that occur earlier in the corpus.

    Words are what ASCII white space separates. Earlier means in a document of
    a smaller key, or before in the same document; the earliest occurrence of a
    passage is not returned. Overlapping passages are returned as one.

    Columns: ``key``, ``first_word`` (from 0), ``n_words`` and ``earlier``, the
    smallest key among the documents that share ``min_words`` words of it. Rows
    with a NULL key or text are not searched; rows with equal keys count as one
    document. An empty table has no passages.
    """
    head = min_words // 2 + 1
    span = min_words - head + 1
    context = span - 1
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("text")).dropna()
    suffix_columns = ["head", "doc", "place", "before", "after"]
    suffix_schema = f"head long, doc {kind}, place long, before binary, after binary"

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            found, times, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, value in enumerate(batch.column(1)):
                body = value.as_py()
                hashes, n = np.unique(minimisers(word_hashes(body, word_bounds(body)[0]), head, span)[1], return_counts=True)
                found.append(hashes)
                times.append(n)
                owners.append(np.full(len(n), i))
            columns = [np.concatenate(found).view(np.int64), np.concatenate(times)]
            docs_of = batch.column(0).take(pa.array(np.concatenate(owners)))
            yield pa.RecordBatch.from_arrays([docs_of, *map(pa.array, columns)], ["doc", "head", "n"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffixes to compare and, without words before and after, the runs around crowded beginnings."""
        for batch in batches:
            kind_of = batch.schema.field("doc").type
            for values in zip(*batch.columns):
                doc, body, few, many = (value.as_py() for value in values)
                starts, ends = word_bounds(body)
                hashed = word_hashes(body, starts)
                places, hashes = minimisers(hashed, head, span)
                kept = np.isin(hashes, np.array(few, np.int64).view(np.uint64))
                words = [body[a:b] for a, b in zip(starts.tolist(), ends.tolist())] if kept.any() else []
                crowded = places[np.isin(hashes, np.array(many, np.int64).view(np.uint64))]
                places, hashes = places[kept], hashes[kept]
                for at in range(0, len(places), 10_000):
                    part = places[at : at + 10_000].tolist()
                    columns = [
                        pa.array(hashes[at : at + 10_000].view(np.int64)),
                        pa.array([doc] * len(part), kind_of),
                        pa.array(part, pa.int64()),
                        pa.array([b" ".join(words[max(0, p - context) : p]) for p in part], pa.binary()),
                        pa.array([b" ".join(words[p + head : p + head + context]) for p in part], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, suffix_columns)
                if len(crowded):
                    # A run holds a beginning whole if it starts at most ``context`` words before it.
                    turns = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(turns, np.maximum(crowded - context, 0), 1)
                    np.add.at(turns, crowded + 1, -1)
                    runs = np.flatnonzero(np.cumsum(turns)[: len(starts) - min_words + 1])
                    hashes = _window_hashes(hashed, min_words)[runs].view(np.int64)
                    for at in range(0, len(runs), 100_000):
                        part = runs[at : at + 100_000]
                        nothing = pa.nulls(len(part), pa.binary())
                        owner = pa.repeat(pa.scalar(doc, kind_of), len(part))
                        columns = [pa.array(hashes[at : at + 100_000]), owner, pa.array(part), nothing, nothing]
                        yield pa.RecordBatch.from_arrays(columns, suffix_columns)

    def passages(found: Iterable[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        types = [doc_type, pa.int64(), pa.int64(), doc_type]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], found_columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Matches of sorted suffixes."""
        block: list[_Suffix] = []
        doc_type = None
        for batch in batches:
            doc_type, out = batch.schema.field("doc").type, []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if block and row[0] != block[0].row[0]:
                    out.extend(_shared(block, head, min_words, head + 2 * context))
                    block.clear()
                block.append(_Suffix(row))
            yield passages(out, doc_type)
        if block:
            yield passages(_shared(block, head, min_words, head + 2 * context), doc_type)

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield passages(_joined_runs(rows), batch.schema.field("doc").type)

    found_columns = ["doc", "first_word", "n_words", "earlier"]
    found_schema = f"doc {kind}, first_word long, n_words long, earlier {kind}"
    listed = rows.mapInArrow(beginnings, f"doc {kind}, head long, n long")
    repeated = listed.groupBy("head").agg(F.sum("n").alias("n")).where("n > 1")
    crowded = F.col("n") > _ALL_PAIRS
    wanted = (
        listed.select("doc", "head")
        .join(repeated, "head")
        .groupBy("doc")
        .agg(
            F.collect_list(F.when(~crowded, F.col("head"))).alias("few"),
            F.collect_list(F.when(crowded, F.col("head"))).alias("many"),
        )
    )
    array = stored(
        rows.join(wanted, "doc").select("doc", "text", "few", "many").mapInArrow(suffixes, suffix_schema), "suffixes"
    )
    order = ["head", "after", "doc", "place"]
    compared = (
        array.where("after is not null").repartition("head").sortWithinPartitions(*order).mapInArrow(compare, found_schema)
    )
    runs = array.where("after is null").select("head", "doc", "place")
    at = F.struct("doc", "place")
    first = runs.groupBy("head").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Stored, so that a join with few of them moves no runs, and one with many can split frequent ones.
    copies = runs.join(stored(first.select("head", "first"), "first-runs"), "head").where(at > F.col("first"))
    copies = copies.select("doc", "place", F.lit(min_words).cast("long").alias("n_words"), "first.doc")
    return _merged(compared.union(copies.toDF(*found_columns).mapInArrow(join_runs, found_schema)), key)


def _merged(matches: DataFrame, key: str) -> DataFrame:
    """Overlapping and adjoining passages of a document as one."""
    by_place = Window.partitionBy("doc").orderBy("first_word", "n_words", "earlier")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("first_word") + F.col("n_words")
    parted = matches.distinct().withColumn("end", end).withColumn("reached", F.max("end").over(before))
    opens = F.coalesce(F.col("first_word") > F.col("reached"), F.lit(True)).cast("int")
    return (
        parted.withColumn("passage", F.sum(opens).over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "passage")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.max("end") - F.min("first_word")).alias("n_words"),
            F.min("earlier").alias("earlier"),
        )
        .select(F.col("doc").alias(key), "first_word", "n_words", "earlier")
    )


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the words of ``passages`` cut from their texts; all else stays as it is."""

    @F.pandas_udf("string")
    def cut(bodies: pd.Series, spans: pd.Series) -> pd.Series:
        def one(body: str | None, found: np.ndarray | None) -> str | None:
            if body is None or found is None:
                return body
            data = body.encode()
            starts = np.append(word_bounds(data)[0], len(data))
            kept, at = [], 0
            for span in sorted(found, key=lambda s: s["first_word"]):
                first, last = (min(n, len(starts) - 1) for n in (span["first_word"], span["first_word"] + span["n_words"]))
                kept.append(data[at : starts[first]])
                at = starts[last]
            return b"".join([*kept, data[at:]]).decode()

        return pd.Series([one(b, s) for b, s in zip(bodies, spans)], dtype=object)

    owner, found = free_name(docs, "_doc"), free_name(docs, "_spans")
    spans = passages.groupBy(F.col(key).alias(owner)).agg(F.collect_list(F.struct("first_word", "n_words")).alias(found))
    joined = docs.join(spans, docs[key] == F.col(owner), "left")
    body = F.when(F.col(found).isNull(), F.col(text)).otherwise(cut(text, found))
    return joined.withColumn(text, body).select(*[F.col(f"`{c}`") for c in docs.columns])
