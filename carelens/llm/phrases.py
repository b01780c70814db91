"""Phrases that occur more often than their parts would suggest.

Frequent phrases are mined length by length. A relation holds where in the
texts the frequent phrases of one length occur, in order of piece and position.
It is joined with itself by adjacent positions of one piece, which gives the
candidates one word longer. These are counted in groups, the frequent groups are
kept, and a semi-join with them leaves the occurrences from which the next
length is made.

The relation is stored in blocks of about a million positions: which word stands
at each position, and where a frequent phrase starts. So a merge-join is a
comparison of neighbours, and counting and semi-join move each distinct phrase
of a block once, however often it occurs.
"""

from __future__ import annotations

import itertools
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.tables import discard, numbered, stored
from carelens.llm.workers import release

UNDETERMINED = "und"
LONGEST = 4
_BLOCK_POSITIONS = 1 << 20
_PART_BYTES = 1 << 20
_ROWS_AT_ONCE = 1 << 16
_BLOCK_COLUMNS = ["block", "places", "ids", "starts"]
_BLOCK_KINDS = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
_BLOCK_SCHEMA = "block long, places binary, ids array<long>, starts binary"
# Whatever ends a piece becomes a full stop; A-Z become lower case.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_READ = bytes.maketrans(
    _ENDS + bytes(range(ord("A"), ord("Z") + 1)), b"." * len(_ENDS) + bytes(range(ord("a"), ord("z") + 1))
)


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a million bytes that end with a piece."""
    at = 0
    while at < len(text):
        end = text.find(b".", at + _PART_BYTES) + 1 or len(text)
        yield text[at:end]
        at = end


class _Block:
    """Words in the order of the texts; each distinct word of a language has a number."""

    def __init__(self) -> None:
        numbers = itertools.count()
        self.words: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(numbers.__next__, {b".": -1}))
        self.places = array("i")

    def add(self, lang: str, text: bytes) -> None:
        self.places.extend(map(self.words[lang].__getitem__, text.replace(b".", b" . ").split()))
        self.places.append(-1)

    def batch(self) -> pa.RecordBatch:
        """One row: the places, with -1 between pieces, and the distinct words by number with their counts."""
        places = np.frombuffer(self.places, np.int32)
        known = [(n, lang, word) for lang, words in self.words.items() for word, n in words.items() if n >= 0]
        known.sort()
        groups = pa.StructArray.from_arrays(
            [
                pa.array([lang for _, lang, _ in known], pa.string()),
                pa.array([word for _, _, word in known], pa.binary()).cast(pa.string()),
                pa.array(np.bincount(places[places >= 0], minlength=len(known)), pa.int64()),
            ],
            ["lang", "phrase", "n"],
        )
        return pa.RecordBatch.from_arrays([pa.array([_packed(places)]), pa.ListArray.from_arrays([0, len(groups)], groups)], ["places", "groups"])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(values.tobytes())


def _unpacked(values: pa.Scalar, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(values.as_buffer()), kind)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release()
    block = _Block()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _parts((text.as_py() or "").encode("utf-8").translate(_READ)):
                block.add(lang, part)
                if len(block.places) >= _BLOCK_POSITIONS:
                    yield block.batch()
                    block = _Block()
    if block.places:
        yield block.batch()


def _block(block: pa.Scalar, places: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """A row of the relation: what word, by its place in ``ids``, stands where, and where frequent phrases start."""
    columns = [[block.as_py()], [_packed(places)], [ids], [_packed(starts)]]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, _BLOCK_KINDS)], _BLOCK_COLUMNS)


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of frequent words, which come by their numbers in the block and their ids in the corpus."""
    release()
    for batch in batches:
        for block, packed, numbers, ids in zip(*batch.columns):
            places = _unpacked(packed, np.int32)
            renamed = np.full(places.max(initial=0) + 2, -1, np.int32)
            renamed[numbers.values.to_numpy()] = np.arange(len(numbers))
            places = renamed[places]
            yield _block(block, places, ids.values.to_numpy(), places >= 0)


def _joined(
    places: np.ndarray, ids: np.ndarray, starts: np.ndarray, length: int, total: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join of frequent phrases at adjacent positions to phrases of ``length`` words.

    Returns where these start, sorted by phrase, which of them begin a new phrase, and
    their names: the ids of the first two words as one number, and those of the others.
    """
    at = np.flatnonzero(starts[:-1] & starts[1:])
    word = [ids[places[at + i]] for i in range(length)]
    head = word[0] * total + word[1]
    tail = np.zeros_like(head)
    for more in word[2:]:
        tail = tail * total + more
    order = np.lexsort((tail, head)) if length > 2 else np.argsort(head, kind="stable")
    at, head, tail = at[order], head[order], tail[order]
    new = np.ones(len(at), bool)
    new[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])
    return at, new, head, tail


def _counted(length: int, total: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct phrases of ``length`` words by number, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, places, ids, starts in zip(*batch.columns):
                at, new, head, tail = _joined(
                    _unpacked(places, np.int32), ids.values.to_numpy(), _unpacked(starts, np.bool_), length, total
                )
                first = np.flatnonzero(new)
                counts = np.diff(np.r_[first, len(at)])
                columns = [np.arange(len(first), dtype=np.int32), head[first], tail[first], counts]
                found = pa.RecordBatch.from_arrays(
                    [pa.repeat(block, len(first)), *map(pa.array, columns)], ["block", "number", "head", "tail", "n"]
                )
                for start in range(0, len(first), _ROWS_AT_ONCE):
                    yield found.slice(start, _ROWS_AT_ONCE)

    return run


def _kept(length: int, total: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks in which the frequent phrases of ``length`` words, given by number, keep their positions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed, ids, starts, frequent in zip(*batch.columns):
                places, ids = _unpacked(packed, np.int32), ids.values.to_numpy()
                at, new, _, _ = _joined(places, ids, _unpacked(starts, np.bool_), length, total)
                stays = np.zeros(len(at) + 1, bool)
                stays[frequent.values.to_numpy()] = True
                starts = np.zeros(len(places), bool)
                starts[at[stays[np.cumsum(new) - 1]]] = True
                # Words outside of all these phrases are not needed any more.
                used = np.flatnonzero(np.convolve(starts, np.ones(length, np.int8))[: len(places)])
                left, numbers = np.unique(places[used], return_inverse=True)
                places = np.full(len(places), -1, np.int32)
                places[used] = numbers
                yield _block(block, places, ids[left], starts)

    return run


def _phrase_texts(found: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """(lang, phrase, words, a) of phrases named by ``head`` and ``tail``."""
    pairs = [F.expr(f"head DIV {total}"), F.expr(f"head % {total}"), F.expr(f"tail DIV {total}"), F.expr(f"tail % {total}")]
    ids = F.when(F.col("words") == 3, F.array(*pairs[:2], F.col("tail"))).otherwise(F.slice(F.array(*pairs), 1, F.col("words")))
    found = found.withColumn("ids", ids)
    for i in range(LONGEST):
        word = words.select(F.col("id").alias(f"id{i}"), F.col("phrase").alias(f"word{i}"), *(["lang"] if i == 0 else []))
        found = found.withColumn(f"id{i}", F.get("ids", F.lit(i))).join(word, f"id{i}", "inner" if i == 0 else "left")
    return found.select("lang", F.concat_ws(" ", *(f"word{i}" for i in range(LONGEST))).alias("phrase"), "words", "a")


def frequent_phrases(docs: DataFrame, min_count: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to four words that occur ``min_count`` times or more in a language.

    Returns (lang, phrase, words, a) and the words of each language, (lang, n).
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED)), F.col(text))
    kinds = "places binary, groups array<struct<lang:string,phrase:string,n:long>>"
    texts = stored(rows.mapInArrow(_read, kinds).withColumn("block", F.monotonically_increasing_id()), "words")
    words = texts.select("block", F.posexplode("groups").alias("number", "group")).select("block", "number", "group.*")
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "languages")
    frequent = words.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count)
    known = stored(numbered(frequent.withColumn("_all", F.lit(0)), ["_all"], "id").drop("_all"), "frequent-words")
    total = known.count() + 1
    if total**2 >= 1 << 63:
        raise ValueError("too many frequent words to name pairs of them by 64 bits")

    members = words.select("block", "number", "lang", "phrase").join(known.select("lang", "phrase", "id"), ["lang", "phrase"])
    members = members.groupBy("block").agg(F.collect_list("number").alias("numbers"), F.collect_list("id").alias("ids"))
    named = texts.select("block", "places").join(members, "block").select("block", "places", "numbers", "ids")
    blocks = stored(named.mapInArrow(_named, _BLOCK_SCHEMA), "occurrences")
    discard(texts)
    longer = []
    for length in range(2, LONGEST + 1):
        # A block has a phrase once at most, so the groups can be counted and kept in one shuffle.
        groups = blocks.mapInArrow(_counted(length, total), "block long, number int, head long, tail long, n long")
        count = F.sum("n").over(Window.partitionBy("head", "tail"))
        groups = stored(groups.withColumn("a", count).where(F.col("a") >= min_count).drop("n"), "frequent-groups")
        found = groups.groupBy("head", "tail").agg(F.max("a").alias("a")).withColumn("words", F.lit(length))
        longer.append(stored(found, "frequent-phrases"))
        done = [blocks, groups]
        if length < LONGEST:
            members = groups.groupBy("block").agg(F.collect_list("number").alias("frequent"))
            kept = blocks.join(members, "block").select(*_BLOCK_COLUMNS, "frequent")
            blocks = stored(kept.mapInArrow(_kept(length, total), _BLOCK_SCHEMA), "occurrences")
        discard(*done)
    phrases = _phrase_texts(reduce(DataFrame.union, longer), known, total)
    return phrases.union(known.select("lang", "phrase", F.lit(1), "a")), sizes


def collocations(
    docs: DataFrame, min_count: int = 30, top: int = 2000, cover: int = 80, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together.

    Texts are compared with A-Z in lower case. A phrase lies within a piece, which
    ends at ``. , ; : ! ?`` or a line break; its words are separated by spaces or tabs.
    A phrase with ``a`` occurrences is cut in two where that scores lowest:
    ``l`` and ``r`` are the occurrences of both parts and the score is 2,000,000 * a / (l + r),
    rounded down. Phrases inside a longer one that has ``cover`` percent of their
    occurrences or more are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    NULL texts are empty; rows without a language count as ``und``; repeated rows
    count as often as they occur. An empty table gives no rows.
    """
    found, sizes = frequent_phrases(docs, min_count, text, lang)
    found = stored(found, "phrases")
    phrases = found.where("words > 1").withColumn("parts", F.split("phrase", " ", -1))

    def part(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    # Every shorter phrase inside a longer one, with the most that one of these occurs.
    inner = F.sequence(F.lit(2), F.col("words") - 1)
    covered = (
        phrases.where("words > 2")
        .select("lang", "a", "words", "parts", F.explode(inner).alias("size"))
        .select("lang", "a", "parts", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
        .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    candidates = phrases.join(covered, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True))
    )
    cuts = candidates.select("lang", "phrase", "a", "words", "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    counts = found.select("lang", "phrase", "a")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (l + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
