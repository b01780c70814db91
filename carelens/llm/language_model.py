"""A log-bilinear language model of a corpus, trained by noise-contrastive estimation.

The model predicts the next word from the two words before it, in two steps: its
class, then the word in the class. The most frequent words are classes of their
own, the others share one with the words of the same ending.

Classes are predicted from classes. Spark counts class triples over all training
texts; the number of possible triples is fixed, so fitting them takes the same
time for a corpus of any size. In a class, every frequent word has vectors of its
own, which Spark tasks train over all training texts (see ``word_vectors``). They
change the words' shares by count. Rare words of a class have vectors in common
and follow their smoothed counts. Both steps are normalised, and so is the whole
vocabulary, with room for a word that was never seen.

Word counts are exact and never leave the cluster as a whole: only words above a
fixed share of all tokens, whose number that share bounds, are held in memory;
the others' counts are joined.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm import word_vectors
from carelens.llm.tables import stored
from carelens.llm.word_vectors import ClassShares

#: Closes every text. No word contains a space.
END = b" "
WORD_CLASSES, ENDING_CLASSES = 96, 95
#: Words with at least this share of all tokens are held in memory; there are at most 1 / share.
FREQUENT_SHARE = 2.0**-17
_FLUSH = 500_000


def tokens(text: bytes | None) -> list[bytes]:
    """The words between ASCII white space, with A-Z in lower case, and the end."""
    words = text.lower().split() if text else []
    words.append(END)
    return words


class _Entries(dict):
    """The entry of a frequent word, or of the class that other words' endings share."""

    def __init__(self, words: list[bytes], endings: dict[bytes, int], other: int):
        super().__init__(zip(words, range(len(words))))
        self._endings, self._other = endings, other

    def __missing__(self, word: bytes) -> int:
        return self._endings.get(word[-2:], self._other)


@dataclass(frozen=True)
class Classes:
    """Frequent words, endings, and for each entry its class and two logarithms of counts.

    Entries are the frequent words followed by the shared classes. ``log_count``
    is the word's own, ``log_share`` that of its share in its class, both to base
    10; entries of shared classes lack the word's count. ``shares`` are those of
    all entries in their classes.
    """

    words: list[bytes]
    endings: list[bytes]
    n: int
    classes: np.ndarray
    log_count: np.ndarray
    log_share: np.ndarray
    shares: ClassShares

    def entries(self) -> _Entries:
        first = len(self.words)
        endings = {e: first + i for i, e in enumerate(self.endings)}
        return _Entries(self.words, endings, first + len(self.endings))

    def numbers(self) -> Callable[[bytes | None], np.ndarray]:
        """The function from a text to the entries of its tokens."""
        lookup = self.entries().__getitem__

        def numbered(text: bytes | None) -> np.ndarray:
            words = tokens(text)
            return np.fromiter(map(lookup, words), np.int64, len(words))

        return numbered


@dataclass(frozen=True)
class LogBilinearModel:
    """Word vectors of the context, a matrix for each place in it, and vectors and biases of what is predicted."""

    context: np.ndarray
    places: np.ndarray
    predicted: np.ndarray
    bias: np.ndarray = field(repr=False)

    def hidden(self, contexts: np.ndarray) -> np.ndarray:
        """The predicted vectors after contexts, which are numbered by both classes."""
        n = len(self.context)
        return self.context[contexts // n] @ self.places[0] + self.context[contexts % n] @ self.places[1]

    def log_probabilities(self) -> np.ndarray:
        """Natural logarithms for each class after each context, normalised, in batches of matrix products."""
        n = len(self.context)
        table = np.empty((n * n, len(self.bias)), np.float32)
        for at in range(0, n * n, 4096):
            part = self.hidden(np.arange(at, min(n * n, at + 4096))) @ self.predicted.T + self.bias
            part -= part.max(axis=1, keepdims=True)
            table[at : at + 4096] = part - np.log(np.exp(part).sum(axis=1, keepdims=True))
        return table


def train(
    contexts: np.ndarray, following: np.ndarray, counts: np.ndarray, n: int,
    size: int = 24, noise: float = 10.0, epochs: int = 40, seed: int = 1,
) -> LogBilinearModel:
    """Fit a model of ``n`` classes to counted triples by noise-contrastive estimation.

    True next classes are told from ``noise`` times as many drawn by frequency.
    As the triples are counted, the noise is summed up instead of drawn.
    """
    rng = np.random.default_rng(seed)
    shapes = [(n + 1, size), (2, size, size), (n, size), (n,)]
    weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    share = np.bincount(following, counts, n) + 0.5
    share /= share.sum()
    weights[3][:] = np.log(share)
    model = LogBilinearModel(*weights)
    known, rows = np.unique(contexts, return_inverse=True)
    order = np.argsort(rows, kind="stable")
    rows, following, counts = rows[order], following[order], counts[order]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    batches = np.array_split(rng.permutation(len(known)), max(1, len(known) // 2048)) if len(known) else []
    first = np.searchsorted(rows, np.arange(len(known) + 1))
    log_noise = np.log(noise * share).astype(np.float32)
    for step in range(1, epochs * len(batches) + 1):
        batch = batches[step % len(batches)]
        lengths = first[batch + 1] - first[batch]
        cells = np.repeat(first[batch] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        seen = np.zeros((len(batch), n), np.float32)
        seen[np.repeat(np.arange(len(batch)), lengths), following[cells]] = counts[cells]
        total = seen.sum(axis=1, keepdims=True)
        hidden = model.hidden(known[batch])
        real = 1 / (1 + np.exp(np.clip(log_noise - hidden @ model.predicted.T - model.bias, -30, 30)))
        slope = (seen * (1 - real) - total * noise * share.astype(np.float32) * real) / total.sum()
        back = slope @ model.predicted
        gradients = [np.zeros_like(weights[0]), np.empty_like(weights[1]), slope.T @ hidden, slope.sum(axis=0)]
        for place, ids in enumerate((known[batch] // (n + 1), known[batch] % (n + 1))):
            gradients[1][place] = model.context[ids].T @ back
            np.add.at(gradients[0], ids, back @ model.places[place].T)
        rate = 0.03 * (1 - step / (epochs * len(batches) + 1))
        for weight, gradient, (mean, square) in zip(weights, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            scale = np.sqrt(square / (1 - 0.99**step)) + 1e-8
            weight += rate * mean / (1 - 0.9**step) / scale
    return model


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over the binary column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in itertools.chain(batches, [None]):
            for text in batch.column(0).to_pylist() if batch else ():
                counts.update(tokens(text))
                if len(counts) > _FLUSH:
                    yield _batch(counts)
                    counts.clear()
        yield _batch(counts)

    def _batch(counts: Counter[bytes]) -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _classes(counted: DataFrame, n_tokens: int) -> Classes:
    """Classes by frequency and ending; all lists that come to the driver have fixed bounds."""
    frequent = counted.where((F.col("n") >= max(1.0, n_tokens * FREQUENT_SHARE)) | (F.col("word") == END)).collect()
    frequent = sorted(frequent, key=lambda r: (-r.n, r.word))
    words, counts = [bytes(r.word) for r in frequent], np.array([r.n for r in frequent], float)
    # The end is always a class of its own.
    own = [*dict.fromkeys([END, *words[:WORD_CLASSES]])][:WORD_CLASSES] if words else []
    ending = F.when(F.length("word") > 2, F.substring("word", -2, 2)).otherwise(F.col("word"))
    shared = counted.where(~F.col("word").isin(own)) if own else counted
    shared = shared.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 0.5).alias("n"))
    total = shared.agg(F.sum("n")).first()[0] or 0.0
    top = shared.orderBy(F.desc("n"), "ending").limit(ENDING_CLASSES).collect()
    endings = [bytes(r.ending) for r in top]
    # Each shared class has room for half an occurrence of a new word.
    sizes = np.array([*(r.n for r in top), total - sum(r.n for r in top)]) + 0.5
    class_of = {w: i for i, w in enumerate(own)}
    by_ending = {e: len(own) + i for i, e in enumerate(endings)}
    other = len(own) + len(endings)
    classes = [class_of.get(w, by_ending.get(w[-2:], other)) for w in words]
    log_count = np.log10(counts + 0.5)
    log_share = [0.0 if w in class_of else c - np.log10(sizes[k - len(own)]) for w, c, k in zip(words, log_count, classes)]
    entry_classes = np.array([*classes, *range(len(own), other + 1)], np.int64)
    held = np.bincount(np.array(classes, np.int64), counts + 0.5, other + 1)
    sizes_of_all = np.r_[held[: len(own)], sizes]
    masses = np.r_[counts + 0.5, np.maximum(sizes - held[len(own) :], 0.5)]
    return Classes(
        words, endings, other + 1,
        entry_classes,
        np.r_[log_count, np.zeros(len(sizes))],
        np.r_[log_share, -np.log10(sizes)],
        ClassShares(entry_classes.astype(np.int16), masses / sizes_of_all[entry_classes]),
    )


def _contexts(classes: np.ndarray, n: int) -> np.ndarray:
    """The number of the two classes before each place; ``n`` stands before the text."""
    before = np.r_[n, n, classes[:-1]]
    return before[:-1] * (n + 1) + before[1:]


def _triples(texts: DataFrame, classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts, next classes and counts over the binary column ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        numbered = known.numbers()
        for batch in batches:
            codes = []
            for text in batch.column(0).to_pylist():
                here = known.classes[numbered(text)]
                codes.append(_contexts(here, known.n) * known.n + here)
            found, n = np.unique(np.concatenate(codes or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], ["code", "n"])

    counted = texts.select("text").mapInArrow(run, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes = counted["code"].to_numpy().astype(np.int64)
    return codes // classes.n, codes % classes.n, counted["n"].to_numpy().astype(np.float32)


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities of all texts under a model of those that are not held out.

    Returns one row per input row: ``key``, ``held_out``, ``n_tokens`` (words
    and the end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and
    ``score`` (that by the model). A NULL text is an empty one and has an end.
    Rows may repeat and lack keys. Without training texts all scores are those of
    words never seen.
    """
    rows = docs.select(
        F.col(key).alias("doc"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).cast("binary").alias("text"),
    )
    training = rows.where(~F.col("held_out"))
    counted = stored(_word_counts(training), "word-counts")
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    classes = _classes(counted, n_tokens)
    model = train(*_triples(training, classes), classes.n)
    spark_context = docs.sparkSession.sparkContext
    held = spark_context.broadcast(classes)
    vectors = word_vectors.train(training, lambda: held.value.numbers(), classes.shares)
    shared = spark_context.broadcast((classes, model, vectors))
    kind = docs.schema[key].dataType.simpleString()
    columns = ["row", "doc", "held_out", "word", "n", "n_tokens", "base", "model"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, bilinear, of_words = shared.value
        table = bilinear.log_probabilities() / np.float32(np.log(10))
        lookup, n_frequent = known.entries().__getitem__, len(known.words)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                owners, rare, times, sums, numbered = [], [], [], [], []
                for i, body in enumerate(batch.column(3).to_pylist()):
                    words = tokens(body)
                    entries = np.fromiter(map(lookup, words), np.int64, len(words))
                    numbered.append(entries.astype(np.int32))
                    here = known.classes[entries]
                    scored = table[_contexts(here, known.n), here].sum(dtype=float) + known.log_share[entries].sum()
                    unheld = entries >= n_frequent
                    found = Counter(itertools.compress(words, unheld.tolist()))
                    owners += [i] * len(found)
                    rare += found.keys()
                    times += found.values()
                    sums.append((len(words), int(len(words) - unheld.sum()), known.log_count[entries].sum(), scored))
                # Rows of rare words, then one row of sums for each text, with a name that is no word.
                n = len(rare)
                names = [b" %d" % r for r in batch.column(0).to_pylist()]
                lengths, n_held, base, scored = (list(c) for c in zip(*sums))
                factors = word_vectors.text_factors(known.shares, of_words, numbered) / np.log(10)
                scored = (factors + scored).tolist()
                take = pa.array([*owners, *range(batch.num_rows)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(take),
                        pa.concat_arrays([pa.nulls(n, batch.column(1).type), batch.column(1)]),
                        pa.concat_arrays([pa.nulls(n, pa.bool_()), batch.column(2)]),
                        pa.array(rare + names, pa.binary()),
                        pa.array(times + n_held, pa.int64()),
                        *(pa.array([None] * n + c, t) for c, t in ((lengths, pa.int64()), (base, pa.float64()), (scored, pa.float64()))),
                    ],
                    columns,
                )

    marked = rows.select(F.monotonically_increasing_id().alias("row"), "doc", "held_out", "text")
    parts = marked.mapInArrow(
        run, f"row long, doc {kind}, held_out boolean, word binary, n long, n_tokens long, base double, model double"
    )
    vocabulary = counted.select("word", F.col("n").alias("count"))
    rare = F.col("n_tokens").isNull()
    log_count = F.when(rare, F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).otherwise(0.0)
    known_here = F.when(~rare | F.col("count").isNotNull(), F.col("n")).otherwise(0)
    sums = (
        parts.join(vocabulary, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc").alias(key),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(known_here).alias("n_known"),
            F.sum(log_count).alias("rare"),
            F.sum("base").alias("base"),
            F.sum("model").alias("model"),
        )
    )
    per_token = float(np.log10(n_tokens + 0.5 * (n_words + 1)))
    return sums.select(
        key,
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("model") + F.col("rare")).alias("score"),
    )
