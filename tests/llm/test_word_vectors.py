"""Word vectors: factors against their definition, and a gain from the words before."""

from __future__ import annotations

import numpy as np

from carelens.llm import word_vectors
from carelens.llm.word_vectors import ClassShares, log_factors, text_factors, train

SHARES = ClassShares(np.array([1, 0, 1, 2, 1], np.int16), np.array([0.5, 1.0, 0.25, 1.0, 0.25]))


def plain_log_factor(vectors, two, one, word):
    """A word's factor by its definition: exp(hidden . word), over the mean of its class."""
    score = np.exp((vectors[0][two] + vectors[1][one]) @ vectors[2][:-1].T)
    same = SHARES.classes == SHARES.classes[word]
    return np.log(score[word] / (score * SHARES.shares)[same].sum())


def test_factors_equal_their_definition_in_blocks_of_any_size(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 1, (3, 6, word_vectors.SIZE)).astype(np.float32)
    texts = [rng.integers(0, 5, n) for n in (1, 700, 2, 30)]
    padded = [[5, 5, *t] for t in texts]
    expected = [sum(plain_log_factor(vectors, *t[i : i + 3]) for i in range(len(t) - 2)) for t in padded]
    assert np.allclose(text_factors(SHARES, vectors, texts), expected, rtol=1e-3, atol=1e-3)
    monkeypatch.setattr(word_vectors, "_HELD", 5)
    monkeypatch.setattr(word_vectors, "_CELLS", 7)
    assert np.allclose(text_factors(SHARES, vectors, texts), expected, rtol=1e-3, atol=1e-3)
    assert len(text_factors(SHARES, vectors, [])) == 0
    # All words of a class together keep its probability.
    factors = np.exp(log_factors(SHARES, vectors, np.full((2, 3), 3), np.array([0, 2, 4])))
    assert np.isclose(factors @ SHARES.shares[[0, 2, 4]], 1, atol=1e-5)


def test_training_learns_which_word_follows(spark, monkeypatch):
    # Few texts, so they are learned from in small batches.
    monkeypatch.setattr(word_vectors, "_BATCH", 256)
    # Word 2 follows word 1, and word 4 follows word 3; word 0 stands anywhere.
    rng = np.random.default_rng(1)
    pairs = [[(1, 2), (3, 4), (1, 0), (3, 0)][i] for i in rng.integers(0, 4, 40_000)]
    texts = [bytes(w for pair in pairs[at : at + 100] for w in pair) for at in range(0, len(pairs), 100)]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text binary").repartition(3)
    vectors = train(docs, lambda: lambda text: np.frombuffer(text or b"\0", np.uint8).astype(np.int64), SHARES, passes=2)
    after_one, after_three = (
        np.exp([log_factors(SHARES, vectors, np.array([[0], [one]]), np.array([w]))[0] for w in (2, 4)]) for one in (1, 3)
    )
    assert after_one[0] > 1.5 > 0.3 > after_one[1]
    assert after_three[1] > 1.5 > 0.3 > after_three[0]
    untrained = train(docs.limit(0), lambda: lambda text: np.zeros(1, np.int64), SHARES)
    assert log_factors(SHARES, untrained, np.array([[0], [1]]), np.array([2]))[0] == 0
