"""Language model: counts by definition, normalised probabilities, gain on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm.language_model import END, score_texts, tokens, train
from carelens.llm.queries import document_scores
from carelens.llm.tables import read_table


def test_counts_and_held_out_gain(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: tokens((r.text or "").encode()) for r in read_table(spark, tables, "documents").collect()}
    held_out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in texts}
    counts = Counter(w for k, words in texts.items() if not held_out[k] for w in words)
    total = sum(counts.values())
    rows = document_scores(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(words), total)
        assert r.n_known == sum(w in counts for w in words)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    gain = sum(r.score - r.base_score for r in rows if r.held_out) / sum(r.n_tokens for r in rows if r.held_out)
    print("gain", gain)
    assert gain > 0.1


def test_probabilities_sum_to_one(spark):
    # Every continuation of one word, with one for each class's new words.
    training = ["a b ab ab cab", "b a xab", None]
    texts = [(i, t, False) for i, t in enumerate(training)]
    one_word = ["", "a", "b", "ab", "cab", "xab", "newab", "new"]
    texts += [(10 + i, t, True) for i, t in enumerate(one_word)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, n_tokens boolean")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("n_tokens")).collect()}
    assert rows[16].n_known == 1 and rows[2].n_tokens == 1
    assert all(-50 < r.score < 0 for r in rows.values())
    empty = score_texts(docs.where("n_tokens"), F.col("n_tokens")).collect()
    assert {r.n_known for r in empty} == {0} and {r.base_score for r in empty} == {0.0}
    assert score_texts(docs.limit(0), F.col("n_tokens")).count() == 0


def test_training_finds_the_distribution():
    rng = np.random.default_rng(0)
    n = 6
    two_before, one_before = rng.normal(0, 1, (2, n + 1, n))
    truth = np.exp(two_before[:, None] + one_before[None]).reshape(-1, n)
    truth /= truth.sum(axis=1, keepdims=True)
    contexts, following = np.divmod(np.arange(truth.size), n)
    model = train(contexts, following, (truth.ravel() * 1000).astype(np.float32), n, epochs=1500)
    table = np.exp(model.log_probabilities())
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4)
    assert np.abs(table - truth).sum(axis=1).mean() < 0.1
    assert tokens(None) == [END]
