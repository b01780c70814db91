"""Fingerprints: agreement against exact similarity, edited texts and odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from carelens.llm.queries import document_fingerprints
from carelens.llm.tables import read_table
from carelens.llm.weighted_fingerprints import edited_fingerprints, with_fingerprints


def similarity(one: str, other: str) -> float:
    """Generalised Jaccard similarity of word counts."""
    a, b = Counter(one.lower().split()), Counter(other.lower().split())
    return sum((a & b).values()) / sum((a | b).values())


def test_agreement_is_generalised_jaccard_similarity(spark):
    rng = random.Random(4)
    pairs = []
    for i in range(200):
        # Words of its own make each pair an independent draw.
        words = [f"{c}{i}" for c in "abcdefghijklmnopq"]
        pairs.append([" ".join(rng.choices(words, range(1, 18), k=rng.randint(5, 90))) for _ in range(2)])
    rows = [(i, k, text) for i, pair in enumerate(pairs) for k, text in enumerate(pair)]
    found = with_fingerprints(spark.createDataFrame(rows, "doc long, version int, text string"), ["doc", "version"])
    prints = {(r.doc, r.version): r.fingerprint for r in found.collect()}
    errors = []
    for i, pair in enumerate(pairs):
        one, other = prints[i, 0], prints[i, 1]
        same = sum(one[k : k + 4] == other[k : k + 4] for k in range(0, 256, 4)) / 64
        errors.append(same - similarity(*pair))
    assert abs(sum(errors) / len(errors)) < 0.015
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.08


def test_all_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in read_table(spark, tables, "documents").collect()}
    order = sorted(texts)
    following = dict(zip(order, [*order[1:], order[0]]))
    rows = document_fingerprints(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == order
    for r in rows:
        text, n = texts[r.doc_id], len(texts[r.doc_id]) // 4
        edited = text[: len(text) - n] + texts[following[r.doc_id]][:n]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r.near_edited - similarity(text, edited)) < 0.3
    assert sum(r.near_edited for r in rows) > 2 * sum(r.near_next for r in rows)


def test_odd_rows(spark):
    texts = [(3, "a b"), (3, "a a b"), (1, None), (7, ""), (None, "x"), (5, "é")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, quarter string")
    rows = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    assert {k: r.n_chars for k, r in rows.items()} == {1: 0, 3: 5, 5: 1, 7: 0}
    assert rows[1].fingerprint == rows[7].fingerprint and rows[7].near_next == 1
    single = edited_fingerprints(docs.where("doc_id = 5")).collect()
    assert [(r.near_edited, r.near_next) for r in single] == [(1, 1)]
    assert edited_fingerprints(docs.limit(0)).count() == 0
