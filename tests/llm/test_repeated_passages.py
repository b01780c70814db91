"""Repeated passages against a plain search for every run of words."""

from __future__ import annotations

import random

import pytest

import carelens.llm.repeated_passages as module
from carelens.llm.repeated_passages import repeated_passages, without_passages

SCHEMA = "doc_id long, text string, head string, n_words int"


def plain(texts: dict, length: int) -> dict[int, set[int]]:
    """The places of each document's words that lie in a run which occurs earlier."""
    seen, found = set(), {}
    for key in sorted(texts):
        words = (texts[key] or "").split()
        for at in range(len(words) - length + 1):
            run = tuple(words[at : at + length])
            if run in seen:
                found.setdefault(key, set()).update(range(at, at + length))
            seen.add(run)
    return found


def places(rows: list) -> dict[int, set[int]]:
    """The places of each document's words that lie in a passage."""
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    return found


@pytest.mark.parametrize("pairs", [16, 3, 1])
def test_same_as_plain_search(spark, monkeypatch, pairs):
    # Beginnings that more suffixes share are searched like those of very frequent passages.
    monkeypatch.setattr(module, "_ALL_PAIRS", pairs)
    rng = random.Random(5)

    def fresh(n: int) -> list[str]:
        return [f"é{rng.randrange(10**6)}" for _ in range(n)]

    shared = [fresh(n) for n in (12, 13, 20, 40, 11, 14, 15, 30, 12, 17, 25, 19)]
    texts = {}
    for key in range(30):
        parts = [fresh(rng.randrange(30)) for _ in range(4)]
        for part in parts[:3]:
            part.extend(rng.choice(shared)[rng.randrange(2) :])
        texts[key] = " \n".join(w for part in parts for w in part)
    texts |= {60: texts[3], 61: None, 62: "", 63: "same " * 20, 64: "a b c d e f g " * 6, 65: texts[4] + " end"}
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA).repartition(5)
    rows = repeated_passages(docs, min_words=12).collect()
    assert all(r.n_words >= 12 and r.earlier <= r.doc_id for r in rows)
    assert places(rows) == plain(texts, 12)


def test_frequent_words_in_varying_surroundings(spark):
    # 26 words are in all documents; what is before and after them varies, so
    # that 50 words are only shared with a few documents out of very many.
    rng = random.Random(8)
    core = [f"c{i}" for i in range(26)]
    before, after = ([[f"{side}{k}-{i}" for i in range(24)] for k in range(9)] for side in "ba")
    texts = {}
    for key in range(300):
        left, right = rng.randrange(6, 25), rng.randrange(6, 25)
        own = [[f"{side}{key}-{i}" for i in range(30)] for side in "xy"]
        parts = [own[0], rng.choice(before)[-left:], core, rng.choice(after)[:right], own[1]]
        texts[key] = " ".join(w for part in parts for w in part)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], SCHEMA).repartition(5)
    wanted = plain(texts, 50)
    assert len(wanted) > 50
    assert places(repeated_passages(docs).collect()) == wanted


def test_cutting_passages(spark):
    docs = spark.createDataFrame([(1, " a b\n c  d e", "x", 1), (2, None, "y", 2), (None, "a", "z", 3)], SCHEMA)
    passages = spark.createDataFrame([(1, 1, 2), (1, 4, 1), (2, 0, 1)], "doc_id long, first_word long, n_words long")
    rows = sorted(map(tuple, without_passages(docs, passages).collect()), key=str)
    assert rows == sorted([(1, " a d ", "x", 1), (2, None, "y", 2), (None, "a", "z", 3)], key=str)
    assert repeated_passages(docs.limit(0)).count() == 0
