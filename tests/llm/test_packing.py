"""Packing: exact tokens, whole sequences and little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from carelens.llm.packing import pack_documents, plan_patterns
from carelens.llm.queries import packed_documents
from carelens.llm.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts: dict, length: int) -> float:
    """Every id once and in order, sequences without gaps or overflow; returns the share of padding."""
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for key, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        assert at <= length
    return 1 - sum(r.length for r in rows) / length / len(sequences)


def test_all_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, tables, "documents").collect()}
    assert check(packed_documents(spark, tables).collect(), texts, 4096) < 0.02


def test_odd_texts(spark):
    texts = [None, "", " ", "It's a test\x1cwith\x1dcontrols \x85 and I'LL é ́x", "word " * 3000, "ÉCOLE №5 <|endoftext|>", "a\x00b"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    check(pack_documents(docs, definition, length=512).collect(), dict(enumerate(texts)), 512)
    repeated = pack_documents(docs.where("doc_id = 1").union(docs.where("doc_id = 1")), definition, length=512)
    assert sorted(r.offset for r in repeated.collect()) == [0, 1]
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_patterns_meet_demand_near_the_bound():
    rng = np.random.default_rng(1)
    for n in (1, 30, 100_000):
        demand = np.bincount(np.minimum(rng.gamma(2, 12, n).astype(int), 63), minlength=64)
        plan = plan_patterns(demand)
        assert (plan.counts @ plan.patterns == demand).all()
        assert (plan.patterns @ np.arange(1, 65) <= 64).all()
        bound = demand @ np.arange(1, 65) / 64
        assert plan.counts.sum() <= 1.01 * bound + 64
