"""Rendezvous sharding: stability, shares, slots and odd rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from carelens.llm.queries import shard_documents
from carelens.llm.sharding import shard_records

SCHEMA = "doc_id long, text string, shard string"


def test_more_shards_only_take_rows_in(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'x' as text")
    rows = shard_records(docs, [1.0] * 7, [1.0] * 8).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {7}
    assert 250 < len(moved) < 500


def test_shares_follow_weights(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "'x' as text")
    shares = Counter(r.shard for r in shard_records(docs, [1.0, 3.0]).collect())
    assert abs(shares[1] / 8000 - 0.75) < 0.03


def test_odd_rows(spark):
    texts = [(1, "añb", "s"), (1, "añb", "s"), (2, None, None), (None, "", "s"), (None, None, "s")]
    rows = shard_records(spark.createDataFrame(texts, SCHEMA), [1.0] * 3).collect()
    assert sorted(r["size"] for r in rows) == [8, 8, 8, 12, 12]
    assert {r.text_crc32 for r in rows if r.doc_id == 1} == {zlib.crc32("añb".encode())}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_records(spark.createDataFrame([], SCHEMA), [1.0] * 3).count() == 0


def test_query_covers_the_table(spark, data_root):
    rows = shard_documents(spark, f"{data_root}/sf0.001").collect()
    assert len({r.doc_id for r in rows}) == len(rows) == 200
