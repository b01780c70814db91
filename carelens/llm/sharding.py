"""Weighted rendezvous hashing of records over shards.

Every shard draws a number from the record's key; the record goes to the shard
with the smallest draw after division by the shard's weight. A key's shard
depends on nothing but the key and the shards, and one more shard only takes
records into itself. Draws are column expressions in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.tables import numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of ``key`` among shards of the given positive weights.

    Shares follow the weights. A NULL key has a shard of its own drawing, like
    any other value.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    name = F.coalesce(key.cast("string"), F.lit("\0"))
    draws = []
    for shard, weight in enumerate(weights):
        # The upper 53 bits of the hash as a number strictly between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_records(
    docs: DataFrame,
    weights: Sequence[float],
    grown_weights: Sequence[float] | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Shard, place in the shard and size of every record.

    Returns one row per input row with ``key``, ``size`` (UTF-8 bytes of the
    text and 8 for the key), ``text_crc32``, ``shard``, ``slot`` (gapless from 0
    within the shard) and ``grown_shard``, the shard under ``grown_weights``
    (NULL if none are given). A NULL text counts as empty; rows with equal keys
    share a shard and have slots of their own; further columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        (rendezvous_shard(F.col(key), grown_weights) if grown_weights else F.lit(None).cast("int")).alias(
            "grown_shard"
        ),
    )
    return numbered(rows, ["shard"], "slot")
