"""Document fingerprints by consistent weighted sampling.

A document is its words, weighted by how often they occur. For each slot of a
fingerprint every word draws two gamma numbers and a uniform one, which depend
on the word and the slot only. From these and its weight follows a step and a
rank, and the word of the lowest rank takes the slot. Two documents agree in a
slot with the probability of their generalised Jaccard similarity, the sum of
the smaller weights over the sum of the larger ones.

Everything is a column expression. Words are counted within the row, and only
the lowest rank of each slot is kept while going through them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.tables import stored

SLOTS = 64
#: Gamma numbers are drawn from this many equally likely values.
_DRAWS = 4096


def _gamma_values() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2, whose mass above x is (1 + x) / exp(x)."""
    above = 1 - (np.arange(_DRAWS) + 0.5) / _DRAWS
    low, high = np.zeros(_DRAWS), np.full(_DRAWS, 100.0)
    for _ in range(80):
        middle = (low + high) / 2
        right = (1 + middle) * np.exp(-middle) > above
        low, high = np.where(right, middle, low), np.where(right, high, middle)
    return low


def _weighted_words(text: Column) -> tuple[Column, Column, Column]:
    """Steps from a text to its distinct words' hashes with counts.

    Sorted hashes (``_words``), the ends of the runs of equal ones (``_ends``),
    and the runs. Each needs the one before as a column.
    """
    words = F.sort_array(F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.xxhash64(w)))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("_words")),
        lambda i: ~F.get("_words", i).eqNullSafe(F.get("_words", i - 1)),
    )
    runs = F.transform(
        "_ends",
        lambda end, i: F.struct(
            F.get("_words", end - 1).alias("word"),
            (end - F.when(i == 0, 0).otherwise(F.get("_ends", i - 1))).alias("n"),
        ),
    )
    return words, ends, runs


def with_fingerprints(texts: DataFrame, groups: list[str], text: str = "text") -> DataFrame:
    """``groups`` and the ``fingerprint`` of the text of each group, which must have one row.

    A fingerprint is 4 hex digits for each slot. If ``texts`` is partitioned by
    some of ``groups`` already, nothing is shuffled.
    """
    words, ends, runs = _weighted_words(F.col(text))
    rows = (
        texts.withColumn("_words", words)
        .withColumn("_ends", ends)
        .select(*groups, F.explode(runs).alias("_run"))
        .select(*groups, F.col("_run.word").alias("_word"), F.log(F.col("_run.n").cast("double")).alias("_log"))
    )
    # As scalar subqueries, the values stand once in the plan and not in every rank.
    gamma = _gamma_values()
    values = texts.sparkSession.createDataFrame(
        [(gamma.tolist(), np.log(gamma).tolist())], "steps array<double>, logs array<double>"
    )
    values = stored(values, "gamma-values")
    steps, logs = values.select("steps").scalar(), values.select("logs").scalar()
    ranks = []
    for slot in range(SLOTS):
        draw = F.xxhash64("_word", F.lit(slot))
        step = F.get(steps, draw.bitwiseAND(F.lit(_DRAWS - 1)).cast("int"))
        log_gamma = F.get(logs, F.shiftrightunsigned(draw, 12).bitwiseAND(F.lit(_DRAWS - 1)).cast("int"))
        part = F.shiftrightunsigned(draw, 24).cast("double") / F.lit(2.0**40)
        rank = log_gamma - step * (F.floor(F.col("_log") / step + part) - part + 1)
        ranks.append(F.min(rank).alias(f"_{slot}"))
    digits = [
        F.lpad(F.lower(F.hex(F.xxhash64(f"_{slot}").bitwiseAND(F.lit(0xFFFF)))), 4, "0") for slot in range(SLOTS)
    ]
    return rows.groupBy(*groups).agg(*ranks).select(*groups, F.concat(*digits).alias("fingerprint"))


def likeness(one: str, other: str) -> Column:
    """The share of slots in which two fingerprint columns agree."""
    same = [
        (F.substring(one, 4 * i + 1, 4) == F.substring(other, 4 * i + 1, 4)).cast("int") for i in range(SLOTS)
    ]
    total = same[0]
    for s in same[1:]:
        total = total + s
    return total / F.lit(float(SLOTS))


def next_keys(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` with ``next_key``, the next larger value of ``key``; the smallest follows the largest.

    Values are sorted over the cluster in ranges. Only one row per range is
    looked at together. ``key`` must be unique and not NULL.
    """
    rows = stored(
        keys.repartitionByRange(key).sortWithinPartitions(key).withColumn("_range", F.spark_partition_id()), "ordered"
    )
    ranges = rows.groupBy("_range").agg(F.min(key).alias("_first"))
    over = Window.orderBy("_range")
    lowest = F.min("_first").over(over.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    after = ranges.select("_range", F.coalesce(F.lead("_first").over(over), lowest).alias("_after"))
    return (
        rows.withColumn("next_key", F.lead(key).over(Window.partitionBy("_range").orderBy(key)))
        .join(after, "_range")
        .withColumn("next_key", F.coalesce("next_key", "_after"))
        .drop("_range", "_after")
    )


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints tell an edited text from another one, for every document.

    The edited text has its last quarter of characters replaced by as many from
    the start of the next document by ``key`` (or all it has).

    Returns one row per key: ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint
    to the edited text's (``near_edited``) and to the next document's
    (``near_next``). A NULL text counts as empty. Rows that share a key are one
    document with the smallest of their texts; rows without a key have no place
    in the order and are left out.
    """
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.where(F.col("doc").isNotNull()).groupBy("doc").agg(F.min("text").alias("text"))
    sizes = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc is not null")
    sizes = sizes.groupBy("doc").agg(F.min("text").alias("text")).select("doc", F.length("text").alias("n_chars"))
    order = stored(next_keys(sizes, "doc"), "next-documents")
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    starts = (
        order.select(F.col("doc").alias("before"), F.col("next_key").alias("doc"), quarter.alias("quarter"))
        .join(rows, "doc")
        .select(F.col("before").alias("doc"), F.col("doc").alias("next_key"), "quarter", F.expr("left(text, quarter)").alias("start"))
    )
    n_chars = F.length("text")
    edited = F.concat(F.expr("left(text, length(text) - quarter)"), "start")
    pairs = rows.join(starts, "doc").select(
        "doc", "next_key", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    both = pairs.withColumn("sha256", F.sha2("edited", 256)).select(
        "doc", "next_key", "n_chars", "sha256", F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    found = with_fingerprints(both, ["doc", "next_key", "n_chars", "sha256", "version"])
    of = {v: F.max(F.when(F.col("version") == v, F.col("fingerprint"))) for v in (0, 1)}
    found = found.groupBy("doc", "next_key", "n_chars", "sha256").agg(
        of[0].alias("fingerprint"), of[1].alias("edited_fingerprint")
    )
    found = stored(found, "fingerprints")
    following = found.select(F.col("doc").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(following, "next_key").select(
        F.col("doc").alias(key),
        "n_chars",
        F.col("sha256").alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
