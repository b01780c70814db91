"""Benchmark items found in training documents through a positional index.

The index lists, for a word, the documents and positions where it occurs. Only
lists that can decide something are stored: of each window of an item, those of
its two rarest words in the corpus. Shifted by the words' places in the item,
both lists must name the same alignment of document and item for an exact match.
For a match by proximity they must only name the same area of the document, as
words may be added, left out or exchanged between them. Few alignments and areas
are left, and on those the words themselves are compared.

Everything is a column expression; a word's list is spread over documents and
never gathered, and whether a side of a join is broadcast follows from the
stored size of that side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.tables import stored

# Words are runs of ASCII letters and digits and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split(text: Column) -> Column:
    """Words, with an empty string before or after them where text begins or ends with a separator."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def positions(docs: DataFrame, terms: DataFrame, key: str, text: str) -> DataFrame:
    """The index's lists for ``terms`` (column ``term``): rows of document, place and the terms' columns."""
    return (
        docs.select(F.col(key).alias("doc"), F.posexplode(_split(F.col(text))).alias("place", "word"))
        # Lower case in all scripts, word by word as for the items, so that equal words share a term.
        .select("doc", "place", F.lower("word").alias("term"))
        .join(terms, "term")
    )


def _rarest_terms(items: DataFrame, docs: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """(term, item, at, alone, pairs): the places whose lists decide on the items' windows.

    ``pairs`` numbers the pairs of rarest words that a place belongs to. Windows with a word that no document has are left out.
    """
    words = items.select("item", F.posexplode("words").alias("at", "word")).withColumn("term", F.lower("word"))
    terms = stored(words.select("term").distinct(), "item-terms")
    counts = positions(docs, terms, key, text).groupBy("term").agg(F.count("*").alias("n"))
    ranked = (
        words.join(counts, "term", "left")
        .groupBy("item")
        .agg(F.array_sort(F.collect_list(F.struct("at", "n", "term"))).alias("places"))
        .withColumn("length", F.least(F.lit(window), F.size("places")))
    )

    def rarest(start: Column) -> Column:
        here = F.slice("places", start + 1, F.col("length"))
        by_count = F.array_sort(
            F.transform(here, lambda p: F.struct(p["n"].alias("n"), p["at"].alias("at"), p["term"].alias("term")))
        )
        return F.when(F.exists(here, lambda p: p["n"].isNull()), F.array_repeat(by_count[0], 0)).otherwise(
            F.slice(by_count, 1, 2)
        )

    starts = F.sequence(F.lit(0), F.size("places") - F.col("length"))
    chosen = F.posexplode(F.array_distinct(F.transform(starts, rarest))).alias("pair", "rarest")
    return (
        ranked.select("item", (F.size("places") == 1).alias("alone"), chosen)
        .select("item", "alone", "pair", F.explode("rarest").alias("place"))
        .groupBy(F.col("place.term").alias("term"), "item", F.col("place.at").alias("at"), "alone")
        .agg(F.collect_list("pair").alias("pairs"))
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 5,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """What each document has in common with the items.

    Words are compared with A-Z in lower case. A window is ``window``
    consecutive words of an item, or all words of a shorter item.

    Returns one row per input row: ``record`` (the whole input row), ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``item_ids`` (sorted
    texts of the ids of items with an occurring window) and ``near_item_ids``
    (items with a window whose words all occur, in any order, in a stretch of the
    document that is ``slop`` words longer on either side than the window). NULL texts have no words.
    An item without an id is named by the empty string; items may repeat.
    """
    items = items.select(
        F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item_id"),
        F.array_remove(_split(_ascii_lower(F.col(item_text))), "").alias("words"),
    )
    items = items.where(F.size("words") > 0).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    index = stored(_rarest_terms(items, docs, window, key, text), "item-places")
    # Two neighbouring areas together hold any stretch that begins in the first one.
    reach = window + 2 * slop
    area = F.floor(F.col("place") / reach).cast("int")

    def group(pair: Column, at: Column) -> Column:
        return F.struct(pair.cast("int").alias("pair"), at.cast("int").alias("at"))

    groups = F.concat(
        F.array(group(F.lit(None), F.col("place") - F.col("at"))),
        F.transform("pairs", lambda pair: group(pair, area)),
        F.transform(F.when(area > 0, F.col("pairs")).otherwise(F.array().cast("array<int>")), lambda pair: group(pair, area - 1)),
    )
    aligned = (
        positions(docs, index, key, text)
        .select("doc", "item", "at", "alone", F.explode(groups).alias("group"))
        .groupBy("doc", "item", F.col("group.pair").alias("pair"), F.col("group.at").alias("place"))
        .agg(F.min("at").alias("low"), F.max("at").alias("high"), F.first("alone").alias("alone"))
        .where(F.col("alone") | (F.col("low") < F.col("high")))
        .select("doc", "item", F.col("pair").isNotNull().alias("by_area"), "place")
        .distinct()
    )
    aligned = (
        aligned.join(items, "item").groupBy("doc").agg(F.collect_list(F.struct("item_id", "words", "by_area", "place")).alias("c"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))
    rows = rows.join(aligned, F.col("record")[key].eqNullSafe(F.col("doc")), "left")
    body = F.coalesce(F.col("record")[text], F.lit(""))
    rows = rows.select(
        "record",
        F.coalesce("c", F.array().cast(aligned.schema["c"].dataType)).alias("c"),
        # Case only matters where there is something to compare.
        _split(F.when(F.col("c").isNull(), body).otherwise(_ascii_lower(body))).alias("words"),
    )

    def compare(c: Column) -> Column:
        length = F.least(F.lit(window), F.size(c["words"]))
        starts = F.sequence(F.lit(0), F.size(c["words"]) - length)

        def exact(s: Column) -> Column:
            return (s + c["place"] >= 0) & (F.slice("words", s + c["place"] + 1, length) == F.slice(c["words"], s + 1, length))

        def close(s: Column) -> Column:
            wanted = F.slice(c["words"], s + 1, length)

            def within(first: Column, n: Column) -> Column:
                return F.size(F.array_except(wanted, F.slice("words", first + 1, n))) == 0

            first = c["place"] * reach
            stretches = F.sequence(first, first + reach - 1)
            return within(first, F.lit(2 * reach)) & F.exists(stretches, lambda at: within(at, length + 2 * slop))

        hits = F.transform(
            F.filter(starts, lambda s: ~c["by_area"] & exact(s)),
            lambda s: F.sequence(s + c["place"], s + c["place"] + length - 1),
        )
        near = c["by_area"] & F.exists(starts, close)
        return F.struct(c["item_id"].alias("item_id"), F.flatten(hits).alias("hits"), near.alias("near"))

    rows = rows.select("record", "words", F.transform("c", compare).alias("found"))
    exact = F.filter("found", lambda f: F.size(f["hits"]) > 0)
    ids = F.array_sort(F.array_distinct(F.transform(exact, lambda f: f["item_id"])))
    near = F.array_distinct(F.transform(F.filter("found", lambda f: f["near"]), lambda f: f["item_id"]))
    return rows.select(
        "record",
        F.size(F.array_remove("words", "")).cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.transform("found", lambda f: f["hits"])))).cast("long").alias("n_hit"),
        ids.alias("item_ids"),
        F.array_sort(near).alias("near_item_ids"),
    )
