"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a stored table.
All but the last return documents with the columns they came with. Documents
without an id are kept by every stage that goes by ids.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import decontamination, language_id, packing, repeated_passages, simhash
from carelens.llm.tables import discard, free_name, read_table, stored, stored_alone


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without a letter go.

    If no document has a label, there is no language to tell, and all texts with a letter stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter(F.col("text")))
    found = language_id.language(spark, model, F.col("text"))
    return docs.where(found["lang"] != language_id.UNDETERMINED)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of the smallest id of each group of near duplicates; one without an id only if none has one."""
    # Ids may be missing or repeat, so rows are told apart by numbers of their own.
    row = free_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, shingle_words=4, max_bits=4, key=row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select(f"first.{row}"), row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has; emptied ones go."""
    passages = repeated_passages.repeated_passages(docs)
    kept = repeated_passages.without_passages(docs, passages)
    kept = kept.where(F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("record.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language_id", with_known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table of a folder.

    A stage's documents, and the tables that it stored on the way, are deleted
    once the next stage's are stored. An empty table gives no sequences.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, stored_alone(partial(stage, spark, docs, tables_dir), name)
        discard(before)
    return docs
