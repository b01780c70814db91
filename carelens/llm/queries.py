"""Corpus jobs over the tables of a folder, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import (
    decontamination,
    language_id,
    language_model,
    main_text,
    merkle,
    packing,
    personal_data,
    phrases,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    weighted_fingerprints,
)
from carelens.llm.tables import read_table

SHARDS = 24
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_BITS = 4


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 24 equal ones, and among 25, by its id alone."""
    found = sharding.shard_records(
        read_table(spark, tables_dir, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1)
    )
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(
        read_table(spark, tables_dir, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_BITS
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words shared with benchmark items, in windows of ten words."""
    found = decontamination.find_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        F.col("record.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language by its text, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language_id.language(spark, model, F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _tokenizer(name: str) -> str:
    """A tokenizer's definition from the folder that TOKENIZER_DIR names."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens in sequences of 4096."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has, too."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under a vocabulary of 32,000 pieces."""
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    vocabulary = token_counts.Vocabulary.from_sentencepiece(model)
    return read_table(spark, tables_dir, "documents").select(
        "doc_id", token_counts.token_count(spark, vocabulary, F.col("text")).alias("n_tokens")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of the next document."""
    return weighted_fingerprints.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a language model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf in a hash tree over the table, its proof, and whether the text still agrees with the root.

    A third of the documents is checked with a text in lower case, which their proofs must not accept.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        merkle.leaf(*row, F.col("text")).alias("leaf"),
        merkle.leaf(*row, F.when(tampered, lower).otherwise(F.col("text"))).alias("seen"),
    )
    proven = merkle.prove(leaves, "lang", ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda step: step["siblings"]), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), merkle.fold(F.col("seen"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has e-mail addresses, card and phone numbers, addresses and accounts."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", personal_data.spans(F.col("text")).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = ("email", "ip", "card", "phone")
    numbers = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *map(count, kinds),
        F.sha2(personal_data.listed(numbers), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words most belong together."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
