"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import random
import re
import string

import numpy as np
from pyspark.sql import functions as F

from carelens.llm.language_id import SIZES, language, train
from carelens.llm.queries import document_languages
from carelens.llm.tables import read_table


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = document_languages(spark, tables).join(read_table(spark, tables, "documents"), "doc_id")
    right = found.where("held_out and lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert found.count() == 1000


def test_odd_texts(spark):
    # Labelled phrases made up for the test.
    rows = [("en", "the cat and the dog"), ("fr", "le chat et le chien"), (None, "und so weiter"), ("de", None)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = train(docs)
    assert model.languages == ["en", "fr"]
    texts = spark.createDataFrame([(t,) for t in [None, "", "12 !?", "the dog", "LE CHIEN", "é"]], "score string")
    got = [r[0] for r in texts.select(language(spark, model, F.col("score"))).collect()]
    assert [g.lang for g in got][:5] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= g.score <= 1 for g in got)
    empty = train(docs.limit(0))
    assert texts.select(language(spark, empty, F.col("score"))["lang"]).distinct().first()[0] == "und"


def test_texts_against_a_plain_sum(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["der", "the", "une", "Äpfel", "3", "--", "x"], k=rng.randint(1, 30))) + " é" for _ in range(60)]
    texts += ["a", "-a-"] + texts[:3]
    # The long text is read in parts.
    labelled = [(t, "b" if "the" in t else "a") for t in [*texts, "the " * 40_000]]
    model = train(spark.createDataFrame(labelled, "text string, lang string"))

    def expected(text: str) -> tuple[str, float]:
        letters = re.sub(r" +", " ", "".join(c if c in string.ascii_lowercase or ord(c) > 127 else " " for c in f" {text.lower()} "))
        total = model.prior.copy()
        for n in SIZES:
            for i in range(len(letters) - n + 1):
                gram = 0
                for k, c in enumerate(letters[i : i + n], 1):
                    gram = (gram + ord(c) + k) * 0x9E3779B97F4A7C15 % (1 << 64)
                total += model.weights[gram >> 48]
        return model.languages[int(total.argmax())], 1 / np.exp(total - total.max()).sum()

    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = docs.select("text", language(spark, model, F.col("text")).alias("r")).collect()
    assert len(found) == len(texts)
    for r in found:
        lang, score = expected(r.text)
        assert r.r.lang == lang and abs(r.r.score - score) < 1e-6


def test_numerals_are_no_letters(spark):
    model = train(spark.createDataFrame([("the words", "en"), ("les mots", "fr")], "text string, lang string"))
    docs = spark.createDataFrame([("½ ②",), ("Ⅷ 5",), ("ª",), (None,)], "text string")
    found = [r[0].lang for r in docs.select(language(spark, model, F.col("text"))).collect()]
    assert found[:2] == ["und", "und"] and found[2] != "und" and found[3] == "und"
