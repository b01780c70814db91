"""The corpus pipeline: what each stage keeps, on the tables and on odd rows."""

from __future__ import annotations

from corpus_pipeline import STAGES, one_of_near_duplicates, run, with_known_language
from carelens.llm import tables
from carelens.llm.tables import read_table


def test_stages_keep_and_drop(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    # Words made up for the test.
    long = " ".join(f"wort{i % 7}{i}" for i in range(90))
    other = " ".join(f"mot{i % 5}{i}" for i in range(90))
    item = read_table(spark, folder, "benchmark").where("length(text) > 120").first().text
    added = [
        (1001, long, None, None, None), (1002, long.upper(), None, None, 3), (1003, None, None, "s", None),
        (1004, "12 34", "en", "s", 5), (1005, f"{other} {long} {other[:40]} end", "en", "s", 5),
        (1006, f"before {item} after", "en", "s", 5), (None, "a row without id", "en", "s", 5),
    ]
    docs = docs.union(spark.createDataFrame(added, docs.schema)).cache()
    kept = [{r.doc_id for r in docs.select("doc_id").collect()}]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert kept[-1] <= kept[-2]
    gone = [(a - b) & set(range(1001, 1007)) for a, b in zip(kept, kept[1:])]
    assert gone == [{1003, 1004}, {1002}, set(), {1006}]
    assert None in kept[-1] and len(kept[-1]) > 0.4 * len(kept[0])
    row = docs.where("doc_id = 1005").first()
    assert row.text == f"{other} {other[:40]} end" and row.n_chars == len(row.text)


def test_whole_run_leaves_one_table(spark, data_root):
    before = set(tables._FOLDERS)
    rows = run(spark, f"{data_root}/sf0.001").collect()
    assert rows and max(r.offset + r.length for r in rows) <= 4096
    assert len(tables._FOLDERS - before) == 1


def test_no_documents_and_columns_of_any_name(spark, data_root, scratch):
    for name in ("documents", "benchmark"):
        table = read_table(spark, f"{data_root}/sf0.001", name)
        (table.limit(0) if name == "documents" else table).write.parquet(f"{scratch}/{name}.parquet")
    assert run(spark, scratch).count() == 0
    text = " ".join(f"wort{i}" for i in range(80))  # made up for the test
    docs = spark.createDataFrame([(1, text, None, "a", 2), (2, "x " + text, None, "b", 3)], "doc_id long, text string, lang string, _row string, _spans int")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001").cache()
        assert docs.columns == ["doc_id", "text", "lang", "_row", "_spans"]
    assert [r._row for r in docs.collect()] == ["a"]


def test_texts_stay_if_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in with_known_language(spark, docs, "").collect()} == {1, 4}


def test_one_near_duplicate_stays_whatever_its_id(spark):
    # Words made up for the test.
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("wort", "mot", "word"))
    rows = [(None, one), (7, one), (5, one), (5, one), (None, two), (None, two), (9, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (None, two), (9, three)], key=str)
