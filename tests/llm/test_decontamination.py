"""Benchmark items in documents against a plain search for every window."""

from __future__ import annotations

import random
import re

from carelens.llm.decontamination import find_items

DOCS = "doc_id long, text string, n_words string"


def words(text: str | None) -> list[str]:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text: str | None, items: list[tuple], window: int) -> tuple:
    here, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(window, len(w))
        for s in range(len(w) - n + 1) if w else ():
            for at in range(len(here) - n + 1):
                if here[at : at + n] == w[s : s + n]:
                    hit |= set(range(at, at + n))
                    ids.add("" if item_id is None else str(item_id))
    return len(here), len(hit), sorted(ids)


def test_same_as_plain_search(spark):
    rng = random.Random(3)
    pool = ["a", "b", "c", "É", "é", "d1", "x", "yy"]
    items = [(i, " ".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(12)]
    items += [(3, "a B"), (None, "yy, yy; yy"), (50, None), (51, "..."), (52, "never seen"), (53, items[0][1])]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(40)]
    texts += [". " + items[0][1].upper() + "!", None, "", "--", (items[1][1] + " ") * 30, "yy yy yy"]
    rows = [(i // 2 if i < 6 else i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[0], "clash")] * 2
    found = find_items(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string"), window=4
    ).collect()
    got = sorted(((r.record.doc_id, r.record.text, r.n_words, r.n_hit, r.item_ids) for r in found), key=str)
    assert got == sorted(((d, t, *plain(t, items, 4)) for d, t, _ in rows), key=str)


def test_words_close_to_their_places(spark):
    docs = [(1, "one two x three four five", ""), (2, "one x x x x four three four three", "")]
    items = spark.createDataFrame([("q", "one two four three")], "item_id string, text string")
    found = find_items(spark.createDataFrame(docs, DOCS), items, window=4, slop=2).collect()
    assert {r.record.doc_id: (r.item_ids, r.near_item_ids) for r in found} == {1: ([], ["q"]), 2: ([], [])}


def test_words_added_exchanged_and_left_out(spark):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(90)}" for _ in range(rng.randint(1, 14)))) for i in range(25)]
    texts = []
    for _, item in items * 4:
        body = item.split()
        for _ in range(rng.randrange(7)):
            body.insert(rng.randrange(len(body) + 1), rng.choice(["new", "w1", "w2"]))
        if len(body) > 3 and rng.random() < 0.5:
            at = rng.randrange(len(body) - 2)
            body[at], body[at + 2] = body[at + 2], body[at]
        texts.append(" ".join(["x"] * rng.randrange(40) + body + ["y"] * rng.randrange(9)))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = find_items(docs, spark.createDataFrame(items, "item_id long, text string"), window=6, slop=2).collect()

    def near(text: str, item: str) -> bool:
        here, w = text.split(), item.split()
        n = min(6, len(w))
        stretches = [set(here[at : at + n + 4]) for at in range(len(here))]
        return any(set(w[s : s + n]) <= stretch for s in range(len(w) - n + 1) for stretch in stretches)

    wanted = {i: sorted(str(k) for k, item in items if near(text, item)) for i, text in enumerate(texts)}
    assert {r.record.doc_id: r.near_item_ids for r in found} == wanted


def test_letters_whose_lower_case_depends_on_what_follows(spark):
    docs = spark.createDataFrame([(1, "ΟΔΟΣ'Α beta", ""), (2, "οδοσ Α BETA", "")], DOCS)
    items = spark.createDataFrame([("q", "ΟΔΟΣ Α Beta")], "item_id string, text string")
    assert {r.record.doc_id: r.n_hit for r in find_items(docs, items).collect()} == {1: 3, 2: 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two", "")], DOCS)
    items = spark.createDataFrame([("q", "one")], "item_id string, text string")
    assert [r.n_hit for r in find_items(docs, items.limit(0)).collect()] == [0]
    assert find_items(docs.limit(0), items).count() == 0
