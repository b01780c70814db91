"""SimHash groups against plain computation of every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from carelens.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text: str | None, shingle_words: int) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles if s]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], max_bits: int) -> list[int]:
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= max_bits and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprints_follow_the_definition():
    for text in [None, "", " \n", "One", "one TWO\x0bthree", "É a b c d e\xa0f g a b c d", "a " * 50, "x y z w " * 9 + "q"]:
        assert fingerprint(text and text.encode(), 4) == plain_fingerprint(text, 4)


def test_long_texts_are_read_whole():
    # Votes are counted in parts of 65,536 shingles; what makes the difference is in the second one.
    rng = random.Random(8)
    text = " ".join(f"w{rng.randrange(50)}" for _ in range(66_000)) + " end" * 70_000
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text, 4) != plain_fingerprint(text[:200_000], 4)


@pytest.mark.parametrize("group_limit", [4096, 20, 3])
@pytest.mark.parametrize("max_bits", [4, 3])
def test_links_connect_what_all_pairs_connect(spark, group_limit, max_bits):
    rng = random.Random(7)
    values = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(values)[:12]:
        value = seed
        for _ in range(14):
            for _ in range(rng.randint(1, 5)):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "bits long"), max_bits, group_limit)
    at = {v: i for i, v in enumerate(signed)}
    pairs = [(at[r.one], at[r.other]) for r in links.collect()]
    assert all((values[a] ^ values[b]).bit_count() <= max_bits for a, b in pairs)
    label = list(range(len(values)))
    for a, b in pairs:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert label == components(values, max_bits)


def test_groups_of_odd_rows(spark):
    # Texts made up for the test.
    base = " ".join(f"w{i}" for i in range(300))
    texts = [(5, base), (3, base + " tail"), (3, base), (9, None), (8, " "), (None, "alone here"), (7, "a b c d e f")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, bits string")
    rows = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs, 4, 4).collect()), key=str)
    assert rows == sorted([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, None), (7, 7)], key=str)
    assert near_duplicates(docs.limit(0), 4, 4).count() == 0
