"""Collocations against counts of all phrases in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from carelens.llm.phrases import collocations
from carelens.llm.queries import document_collocations
from carelens.llm.tables import read_table


def expected(rows, min_count: int, top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        longer = Counter()
        for p, a in f.items():
            for k in range(2, len(p) if a >= min_count else 0):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and 100 * longer[p] < 80 * a:
                s, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -s))
    return found


def test_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = [(r.text, r.lang) for r in read_table(spark, tables, "documents").collect()]
    found = document_collocations(spark, tables).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 30, 2000))


def test_generated_texts(spark):
    rng = random.Random(3)
    marks = [" ", " ", "  ", "\t", ". ", "\x0b", "!?", "\x1c"]
    rows = []
    for _ in range(400):
        words = rng.choices(["A", "b", "É", "é", "c\x00", "d-e", "new", "york", "city"], [3, 3, 1, 1, 1, 1, 4, 4, 4], k=rng.randint(0, 40))
        rows.append(("".join(w + rng.choice(marks) for w in words), rng.choice(["en", "fr", None])))
    # A hot phrase, repeated rows, a long piece, and texts without words.
    rows += [("new york city", "en")] * 300 + [("x y " * 3000, "de"), (None, "en"), ("", None), (" .. ", "zz")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(5)
    assert sorted(map(tuple, collocations(docs, 5, 40).collect())) == sorted(expected(rows, 5, 40))
    assert collocations(docs.limit(0)).count() == 0
