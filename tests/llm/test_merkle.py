"""The hash tree against one that is built level by level in memory."""

from __future__ import annotations

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from carelens.llm import merkle
from carelens.llm.queries import document_manifest
from carelens.llm.tables import read_table


def digest(text: str) -> str:
    return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def leaf(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The top node and each node's steps of (place, siblings)."""
    steps: list[list] = [[] for _ in nodes]
    size = 1
    while len(nodes) > 1:
        for i, own in enumerate(steps):
            at = i // size
            run = nodes[at - at % 8 : at - at % 8 + 8]
            own.append((at % 8, run[: at % 8] + run[at % 8 + 1 :]))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        size *= 8
    return nodes[0], steps


def expected(rows) -> dict:
    """Results by document of rows (doc_id, source, lang, n_chars, text)."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([leaf(r) for r in groups[g]]) for g in names}
    root, above = climb([tops[g][0] for g in names])
    found = {}
    for g, upper in zip(names, above):
        for row, steps in zip(groups[g], tops[g][1]):
            steps = steps + upper
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            node = leaf([*row[:4], text])
            for at, others in steps:
                node = digest("".join([*others[:at], node, *others[at:]]))
            proof = digest("".join(s for _, others in steps for s in others))
            found[row[0]] = (leaf(row), tops[g][0], root, proof, node, node == root)
    return found


def test_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = read_table(spark, tables, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()
    found = document_manifest(spark, tables).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(map(tuple, rows))
    assert len(found) == len(rows)


def test_odd_shapes_of_groups(spark):
    # Sizes around the borders of runs and partitions, with a NULL and an empty group name.
    sizes = {None: 1, "": 9, "é": 512, "z": 513, "a": 8, "b": 4 * 512 + 65, "c": 9 * 512 + 1}
    rows, at = [], 0
    for lang, n in sizes.items():
        rows += [(at + i, None, lang, i, "Text" if i % 3 else None) for i in range(n)]
        at += n
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    leaves = docs.withColumn("leaf", merkle.leaf(*[F.col(c) for c in docs.columns])).withColumn("root", F.lit(1))
    proven = merkle.prove(leaves, "lang", ["doc_id"]).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof")))
    wanted = expected(rows)
    found = proven.select("doc_id", "leaf", "subroot", "root", "folded").collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root) == wanted[r.doc_id][:3] and r.folded == r.root


def test_repeated_and_missing_rows(spark):
    leaves = spark.createDataFrame([(1, "x", "a" * 64), (1, "x", "a" * 64), (None, "x", "b" * 64)], "id long, lang string, leaf string")
    proven = merkle.prove(leaves, "lang", ["id"])
    rows = proven.select("id", "root", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(rows) == 3 and {r.folded for r in rows} == {r.root for r in rows} == {digest("b" * 64 + "a" * 128)}
    assert merkle.prove(leaves.limit(0), "lang", ["id"]).count() == 0
