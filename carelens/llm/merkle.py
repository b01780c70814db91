"""A hash tree over a table, with a proof for every row.

Rows are leaves. Within a group they stand in order; every ``FANOUT``
consecutive nodes have a parent, up to one node for each group, and the groups'
nodes are combined in the same way into the root of the table.

The leaves are dealt into aligned partitions of ``FANOUT ** LEVELS``, each of
which hashes its own part of the tree. Above that, the partitions exchange
nodes as a butterfly: in every round, ``FANOUT`` partitions that stand at the
same place of neighbouring subtrees show each other the roots of these, and
each hashes the common parent for itself. So every partition ends with the root
and with all upper siblings of its leaves, and nothing is handed down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.tables import numbered, stored

FANOUT = 8
LEVELS = 3
DIGEST = 64
# One run on the way up: the siblings' digests, and where the own node stands among them.
_STEP = "struct<at:int,siblings:string>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def leaf(*values: Column) -> Column:
    """The hash of a row's values, each written as ``-`` if NULL, else as UTF-8 length, ``:`` and value."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf has by its proof."""

    def parent(below: Column, step: Column) -> Column:
        left = F.substring(step["siblings"], F.lit(1), step["at"] * DIGEST)
        right = F.substring(step["siblings"], step["at"] * DIGEST + 1, F.length(step["siblings"]))
        return F.sha2(F.concat(left, below, right), 256)

    return F.aggregate(proof, node, parent)


def _levels(nodes: list[str], part: int) -> list[list[str]]:
    """All levels of a partition's tree. Only the first partition can hold a whole group, which ends at one node."""
    levels = [nodes]
    while len(levels) <= LEVELS and (part > 0 or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _exchange(parts: DataFrame) -> DataFrame:
    """Rounds of exchange over rows of ``group``, ``part`` (from 0), ``last`` (the group's last part) and ``node``.

    Afterwards ``node`` is the group's and ``proof`` holds the steps up to it.
    """
    last = parts.agg(F.max("last")).first()[0] or 0
    parts = parts.withColumn("proof", F.array().cast(f"array<{_STEP}>"))
    stride = 1
    while stride <= last:
        subtree, place = F.floor(F.col("part") / stride), F.col("part") % stride
        at = (subtree % FANOUT).cast("int")
        # The last subtree may have fewer parts than its neighbours, which then share them.
        size = F.least(F.lit(stride), F.col("last") + 1 - subtree * stride)
        alone = (at == 0) & (F.col("last") < (subtree + 1) * stride)
        meetings = F.when(alone, F.array(place)).otherwise(F.sequence(place, F.lit(stride - 1).cast("long"), size))
        sent = parts.withColumns(
            {"_at": at, "_own": place, "_tree": F.floor(F.col("part") / (stride * FANOUT)), "_place": F.explode(meetings)}
        )
        meeting = Window.partitionBy("group", "_tree", "_place")
        nodes = F.array_sort(F.collect_list(F.struct("_at", "node")).over(meeting))
        met = sent.withColumn("_nodes", nodes).where(F.col("_place") == F.col("_own"))
        others = F.filter("_nodes", lambda n: n["_at"] != F.col("_at"))

        def joined(found: Column) -> Column:
            return F.array_join(F.transform(found, lambda n: n["node"]), "")

        step = F.struct(F.col("_at").alias("at"), joined(others).alias("siblings"))
        climbs = F.col("last") >= stride
        parts = met.select(
            "group",
            "part",
            "last",
            F.when(climbs, F.sha2(joined(F.col("_nodes")), 256)).otherwise(F.col("node")).alias("node"),
            F.when(climbs, F.array_append("proof", step)).otherwise(F.col("proof")).alias("proof"),
        )
        stride *= FANOUT
    return parts


def prove(leaves: DataFrame, group: str, order: Sequence[str], node: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that each have a hash in ``node``.

    Groups are ordered by the bytes of their names, the NULL group first; rows
    of a group by ``order`` and, where that is equal, by ``node``, so repeated
    rows have leaves of their own. ``proof`` lists the steps from the leaf via
    ``subroot`` to ``root``, for :func:`fold`. An empty table gives no rows.
    Columns named ``subroot``, ``root`` or ``proof`` are replaced.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    columns = [F.col(f"`{c}`") for c in leaves.columns]
    # A NULL group comes before the empty name.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = stored(leaves.select(F.struct(*columns).alias("record"), name.alias("group")), "leaves")
    keys = ["group", *(F.col("record")[c] for c in order), F.col("record")[node]]
    rows = numbered(rows.repartitionByRange(*keys).sortWithinPartitions(*keys), ["group"], "index")
    rows = rows.withColumn("part", F.floor(F.col("index") / FANOUT**LEVELS))

    def own_root(key: tuple, table: pa.Table) -> pa.Table:
        nodes = table.sort_by("index").column("node").to_pylist()
        top = _levels(nodes, key[1].as_py())[-1][0]
        return pa.table({"group": [key[0].as_py()], "part": [key[1].as_py()], "node": [top]})

    narrow = rows.select("group", "part", "index", F.col("record")[node].alias("node"))
    parts = narrow.groupBy("group", "part").applyInArrow(own_root, "group string, part long, node string")
    parts = stored(parts, "tree-parts")
    parts = parts.join(parts.groupBy("group").agg(F.max("part").alias("last")), "group")
    parts = stored(_exchange(parts), "tree-proofs")

    # The groups' nodes are the parts of one more tree.
    tops = parts.where("part = 0").select(F.col("group").alias("name"), "node", F.lit("").alias("group"))
    tops = stored(numbered(tops.orderBy("name"), ["group"], "part"), "subroots")
    whole = _exchange(tops.select("group", "part", F.lit(tops.count() - 1).cast("long").alias("last"), "node"))
    names = tops.select("part", F.col("name").alias("group"), F.col("node").alias("subroot"))
    whole = whole.select("part", F.col("node").alias("root"), F.col("proof").alias("above")).join(names, "part").drop("part")
    upper = parts.join(whole, "group").select("group", "part", "subroot", "root", F.concat("proof", "above").alias("upper"))

    kind = pa.list_(pa.struct([("at", pa.int32()), ("siblings", pa.string())]))

    def complete(key: tuple, table: pa.Table, above: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        levels = _levels(pc.struct_field(table.column("record"), node).to_pylist(), key[1].as_py())
        upper = above.column("upper")[0].as_py()
        proofs = []
        for i in range(table.num_rows):
            steps = []
            for below in levels[:-1]:
                run = i - i % FANOUT
                steps.append({"at": i - run, "siblings": "".join(below[run:i] + below[i + 1 : run + FANOUT])})
                i //= FANOUT
            proofs.append(steps + upper)
        found = {c: pa.repeat(above.column(c)[0], table.num_rows) for c in ("subroot", "root")}
        return pa.table({"record": table.column("record"), **found, "proof": pa.array(proofs, kind)})

    record = rows.schema["record"].dataType.simpleString()
    proven = (
        rows.select("group", "part", "index", "record")
        .groupBy("group", "part")
        .cogroup(upper.groupBy("group", "part"))
        .applyInArrow(complete, f"record {record}, subroot string, root string, proof array<{_STEP}>")
    )
    return proven.select("record.*", "subroot", "root", "proof")
