"""Connected components by alternating star contractions.

Each round re-hangs links in two steps: every node's larger neighbours move to
its smallest neighbour, then every node's smaller neighbours do. Components
end as stars around their smallest node. The number of rounds grows with the
logarithm of the longest chain, not with the chain itself. A round is two
grouped minimums and two joins and never pairs the neighbours of a node, so a
hub with a third of all links costs partial aggregates and a join that AQE can
split. Links are checkpointed to the shared checkpoint folder each round,
which keeps the plan short and lets a lost executor's work be recomputed from
the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.workspace import shared_root


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``edges`` has one row per undirected link; both columns share one orderable
    type. Loops and links with a NULL end are ignored. Only nodes other than
    their component's smallest are returned; a node that is absent is its own
    component.
    """
    shared_root(edges.sparkSession)
    links = (
        edges.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("hi"), F.least(one, other).alias("lo"))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy("hi").agg(F.min("lo").alias("low"))
        large = (
            both.join(nearest, "hi")
            .where(F.col("lo") > F.col("hi"))
            .select(F.col("lo").alias("node"), F.least("hi", "low").alias("near"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("near").alias("low"))
        small = (
            large.join(lowest, "node")
            .where(F.col("near") > F.col("low"))
            .select(F.col("near").alias("hi"), F.col("low").alias("lo"))
            .union(lowest.select(F.col("node").alias("hi"), F.col("low").alias("lo")))
            .distinct()
        )
        links = small.checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-independent digest of them."""
    digest = F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def bipartite_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component) where component is the smallest member connected to it.

    ``edges`` has one row per (member, group) link. As nodes, members sort
    before groups, so a component's smallest node is a member. Links with a NULL
    end are ignored.
    """
    known = edges.where(F.col(member).isNotNull() & F.col(group).isNotNull())
    none = {c: F.lit(None).cast(edges.schema[c].dataType) for c in (member, group)}
    links = known.select(
        F.struct(F.lit(0).alias("kind"), F.col(member).alias("m"), none[group].alias("g")).alias("one"),
        F.struct(F.lit(1).alias("kind"), none[member].alias("m"), F.col(group).alias("g")).alias("other"),
    )
    found = connected_components(links, "one", "other").where("node.kind = 0")
    found = found.select(F.col("node.m").alias("_member"), F.col("component.m").alias("_component"))
    return (
        known.select(F.col(member).alias("_m"))
        .distinct()
        .join(found, F.col("_m") == F.col("_member"), "left")
        .select(F.col("_m").alias(member), F.coalesce("_component", "_m").alias("component"))
    )
