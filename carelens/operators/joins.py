"""Attaching a one-row-per-key dimension to a fact table.

The dimension grows with the data (one row per enrolled provider), so it is
not broadcast blindly. By default the join is planned as a shuffle join and
adaptive query execution measures the dimension once it has been computed: if
its real size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` the
join is switched to a broadcast at run time, otherwise it stays a sort-merge
join whose skewed fact partitions (a provider billing a third of all lines)
AQE splits across tasks. ``broadcast=True`` forces the broadcast for callers
that know the dimension is small; ``False`` asks for a merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left outer equi-join of ``fact`` with ``dim`` on ``key``.

    Every fact row is kept exactly once when ``dim`` has one row per key; the
    key column appears once, and unmatched rows get NULL in all dimension
    columns.
    """
    if broadcast is True:
        dim = F.broadcast(dim)
    elif broadcast is False:
        dim = dim.hint("merge")
    return fact.join(dim, on=key, how="left")
