"""Connected components of large graphs, without ever holding a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize, release


def _lowest(links: DataFrame) -> DataFrame:
    """For every link (node, other) the lowest node that ``node`` has a link to, as ``low``. The join is never a
    broadcast: the nodes grow with the graph, and every step would gather them on the driver."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lows.hint("merge"), "node")


def _both_ends(links: DataFrame, first: list[str], second: list[str]) -> DataFrame:
    """Two links for every row, each from a pair of its columns; their input is computed once."""
    return links.select(F.inline(F.array(*(F.struct(F.col(node).alias("node"), F.col(other).alias("other"))
                                           for node, other in (first, second)))))


def components(links: DataFrame) -> DataFrame:
    """Node and lowest node of its component (``node``, ``root``), for links ``node``, ``other``.

    Every step hangs the neighbours of each node on the lowest of them, first those above the node and
    then those below, until only stars are left. The number of steps grows with the logarithm of the
    longest chain. Links may run either way and be repeated; null ends and links of a node to itself
    are ignored. Each step is written to the shared checkpoint folder.
    """
    pairs = links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    now, seen = materialize(pairs, "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select("node", F.col("other").alias("root")).union(
                now.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
        seen = state
        both = _both_ends(now, ["node", "other"], ["other", "node"])
        raised = (_lowest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        lowered = _both_ends(_lowest(raised), ["node", "low"], ["other", "low"]).where("node != other")
        after = materialize(lowered.distinct(), "links")
        release(now)
        now = after
