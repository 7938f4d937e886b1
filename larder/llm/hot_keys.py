"""Joins in which a few keys may own most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_by_size(rows: DataFrame, table: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each ``key`` once and in column ``size`` the number of rows
    that have it, out of ``total``.

    Fewer than ``SHARE`` keys can each own more than the ``SHARE``-th part of all rows, whatever the size of the
    input, so these keys are broadcast and their rows stay where they are. The rest is shuffled.
    """
    busy = F.col(size) * SHARE > total
    hot, rest = F.broadcast(table.where(busy)), table.where(~busy)
    left = rows.join(F.broadcast(table.where(busy).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(left.join(rest, key))
