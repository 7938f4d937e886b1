"""Text keys and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind: spaces, tabs, line breaks, no-break and other Unicode spaces.
WHITE = r"[\s\p{Z}\x{FEFF}]"
_TRAILING_WS = f"{WHITE}+$"
_LEADING_WS = f"^{WHITE}+"


def rtrim_ws(col: Column) -> Column:
    """Remove trailing white space of every kind (Spark's ``rtrim`` strips only spaces)."""
    return F.regexp_replace(col, _TRAILING_WS, "")


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(F.regexp_replace(col, _TRAILING_WS, ""), _LEADING_WS, "")


def name_key(col: Column) -> Column:
    """The case-blind lookup key of a stored name: lower-cased, trailing white space removed.
    Leading spaces still count, as in the catalog's own lookups."""
    return F.lower(rtrim_ws(col))


def category_key(col: Column) -> Column:
    """Grouping key of a free-text category: trimmed on both sides and lower-cased."""
    return F.lower(trim_ws(col))


def plain_number(col: Column) -> Column:
    """A decimal written without trailing fractional zeros or a trailing point: 5.00 -> '5',
    2.50 -> '2.5', -3.00 -> '-3'."""
    text = col.cast("string")
    return F.when(F.instr(text, ".") > 0,
                  F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")).otherwise(text)
