"""Restricting facts to a report period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.dates import as_date, date_in_days, month_number, resolve_period, timestamp_in_days

# Column by which orders, receipts and their lines are partitioned when they are stored by month.
HEADER_MONTH = "header_month"


def within_months(df: DataFrame, start, end) -> DataFrame:
    """Leaves out the months outside ``[start, end]`` where the table is stored by month, before anything is read.
    Other tables are returned as they are."""
    if HEADER_MONTH not in df.columns:
        return df
    return df.where(F.col(HEADER_MONTH).between(month_number(as_date(start)), month_number(as_date(end)))).drop(HEADER_MONTH)


def filter_period(df: DataFrame, column: str, day=None, start=None, end=None, month=None) -> DataFrame:
    """Rows whose ``column`` (a DATE, or a TIMESTAMP_NTZ holding UTC) falls in the inclusive period
    given by a day, a calendar month or a range (``resolve_period`` rules). The bounds are written
    on the raw column so they reach the Parquet scan."""
    lo, hi = resolve_period(day=day, start=start, end=end, month=month)
    kind = df.schema[column].dataType
    if isinstance(kind, T.DateType):
        return df.where(date_in_days(F.col(column), lo, hi))
    return df.where(timestamp_in_days(F.col(column), lo, hi))
