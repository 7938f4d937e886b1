"""Calendar helpers. Stored timestamps are TIMESTAMP_NTZ holding UTC, so a day is its date part."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day numbers count days from this date (the 1900 date system) ...
SERIAL_EPOCH = "1899-12-30"
# ... or from this one in workbooks saved with the 1904 date system.
SERIAL_EPOCH_1904 = "1904-01-01"
# The serial day numbers of 0001-01-01 and 9999-12-31.
FIRST_SERIAL_DAY, LAST_SERIAL_DAY = -693593, 2958465


def as_date(value) -> _dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a TIMESTAMP_NTZ that holds UTC."""
    return F.to_date(ts)


def ntz_literal(day: _dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal (folds to a constant, so it reaches the scan)."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def timestamp_in_days(ts: Column, start, end) -> Column:
    """``start <= day(ts) <= end`` written as a half-open timestamp range so Parquet can prune row
    groups on the raw column instead of evaluating a cast per row."""
    lo = as_date(start)
    hi = as_date(end) + _dt.timedelta(days=1)
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def date_in_days(col: Column, start, end) -> Column:
    """``start <= col <= end`` for a DATE column."""
    return col.between(F.lit(as_date(start)), F.lit(as_date(end)))


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(day), "month")


def month_number(day: Column | _dt.date) -> Column | int:
    """Calendar month of a date or timestamp as a number, such as 202402."""
    if isinstance(day, _dt.date):
        return day.year * 100 + day.month
    return F.year(day) * 100 + F.month(day)


def serial_to_date(number: Column, date1904: Column | None = None) -> Column:
    """Spreadsheet serial day number to a date: whole days after 1899-12-30 (after 1904-01-01 when
    ``date1904`` is true), fraction dropped. NULL for numbers that stand for no date."""
    epoch = F.lit(SERIAL_EPOCH).cast("date")
    if date1904 is not None:
        epoch = F.when(F.coalesce(date1904, F.lit(False)), F.lit(SERIAL_EPOCH_1904).cast("date")).otherwise(epoch)
    days = F.floor(number)
    return F.when(days.between(FIRST_SERIAL_DAY, LAST_SERIAL_DAY), F.date_add(epoch, days.try_cast("int")))


# ISO 8601 calendar date, optionally followed by a time and a zone designator.
ISO_DATE_TIME = (r"^\d{4}-\d{2}-\d{2}"
                 r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$")


def utc_clock(ts: Column) -> Column:
    """What a clock in UTC shows at an instant, as a TIMESTAMP_NTZ."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def iso_utc_timestamp(text: Column) -> Column:
    """ISO 8601 date or date-time text as a UTC TIMESTAMP_NTZ (a date alone is midnight, no zone
    means UTC, an offset is applied); NULL for anything else. The session's time zone doesn't matter."""
    t = F.trim(text)
    date_only = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-ddXXX"))
    normalised = F.regexp_replace(F.regexp_replace(t, " ", "T"), "Z$", "+00:00")
    zoned = normalised.rlike(r"T.*[+-]\d{2}(:?\d{2})?$")
    normalised = F.when(zoned, normalised).otherwise(F.concat(normalised, F.lit("+00:00")))
    fraction = F.regexp_extract(normalised, r"\.(\d+)", 1)
    # Pad or cut the fraction to microseconds so one pattern fits every precision.
    fixed = F.when(fraction != "", F.regexp_replace(
        normalised, r"\.\d+", F.concat(F.lit("."), F.rpad(fraction, 6, "0").substr(1, 6))))
    with_time = F.try_to_timestamp(F.coalesce(fixed, normalised),
                                   F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX][XX][X]"))
    ts = F.when(F.length(t) == 10, date_only).otherwise(with_time)
    return F.when(t.rlike(ISO_DATE_TIME), utc_clock(ts))


def iso_utc_day(text: Column) -> Column:
    """UTC day of ISO 8601 date or date-time text (no zone means UTC); NULL for anything else."""
    return F.to_date(iso_utc_timestamp(text))


def iso_date(text: Column) -> Column:
    """A plain ISO ``YYYY-MM-DD`` date, or NULL."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def resolve_period(day=None, start=None, end=None, month=None) -> tuple[_dt.date, _dt.date]:
    """The inclusive ``(start, end)`` of a report period. A single ``day`` wins over a range; a
    ``month`` (``YYYY-MM`` or any date in it) means that whole calendar month. Unparseable dates, a
    missing bound or ``start > end`` are errors."""
    if day is not None:
        d = as_date(day)
        return d, d
    if month is not None:
        text = str(month)
        first = as_date(text + "-01") if len(text) == 7 else as_date(text).replace(day=1)
        nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        return first, nxt - _dt.timedelta(days=1)
    if start is None or end is None:
        raise ValueError("a period needs a day, a month, or both start and end")
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"period start {lo} is after its end {hi}")
    return lo, hi


def period_label(kind: str, start, end) -> str:
    """Heading of a digest: 'March 2024' for a monthly digest, '4/3/2024 - 10/3/2024' otherwise
    (day/month/year without leading zeros)."""
    lo, hi = as_date(start), as_date(end)
    if kind == "monthly":
        return lo.strftime("%B %Y")
    return f"{lo.day}/{lo.month}/{lo.year} - {hi.day}/{hi.month}/{hi.year}"
