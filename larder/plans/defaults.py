"""Default parameters of the scheduled jobs. Callers pass their own; these are what a job uses when
run without arguments (for instance from the command line or a scheduler)."""

import datetime as _dt

# Reporting period for range reports: the first quarter of 2024 (it includes a leap day).
PERIOD_START = _dt.date(2024, 1, 1)
PERIOD_END = _dt.date(2024, 3, 31)
# Day of the daily digest and detail reports.
REPORT_DAY = _dt.date(2024, 2, 29)
# Reference date for stock status, expiry and cover.
AS_OF = _dt.date(2025, 12, 31)
# Look-ahead for expiring stock, in days.
EXPIRY_HORIZON_DAYS = 30
# Catalog search defaults: no filter, first page of twenty.
SEARCH_TERM = ""
SEARCH_CATEGORY = ""
# Minimum number of shared orders for a frequent product pair.
MIN_PAIR_ORDERS = 20
