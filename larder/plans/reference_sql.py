"""Reference SQL for the jobs that have an exact answer, written for an embedded SQL engine over
views named after the tables. Each text lives in ``sql/<job>.sql`` beside this module; ``$name``
placeholders take the job's parameters."""

from __future__ import annotations

import datetime as _dt
from importlib import resources
from string import Template

from larder.plans import defaults as D

DEFAULT_PARAMS = {
    "start": D.PERIOD_START,
    "end": D.PERIOD_END,
    "day": D.REPORT_DAY,
    "as_of": D.AS_OF,
    "days": D.EXPIRY_HORIZON_DAYS,
    "min_orders": D.MIN_PAIR_ORDERS,
}


def available() -> list[str]:
    """Names of the jobs with reference SQL."""
    folder = resources.files("larder.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, **params) -> str:
    """The SQL text of job ``name`` with its parameters filled in (defaults unless given)."""
    text = (resources.files("larder.plans") / "sql" / f"{name}.sql").read_text()
    values = {**DEFAULT_PARAMS, **params}
    rendered = {k: (f"DATE '{v.isoformat()}'" if isinstance(v, _dt.date) else str(v))
                for k, v in values.items()}
    return Template(text).safe_substitute(rendered)
