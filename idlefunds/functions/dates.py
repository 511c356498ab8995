"""Date helpers shared by the snapshot and ledger jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day: str | dt.date) -> dt.date:
    """Accept an ISO ``YYYY-MM-DD`` string or a date."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def date_literal(day: str | dt.date) -> Column:
    """A DATE literal; folded to a constant by the optimizer."""
    return F.lit(as_date(day))


def end_of_day(day: str | dt.date) -> Column:
    """Midnight starting the day after ``day``: "before the end of ``day``" means ``< end_of_day``."""
    nxt = as_date(day) + dt.timedelta(days=1)
    return F.lit(dt.datetime(nxt.year, nxt.month, nxt.day)).cast("timestamp_ntz")


def days_since(ts: Column | str, day: Column) -> Column:
    """Calendar days from the date of ``ts`` to ``day`` (negative when ``ts`` is later)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(day, F.to_date(ts)).cast("int")
