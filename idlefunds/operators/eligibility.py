"""Row filters of the inactivity report.

A row is eligible on a day when it is dated that day (a NULL date never
matches) and the account has transacted at least once (its last-transaction
time is not NULL). Whatever its balance, a never-transacted account is left
out. Both predicates reach the Parquet scan as pushed filters, and the date
equality prunes partitions of a table partitioned by ``balance_date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlefunds.functions.dates import date_literal


def on_date(day: str | dt.date, column: str = "balance_date") -> Column:
    return F.col(column) == date_literal(day)


def has_transacted(column: str = "max_transaction_created_at") -> Column:
    return F.col(column).isNotNull()


def eligible_rows(snapshot: DataFrame, day: str | dt.date | None) -> DataFrame:
    """Rows the report counts; ``day=None`` keeps every non-NULL snapshot date."""
    dated = F.col("balance_date").isNotNull() if day is None else on_date(day)
    return snapshot.where(dated & has_transacted())
