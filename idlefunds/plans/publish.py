"""Loading delivered snapshot files and publishing the report table.

Both jobs publish one slice per date (see :mod:`idlefunds.plans.slices`): all
dates of a run become visible at once, and reruns replace slices instead of
appending.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.functions.dates import as_date
from idlefunds.plans.report import inactivity_report
from idlefunds.plans.slices import publish_slices, read_slices
from idlefunds.plans.tables_out import write_table
from idlefunds.sources import schemas
from idlefunds.sources.tables import conform, read_parquet

QUARANTINE_NULL_DATE = "null_balance_date"


def load_snapshot_files(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load snapshot files under the declared schema into ``target``, in slices by ``balance_date``.

    The schema check runs on the driver before anything is written, so a
    missing or lossy column fails the load with the table untouched. Every
    row with a date is loaded unchanged (repeats, NULL ids and balances,
    out-of-range days included); rows without a date go to ``quarantine``
    with a reason. Reloading the same files gives the same slices.
    """
    rows = conform(spark.read.parquet(source), schemas.SNAPSHOT, source=source)
    publish_slices(rows.where(F.col("balance_date").isNotNull()), target, "balance_date")
    write_table(
        rows.where(F.col("balance_date").isNull()).withColumn("reason", F.lit(QUARANTINE_NULL_DATE)),
        quarantine,
    )
    return read_slices(spark, target, schemas.SNAPSHOT)


def publish_report(
    spark: SparkSession,
    source: str,
    target: str,
    dates: Sequence[str | dt.date] | None = None,
    total_type: str = "bigint",
    on_zero: str = "null",
) -> DataFrame:
    """Compute the per-date report for ``dates`` (default: every date in ``source``) and publish it.

    ``source`` is snapshot Parquet (read under the declared schema), ``target``
    the report table. Each requested date's slice is replaced as a whole, or
    goes if the date has no rows any more; other dates are left as they are. Returns the full report table.
    """
    snapshot = read_parquet(spark, source, schemas.SNAPSHOT)
    if dates is not None:
        snapshot = snapshot.where(F.col("balance_date").isin([as_date(d) for d in dates]))
    report = inactivity_report(
        snapshot, None, total_type=total_type, on_zero=on_zero, by=("balance_date",), ordered=False
    )
    publish_slices(report, target, "balance_date", replace=None if dates is None else map(as_date, dates), everything=dates is None)
    return read_slices(spark, target, schemas.DATED_REPORT)
