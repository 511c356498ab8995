"""Named jobs over a folder of wallet tables.

Each function takes a ``SparkSession`` and the folder holding one Parquet
dataset per table (``active_inactive_accounts_balance.parquet``,
``wallet_transactions.parquet``, ``wallet_accounts.parquet``,
``inactivity_bands.parquet``), reads what it needs under the declared
schemas and returns the job's result as a DataFrame. Jobs that persist
tables write under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster names shared storage.

The report day defaults to 2022-05-29 and the comparison day to 2022-04-30,
the month end before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlefunds.functions.bands import load_band_set
from idlefunds.functions.dates import end_of_day
from idlefunds.operators.dedup import final_ledger_versions
from idlefunds.operators.ledger import balance_columns, build_snapshots, last_activity, posted_ledger, snapshot_dates
from idlefunds.plans import account_histories as H
from idlefunds.plans import dormancy_model as DM
from idlefunds.plans import dormant_forecast as DF
from idlefunds.plans import ledger_jobs as L
from idlefunds.plans import publish as P
from idlefunds.streaming import jobs as S
from idlefunds.session import ensure_checkpoint_dir, work_folder
from idlefunds.sources.schemas import DAILY_TOTALS, DERIVED_SNAPSHOT, LAST_ACTIVITY, SNAPSHOT, WAKEUPS
from idlefunds.operators.dedup import latest_snapshot_rows
from idlefunds.plans import report as R
from idlefunds.plans import snapshot_audits as A
from idlefunds.plans import transitions as TR
from idlefunds.plans.slices import read_slices
from idlefunds.plans.tables_out import job_folder, write_table
from idlefunds.plans import snapshot_views as V
from idlefunds.sources.tables import (
    LEDGER_TABLE,
    SNAPSHOT_TABLE,
    read_accounts,
    read_band_sets,
    read_ledger,
    read_snapshot,
    table_path,
)

REPORT_DAY = "2022-05-29"
PREVIOUS_DAY = "2022-04-30"


# --- the inactivity report and its variants ---------------------------------


def balance_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, funded users, total and balance per funded user by inactivity band on the report day."""
    return R.inactivity_report(read_snapshot(spark, data_dir), REPORT_DAY)


def balance_by_inactivity_for_date(
    spark: SparkSession, data_dir: str, day: str | dt.date = PREVIOUS_DAY, table: str | None = None
) -> DataFrame:
    """The report for a chosen day, from the snapshot in ``data_dir`` or from the named ``table``.

    Text that is not an ISO date is an error; a day without eligible rows gives no rows.
    """
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    snapshot = read_snapshot(spark, data_dir) if table is None else spark.table(table)
    return R.inactivity_report(snapshot, day)


def balance_by_inactivity_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report for every snapshot date, 64-bit totals, NULL average when nobody is funded."""
    return R.inactivity_report(
        read_snapshot(spark, data_dir), None, total_type="bigint", on_zero="null", by=("balance_date",)
    )


def balance_by_inactivity_bigint_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with totals widened to 64 bits."""
    return R.inactivity_report(read_snapshot(spark, data_dir), REPORT_DAY, total_type="bigint")


def balance_by_inactivity_null_on_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with a NULL average, instead of an error, for bands without funded users."""
    return R.inactivity_report(read_snapshot(spark, data_dir), REPORT_DAY, on_zero="null")


def balance_by_inactivity_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-band exact decimal totals for reconciliation."""
    return R.exact_report(read_snapshot(spark, data_dir), REPORT_DAY)


def balance_by_inactivity_custom_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the bands of the configured 'dormancy' band set."""
    bands = load_band_set(read_band_sets(spark, data_dir), "dormancy")
    return R.inactivity_report(read_snapshot(spark, data_dir), REPORT_DAY, bands=bands)


def balance_by_inactivity_monthly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with the bands of the configured 'monthly' band set, for month-by-month follow-up."""
    bands = load_band_set(read_band_sets(spark, data_dir), "monthly")
    return R.inactivity_report(read_snapshot(spark, data_dir), REPORT_DAY, bands=bands, on_zero="null")


def balance_by_inactivity_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the snapshot resolved to each account's latest delivered version."""
    return R.inactivity_report(latest_snapshot_rows(read_snapshot(spark, data_dir)), REPORT_DAY)


def balance_by_inactivity_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report split by account kind from the register."""
    return V.report_by_account_attribute(
        read_snapshot(spark, data_dir), read_accounts(spark, data_dir), REPORT_DAY, "account_kind", F.col("account_kind")
    )


def balance_by_inactivity_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report split by the account's home region."""
    return V.report_by_account_attribute(
        read_snapshot(spark, data_dir), read_accounts(spark, data_dir), REPORT_DAY, "home_region", F.col("home_region")
    )


def balance_by_inactivity_and_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report split by the year the account was opened."""
    return V.report_by_account_attribute(
        read_snapshot(spark, data_dir),
        read_accounts(spark, data_dir),
        REPORT_DAY,
        "opened_year",
        F.year("created_at").cast("int"),
    )


def band_balance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's share of the day's users and balance."""
    return R.band_share(read_snapshot(spark, data_dir), REPORT_DAY)


# --- row-level exports and per-date views of the snapshot -------------------


def account_band_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible row of the report day labelled with its band and funded flag."""
    return V.account_band_assignment(read_snapshot(spark, data_dir), REPORT_DAY)


def unbanded_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows of the report day that fall in the NULL band, with the reason."""
    return V.unbanded_rows(read_snapshot(spark, data_dir), REPORT_DAY)


def days_inactive_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose delivered days_inactive disagrees with the dates."""
    return V.days_inactive_mismatches(read_snapshot(spark, data_dir))


def never_transacted_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the never-transacted rows the report excludes."""
    return V.never_transacted_balances(read_snapshot(spark, data_dir))


def inactivity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible rows of the report day per 30-day inactivity bucket."""
    return V.inactivity_histogram(read_snapshot(spark, data_dir), REPORT_DAY)


def dormancy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and money beyond each 30-day threshold from 0 to 720 on the report day."""
    return V.threshold_sweep(read_snapshot(spark, data_dir), REPORT_DAY)


def dormant_balance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money in band D per snapshot date and its change."""
    return V.dormant_balance_trend(read_snapshot(spark, data_dir))


def dormant_balance_by_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band-D users and money per snapshot date and home region, for regional follow-up of idle money."""
    return V.dormant_balance_by_region(read_snapshot(spark, data_dir), read_accounts(spark, data_dir))


def top_dormant_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 largest band-D balances on the report day."""
    return V.top_dormant_balances(read_snapshot(spark, data_dir), REPORT_DAY)


def dormant_funded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every funded account more than 360 days inactive on the report day."""
    return V.dormant_funded_accounts(read_snapshot(spark, data_dir), read_accounts(spark, data_dir), REPORT_DAY)


def approx_distinct_users_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per band on the report day."""
    return V.approx_distinct_users(read_snapshot(spark, data_dir), REPORT_DAY)


def approx_balance_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate balance percentiles per band on the report day."""
    return V.approx_balance_quantiles(read_snapshot(spark, data_dir), REPORT_DAY)


def snapshot_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current snapshot row per account and date."""
    return latest_snapshot_rows(read_snapshot(spark, data_dir))


# --- audits --------------------------------------------------------------------


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date, rows and each defect the report is sensitive to."""
    return A.quality_profile(read_snapshot(spark, data_dir))


def snapshot_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and dates whose balance was delivered more than once with different values."""
    return A.restatements(read_snapshot(spark, data_dir))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date, register accounts missing from it and ids unknown to the register."""
    return A.completeness(read_snapshot(spark, data_dir), read_accounts(spark, data_dir))


def band_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each configured band set gives every inactivity value from -1 up exactly one band."""
    return A.validate_band_sets(read_band_sets(spark, data_dir))


def accounts_load_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the register with normalised status and consistency flags, written as a table."""
    target = job_folder(spark, "accounts_normalized", data_dir)
    write_table(A.normalized_accounts(read_accounts(spark, data_dir)), target)
    return spark.read.parquet(target)


# --- movements between states ---------------------------------------------------


def band_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and balances per (state on the previous month end, state on the report day)."""
    return TR.transition_matrix(read_snapshot(spark, data_dir), PREVIOUS_DAY, REPORT_DAY)


def band_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between inactivity states for every pair of consecutive snapshot dates, with their shares."""
    return TR.roll_rates(read_snapshot(spark, data_dir))


def newly_dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in bands A to C on the previous month end and in band D on the report day."""
    return TR.newly_dormant(read_snapshot(spark, data_dir), PREVIOUS_DAY, REPORT_DAY)


def reactivated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in band D on the previous month end and back in band A on the report day."""
    return TR.reactivated(read_snapshot(spark, data_dir), PREVIOUS_DAY, REPORT_DAY)


def dormancy_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For accounts in band D on the report day, how many consecutive snapshot dates they have been there."""
    return TR.dormancy_streaks(read_snapshot(spark, data_dir), REPORT_DAY)


# --- the ledger -------------------------------------------------------------------


def _posted(spark: SparkSession, data_dir: str) -> DataFrame:
    return posted_ledger(final_ledger_versions(balance_columns(read_ledger(spark, data_dir))))


def transactions_ingest_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw feed into a current ledger table (one final version per transaction) plus quarantine."""
    target = job_folder(spark, "ledger", data_dir)
    return L.ingest_ledger(read_ledger(spark, data_dir), f"{target}/current", f"{target}/quarantine")


def daily_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted money movement per day and transaction type."""
    return L.daily_totals(_posted(spark, data_dir))


def last_activity_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the last posted transaction and posted count as of the end of the report day."""
    return last_activity(_posted(spark, data_dir), REPORT_DAY)


def late_transactions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction day, deliveries that arrived more than a day late."""
    return L.late_deliveries(read_ledger(spark, data_dir))


def orphan_transactions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger money booked to no account or to accounts missing from the register."""
    return L.orphan_transactions(balance_columns(read_ledger(spark, data_dir)), read_accounts(spark, data_dir))


def longest_inactivity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the longest quiet period in its posted history up to the report day."""
    return L.inactivity_gaps(_posted(spark, data_dir), REPORT_DAY)


def ledger_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account statements: every posted transaction with the account's balance after it."""
    return H.statements(_posted(spark, data_dir))


def account_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each account entered and left every inactivity band, up to the report day."""
    return H.band_history(_posted(spark, data_dir), REPORT_DAY)


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of account opening, accounts still used and money held in each later month up to the report day's."""
    return H.retention_curve(read_accounts(spark, data_dir), _posted(spark, data_dir), REPORT_DAY)


def closed_accounts_with_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed accounts that still hold or owe money on the report day."""
    return H.closed_with_balance(read_snapshot(spark, data_dir), read_accounts(spark, data_dir), REPORT_DAY)


def build_balance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the snapshot for every delivered snapshot date from the register and ledger; write it by date."""
    dates = snapshot_dates(read_snapshot(spark, data_dir))
    derived = build_snapshots(read_accounts(spark, data_dir), _posted(spark, data_dir), dates)
    target = job_folder(spark, "derived_snapshot", data_dir)
    write_table(derived, target, partition_by="balance_date")
    return spark.read.schema(DERIVED_SNAPSHOT).parquet(target).select(*DERIVED_SNAPSHOT.fieldNames())


def build_balance_snapshot_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report day's derived snapshot as known at the end of that day (later deliveries ignored)."""
    ledger = balance_columns(read_ledger(spark, data_dir)).where(F.col("ingested_at") < end_of_day(REPORT_DAY))
    posted = posted_ledger(final_ledger_versions(ledger))
    return build_snapshots(read_accounts(spark, data_dir), posted, [REPORT_DAY])


def balance_by_inactivity_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: derive the report day's snapshot from the ledger, then report on it."""
    derived = build_snapshots(read_accounts(spark, data_dir), _posted(spark, data_dir), [REPORT_DAY])
    return R.inactivity_report(derived, REPORT_DAY)


def snapshot_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose delivered report-day snapshot row differs from the ledger-derived one."""
    derived = build_snapshots(read_accounts(spark, data_dir), _posted(spark, data_dir), [REPORT_DAY])
    return L.reconcile(read_snapshot(spark, data_dir), derived, REPORT_DAY)


def snapshot_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the derived snapshot forward one day at a time through May 2022, persisting each day."""
    target = work_folder(spark, "rollforward", fresh=True)
    return L.roll_forward(
        spark, read_accounts(spark, data_dir), _posted(spark, data_dir), "2022-04-30", "2022-05-31", target
    )


# --- loads, publishing and streams ---------------------------------------------------


def snapshot_load_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered snapshot files under the declared schema into a date-partitioned table."""
    target = job_folder(spark, "snapshot_loaded", data_dir)
    return P.load_snapshot_files(
        spark, table_path(data_dir, SNAPSHOT_TABLE), f"{target}/table", f"{target}/quarantine"
    )


def balance_report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-date report for every snapshot date into a date-partitioned report table."""
    target = job_folder(spark, "report_table", data_dir)
    return P.publish_report(spark, table_path(data_dir, SNAPSHOT_TABLE), target)


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows into a current-state table keyed by account and date."""
    work = work_folder(spark, "snapshot_upsert", fresh=True)
    query = S.snapshot_upsert_stream(spark, table_path(data_dir, SNAPSHOT_TABLE), f"{work}/table", f"{work}/checkpoint")
    S.run_to_end(query)
    return read_slices(spark, f"{work}/table", SNAPSHOT)


def stream_report_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows and keep the per-date report table current."""
    work = work_folder(spark, "report_stream", fresh=True)
    query = S.report_by_date_stream(spark, table_path(data_dir, SNAPSHOT_TABLE), f"{work}/report", f"{work}/checkpoint")
    S.run_to_end(query)
    return S.read_report_table(spark, f"{work}/report")


def _ledger_view(spark: SparkSession, data_dir: str, name: str, view, place, schema) -> DataFrame:
    """Stream the whole ledger feed into the view ``name`` and read it."""
    work = work_folder(spark, name, fresh=True)
    S.run_to_end(S.ledger_view_stream(spark, table_path(data_dir, LEDGER_TABLE), work, f"{work}/checkpoint", view, place))
    return S.read_view(spark, work, schema)


def stream_daily_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger feed and keep per-day, per-type posted totals current."""
    return _ledger_view(spark, data_dir, "ledger_totals_stream", S.daily_totals_by_month, S.created_month, DAILY_TOTALS)


def stream_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger feed and maintain each account's last posted transaction, count and balance."""
    return _ledger_view(spark, data_dir, "last_activity_stream", S.last_activity_by_group, S.account_group(), LAST_ACTIVITY)


def stream_dormant_account_wakeups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger feed and keep alerts on money moving in accounts quiet for more than 360 days."""
    return _ledger_view(spark, data_dir, "wakeups_stream", S.wakeups_by_group, S.account_group(), WAKEUPS)


# --- outlook ------------------------------------------------------------------


def dormant_balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money expected in accounts inactive for more than 360 days at each of the next six month ends, with past errors."""
    return DF.forecast_dormant_money(read_accounts(spark, data_dir), _posted(spark, data_dir), REPORT_DAY)


def dormancy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on accounts active and funded on 2021-11-30 (label: out of band A on the report day), score the report day."""
    snapshot, accounts = read_snapshot(spark, data_dir), read_accounts(spark, data_dir)
    # Training and scoring both read the posted ledger of the year before
    # their day; resolving versions once and checkpointing that window keeps
    # the ledger to a single pass.
    ensure_checkpoint_dir(spark)
    window = (F.col("created_at") >= F.lit("2020-12-01").cast("timestamp_ntz")) & (
        F.col("created_at") < end_of_day(REPORT_DAY)
    )
    posted = _posted(spark, data_dir).where(window).checkpoint()
    model, auc = DM.train(snapshot, posted, accounts, anchor="2021-11-30", label_day=REPORT_DAY)
    return DM.score(model, snapshot, posted, accounts, REPORT_DAY, held_out_auc=auc)
