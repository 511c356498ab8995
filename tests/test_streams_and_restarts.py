"""Streaming jobs and step-wise jobs: results equal the batch definitions, across stops and restarts."""

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest
from oracle import assert_same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from idlefunds import queries
from idlefunds.operators.dedup import final_ledger_versions, latest_snapshot_rows
from idlefunds.operators.ledger import build_snapshots, posted_ledger
from idlefunds.plans import ledger_jobs as L
from idlefunds.plans.account_histories import wakeups
from idlefunds.plans.slices import read_slices
from idlefunds.plans.report import inactivity_report
from idlefunds.sources import schemas
from idlefunds.sources.tables import read_accounts, read_ledger, read_snapshot
from idlefunds.streaming import jobs as S


def rows(df):
    return [tuple(r) for r in df.collect()]


def split_into_files(df, folder, parts, order_by):
    """Write ``df`` as ``parts`` Parquet files in arrival order (one file per delivery)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(1, parts + 1)]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="idlefunds-test-")


def _copy_parts(spark, parts, landing):
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(landing)


def test_snapshot_upsert_survives_restarts_and_any_order(spark, data_root, work):
    snapshot = read_snapshot(spark, str(data_root / "odd"))
    parts = split_into_files(snapshot, f"{work}/parts", 4, [F.rand(7)])
    landing, target, ckpt = f"{work}/landing", f"{work}/target", f"{work}/ckpt"
    for chunk in (parts[:1], parts[1:3], parts[3:]):
        _copy_parts(spark, chunk, landing)
        S.run_to_end(S.snapshot_upsert_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    got = read_slices(spark, target, snapshot.schema)
    assert_same_rows(rows(got), rows(latest_snapshot_rows(snapshot)))


def test_report_stream_equals_all_dates_report(spark, data_root, work):
    snapshot = read_snapshot(spark, str(data_root / "odd"))
    parts = split_into_files(snapshot, f"{work}/parts", 3, [F.rand(3)])
    landing, target, ckpt = f"{work}/landing", f"{work}/report", f"{work}/ckpt"
    for chunk in (parts[:2], parts[2:]):
        _copy_parts(spark, chunk, landing)
        S.run_to_end(S.report_by_date_stream(spark, landing, target, ckpt, max_files_per_trigger=1))
    expected = inactivity_report(snapshot, None, total_type="bigint", on_zero="null", by=("balance_date",), ordered=False)
    assert_same_rows(rows(S.read_report_table(spark, target)), rows(expected))


VIEWS = {
    "totals": (S.daily_totals_by_month, S.created_month, schemas.DAILY_TOTALS, L.daily_totals),
    "activity": (S.last_activity_by_group, S.account_group(8), schemas.LAST_ACTIVITY, lambda p: S.last_activity_by_group(p.withColumn("place", F.lit(0))).drop("place")),
    "wakeups": (S.wakeups_by_group, S.account_group(8), schemas.WAKEUPS, wakeups),
}


@pytest.mark.parametrize("name", VIEWS)
def test_ledger_views_equal_batch_definitions_in_any_order_across_restarts(spark, data_root, work, name):
    view, place, schema, definition = VIEWS[name]
    ledger = read_ledger(spark, str(data_root / "sf0.001"))
    parts = split_into_files(ledger, f"{work}/parts", 4, [F.rand(11)])
    landing = f"{work}/landing"
    for chunk in (parts[:1], parts[1:3], parts[3:]):
        _copy_parts(spark, chunk, landing)
        S.run_to_end(S.ledger_view_stream(spark, landing, f"{work}/out", f"{work}/ckpt", view, place, max_files_per_trigger=2))
    expected = definition(posted_ledger(final_ledger_versions(ledger)))
    assert_same_rows(rows(S.read_view(spark, f"{work}/out", schema)), rows(expected))


def _deliver(spark, work, versions, name):
    """Stream made-up deliveries one file at a time and read the view after each."""
    view, place, schema, _ = VIEWS[name]
    for n, (id_, account, created, amount, status, arrived) in enumerate(versions):
        row = (id_, account, created, Decimal(amount), "deposit", status, "app", None, arrived)
        spark.createDataFrame([row], schemas.LEDGER).write.mode("append").parquet(f"{work}/landing")
        S.run_to_end(S.ledger_view_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt", view, place))
        yield S.read_view(spark, f"{work}/out", schema).collect()


def test_a_month_whose_only_posting_is_reversed_leaves_the_totals(spark, work):
    t = dt.datetime
    versions = [
        (1, 10, t(2022, 5, 1), "5.00", "posted", t(2022, 5, 1, 1)),
        (1, 10, t(2022, 5, 1), "5.00", "reversed", t(2022, 5, 3)),
        (2, 10, t(2022, 4, 1), "1.00", "posted", t(2022, 5, 4)),
        (2, 11, t(2022, 3, 1), "1.00", "a status that ranks lower", t(2022, 5, 2)),
    ]
    assert [[r.created_date.month for r in view] for view in _deliver(spark, work, versions, "totals")] == [[5], [], [4], [4]]


def test_alerts_are_withdrawn_and_corrected(spark, work):
    t = dt.datetime
    versions = [
        (1, 10, t(2020, 1, 1), "5.00", "posted", t(2020, 1, 1)),
        (2, 10, t(2022, 1, 1), "1.00", "posted", t(2022, 1, 1)),  # quiet for 731 days
        (3, 10, t(2020, 2, 1), "2.00", "posted", t(2022, 1, 2)),  # late: quiet for 700 days, with more money
        (4, 10, t(2021, 6, 1), "9.00", "posted", t(2022, 1, 3)),  # late: another alert takes the place of the first
        (4, 10, t(2021, 6, 1), "9.00", "failed", t(2022, 1, 4)),
    ]
    seen = [[(r.transaction_id, r.quiet_days, str(r.balance_before)) for r in view] for view in _deliver(spark, work, versions, "wakeups")]
    assert seen == [[], [(2, 731, "5.00")], [(2, 700, "7.00")], [(4, 486, "7.00")], [(2, 700, "7.00")]]


def test_transactions_follow_their_final_version_between_accounts(spark, work):
    t = dt.datetime
    created = t(2022, 1, 1)
    versions = [
        (1, 10, created, "5.00", "posted", t(2022, 1, 1)),
        (1, 11, created, "5.00", "refunded", t(2022, 1, 5)),  # leaves account 10, but is not posted
        (2, None, created, "7.00", "unclear", t(2022, 1, 5)),
        (2, 12, created, "7.00", "posted", t(2022, 1, 4)),  # older than the version without an account
        (1, 11, created, "5.00", "posted", t(2022, 1, 6)),
        (1, 10, created, "6.00", "posted", t(2022, 1, 7)),  # back again
        (2, 12, created, "8.00", "posted", t(2022, 1, 8)),
    ]
    seen = [sorted((r.fox_id, str(r.posted_balance)) for r in view) for view in _deliver(spark, work, versions, "activity")]
    assert seen == [[(10, "5.00")], [], [], [], [(11, "5.00")], [(10, "6.00")], [(10, "6.00"), (12, "8.00")]]


def test_a_ledger_batch_adds_few_files_and_no_operator_state(spark, data_root, work):
    view, place, _, _ = VIEWS["activity"]
    read_ledger(spark, str(data_root / "sf0.001")).repartition(6).write.parquet(f"{work}/landing")
    S.run_to_end(S.ledger_view_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/ckpt", view, place))
    parts = [p for p in Path(f"{work}/out/log").iterdir() if p.is_dir()]
    files = list(Path(f"{work}/out/log").glob("*/*/*.parquet"))
    assert len(parts) >= 8 and len(files) < 2 * len(parts)
    assert not list(Path(f"{work}/ckpt").glob("state/*/*"))


def test_streams_read_partitioned_tables(spark, data_root, work):
    folder, name = str(data_root / "sf0.001"), "active_inactive_accounts_balance"
    read_snapshot(spark, folder).write.partitionBy("balance_date").parquet(f"{work}/{name}.parquet")
    for job in (queries.stream_report_by_date, queries.stream_snapshot_upsert):
        assert_same_rows(rows(job(spark, work)), rows(job(spark, folder)))


def test_rollforward_resumes_and_equals_direct_derivation(spark, data_root, work):
    data_dir = str(data_root / "sf0.001")
    accounts, posted = read_accounts(spark, data_dir), posted_ledger(final_ledger_versions(read_ledger(spark, data_dir)))
    target = f"{work}/roll"
    # Stop after a week, then resume to the end of the month.
    L.roll_forward(spark, accounts, posted, "2022-04-30", "2022-05-07", target)
    out = L.roll_forward(spark, accounts, posted, "2022-04-30", "2022-05-31", target)
    days = [f"2022-05-{d:02d}" for d in range(1, 32)]
    direct = build_snapshots(accounts, posted, days)
    assert_same_rows(rows(out), rows(direct))


def test_registered_stream_job_runs_on_table_folder(spark, data_root):
    df = queries.stream_report_by_date(spark, str(data_root / "sf0.001"))
    assert df.count() > 0


def test_state_partitions_are_fixed_at_first_start_and_kept(spark, data_root, work):
    snapshot = read_snapshot(spark, str(data_root / "odd"))
    parts = split_into_files(snapshot, f"{work}/parts", 2, [F.rand(5)])
    landing, target, ckpt = f"{work}/landing", f"{work}/report", f"{work}/ckpt"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for chunk, asked in ((parts[:1], 3), (parts[1:], 5)):
        _copy_parts(spark, chunk, landing)
        S.run_to_end(S.report_by_date_stream(spark, landing, target, ckpt, max_files_per_trigger=1, state_partitions=asked))
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    # the restart asked for 5, but state keeps the 3 parts it was first split into
    assert sorted(p.name for p in (Path(ckpt) / "state" / "0").iterdir() if p.name.isdigit()) == ["0", "1", "2"]
    expected = inactivity_report(snapshot, None, total_type="bigint", on_zero="null", by=("balance_date",), ordered=False)
    assert_same_rows(rows(S.read_report_table(spark, target)), rows(expected))
    with pytest.raises(ValueError):
        S.report_by_date_stream(spark, landing, target, f"{work}/other", state_partitions=0)
