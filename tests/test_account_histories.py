"""Statements, band history, cohorts and closed accounts: rows worked out by hand, the laws they keep, and hot accounts."""

import datetime as dt
from decimal import Decimal

import pytest

from idlefunds import queries
from idlefunds.functions.bands import Band
from idlefunds.plans import account_histories
from idlefunds.plans.account_histories import band_history, closed_with_balance, retention_curve, statements, wakeups
from idlefunds.sources import schemas

D, T = dt.date, dt.datetime


def postings(spark, rows):
    """rows: (transaction_id, fox_id, created_at, amount)."""
    full = [(i, a, t, Decimal(m), "fee", "posted", None, None, t) for i, a, t, m in rows]
    return spark.createDataFrame(full, schemas.LEDGER)


def register(spark, rows):
    """rows: (fox_id, created_at[, closed_at])."""
    return spark.createDataFrame([(r[0], r[1], "personal", "active", r[2] if len(r) > 2 else None, None) for r in rows], schemas.ACCOUNTS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_statement_lines_follow_time_then_id(spark):
    lines = [(5, 1, T(2022, 1, 2, 9), "-3.00"), (4, 1, T(2022, 1, 2, 9), "1.50"), (9, 1, T(2022, 1, 1), "10.00"), (2, 2, T(2022, 1, 2), "-0.01")]
    got = [(r.fox_id, r.line_no, r.transaction_id, r.balance_after) for r in statements(postings(spark, lines)).collect()]
    assert sorted(got) == [(1, 1, 9, Decimal("10.00")), (1, 2, 4, Decimal("11.50")), (1, 3, 5, Decimal("8.50")), (2, 1, 2, Decimal("-0.01"))]


def test_a_hot_account_is_spread_over_its_days(spark):
    lines = [(i, 7, T(2022, 1, 1) + dt.timedelta(hours=i), "1.00") for i in range(2400)]
    result = statements(postings(spark, lines))
    assert {r.line_no: r.balance_after for r in result.collect()} == {i: Decimal(i) for i in range(1, 2401)}
    plan = result._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "transaction_id" in line]
    assert windows and all("[fox_id" in w and "day#" in w.split("windowspecdefinition(")[1].split(" ASC")[0] for w in windows)


def mixed_lines():
    """One account with a third of all lines and 200 others with a line on each of ten days; some lines have no time."""
    busy = [(i, 7, T(2022, 1, 1) + dt.timedelta(hours=7 * i), "1.25") for i in range(1000)]
    others = [(1000 + i, 100 + i % 200, T(2022, 1, 1) + dt.timedelta(days=i // 200), "-0.50") for i in range(2000)]
    return [*busy, *others, (5000, 7, None, "3.00"), (5001, 100, None, "4.00")]


@pytest.mark.parametrize("most", [1, 10, 10_000])
def test_statements_do_not_hang_on_which_accounts_are_split(spark, monkeypatch, most):
    monkeypatch.setattr(account_histories, "MOST_BUSY_ACCOUNTS", most)
    expected, state = {}, {}
    for i, account, at, amount in sorted(mixed_lines(), key=lambda x: (x[2] or T.min, x[0])):
        n, balance = state.get(account, (0, Decimal("0.00")))
        state[account] = n + 1, balance + Decimal(amount)
        if at is not None:
            expected[i] = account, *state[account]
    result = statements(postings(spark, mixed_lines())).collect()
    assert len(result) == len(expected) == 3000
    assert {r.transaction_id: (r.fox_id, r.line_no, r.balance_after) for r in result} == expected


def test_only_busy_accounts_need_totals_per_day(spark, monkeypatch):
    monkeypatch.setattr(account_histories, "MOST_BUSY_ACCOUNTS", 10)
    result = statements(postings(spark, mixed_lines()).coalesce(2))
    result.collect()
    # Each line moves once; beside that only counts per account and the days of one account do.
    assert shuffled_rows(result._jdf.queryExecution().executedPlan().finalPhysicalPlan()) < 2 * len(mixed_lines())


def test_quiet_periods_are_cut_where_bands_begin(spark):
    start = D(2021, 1, 1)
    at = lambda n: dt.datetime.combine(start + dt.timedelta(days=n), dt.time(12))
    # 91 days between the first two: the account stays in the first band. 92 before the third: one day in the second.
    lines = [(1, 1, at(0), "5.00"), (2, 1, at(91), "1.00"), (3, 1, at(183), "-2.00"), (4, 2, at(10), "7.00")]
    runs = band_history(postings(spark, lines), start + dt.timedelta(days=600))
    got = [(r.fox_id, r.categoria[0], (r.first_day - start).days, (r.last_day - start).days, str(r.balance_end)) for r in runs.collect()]
    assert sorted(got) == [
        (1, "A", 0, 181, "6.00"),
        (1, "A", 183, 273, "4.00"),
        (1, "B", 182, 182, "6.00"),
        (1, "B", 274, 363, "4.00"),
        (1, "C", 364, 543, "4.00"),
        (1, "D", 544, 600, "4.00"),
        (2, "A", 10, 100, "7.00"),
        (2, "B", 101, 190, "7.00"),
        (2, "C", 191, 370, "7.00"),
        (2, "D", 371, 600, "7.00"),
    ]
    one = band_history(postings(spark, lines[:3]), start + dt.timedelta(days=600), [Band("all", 0)])
    assert [(r.first_day, r.last_day) for r in one.collect()] == [(start, start + dt.timedelta(days=600))]


def test_history_agrees_with_derived_snapshots(spark, data_root):
    folder = str(data_root / "sf0.001")
    history = queries.account_band_history(spark, folder)
    snapshot = queries.build_balance_snapshot(spark, folder).where("balance_date < '2022-05-30' and max_transaction_created_at is not null")
    from idlefunds.functions.bands import band_label

    joined = snapshot.alias("s").join(history.alias("h"), "fox_id", "left").where("balance_date between first_day and last_day")
    assert joined.count() == snapshot.count() > 0
    assert joined.where(band_label("days_inactive") != joined["categoria"]).isEmpty()


def test_last_statement_line_is_the_snapshot_balance(spark, data_root):
    folder = str(data_root / "sf0.001")
    lines = queries.ledger_running_balance(spark, folder).where("created_at < timestamp_ntz'2022-05-30'")
    last = {r.fox_id: r for r in lines.orderBy("line_no").collect()}
    snapshot = queries.build_balance_snapshot(spark, folder).where("balance_date = '2022-05-29'").collect()
    assert snapshot and all(r.balance == (last[r.fox_id].balance_after if r.fox_id in last else 0) for r in snapshot)


def test_cohorts_have_every_month(spark):
    accounts = register(spark, [(1, T(2022, 1, 31)), (2, T(2022, 1, 1)), (3, T(2022, 3, 1)), (4, T(2022, 6, 1))])
    lines = [(1, 1, T(2021, 12, 31), "4.00"), (2, 1, T(2022, 3, 1), "-1.00"), (3, 2, T(2022, 3, 31, 23), "2.00"), (4, 1, T(2022, 6, 1), "9.00"), (5, 99, T(2022, 3, 1), "5.00")]
    got = [(r.cohort_month.month, r.months_since_opening, r.accounts, r.active_accounts, r.active_share, str(r.balance_total)) for r in retention_curve(accounts, postings(spark, lines), "2022-04-15").collect()]
    assert sorted(got) == [
        (1, 0, 2, 0, 0.0, "4.00"),
        (1, 1, 2, 0, 0.0, "4.00"),
        (1, 2, 2, 2, 1.0, "5.00"),
        (1, 3, 2, 0, 0.0, "5.00"),
        (3, 0, 1, 0, 0.0, "0.00"),
        (3, 1, 1, 0, 0.0, "0.00"),
    ]


def test_closed_accounts_by_their_current_row(spark):
    day = D(2022, 5, 29)
    rows = [
        (1, day, T(2022, 5, 3), 26, "5.00", T(2022, 5, 30)),
        (1, day, T(2022, 5, 3), 26, "-6.00", T(2022, 6, 2)),
        (2, day, None, None, "1.00", T(2022, 5, 30)),
        (3, day, None, None, "0.00", T(2022, 5, 30)),
        (4, day, None, None, "1.00", T(2022, 5, 30)),
        (5, D(2022, 5, 28), None, None, "1.00", T(2022, 5, 30)),
    ]
    snapshot = spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5]) for r in rows], schemas.SNAPSHOT)
    accounts = register(spark, [(1, T(2020, 1, 1), T(2022, 5, 1)), (2, T(2020, 1, 1), T(2022, 5, 29, 23)), (3, T(2020, 1, 1), T(2021, 1, 1)), (4, T(2020, 1, 1), T(2022, 5, 30)), (5, T(2020, 1, 1), T(2021, 1, 1))])
    got = rows_of(closed_with_balance(snapshot, accounts, day).select("fox_id", "balance", "used_after_closing"))
    assert got == [(1, Decimal("-6.00"), True), (2, Decimal("1.00"), False)]


@pytest.mark.parametrize("job", [queries.ledger_running_balance, queries.account_band_history, queries.cohort_retention_curve])
def test_descriptions_are_not_read(spark, data_root, job):
    plan = job(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan


def shuffled_rows(plan):
    """Rows written to all shuffles below the executed ``plan``."""
    if "QueryStage" in plan.nodeName():
        return shuffled_rows(plan.plan())
    own = plan.metrics().get("shuffleRecordsWritten")
    below = [plan.children().apply(i) for i in range(plan.children().size())]
    return (own.get().value() if own.isDefined() else 0) + sum(map(shuffled_rows, below))


def test_wakeups_move_few_rows_of_busy_accounts(spark):
    days = [*range(1000), 1361, 1721, 2082]  # quiet for 362, 360 and 361 days
    start = dt.datetime(1968, 1, 1, 23)
    rows = [(i, 7, start + dt.timedelta(days=day), Decimal("1.00"), "deposit", "posted", "app", None, start) for i, day in enumerate(days)]
    alerts = wakeups(spark.createDataFrame(rows, schemas.LEDGER).coalesce(4))
    assert [(r.transaction_id, r.quiet_days, str(r.balance_before)) for r in alerts.orderBy("transaction_id").collect()] == [(1000, 362, "1000.00"), (1002, 361, "1002.00")]
    alerts.collect()
    assert 0 < shuffled_rows(alerts._jdf.queryExecution().executedPlan().finalPhysicalPlan()) < 50


@pytest.mark.parametrize("quiet_days", [0, 1, 5, 30])
def test_wakeups_agree_with_a_walk_through_the_postings(spark, quiet_days):
    start = dt.datetime(1969, 12, 1)
    rows = [(i, i % 3, start + dt.timedelta(hours=(i * i * 37) % 9000), Decimal(i), "deposit", "posted", "app", None, start) for i in range(200)]
    expected, last, money = [], {}, {}
    for id_, account, at, amount, *_ in sorted(rows, key=lambda r: (r[2], r[0])):
        if account in last and (at.date() - last[account]).days > quiet_days:
            expected.append((id_, (at.date() - last[account]).days, money[account]))
        last[account], money[account] = at.date(), money.get(account, 0) + amount
    got = wakeups(spark.createDataFrame(rows, schemas.LEDGER), quiet_days).collect()
    assert sorted((r.transaction_id, r.quiet_days, r.balance_before) for r in got) == sorted(expected)
