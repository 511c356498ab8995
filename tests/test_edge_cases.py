"""Hand-built edge cases for streaks, top-k ties, histogram buckets and band-set validation."""

import datetime as dt
from decimal import Decimal

from builders import snapshot_rows

from idlefunds.operators.ledger import build_snapshots
from idlefunds.plans import snapshot_audits as A
from idlefunds.plans import snapshot_views as V
from idlefunds.plans import transitions as TR
from idlefunds.sources import schemas

D, T = dt.date, dt.datetime
TX = T(2020, 1, 1)


def test_streak_is_broken_by_a_missing_date_and_by_another_band(spark):
    dates = [D(2022, 3, 31), D(2022, 4, 30), D(2022, 5, 28), D(2022, 5, 29)]
    rows = [
        # account 1: band D on every date -> streak 4
        *[(1, d, TX, 400, "1.00") for d in dates],
        # account 2: no row on 2022-04-30 -> streak 2 (05-28, 05-29)
        (2, dates[0], TX, 400, "1.00"), (2, dates[2], TX, 400, "1.00"), (2, dates[3], TX, 400, "2.00"),
        # account 3: band C on 05-28 -> streak 1
        (3, dates[1], TX, 400, "1.00"), (3, dates[2], TX, 200, "1.00"), (3, dates[3], TX, 400, "3.00"),
        # account 4: not in band D on the day -> absent
        (4, dates[3], TX, 10, "1.00"),
        # account 5: a later restatement moves it out of band D on the day
        (5, dates[3], TX, 400, "1.00", T(2022, 6, 1)), (5, dates[3], TX, 20, "1.00", T(2022, 6, 2)),
    ]
    got = {r["fox_id"]: (r["streak"], r["streak_start"], r["balance"]) for r in TR.dormancy_streaks(snapshot_rows(spark, rows), "2022-05-29").collect()}
    assert got == {
        1: (4, dates[0], Decimal("1.00")),
        2: (2, dates[2], Decimal("2.00")),
        3: (1, dates[3], Decimal("3.00")),
    }


def test_top_balances_rank_ties_by_account_and_keep_one_row_per_account(spark):
    day, rows = D(2022, 5, 29), []
    for fox_id, balance in [(5, "10.00"), (3, "10.00"), (9, "50.00"), (9, "20.00"), (4, "1.00")]:
        rows.append((fox_id, day, TX, 500, balance))
    rows.append((7, day, TX, 300, "999.00"))  # band C, left out
    got = [tuple(r) for r in V.top_dormant_balances(snapshot_rows(spark, rows), day, k=3).collect()]
    assert got == [(1, 9, Decimal("50.00"), 500), (2, 3, Decimal("10.00"), 500), (3, 5, Decimal("10.00"), 500)]


def test_histogram_floors_negative_days(spark):
    day = D(2022, 5, 29)
    rows = [(1, day, TX, -2, "1.00"), (2, day, TX, -1, None), (3, day, TX, 0, "0.00"), (4, day, TX, 29, "2.00"), (5, day, TX, 30, "3.00")]
    got = {r["bucket_start"]: (r["rows"], r["funded_rows"], r["balance_total"]) for r in V.inactivity_histogram(snapshot_rows(spark, rows), day).collect()}
    assert got == {-30: (2, 1, Decimal("1.00")), 0: (2, 1, Decimal("2.00")), 30: (1, 1, Decimal("3.00"))}


def test_band_set_validation_counts_overlaps_and_gaps(spark):
    bands = spark.createDataFrame(
        [
            ("good", "a", -1, 10, 1), ("good", "b", 11, None, 2),
            ("overlap", "a", -1, 10, 1), ("overlap", "b", 8, None, 2),
            ("gap", "a", 0, 10, 1), ("gap", "b", 15, 20, 2),
        ],
        schemas.BAND_SETS,
    )
    got = {r["band_set"]: tuple(r)[1:] for r in A.validate_band_sets(bands).collect()}
    assert got["good"] == (2, -1, True, 0, 0, True)
    assert got["overlap"] == (2, -1, True, 3, 0, False)
    # 'gap': -1 and 11..14 uncovered, lowest day 0, no open end.
    assert got["gap"] == (2, 0, False, 0, 5, False)


def test_a_stray_far_date_does_not_stop_the_snapshot_derivation(spark):
    accounts = spark.sql("select 'a' fox_id, timestamp_ntz '2022-01-01 08:00:00' created_at")
    posted = spark.sql(
        "select 'a' fox_id, timestamp_ntz '2022-01-02 09:00:00' created_at, cast(5 as decimal(19,2)) amount"
        " union all select 'a', timestamp_ntz '2022-01-05 09:00:00', cast(-2 as decimal(19,2))"
    )
    rows = build_snapshots(accounts, posted, ["2022-01-03", "2022-01-05", "9999-12-31"]).orderBy("balance_date").collect()
    assert [(str(r["balance_date"]), float(r["balance"])) for r in rows] == [("2022-01-03", 5.0), ("2022-01-05", 3.0), ("9999-12-31", 3.0)]
    assert [r["days_inactive"] for r in rows[:2]] == [1, 0]


def test_band_edges_up_to_the_largest_int(spark):
    from idlefunds.plans.snapshot_audits import validate_band_sets
    from idlefunds.sources import schemas

    bands = [("closed", "all", -1, 2**31 - 1, 1), ("open", "low", -1, 9, 1), ("open", "high", 10, None, 2)]
    rows = validate_band_sets(spark.createDataFrame(bands, schemas.BAND_SETS)).collect()
    assert {r.band_set: (r.uncovered_days, r.overlapping_days, r.open_ended, r.valid) for r in rows} == {
        "closed": (0, 0, False, False),
        "open": (0, 0, True, True),
    }
