"""The forecast of dormant money: its calendar, a case worked out by hand, and its errors on past month ends."""

import datetime as dt
from decimal import Decimal

from idlefunds import queries
from idlefunds.plans.dormant_forecast import dormant_money, forecasts, month_ends

D = dt.date


def test_month_ends():
    assert month_ends(D(2022, 5, 29), 2) == [D(2022, 5, 31), D(2022, 6, 30)]
    assert month_ends(D(2021, 12, 31), 3) == [D(2022, 1, 31), D(2022, 2, 28), D(2022, 3, 31)]
    assert month_ends(D(2022, 5, 29), -2) == [D(2022, 3, 31), D(2022, 4, 30)]
    assert month_ends(D(2022, 1, 31), -2) == [D(2021, 12, 31), D(2022, 1, 31)]


def test_quiet_money_counts_by_its_chance_to_stay(spark):
    origin = D(2022, 4, 30)
    ago = lambda days: origin - dt.timedelta(days=days)
    # Nineteen accounts lasted beyond 300 days, of which ten came back on day 310.
    rows = [(ago(1000), ago(690), Decimal(5))] * 10 + [(ago(800), None, Decimal(0))] * 9
    rows += [(ago(305), None, Decimal(100)), (ago(100), None, Decimal(900)), (ago(340), None, Decimal(30))]
    periods = spark.createDataFrame(rows, "day date, next_day date, balance decimal(29,2)")
    got = {r.months_ahead: r.forecast for r in forecasts(periods, [origin]).collect()}
    # Past 360 days: after 31 days the account at 340; after 61 days also that at 305, if it passes day 310.
    stay = 1 - 10 / (20 + 1)
    assert abs(got[1] - 30) < 1e-6
    assert abs(got[2] - 30 - 100 * stay) < 1e-6
    assert got.keys() == {1, 2, 3, 4, 5, 6} and abs(got[6] - got[2]) < 1e-6
    dormant = {r.target_day: r.dormant_balance for r in dormant_money(periods, [ago(640), ago(690), ago(0)]).collect()}
    assert dormant == {ago(0): Decimal(0)}


def test_forecasts_of_past_months_beat_expecting_no_change(spark, data_root):
    rows = queries.dormant_balance_forecast(spark, str(data_root / "sf0.01")).collect()
    assert sorted((r.months_ahead, r.target_day) for r in rows) == list(enumerate(month_ends(D(2022, 5, 29), 6), 1))
    assert all(r.mean_error < r.mean_error_unchanged / 2 for r in rows)
