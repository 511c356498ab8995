"""Roll rates on hand-built rows: absent sides, skipped dates, restatements, copies and NULL ids."""

from decimal import Decimal

from builders import D, T, snapshot_rows
from oracle import assert_same_rows

from idlefunds.plans.transitions import roll_rates
from idlefunds.sources.tables import read_snapshot

A, B, DORMANT = "A. Ativos 90 dias", "B. 91-180 dias inativos", "D. 361+ dias inativos"
D1, D2, D3 = D(2022, 3, 31), D(2022, 4, 30), D(2022, 5, 29)


def test_roll_rates_over_consecutive_dates(spark):
    rows = [
        (1, D1, T(2022, 3, 21), 10, "5.00"),
        (1, D2, T(2022, 1, 20), 100, "5.00"),
        (2, D2, T(2022, 4, 30), 0, "1.00"),
        (2, D3, T(2022, 4, 30), 29, "2.00"),
        (3, D1, None, None, "0.00"),
        (3, D3, T(2021, 4, 24), 400, "3.00"),
        (4, D1, T(2022, 4, 5), -5, "1.00", T(2022, 4, 1)),
        (4, D1, T(2022, 2, 9), 50, "7.00", T(2022, 4, 2)),
        (4, D2, T(2022, 4, 1), 29, "7.00"),
        (4, D2, T(2022, 4, 1), 29, "7.00"),
        (4, D3, T(2022, 5, 1), 28, "7.00"),
        (None, D2, T(2022, 4, 1), 29, "100.00"),
    ]
    got = [tuple(r) for r in roll_rates(snapshot_rows(spark, rows)).collect()]
    m = Decimal
    expected = [
        (D1, D2, A, B, 1, m("5.00"), m("5.00"), 0.5),
        (D1, D2, A, A, 1, m("7.00"), m("7.00"), 0.5),
        (D1, D2, "never transacted", "absent", 1, m("0.00"), None, 1.0),
        (D1, D2, "absent", A, 1, None, m("1.00"), 1.0),
        (D2, D3, B, "absent", 1, m("5.00"), None, 1.0),
        (D2, D3, A, A, 2, m("8.00"), m("9.00"), 1.0),
        (D2, D3, "absent", DORMANT, 1, None, m("3.00"), 1.0),
    ]
    assert_same_rows(got, expected)


def test_roll_rates_aggregate_by_hash_without_joins(spark, data_root):
    df = roll_rates(read_snapshot(spark, str(data_root / "sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Python" not in plan
    assert "partial_max" in plan and "partial_count" in plan
    assert "Join" not in plan
