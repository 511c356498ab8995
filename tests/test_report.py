"""The inactivity report's rules on hand-built rows: bands, counts, rounding, NULLs, errors."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import EDGE_EXPECTED, EDGE_ROWS, band_a_rows, snapshot_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from idlefunds.functions.bands import DEFAULT_BANDS, Band, band_label
from idlefunds.plans.report import REPORT_COLUMNS, exact_report, inactivity_report

DAY = "2022-05-29"


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_edge_rows_give_expected_report_in_band_order(spark):
    report = inactivity_report(snapshot_rows(spark, EDGE_ROWS), DAY)
    assert tuple(report.columns) == REPORT_COLUMNS
    assert [f.dataType.simpleString() for f in report.schema.fields] == [
        "string", "bigint", "bigint", "int", "decimal(19,2)"
    ]
    assert rows_of(report) == EDGE_EXPECTED


def test_result_does_not_depend_on_partitioning_or_other_dates(spark):
    base = snapshot_rows(spark, EDGE_ROWS)
    other_day = [(98, dt.date(2022, 5, 30), dt.datetime(2022, 5, 1), 5, "1.00")]
    noise = snapshot_rows(spark, [(99, None, None, 5, "1.00")] * 3 + other_day)
    shuffled = base.unionByName(noise).repartition(7)
    assert rows_of(inactivity_report(shuffled, DAY)) == EDGE_EXPECTED


def test_nobody_funded_fails_by_default_and_is_null_on_request(spark):
    df = snapshot_rows(spark, band_a_rows(["0.00", "-5.00"]))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        inactivity_report(df, DAY).collect()
    assert rows_of(inactivity_report(df, DAY, on_zero="null")) == [("A. Ativos 90 dias", 2, 0, -5, None)]


def test_all_null_balances_give_null_measures(spark):
    df = snapshot_rows(spark, band_a_rows([None, None]))
    assert rows_of(inactivity_report(df, DAY)) == [("A. Ativos 90 dias", 2, 0, None, None)]


def test_int_total_bounds(spark):
    fits = snapshot_rows(spark, band_a_rows(["2147483647.49"]))
    assert rows_of(inactivity_report(fits, DAY)) == [
        ("A. Ativos 90 dias", 1, 1, 2147483647, Decimal("2147483647.49"))
    ]
    over = snapshot_rows(spark, band_a_rows(["2147483647.50"]))
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        inactivity_report(over, DAY).collect()
    assert rows_of(inactivity_report(over, DAY, total_type="bigint")) == [
        ("A. Ativos 90 dias", 1, 1, 2147483648, Decimal("2147483647.50"))
    ]


def test_negative_int_total_bound(spark):
    low = snapshot_rows(spark, band_a_rows(["-2147483648.49", "1.00"]))
    assert rows_of(inactivity_report(low, DAY))[0][3] == -2147483647
    under = snapshot_rows(spark, band_a_rows(["-2147483648.50"]))
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"):
        inactivity_report(under, DAY, on_zero="null").collect()


def test_empty_input_gives_no_rows(spark):
    df = snapshot_rows(spark, [])
    assert rows_of(inactivity_report(df, DAY)) == []


def test_ratio_rounds_half_away_from_zero_in_cents(spark):
    # 0.05 / 2 = 0.025 -> 0.03 ; -0.05 / 2 -> -0.03 ; 1.00 / 3 = 0.333.. -> 0.33 ; 2.00 / 3 -> 0.67
    cases = [(["0.05", "0.00"], "0.05"), (["0.04", "0.01"], "0.03"), (["1.00", "0.00", "0.00"], "1.00")]
    for balances, expected in cases:
        df = snapshot_rows(spark, band_a_rows(balances))
        assert rows_of(inactivity_report(df, DAY))[0][4] == Decimal(expected)
    thirds = snapshot_rows(spark, band_a_rows(["1.00", "0.50", "0.50"]))
    assert rows_of(inactivity_report(thirds, DAY))[0][4] == Decimal("0.67")
    halves = snapshot_rows(spark, band_a_rows(["0.03", "0.02", "-0.06"]))
    assert rows_of(inactivity_report(halves, DAY))[0][4] == Decimal("-0.01")


def test_custom_bands_first_match_wins_and_unmatched_is_null(spark):
    bands = (Band("low", 0, 10), Band("overlap", 5, 20), Band("open", 21))
    df = spark.createDataFrame([(-3,), (0,), (7,), (15,), (21,), (None,)], "d int")
    labels = [r[0] for r in df.select(band_label("d", bands)).collect()]
    assert labels == [None, "low", "low", "overlap", "open", None]


def test_default_bands_edges(spark):
    df = spark.createDataFrame([(v,) for v in (-2, -1, 90, 91, 180, 181, 360, 361, 10**6)], "d int")
    labels = [r[0] for r in df.select(band_label("d", DEFAULT_BANDS)).collect()]
    assert labels == [None] + ["A. Ativos 90 dias"] * 2 + ["B. 91-180 dias inativos"] * 2 + [
        "C. 181-360 dias inativos"
    ] * 2 + ["D. 361+ dias inativos"] * 2


def test_exact_report_adds_up(spark):
    df = snapshot_rows(spark, EDGE_ROWS)
    out = exact_report(df, DAY)
    total = out.agg(F.sum("saldo_total_exact")).first()[0]
    eligible = df.where((F.col("balance_date") == F.lit(DAY).cast("date")) & F.col("max_transaction_created_at").isNotNull())
    assert total == eligible.agg(F.sum("balance")).first()[0]
    b = {r["categoria"]: r for r in out.collect()}
    assert b["B. 91-180 dias inativos"]["negative_balance_total"] == Decimal("-39.50")
    assert b["B. 91-180 dias inativos"]["rows_null_balance"] == 1
    assert b["A. Ativos 90 dias"]["negative_balance_total"] == Decimal("0.00")
