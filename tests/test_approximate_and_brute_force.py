"""Queries without exact SQL, checked against brute-force computations on the same rows."""

import math

from pyspark.sql import functions as F

from idlefunds import queries
from idlefunds.functions.bands import DEFAULT_BANDS, band_label
from idlefunds.sources.tables import read_snapshot


def eligible(spark, data_dir):
    snap = read_snapshot(spark, data_dir)
    return snap.where(
        (F.col("balance_date") == F.lit("2022-05-29").cast("date")) & F.col("max_transaction_created_at").isNotNull()
    ).withColumn("categoria", band_label("days_inactive", DEFAULT_BANDS))


def test_distinct_users_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd", "sf0.1"):
        data_dir = str(data_root / folder)
        got = {r["categoria"]: r for r in queries.approx_distinct_users_by_band(spark, data_dir).collect()}
        exact = eligible(spark, data_dir).groupBy("categoria").agg(
            F.count("fox_id").alias("rows"), F.countDistinct("fox_id").alias("d")
        )
        for r in exact.collect():
            assert got[r["categoria"]]["rows"] == r["rows"]
            est = got[r["categoria"]]["distinct_users"]
            assert abs(est - r["d"]) <= 0.05 * r["d"], (folder, r, est)


def test_quantiles_are_present_values_with_rank_within_tolerance(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = str(data_root / folder)
        got = {r["categoria"]: r for r in queries.approx_balance_quantiles_by_band(spark, data_dir).collect()}
        values = {}
        for r in eligible(spark, data_dir).where(F.col("balance").isNotNull()).select("categoria", "balance").collect():
            values.setdefault(r["categoria"], []).append(r["balance"])
        assert set(got) == set(values)
        for band, vals in values.items():
            vals.sort()
            n = len(vals)
            assert got[band]["n"] == n
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = got[band][col]
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                assert ranks, (band, col, v)
                assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (band, col)


def test_threshold_sweep_is_non_increasing(spark, data_root):
    out = queries.dormancy_threshold_sweep(spark, str(data_root / "sf0.01")).orderBy("threshold_days").collect()
    assert [r["threshold_days"] for r in out] == list(range(0, 721, 30))
    for a, b in zip(out, out[1:]):
        assert a["users"] >= b["users"] and a["funded_users"] >= b["funded_users"]


def test_account_band_assignment_regroups_to_the_report(spark, data_root):
    data_dir = str(data_root / "odd")
    rows = queries.account_band_assignment(spark, data_dir)
    regrouped = rows.groupBy("categoria").agg(F.count("fox_id").alias("u"), F.sum("balance").alias("s"))
    report = queries.balance_by_inactivity_exact(spark, data_dir)
    a = {r["categoria"]: (r["u"], r["s"]) for r in regrouped.collect()}
    b = {r["categoria"]: (r["total_usuarios"], r["saldo_total_exact"]) for r in report.collect()}
    assert a == b


def test_transition_matrix_accounts_cover_both_dates(spark, data_root):
    data_dir = str(data_root / "odd")
    total = queries.band_transition_matrix(spark, data_dir).agg(F.sum("accounts")).first()[0]
    snap = read_snapshot(spark, data_dir).where(
        F.col("fox_id").isNotNull() & F.col("balance_date").isin("2022-04-30", "2022-05-29")
    )
    assert total == snap.select("fox_id").distinct().count()


def test_dormancy_model_beats_chance_on_held_out_accounts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored = queries.dormancy_risk_model(spark, data_dir)
    rows = scored.collect()
    assert rows and all(0.0 <= r["dormancy_risk"] <= 1.0 for r in rows)
    assert rows[0]["model_auc"] > 0.6
    assert len({r["fox_id"] for r in rows}) == len(rows)


def test_approximate_queries_on_small_built_rows(spark):
    import datetime as dt
    from decimal import Decimal

    from builders import snapshot_rows

    from idlefunds.plans import snapshot_views as V

    day, tx = dt.date(2022, 5, 29), dt.datetime(2022, 5, 1)
    rows = []
    for i in range(1, 401):
        rows.append((i % 150, day, tx, 10, f"{i}.00"))  # repeated ids in band A
    rows += [(None, day, tx, 10, "7.00"), (5, day, tx, 10, None), (7, day, tx, None, "-3.00"), (8, day, None, 400, "9.00")]
    df = snapshot_rows(spark, rows)
    distinct = {r["categoria"]: r for r in V.approx_distinct_users(df, day).collect()}
    assert distinct["A. Ativos 90 dias"]["rows"] == 401
    assert abs(distinct["A. Ativos 90 dias"]["distinct_users"] - 150) <= 0.05 * 150
    assert distinct[None]["rows"] == 1 and distinct[None]["distinct_users"] == 1.0
    assert "D. 361+ dias inativos" not in distinct
    quantiles = {r["categoria"]: r for r in V.approx_balance_quantiles(df, day).collect()}
    band_a = quantiles["A. Ativos 90 dias"]
    assert band_a["n"] == 401
    values = sorted([Decimal(i) for i in range(1, 401)] + [Decimal(7)])
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * 401)
        ranks = [i + 1 for i, v in enumerate(values) if v == band_a[col]]
        assert min(abs(r - target) for r in ranks) <= 0.01 * 401 + 1
    assert quantiles[None]["p50"] == Decimal("-3.00")
