"""Ledger ingestion: one final version per transaction, quarantine with reasons, idempotent reruns."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from idlefunds.plans.ledger_jobs import ingest_ledger
from idlefunds.sources import schemas

T = dt.datetime


def feed(spark):
    # Made-up ledger deliveries: versions, a replay, same-time ties and unusable rows.
    rows = [
        (1, 10, T(2022, 5, 1, 9), Decimal("5.00"), "deposit", "pending", "app", "ref 1", T(2022, 5, 1, 9, 1)),
        (1, 10, T(2022, 5, 1, 9), Decimal("5.00"), "deposit", "posted", "app", "ref 1", T(2022, 5, 2)),
        (1, 10, T(2022, 5, 1, 9), Decimal("5.00"), "deposit", "posted", "app", "ref 1", T(2022, 5, 2)),
        (2, 11, T(2022, 5, 3), Decimal("-2.00"), "fee", "pending", "APP", "x" * 5000, T(2022, 5, 3, 1)),
        (2, 11, T(2022, 5, 3), Decimal("-2.00"), "fee", "failed", "APP", "x" * 5000, T(2022, 5, 3, 1)),
        (3, None, T(2022, 5, 4), Decimal("1.00"), "deposit", "posted", None, None, T(2022, 5, 4)),
        (4, 12, T(2022, 5, 4), None, "deposit", "posted", None, None, T(2022, 5, 4)),
        (5, 13, T(2022, 5, 5), Decimal("3.00"), "cashback", "posted", "card", "Devolução", T(2022, 5, 5)),
        (5, 13, T(2022, 5, 5), Decimal("3.00"), "cashback", "reversed", "card", "Devolução", T(2022, 5, 9)),
    ]
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_ingest_keeps_final_versions_and_quarantines(spark):
    work = tempfile.mkdtemp(prefix="idlefunds-test-")
    for _ in range(2):
        current = ingest_ledger(feed(spark), f"{work}/ledger", f"{work}/quarantine")
    got = {r["transaction_id"]: (r["status"], r["description"]) for r in current.collect()}
    assert got == {1: ("posted", "ref 1"), 2: ("failed", "x" * 5000), 5: ("reversed", "Devolução")}
    table = spark.read.parquet(f"{work}/ledger")
    assert table.count() == 3
    assert "created_date" in table.columns
    reasons = {r["transaction_id"]: r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert reasons == {3: "null_fox_id", 4: "null_amount"}
    assert table.where(F.length("description") == 5000).count() == 1
