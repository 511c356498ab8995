"""Loading under a declared schema, idempotent reloads and per-date report slices."""

import datetime as dt
import tempfile

import pytest
from builders import EDGE_ROWS, snapshot_rows
from oracle import assert_same_rows
from pyspark.sql import functions as F

from idlefunds import queries as Q
from idlefunds.plans.publish import load_snapshot_files, publish_report
from idlefunds.plans.report import inactivity_report
from idlefunds.sources.tables import SchemaMismatchError, conform, is_lossless
from idlefunds.sources import schemas
from pyspark.sql import types as T


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="idlefunds-test-")


def test_lossless_widening_rules():
    assert is_lossless(T.IntegerType(), T.LongType())
    assert not is_lossless(T.LongType(), T.IntegerType())
    assert is_lossless(T.DecimalType(10, 2), T.DecimalType(19, 2))
    assert not is_lossless(T.DecimalType(19, 4), T.DecimalType(19, 2))
    assert not is_lossless(T.DoubleType(), T.DecimalType(19, 2))
    assert not is_lossless(T.TimestampType(), T.TimestampNTZType())


def test_missing_or_lossy_column_fails_before_writing(spark, work):
    df = snapshot_rows(spark, EDGE_ROWS)
    df.drop("loaded_at").write.parquet(f"{work}/missing")
    df.withColumn("balance", F.col("balance").cast("double")).write.parquet(f"{work}/lossy")
    for name in ("missing", "lossy"):
        with pytest.raises(SchemaMismatchError):
            load_snapshot_files(spark, f"{work}/{name}", f"{work}/out-{name}", f"{work}/q-{name}")
        with pytest.raises(Exception):
            spark.read.parquet(f"{work}/out-{name}").count()


def test_load_keeps_every_dated_row_quarantines_the_rest_and_reloads_idempotently(spark, work):
    df = snapshot_rows(spark, EDGE_ROWS)
    df.write.parquet(f"{work}/files")
    for _ in range(2):
        loaded = load_snapshot_files(spark, f"{work}/files", f"{work}/table", f"{work}/quarantine")
    assert_same_rows(rows(loaded), rows(df.where(F.col("balance_date").isNotNull())))
    quarantine = spark.read.parquet(f"{work}/quarantine")
    assert quarantine.count() + loaded.count() == df.count()
    assert {r["reason"] for r in quarantine.collect()} == {"null_balance_date"}


def test_publish_replaces_requested_dates_only(spark, work):
    day1, day2 = dt.date(2022, 5, 28), dt.date(2022, 5, 29)
    first = snapshot_rows(spark, [r for r in EDGE_ROWS if r[1] in (day1, day2)])
    first.write.parquet(f"{work}/v1")
    publish_report(spark, f"{work}/v1", f"{work}/report")
    # A restated delivery for day2 only; day1's slice must stay as it was.
    restated = snapshot_rows(spark, [(1, day2, dt.datetime(2022, 5, 29), 3, "50.00")])
    restated.write.parquet(f"{work}/v2")
    for _ in range(2):
        out = publish_report(spark, f"{work}/v2", f"{work}/report", dates=[day2])
    expected_day1 = inactivity_report(first, day1, total_type="bigint", on_zero="null", by=("balance_date",), ordered=False)
    expected_day2 = inactivity_report(restated, day2, total_type="bigint", on_zero="null", by=("balance_date",), ordered=False)
    assert_same_rows(rows(out), rows(expected_day1) + rows(expected_day2))


def test_conform_selects_declared_columns_in_order(spark):
    df = snapshot_rows(spark, EDGE_ROWS).withColumn("extra", F.lit(1)).select("extra", "balance", *schemas.SNAPSHOT.fieldNames()[:4], "loaded_at")
    assert conform(df, schemas.SNAPSHOT).columns == schemas.SNAPSHOT.fieldNames()


@pytest.mark.parametrize("job", [Q.snapshot_load_validated, Q.balance_report_publish])
def test_a_date_that_left_the_source_leaves_the_written_table(spark, tmp_path, job):
    table = f"{tmp_path}/active_inactive_accounts_balance.parquet"
    snapshot_rows(spark, EDGE_ROWS).write.parquet(table)
    assert dt.date(2022, 5, 28) in {r["balance_date"] for r in job(spark, str(tmp_path)).collect()}
    snapshot_rows(spark, [r for r in EDGE_ROWS if r[1] != dt.date(2022, 5, 28)]).write.mode("overwrite").parquet(table)
    assert {r["balance_date"] for r in job(spark, str(tmp_path)).collect()} == {dt.date(2022, 5, 29)}
