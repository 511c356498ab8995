"""Jobs give the same rows whether a table is one file or a folder of part files, and for a chosen day or table."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from idlefunds import queries
from idlefunds.functions.measures import round_ratio_to_cents


def test_streams_read_folder_tables(spark, data_root):
    one_file, folder = str(data_root / "sf0.001"), tempfile.mkdtemp(prefix="idlefunds-test-")
    name = "active_inactive_accounts_balance"
    spark.read.parquet(f"{one_file}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    rows = lambda data: sorted(map(str, queries.stream_report_by_date(spark, data).collect()))
    assert rows(folder) == rows(one_file) != []


def test_report_for_a_chosen_day(spark, data_root):
    folder = str(data_root / "sf0.001")
    assert queries.balance_by_inactivity_for_date(spark, folder, "2022-05-29").collect() == queries.balance_by_inactivity(spark, folder).collect()
    spark.read.parquet(f"{folder}/active_inactive_accounts_balance.parquet").createOrReplaceTempView("delivered_snapshot")
    by_name = queries.balance_by_inactivity_for_date(spark, folder, table="delivered_snapshot").collect()
    assert by_name == queries.balance_by_inactivity_for_date(spark, folder).collect() != []
    assert queries.balance_by_inactivity_for_date(spark, folder, "1999-01-01").count() == 0
    with pytest.raises(ValueError):
        queries.balance_by_inactivity_for_date(spark, folder, "2022-02-30")


def test_large_totals_are_divided_exactly(spark):
    cases = [("50000000055000000.00", 1000000001, "50000000.00"), ("-0.05", 10, "-0.01"), ("99999999999999999.99", 1, "99999999999999999.99"), ("1.00", 3, "0.33")]
    table = spark.createDataFrame([(Decimal(a), n) for a, n, _ in cases], "total decimal(29,2), n long")
    assert [r[0] for r in table.select(round_ratio_to_cents(F.col("total"), F.col("n"))).collect()] == [Decimal(x) for _, _, x in cases]
