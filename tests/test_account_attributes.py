"""Attaching register attributes keeps every row exactly once."""

import datetime as dt

from idlefunds.operators.accounts import normalized_status, with_account_attributes
from idlefunds.sources import schemas


def test_rows_without_or_with_unknown_ids_are_kept_with_null_attributes(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (None, 8), (99, 9)], "fox_id bigint, v int")
    accounts = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), "personal", " ACTIVE ", None, "S"), (2, dt.datetime(2020, 1, 1), "system", None, None, None)],
        schemas.ACCOUNTS,
    )
    out = with_account_attributes(rows, accounts, {"kind": accounts["account_kind"], "status": normalized_status()})
    got = sorted((r["fox_id"] or 0, r["v"], r["kind"], r["status"]) for r in out.collect())
    assert got == [(0, 7, None, None), (0, 8, None, None), (1, 5, "personal", "active"), (1, 6, "personal", "active"), (99, 9, None, None)]
