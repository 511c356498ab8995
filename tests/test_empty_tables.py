"""Every job gives no rows, or its own empty form, where all tables are empty."""

import pytest
from oracle import SQL_DIR

from idlefunds import queries
from idlefunds.plans import building_blocks
from idlefunds.sources import schemas, tables

JOBS = sorted({p.stem for p in SQL_DIR.glob("*.sql")} | {"dormancy_risk_model", "dormant_balance_forecast"})


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table, schema in {
        tables.SNAPSHOT_TABLE: schemas.SNAPSHOT,
        tables.LEDGER_TABLE: schemas.LEDGER,
        tables.ACCOUNTS_TABLE: schemas.ACCOUNTS,
        tables.BAND_SETS_TABLE: schemas.BAND_SETS,
    }.items():
        spark.createDataFrame([], schema).write.parquet(tables.table_path(folder, table))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_no_rows_from_empty_tables(spark, empty, name):
    job = getattr(queries, name, None) or getattr(building_blocks, name)
    if name in ("balance_by_inactivity_custom_bands", "balance_by_inactivity_monthly_bands"):
        with pytest.raises(ValueError, match="not configured"):
            job(spark, empty)
        return
    rows = job(spark, empty).collect()
    # The threshold sweep lists its thresholds, the forecast its months, whatever the tables hold.
    assert not rows or name in ("dormancy_threshold_sweep", "dormant_balance_forecast")
