"""Every job that has DuckDB SQL beside it gives the same rows as that SQL on the same tables."""

import pytest
from oracle import SQL_DIR, assert_same_rows, duckdb_rows

from idlefunds import queries
from idlefunds.plans import building_blocks

CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_job_matches_its_sql(spark, data_root, name, folder):
    data_dir = data_root / folder
    job = getattr(queries, name, None) or getattr(building_blocks, name)
    df = job(spark, str(data_dir))
    cols, expected = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), data_dir)
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)


def test_ordered_reports_keep_band_order(spark, data_root):
    df = queries.balance_by_inactivity(spark, str(data_root / "sf0.01"))
    cols, expected = duckdb_rows((SQL_DIR / "balance_by_inactivity.sql").read_text(), data_root / "sf0.01")
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=True)
