"""The command line runs the scheduled jobs against table folders."""

import tempfile

from oracle import assert_same_rows

from idlefunds import cli, queries
from idlefunds.plans.slices import read_slices
from idlefunds.sources import schemas
from idlefunds.sources.tables import read_snapshot


def test_publish_twice_then_report(spark, data_root, capsys):
    data_dir = data_root / "sf0.001"
    target = tempfile.mkdtemp(prefix="idlefunds-test-") + "/report"
    source = str(data_dir / "active_inactive_accounts_balance.parquet")
    for _ in range(2):
        cli.main(["publish", "--source", source, "--target", target])
    published = read_slices(spark, target, schemas.DATED_REPORT)
    expected = queries.balance_by_inactivity_all_dates(spark, str(data_dir))
    assert_same_rows([tuple(r) for r in published.collect()], [tuple(r) for r in expected.collect()])
    cli.main(["report", "--tables", str(data_dir), "--day", "2022-05-29"])
    assert "A. Ativos 90 dias" in capsys.readouterr().out


def test_report_on_a_named_table(spark, data_root, capsys):
    folder = str(data_root / "sf0.001")
    cli.main(["report", "--tables", folder])
    expected = capsys.readouterr().out
    read_snapshot(spark, folder).createOrReplaceTempView("named_snapshot")
    cli.main(["report", "--table", "named_snapshot"])
    assert capsys.readouterr().out == expected != ""
