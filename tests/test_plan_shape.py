"""The report's physical plan: filters reach the scan, only needed columns are read, no Python."""

import tempfile

from idlefunds.plans.report import inactivity_report
from idlefunds.sources.tables import read_snapshot


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_pushes_filters_prunes_columns_and_stays_in_the_jvm(spark, data_root):
    df = inactivity_report(read_snapshot(spark, str(data_root / "sf0.01")), "2022-05-29")
    plan = plan_text(df)
    assert "PushedFilters" in plan and "IsNotNull(max_transaction_created_at)" in plan
    assert "EqualTo(balance_date" in plan
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "Python" not in plan and "ArrowEval" not in plan


def test_date_partitioned_snapshot_prunes_partitions(spark, data_root):
    out = tempfile.mkdtemp(prefix="idlefunds-test-")
    read_snapshot(spark, str(data_root / "sf0.001")).write.partitionBy("balance_date").parquet(out + "/t")
    df = inactivity_report(spark.read.parquet(out + "/t"), "2022-05-29")
    assert "PartitionFilters: [isnotnull(balance_date" in plan_text(df)


def test_ledger_jobs_do_not_read_free_text(spark, data_root):
    from idlefunds import queries

    for job in (queries.daily_ledger_totals, queries.last_activity_from_ledger, queries.build_balance_snapshot_as_loaded):
        plan = plan_text(job(spark, str(data_root / "sf0.001")))
        schemas = [part.split("\n")[0] for part in plan.split("ReadSchema")[1:]]
        assert schemas and all("description" not in s and "channel" not in s for s in schemas)


def test_report_aggregates_partially_before_its_shuffle(spark, data_root):
    df = inactivity_report(read_snapshot(spark, str(data_root / "sf0.01")), "2022-05-29")
    plan = plan_text(df)
    # One shuffle of partial aggregates, then the finished rows are gathered.
    assert plan.count("Exchange") == 2
    assert plan.index("SinglePartition") < plan.index("hashpartitioning")
    assert "partial_count" in plan and "partial_sum" in plan


def test_orphan_audit_reads_the_ledger_once(spark, data_root):
    from idlefunds import queries

    plan = plan_text(queries.orphan_transactions_audit(spark, str(data_root / "sf0.001")))
    assert plan.count("wallet_transactions.parquet") == 1
