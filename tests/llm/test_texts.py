import time

from idlefunds.llm.texts import DELETE_SHUFFLES, checkpointed


def test_a_finished_step_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = lambda: {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    counted = spark.range(5000).selectExpr("id % 100 as k").groupBy("k").count()
    result = checkpointed(counted)
    until = time.time() + 5
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert sorted(tuple(r) for r in result.collect()) == [(k, 50) for k in range(100)]
    assert spark.conf.get(DELETE_SHUFFLES, None) is None
