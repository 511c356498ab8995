import random

from idlefunds.llm.components import connected_components


def test_components_of_chains_hubs_and_repeated_links_in_few_jobs(spark):
    lot = random.Random(3)
    nodes = lot.sample(range(-500, 500), 200)
    links = [*zip(nodes[:40], nodes[1:40], strict=False), *((nodes[50], n) for n in nodes[51:120]), (nodes[130], nodes[131]), (nodes[131], nodes[130]), (nodes[140], nodes[140])]
    families = [nodes[:40], nodes[50:120], nodes[130:132]]
    expected = {n: min(family) for family in families for n in family if n != min(family)}
    spark.sparkContext.setJobGroup("components", "counted by this test")
    try:
        found = connected_components(spark.createDataFrame(links * 2, "a long, b long"))
        assert {r.node: r.component for r in found.collect()} == expected and found.count() == len(expected)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("components"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 60
