"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlefunds.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``) but the smallest ones.

    Alternates large-star and small-star steps: every node hangs its larger,
    then its smaller neighbours on the smallest node that it knows, until each
    component is one star. A hub's rows are reduced to a minimum before they
    meet, and Spark splits its join.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    # Each edge tells both its ends in one pass: every step that Spark runs costs memory of its driver.
    pairs = lambda *ends: F.inline(F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in ends)))
    while True:
        least = edges.select(pairs(("u", "v"), ("v", "u"))).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = edges.join(least.withColumnRenamed("u", "v"), "v").select("u", F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(pairs(("u", "m"), ("v", "m"))).where("u != v").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
