"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mix takes a fixed number of equal blocks of words. Each goes to the source with
the highest quotient target / (2 * blocks so far + 1). A source's blocks are then
cut at the shards' borders, which gives whole numbers for each source and shard
that add up to the source's. Inside a shard, a seeded order of the documents
decides which words fill the blocks; targets above a source's size repeat
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from idlefunds.llm.texts import checkpointed, read_table
from idlefunds.session import ensure_checkpoint_dir

#: Words in a block.
BLOCK_WORDS = 32
#: Words in a shard, about.
SHARD_WORDS = 4_000_000
#: Times that a document may be taken.
MAX_REPEATS = 3
#: Weights of the sources in their order, repeating.
WEIGHTS = (1, 2, 3)
SEED = 17


def number_rows(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their position in ``order`` (from 0) as ``number``, without gathering them in one task."""
    ensure_checkpoint_dir(rows.sparkSession)
    parts = checkpointed(rows.orderBy(*order).withColumn("part", F.spark_partition_id()))
    counts = parts.groupBy("part").count()
    # One row for each partition of the sort.
    before = counts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("within", within).join(before, "part").withColumn("number", F.col("before") + F.col("within") - 1).drop("part", "within", "before")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size`` and ``target``.

    The sources share the total size by weight, in code point order with NULL
    last. A target stops at ``max_repeats`` times its source's size, and the
    excess goes to the others by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(sources, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    weighted = checkpointed(numbered.withColumn("weight", weight).drop("number"))
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    limit, share, n_full = F.col("source_size") * max_repeats, 0.0, -1
    while True:
        # Sources at their limit under the present share per weight leave more for the others.
        full = limit <= F.col("weight") * share
        taken, open_weight, now_full = weighted.agg(
            F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)
        ).first()
        if now_full == n_full or not open_weight:
            break
        n_full, share = now_full, (total - (taken or 0)) / open_weight
    target = F.least(limit.cast("double"), F.col("weight") * share)
    return weighted.select("source", "source_size", target.alias("target"))


def source_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``targets`` (``source``, ``target``) with the ``blocks`` of each source, by highest quotients.

    All blocks together make the sum of the targets, rounded. Of equal quotients
    the first source in code point order wins, NULL being last.
    """
    # These are the sources' blocks once all quotients above 1 / block_words are served, at most half a block
    # for each source away from the total. Only the difference is left to hand out or take back.
    first = F.floor(F.col("target") / block_words + 0.5).alias("first")
    served = targets.select("source", "target", first)
    wanted, given = served.agg(F.floor(F.sum("target") / block_words + 0.5), F.sum("first")).first()
    missing = (wanted or 0) - (given or 0)
    if not missing:
        return targets.withColumn("blocks", first)
    turn = F.explode(F.sequence(F.lit(1), F.lit(abs(missing)))).alias("turn")
    candidates = served.select("source", "target", "first", turn)
    if missing > 0:
        quotient = F.col("target") / (2 * (F.col("first") + F.col("turn")) - 1)
        changed = candidates.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "turn").limit(missing)
    else:
        quotient = F.col("target") / (2 * (F.col("first") - F.col("turn")) + 1)
        changed = candidates.where("turn <= first").orderBy(quotient, F.col("source").desc_nulls_first(), "turn").limit(-missing)
    change = changed.groupBy(F.col("source").alias("of")).agg((F.count("*") * (1 if missing > 0 else -1)).alias("change"))
    joined = targets.join(change, targets["source"].eqNullSafe(change["of"]), "left")
    return joined.withColumn("blocks", first + F.coalesce("change", F.lit(0))).drop("of", "change")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Per row of ``docs`` its id, ``size`` in words, ``source_size``, ``target`` of its source, and words ``taken``.

    ``taken`` counts repeats: 2.5 times the size means twice whole and once its
    first half. The same rows and seed give the same mix in any order or
    partitioning. A NULL or empty text has size 0 and gives nothing; a NULL
    source is a source; ids should be unique (rows that share one are taken in
    any order).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sizes = checkpointed(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size")))
    targets = checkpointed(source_targets(sizes, weights, max_repeats))
    # A source at its limit is taken whole, so no block may be lost to rounding.
    full = F.col("target") >= F.col("source_size") * max_repeats
    quotas = source_blocks(targets.where(~full), block_words).unionByName(targets.where(full), allowMissingColumns=True)
    n_shards = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // shard_words
    sharded = sizes.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n_shards)))

    # Blocks for each source and shard.
    cells = sharded.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    targeted = cells.join(quotas, cells["source"].eqNullSafe(quotas["source"])).drop(quotas["source"])
    until = F.sum("cell_size").over(Window.partitionBy("source").orderBy("shard"))
    blocks = lambda words: F.floor(F.coalesce(F.try_divide(F.col("blocks") * words.cast("double"), F.col("source_size")), F.lit(0.0)) + 0.5)
    quota = (blocks(until) - blocks(until - F.col("cell_size"))) * block_words
    limit = F.col("cell_size") * max_repeats
    quota = F.when(F.col("blocks").isNull(), limit).otherwise(F.least(quota, limit))
    cells = targeted.select(F.col("source").alias("of"), F.col("shard").alias("in"), "cell_size", "source_size", "target", quota.alias("quota"))

    # Whole rounds through the shard's documents, then the rest in seeded order.
    joined = sharded.join(cells, sharded["source"].eqNullSafe(cells["of"]) & (sharded["shard"] == cells["in"]))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.coalesce(F.floor(F.try_divide(F.col("quota"), F.col("cell_size"))), F.lit(0))
    rest = F.col("quota") - rounds * F.col("cell_size") - before
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return joined.select(F.col("id").alias(id_column), "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes."""
    return mix_sources(read_table(spark, folder, "documents"))
