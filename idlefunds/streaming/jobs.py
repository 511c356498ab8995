"""Structured Streaming jobs over arriving snapshot rows and ledger deliveries.

Every job reads files as a stream under the declared schema, keeps its
progress (and any operator state) in a checkpoint folder, and writes through
``foreachBatch`` with writes that are idempotent per batch, so a restart that
replays the last batch neither loses nor repeats rows. ``available_now``
processes what has arrived and stops, which suits scheduled runs; without it
the query keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from idlefunds.functions import measures as M
from idlefunds.operators.dedup import final_ledger_versions, latest_snapshot_rows, ledger_version_rank
from idlefunds.operators.ledger import posted_ledger
from idlefunds.plans.account_histories import wakeups
from idlefunds.plans.ledger_jobs import daily_totals
from idlefunds.plans.report import band_aggregates, finish_report, labelled_rows
from idlefunds.plans.slices import publish_slices, read_slices
from idlefunds.sources import schemas
from idlefunds.streaming.tables import merge_slices

DATED_REPORT_COLUMNS = ("balance_date", "categoria", "total_usuarios", "usuarios_com_saldo", "saldo_total", "saldo_medio")


def _file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    max_files_per_trigger: int | None,
    file_pattern: str | None,
) -> DataFrame:
    """Parquet files arriving in the folder ``source``, which may be partitioned (only names matching ``file_pattern``, if given).

    A single file also serves as ``source``.
    """
    # The pattern finds a file or a folder; partitions are named below the folder that holds either.
    reader = spark.readStream.schema(schema).option("basePath", source.rstrip("/").rpartition("/")[0] or "/")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(f"{source.rstrip('/')}*")


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(writer, checkpoint: str, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start the query; ``state_partitions`` fixes how many parts its state is split into.

    A stateful query splits its state by the shuffle-partition count in force
    when it first starts, and every restart keeps that count (it is recorded
    in the checkpoint). The count is set for the query's own session only;
    the caller's setting is restored once the query has started.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    if state_partitions < 1:
        raise ValueError("state_partitions must be >= 1")
    spark = SparkSession.active()
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


# --- keyed upsert of snapshot rows ----------------------------------------------


def snapshot_upsert_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Merge arriving snapshot rows into ``target`` keyed by (fox_id, balance_date).

    A row replaces the stored one only if it wins the latest-version ordering
    (load time, then balance, last transaction, days), which is a total order,
    so arrival order and batch split do not change the final content. Rows
    with a NULL key part are dropped.
    """
    stream = _file_stream(spark, source, schemas.SNAPSHOT, max_files_per_trigger, file_pattern)

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("fox_id").isNotNull() & F.col("balance_date").isNotNull())
        merge_slices(keyed, target, "balance_date", lambda rows: latest_snapshot_rows(rows.drop("in_batch")))

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


# --- the per-date report ------------------------------------------------------------


def report_by_date_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the per-date inactivity report in ``target`` current as snapshot rows arrive.

    A streaming aggregation keeps exact counts and sums per (date, band) in
    the state store; each batch emits the bands it changed with their new
    totals, which replace those bands in the touched dates' partitions.
    Rows count as they arrive (no deduplication); late rows for an already
    reported date update that date.
    """
    stream = _file_stream(spark, source, schemas.SNAPSHOT, max_files_per_trigger, file_pattern)
    totals = band_aggregates(
        labelled_rows(stream, None, keep=("balance_date", "fox_id", "balance")), by=("balance_date",)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        updates = finish_report(batch, by=("balance_date",), total_type="bigint", on_zero="null")
        merge_slices(updates.select(*DATED_REPORT_COLUMNS), target, "balance_date", _prefer_batch_rows)

    return _start(
        totals.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, available_now, state_partitions
    )


def _prefer_batch_rows(rows: DataFrame) -> DataFrame:
    """Per (date, band): the batch's new totals when present, else the stored ones."""
    measures = DATED_REPORT_COLUMNS[2:]
    return rows.groupBy("balance_date", "categoria").agg(
        *[F.max_by(c, F.col("in_batch")).alias(c) for c in measures]
    )


def read_report_table(spark: SparkSession, target: str) -> DataFrame:
    return read_slices(spark, target, schemas.DATED_REPORT)


# --- views of the posted ledger ------------------------------------------------------

def home_versions(deliveries: DataFrame, place: Callable[[Column], Column]) -> DataFrame:
    """The final version of each delivered transaction and the ``place`` where it counts (NULL: nowhere)."""
    final = final_ledger_versions(deliveries.drop("description"))
    return final.withColumn("place", place(F.struct(*final.columns))).withColumn("here", F.lit(True))


def changes_by_place(delivered: DataFrame, ids: DataFrame, log: DataFrame) -> DataFrame:
    """Versions ``delivered`` for the transactions ``ids`` that outrank the ones in ``log``, once for every place they change.

    A version that moves a transaction elsewhere is also logged where the
    transaction counted until then, with ``here`` false.
    """
    rank = F.struct(*ledger_version_rank())
    # The ids of a small batch are sent to the log, so that only their rows of it move.
    known = final_ledger_versions(log.where("here").join(ids, "transaction_id", "left_semi"))
    known = known.select("transaction_id", rank.alias("known"), F.col("place").alias("was_in"))
    newer = delivered.withColumn("rank", rank).join(known, "transaction_id", "left").where("known is null or rank > known")
    places = F.array_distinct(F.array("place", F.coalesce("was_in", "place")))
    told = newer.withColumn("home", F.col("place")).withColumn("place", F.explode(places))
    return told.withColumn("here", F.col("place").eqNullSafe(F.col("home"))).select(*delivered.columns)


def ledger_view_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    view: Callable[[DataFrame], DataFrame],
    place: Callable[[Column], Column],
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Keep ``view`` of the posted ledger current in ``target`` while deliveries arrive.

    ``place`` takes a version and divides the ledger into parts (months, groups
    of accounts) whose views don't depend on each other. A log in ``target``
    holds the versions of every transaction that have counted, by part. Each
    batch adds the versions that replace logged ones, and publishes the view of
    the parts they change anew, all at once. Late rows, later versions and
    cancelled transactions correct what was published; nothing is dropped for
    being late. A replayed batch replaces its own log and gives the same view.
    """
    stream = _file_stream(spark, source, schemas.LEDGER, max_files_per_trigger, file_pattern)
    log = f"{target}/log"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changes = home_versions(batch, place)
        schema = T.StructType([*changes.schema.fields, T.StructField("batch_id", T.LongType())])
        if batch_id > 0:
            earlier = batch.sparkSession.read.schema(schema).parquet(log).where(F.col("batch_id") < batch_id)
            changes = changes_by_place(changes, batch.select("transaction_id"), earlier)
        # Rows of a part go to few tasks, so that a batch adds few files however many tasks it has.
        writer = changes.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "place").write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("place", "batch_id").parquet(log)
        logged = spark.read.schema(schema).parquet(log)
        changed = logged.where((F.col("batch_id") == batch_id) & F.col("place").isNotNull())
        places = [r["place"] for r in changed.select("place").distinct().collect()]
        if not places:
            return
        rows = logged.where(F.col("place").isin(places))
        # The first batch logs each transaction once; later ones replace versions.
        final = final_ledger_versions(rows) if batch_id > 0 else rows
        fresh = view(posted_ledger(final).where("here").drop("here", "batch_id"))
        publish_slices(fresh, f"{target}/view", "place", replace=places)

    return _start(stream.writeStream.foreachBatch(refresh), checkpoint, available_now)


def created_month(version: Column) -> Column:
    return F.trunc(version["created_at"], "month")


def account_group(groups: int = 64) -> Callable[[Column], Column]:
    """Places of whole accounts: ``groups`` parts of about equal numbers of them."""
    return lambda version: F.when(version["fox_id"].isNotNull(), F.pmod(F.xxhash64(version["fox_id"]), F.lit(groups)).cast("int"))


def daily_totals_by_month(posted: DataFrame) -> DataFrame:
    return daily_totals(posted).withColumn("place", F.trunc("created_date", "month"))


def last_activity_by_group(posted: DataFrame) -> DataFrame:
    """Per account: latest posted creation time, posted count and exact posted balance."""
    return posted.groupBy("place", "fox_id").agg(
        F.max("created_at").alias("last_transaction_at"), F.count(F.lit(1)).alias("posted_count"), M.sum_balance("amount").alias("posted_balance")
    )


def wakeups_by_group(posted: DataFrame) -> DataFrame:
    """Transactions that end an account's quiet period of more than 360 days."""
    return wakeups(posted, by=("place",))


def read_view(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The current view that :func:`ledger_view_stream` keeps in ``target``."""
    return read_slices(spark, f"{target}/view", schema)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
