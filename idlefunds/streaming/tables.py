"""Merging micro-batches into tables that are published in slices.

Without a transactional table format, a keyed upsert is done per slice: the
batch's rows are combined with the current rows of the slices the batch
touches, reduced to one row per key, and published together (see
:mod:`idlefunds.plans.slices`). Work per batch grows with the touched slices
only, readers never see a slice half-way, and replaying a batch gives the same
slices, so a restart that repeats a batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlefunds.plans.slices import publish_slices, read_slices
from idlefunds.session import ensure_checkpoint_dir


def merge_slices(batch: DataFrame, target: str, by: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert ``batch`` into ``target``: touched slices become ``reduce(current ∪ batch)``.

    ``reduce`` receives the union with a boolean ``in_batch`` column (true for
    the batch's rows) and returns rows with the batch's columns.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    batch = batch.checkpoint()  # computed once, however often it is used below
    # The touched slices (dates) are few; as literals they prune the read.
    touched = [r[0] for r in batch.select(by).distinct().collect()]
    if not touched:
        return
    current = read_slices(batch.sparkSession, target, batch.schema).where(F.col(by).isin(touched))
    rows = batch.withColumn("in_batch", F.lit(True)).unionByName(current.withColumn("in_batch", F.lit(False)))
    publish_slices(reduce(rows).select(*batch.columns), target, by, replace=touched)
