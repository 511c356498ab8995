"""Inactivity bands: definitions and the label expression.

A band maps a whole number of inactive days to a label. Labels are chosen so
that sorting them as text gives the band order. A value that matches no band
(below the first band, or NULL) gets a NULL label and is kept: reports show
such rows as a band of their own instead of hiding them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """Whole days from ``min_days`` to ``max_days`` inclusive; no upper end when ``max_days`` is None."""

    label: str
    min_days: int
    max_days: int | None = None

    def contains(self, days: Column) -> Column:
        if self.max_days is None:
            return days >= F.lit(self.min_days)
        return days.between(F.lit(self.min_days), F.lit(self.max_days))


# The standard report's bands, in order: active up to 90 days (from -1, which
# allows a last transaction stamped the day after the snapshot), 91-180,
# 181-360 and more than 360 days inactive. Labels are reported verbatim.
DEFAULT_BANDS: tuple[Band, ...] = (
    Band("A. Ativos 90 dias", -1, 90),
    Band("B. 91-180 dias inativos", 91, 180),
    Band("C. 181-360 dias inativos", 181, 360),
    Band("D. 361+ dias inativos", 361, None),
)

ACTIVE_LABEL = DEFAULT_BANDS[0].label
DORMANT_LABEL = DEFAULT_BANDS[-1].label


def band_label(days: Column | str = "days_inactive", bands: tuple[Band, ...] = DEFAULT_BANDS) -> Column:
    """Label of the first band in ``bands`` containing ``days``; NULL when none does.

    Built as a searched CASE without ELSE, so it runs inside whole-stage code
    generation and never sends rows to Python.
    """
    if not bands:
        raise ValueError("at least one band is required")
    days = F.col(days) if isinstance(days, str) else days
    expr = None
    for band in bands:
        cond = band.contains(days)
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr


def band_position(label: Column | str, bands: tuple[Band, ...] = DEFAULT_BANDS) -> Column:
    """1-based position of a band label in ``bands`` (NULL for the NULL band)."""
    label = F.col(label) if isinstance(label, str) else label
    expr = None
    for i, band in enumerate(bands, start=1):
        cond = label == F.lit(band.label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def load_band_set(band_sets: DataFrame, band_set: str) -> tuple[Band, ...]:
    """Bands of one configured set, ordered by ``band_order``.

    A band set is configuration: it is read to the driver and becomes the label expression.
    """
    rows = (
        band_sets.where(F.col("band_set") == F.lit(band_set))
        .select("band_label", "min_days", "max_days", "band_order")
        .collect()
    )
    if not rows:
        raise ValueError(f"band set {band_set!r} is not configured")
    rows = sorted(rows, key=lambda r: (r["band_order"] is None, r["band_order"]))
    return tuple(Band(r["band_label"], r["min_days"], r["max_days"]) for r in rows)
