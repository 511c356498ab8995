"""Small snapshot tables built row by row for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from idlefunds.sources import schemas

D = dt.date
T = dt.datetime
LOADED = T(2022, 6, 1)


def snapshot_rows(spark, rows):
    """rows: (fox_id, balance_date, max_transaction_created_at, days_inactive, balance[, loaded_at])."""
    full = [tuple(r) + (LOADED,) if len(r) == 5 else tuple(r) for r in rows]
    full = [
        (r[0], r[1], r[2], r[3], None if r[4] is None else Decimal(r[4]), r[5])
        for r in full
    ]
    return spark.createDataFrame(full, schemas.SNAPSHOT)


# Edge cases of the report for 2022-05-29: every band edge, repeats, NULL ids,
# overdrafts, rounding ties, rows below every band and rows that are dropped.
EDGE_ROWS = [
    (1, D(2022, 5, 29), T(2022, 5, 30), -1, "1.00"),
    (2, D(2022, 5, 29), T(2022, 5, 29), 0, "0.00"),
    (3, D(2022, 5, 29), T(2022, 2, 28), 90, "1.01"),
    (4, D(2022, 5, 29), T(2022, 2, 27), 91, "100.00"),
    (5, D(2022, 5, 29), T(2022, 1, 29), 120, None),
    (6, D(2022, 5, 29), T(2021, 11, 30), 180, "-39.50"),
    (7, D(2022, 5, 29), T(2021, 11, 29), 181, "10.00"),
    (7, D(2022, 5, 29), T(2021, 11, 29), 181, "10.00"),
    (None, D(2022, 5, 29), T(2021, 6, 3), 360, "5.00"),
    (8, D(2022, 5, 29), T(2021, 6, 2), 361, "1.00"),
    (9, D(2022, 5, 29), T(2019, 9, 2), 1000, "-3.50"),
    (10, D(2022, 5, 29), T(2022, 5, 31), -2, "7.00"),
    (11, D(2022, 5, 29), T(2022, 5, 29), None, "3.00"),
    (12, D(2022, 5, 29), None, 10, "999.00"),
    (1, D(2022, 5, 28), T(2022, 5, 28), 0, "999.00"),
    (13, None, T(2022, 5, 29), 0, "999.00"),
]

EDGE_EXPECTED = [
    ("A. Ativos 90 dias", 3, 2, 2, Decimal("1.01")),
    ("B. 91-180 dias inativos", 3, 1, 61, Decimal("60.50")),
    ("C. 181-360 dias inativos", 2, 2, 25, Decimal("12.50")),
    ("D. 361+ dias inativos", 2, 1, -3, Decimal("-2.50")),
    (None, 2, 2, 10, Decimal("5.00")),
]


def band_a_rows(balances):
    """One eligible band-A row per balance, each with its own id."""
    return [(i + 1, D(2022, 5, 29), T(2022, 5, 1), 28, b) for i, b in enumerate(balances)]
