"""How accounts move between inactivity states across snapshot dates.

All jobs start from the latest version of each (account, date) row, then
gather an account's rows with one aggregation per account: comparing two
dates needs no join, and an account contributes at most one row per snapshot
date to any per-account step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions import measures as M
from idlefunds.functions.bands import ACTIVE_LABEL, DEFAULT_BANDS, DORMANT_LABEL, band_label
from idlefunds.functions.dates import as_date, date_literal
from idlefunds.operators.dedup import latest_snapshot_rows
from idlefunds.operators.ledger import snapshot_dates

ABSENT = "absent"
NEVER_TRANSACTED = "never transacted"
UNBANDED = "unbanded"


def latest_rows_by_account(snapshot: DataFrame, dates: list[str | dt.date] | None = None) -> DataFrame:
    """Latest version per (account, date).

    ``dates`` restricts the snapshot dates read (pushed to the scan). Version
    resolution aggregates partially before its shuffle, so repeated copies of
    one row collapse inside each task however many there are.
    """
    rows = snapshot.where(F.col("fox_id").isNotNull() & F.col("balance_date").isNotNull())
    if dates is not None:
        rows = rows.where(F.col("balance_date").isin([as_date(d) for d in dates]))
    return latest_snapshot_rows(rows)


def banded() -> Column:
    """The report's band label; only rows with a last transaction have one."""
    return F.when(F.col("max_transaction_created_at").isNotNull(), band_label("days_inactive", DEFAULT_BANDS))


def two_dates(snapshot: DataFrame, before: str | dt.date, after: str | dt.date, values: dict[str, Column]) -> DataFrame:
    """One row per account present on ``before`` or ``after``: each value on each date.

    A value column named ``x`` yields ``x_before`` and ``x_after`` (NULL when
    the account has no row that date), plus ``present_before``/``present_after``.
    """
    rows = latest_rows_by_account(snapshot, [before, after]).select(
        "fox_id", "balance_date", *[expr.alias(name) for name, expr in values.items()]
    )
    aggs = [
        F.max(F.col("balance_date") == date_literal(before)).alias("present_before"),
        F.max(F.col("balance_date") == date_literal(after)).alias("present_after"),
    ]
    for name in values:
        aggs.append(F.max(F.when(F.col("balance_date") == date_literal(before), F.col(name))).alias(f"{name}_before"))
        aggs.append(F.max(F.when(F.col("balance_date") == date_literal(after), F.col(name))).alias(f"{name}_after"))
    return rows.groupBy("fox_id").agg(*aggs)


# Every state a present row can have, in a fixed order (their codes are positions here).
STATE_CODES = (NEVER_TRANSACTED, *[b.label for b in DEFAULT_BANDS], UNBANDED)


def account_state() -> Column:
    """'never transacted' without a last transaction, else the band label, or 'unbanded' when none matches."""
    return F.when(F.col("max_transaction_created_at").isNull(), F.lit(NEVER_TRANSACTED)).otherwise(
        F.coalesce(band_label("days_inactive", DEFAULT_BANDS), F.lit(UNBANDED))
    )


def _state(present: str, state: str) -> Column:
    return F.when(~F.col(present), F.lit(ABSENT)).otherwise(F.col(state))


def transition_matrix(snapshot: DataFrame, before: str | dt.date, after: str | dt.date) -> DataFrame:
    """Accounts and exact balances per (state before, state after).

    A state is 'absent' (no row that date), 'never transacted' (no last
    transaction), a band label, or 'unbanded' when no band matches.
    """
    pairs = two_dates(snapshot, before, after, {"state": account_state(), "balance": F.col("balance")})
    return (
        pairs.select(
            "fox_id",
            _state("present_before", "state_before").alias("from_state"),
            _state("present_after", "state_after").alias("to_state"),
            "balance_before",
            "balance_after",
        )
        .groupBy("from_state", "to_state")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            M.sum_balance("balance_before").alias("from_balance"),
            M.sum_balance("balance_after").alias("to_balance"),
        )
    )


def roll_rates(snapshot: DataFrame) -> DataFrame:
    """The transition matrix for every pair of consecutive snapshot dates, with each move's share.

    Snapshot dates are those with at least one row carrying an account id.
    For each pair (previous date, date): accounts and exact balances per
    (state before, state after), states as in :func:`transition_matrix`, and
    ``roll_rate``, the share of the accounts in the before-state that made
    the move (absent before counts as its own state).

    Each latest row is sent twice, as the "after" side of the pair ending on
    its date and the "before" side of the pair starting there, and the two
    sides meet in one aggregation per (account, pair): no join between dates,
    and no group larger than two rows. Dates are numbered by their position
    in the size-checked date list; states travel as small integer codes so
    the per-account step stays a hash aggregation.
    """
    keyed = snapshot.where(F.col("fox_id").isNotNull())
    dates = F.array(*[F.lit(d) for d in snapshot_dates(keyed)])
    states = F.array(*[F.lit(s) for s in STATE_CODES])
    rows = latest_rows_by_account(keyed).select(
        "fox_id",
        F.array_position(dates, F.col("balance_date")).alias("date_no"),
        F.array_position(states, account_state()).alias("state"),
        "balance",
    )
    sides = rows.select(
        "fox_id",
        "state",
        "balance",
        F.explode(
            F.array(
                F.struct(F.col("date_no").alias("pair_no"), F.lit(True).alias("is_after")),
                F.struct((F.col("date_no") + 1).alias("pair_no"), F.lit(False).alias("is_after")),
            )
        ).alias("side"),
    ).where((F.col("side.pair_no") > 1) & (F.col("side.pair_no") <= F.size(dates)))
    after, before = F.col("side.is_after"), ~F.col("side.is_after")
    pairs = sides.groupBy("fox_id", F.col("side.pair_no").alias("pair_no")).agg(
        F.max(F.when(before, F.col("state"))).alias("from_code"),
        F.max(F.when(after, F.col("state"))).alias("to_code"),
        F.max(F.when(before, F.col("balance"))).alias("balance_before"),
        F.max(F.when(after, F.col("balance"))).alias("balance_after"),
    )
    moves = pairs.groupBy("pair_no", "from_code", "to_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        M.sum_balance("balance_before").alias("from_balance"),
        M.sum_balance("balance_after").alias("to_balance"),
    )

    def state_name(code: str) -> Column:
        # An explicit CASE rather than element_at: a missing side has a NULL code.
        name = F.lit(ABSENT)
        for position, label in reversed(list(enumerate(STATE_CODES, start=1))):
            name = F.when(F.col(code) == F.lit(position), F.lit(label)).otherwise(name)
        return name

    from_total = F.sum("accounts").over(Window.partitionBy("pair_no", "from_code"))
    pair = F.col("pair_no").cast(T.IntegerType())
    return moves.select(
        F.element_at(dates, pair - 1).alias("from_date"),
        F.element_at(dates, pair).alias("to_date"),
        state_name("from_code").alias("from_state"),
        state_name("to_code").alias("to_state"),
        "accounts",
        "from_balance",
        "to_balance",
        F.round(F.col("accounts") / from_total, 6).alias("roll_rate"),
    )


def newly_dormant(snapshot: DataFrame, before: str | dt.date, after: str | dt.date) -> DataFrame:
    """Accounts in an active or idle band (A to C) before and in band D after."""
    values = {"band": banded(), "balance": F.col("balance"), "days": F.col("days_inactive")}
    pairs = two_dates(snapshot, before, after, values)
    earlier = [b.label for b in DEFAULT_BANDS[:-1]]
    return pairs.where(F.col("band_before").isin(earlier) & (F.col("band_after") == F.lit(DORMANT_LABEL))).select(
        "fox_id",
        F.col("band_before").alias("from_band"),
        F.col("balance_before").alias("balance_before"),
        F.col("balance_after").alias("balance_after"),
        F.col("days_after").alias("days_inactive"),
    )


def reactivated(snapshot: DataFrame, before: str | dt.date, after: str | dt.date) -> DataFrame:
    """Accounts in band D before and back in band A after."""
    values = {
        "band": banded(),
        "days": F.col("days_inactive"),
        "last_tx": F.col("max_transaction_created_at"),
        "balance": F.col("balance"),
    }
    pairs = two_dates(snapshot, before, after, values)
    return pairs.where(
        (F.col("band_before") == F.lit(DORMANT_LABEL)) & (F.col("band_after") == F.lit(ACTIVE_LABEL))
    ).select(
        "fox_id",
        F.col("days_before").alias("days_inactive_before"),
        F.col("days_after").alias("days_inactive_after"),
        F.col("last_tx_after").alias("last_transaction_at"),
        F.col("balance_after").alias("balance_after"),
    )


def dormancy_streaks(snapshot: DataFrame, day: str | dt.date, label: str = DORMANT_LABEL) -> DataFrame:
    """For accounts in band ``label`` on ``day``: consecutive snapshot dates in that band, ending at ``day``.

    Snapshot dates are numbered in order (one row per date, a calendar-bounded
    list). Per account, band rows form islands of consecutive numbers
    (number minus row number is constant within an island); the island that
    ends at ``day`` is the streak. Each account's rows number at most the
    snapshot dates, so no window partition can grow with the data.
    """
    target = date_literal(day)
    all_rows = snapshot.where(F.col("balance_date").isNotNull() & (F.col("balance_date") <= target))
    dates = all_rows.select("balance_date").distinct().repartition(1)
    numbered = dates.select(
        "balance_date", F.row_number().over(Window.orderBy("balance_date")).alias("date_no")
    )
    rows = latest_rows_by_account(all_rows).where(banded() == F.lit(label))
    # The date list is small; adaptive execution broadcasts it once its size is measured.
    rows = rows.join(numbered, "balance_date")
    in_order = Window.partitionBy("fox_id").orderBy("date_no")
    islands = rows.select(
        "fox_id",
        "balance_date",
        "date_no",
        "balance",
        (F.col("date_no") - F.row_number().over(in_order)).alias("island"),
    )
    return (
        islands.groupBy("fox_id", "island")
        .agg(
            F.count(F.lit(1)).cast(T.IntegerType()).alias("streak"),
            F.min("balance_date").alias("streak_start"),
            F.max("balance_date").alias("streak_end"),
            F.max_by("balance", "date_no").alias("balance"),
        )
        .where(F.col("streak_end") == target)
        .select("fox_id", "streak", "streak_start", "balance")
    )
