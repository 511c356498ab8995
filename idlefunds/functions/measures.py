"""Report measures: counts, sums and the rounding rules of the inactivity report.

Rules kept on purpose:

* users are rows with a non-NULL account id; repeats count each time;
* funded users are those rows with a balance above zero;
* the total is the exact decimal sum, rounded half away from zero once, after
  summing; the 32-bit form fails on overflow instead of wrapping;
* balance per funded user divides the exact, unrounded total (overdrafts
  included) by the funded count and rounds half away from zero to cents. It is
  computed in integer cents, so the cent is exact for any count.

Errors are raised by explicit checks, so they do not depend on the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 2)
MONEY_SUM = T.DecimalType(29, 2)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

TOTAL_TYPES = ("int", "bigint")
ON_ZERO = ("error", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_funded(balance: Column | str = "balance") -> Column:
    """TRUE above zero, FALSE at or below zero, NULL for a NULL balance."""
    return _col(balance) > F.lit(0)


def funded_id(fox_id: Column | str = "fox_id", balance: Column | str = "balance") -> Column:
    """The account id when the balance is above zero, else NULL."""
    return F.when(is_funded(balance), _col(fox_id))


def count_users(fox_id: Column | str = "fox_id") -> Column:
    return F.count(_col(fox_id))


def count_funded_users(fox_id: Column | str = "fox_id", balance: Column | str = "balance") -> Column:
    return F.count(funded_id(fox_id, balance))


def sum_balance(balance: Column | str = "balance") -> Column:
    """Exact sum of non-NULL balances as decimal(29,2); NULL when there are none."""
    return F.sum(_col(balance)).cast(MONEY_SUM)


def sum_or_zero(value: Column) -> Column:
    """Exact decimal sum that is 0.00 instead of NULL when nothing is summed."""
    return F.coalesce(F.sum(value).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def rounded_total(total: Column | str, total_type: str = "int") -> Column:
    """Round an exact total half away from zero to a whole number.

    ``int`` raises an error outside the 32-bit range; ``bigint`` widens.
    """
    if total_type not in TOTAL_TYPES:
        raise ValueError(f"total_type must be one of {TOTAL_TYPES}, got {total_type!r}")
    whole = F.round(_col(total), 0)
    if total_type == "bigint":
        return whole.cast(T.LongType())
    out_of_range = (whole > F.lit(INT_MAX)) | (whole < F.lit(INT_MIN))
    return F.when(
        out_of_range,
        F.raise_error(
            F.concat(
                F.lit("CAST_OVERFLOW: band total "),
                whole.cast("string"),
                F.lit(" is outside the 32-bit integer range; use total_type='bigint'"),
            )
        ),
    ).otherwise(whole).cast(T.IntegerType())


def round_ratio_to_cents(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half away from zero to cents, exactly.

    The total is split into whole units per head and a remainder below one
    unit per head; both divisions are integral and exact, so no intermediate
    decimal scale can flip a cent. ``count`` must be positive.
    """
    total, n = _col(total), _col(count).cast(T.DecimalType(19, 0))
    magnitude = F.abs(total).cast(T.DecimalType(38, 2))
    units = F.call_function("div", magnitude, n).cast(T.DecimalType(19, 0))
    rest = ((magnitude - units * n) * F.lit(100)).cast(T.DecimalType(38, 0))
    cents = F.call_function("div", rest * F.lit(2) + n, n * F.lit(2))
    unsigned = units + cents.cast(T.DecimalType(20, 0)) / F.lit(100)
    return F.when(total < F.lit(0), -unsigned).otherwise(unsigned).cast(MONEY)


def balance_per_funded_user(
    total: Column | str, funded: Column | str, on_zero: str = "error"
) -> Column:
    """Exact total divided by the funded count, rounded half away from zero to cents.

    NULL when the total is NULL. With no funded user and a non-NULL total,
    ``on_zero='error'`` raises a division-by-zero error and ``'null'`` gives NULL.
    """
    if on_zero not in ON_ZERO:
        raise ValueError(f"on_zero must be one of {ON_ZERO}, got {on_zero!r}")
    total, funded = _col(total), _col(funded)
    zero = F.lit(None).cast(MONEY)
    if on_zero == "error":
        zero = F.raise_error(
            F.lit("DIVIDE_BY_ZERO: a band has a balance but no funded user; use on_zero='null'")
        ).cast(MONEY)
    return (
        F.when(total.isNull(), F.lit(None).cast(MONEY))
        .when(funded == F.lit(0), zero)
        .otherwise(round_ratio_to_cents(total, funded))
    )
