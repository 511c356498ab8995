"""Forecast of the money in long-inactive accounts, from how long quiet accounts have stayed quiet before.

An account that will be dormant in a few months is quiet today, and its balance
can't change while it stays quiet. So the forecast adds up today's balances of
accounts that would then be past the limit, each times the chance that it stays
quiet until then. That chance depends on how long it has been quiet already and
is estimated from all quiet periods seen up to the day of the forecast, open
ones included (Kaplan-Meier). The same forecast made on past month ends shows
how far off it usually is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlefunds.functions import measures as M
from idlefunds.functions.dates import as_date
from idlefunds.plans.account_histories import quiet_periods
from idlefunds.session import ensure_checkpoint_dir

#: Days without a transaction after which an account is dormant.
DORMANT_AFTER = 360
#: Month ends ahead.
MONTHS = 6


def month_ends(day: dt.date, n: int) -> list[dt.date]:
    """The next ``n`` month ends after ``day``, or the last ``-n`` up to and with it, in order."""

    def end(month: int) -> dt.date:
        return dt.date((month + 1) // 12, (month + 1) % 12 + 1, 1) - dt.timedelta(days=1)

    this = day.year * 12 + day.month - 1
    if n > 0:
        this += end(this) <= day
        return [end(this + i) for i in range(n)]
    this -= end(this) > day
    return [end(this + i) for i in range(n + 1, 1)]


def long_periods(accounts: DataFrame, posted: DataFrame, day: str | dt.date) -> DataFrame:
    """Quiet periods of register accounts that lasted long enough to matter, as known on ``day``."""
    periods = quiet_periods(posted, day)
    length = F.datediff(F.coalesce("next_day", F.lit(as_date(day))), "day")
    register = accounts.where(F.col("fox_id").isNotNull()).select("fox_id")
    return periods.where(length > DORMANT_AFTER - 31 * (MONTHS + 1)).join(register, "fox_id", "left_semi").select("day", "next_day", "balance")


def dormant_money(periods: DataFrame, days: list[dt.date]) -> DataFrame:
    """``target_day`` and ``dormant_balance``, the money in accounts dormant on it, for each of ``days`` with any."""
    within = F.filter(F.array(*map(F.lit, days)), lambda d: (F.datediff(d, "day") > DORMANT_AFTER) & ((d < F.col("next_day")) | F.col("next_day").isNull()))
    return periods.select(F.explode(within).alias("target_day"), "balance").groupBy("target_day").agg(F.sum("balance").cast(M.MONEY_SUM).alias("dormant_balance"))


def forecasts(periods: DataFrame, origins: list[dt.date]) -> DataFrame:
    """Forecasts made on each of ``origins`` for the next month ends: ``origin``, ``target_day``, ``months_ahead``, ``forecast``.

    ``periods`` is reduced to sums per origin and day of age; all later steps
    work on these few rows.
    """
    seen = F.filter(F.array(*map(F.lit, origins)), lambda o: o >= F.col("day"))
    known = periods.select("*", F.explode(seen).alias("origin"))
    ended = F.coalesce(F.col("next_day") <= F.col("origin"), F.lit(False))
    age = F.datediff(F.when(ended, F.col("next_day")).otherwise(F.col("origin")), "day")
    by_age = known.groupBy("origin", age.alias("age")).agg(
        F.count("*").alias("reached"), M.count_where(ended).alias("ended"), F.sum(F.when(~ended, F.col("balance"))).alias("balance")
    )
    # Share of accounts still quiet after each day of age, of those quiet the day before.
    older = Window.partitionBy("origin").orderBy(F.desc("age"))
    rates = by_age.select("origin", "age", F.log1p(-F.col("ended") / (F.sum("reached").over(older) + 1)).alias("log_stay"))

    targets = [(o, t, n, (t - o).days) for o in origins for n, t in enumerate(month_ends(o, MONTHS), 1)]
    spark = periods.sparkSession
    ahead = spark.createDataFrame(targets, "origin date, target_day date, months_ahead int, days int")
    open_money = by_age.where("balance is not null").select("origin", F.col("age").alias("age_now"), "balance").join(F.broadcast(ahead), "origin")
    dormant = open_money.where(F.col("age_now") + F.col("days") > DORMANT_AFTER)
    passed = dormant.join(rates, (dormant["origin"] == rates["origin"]) & (F.col("age") > F.col("age_now")) & (F.col("age") <= F.col("age_now") + F.col("days")), "left")
    stay = passed.groupBy(dormant["origin"], "target_day", "months_ahead", "age_now", "balance").agg(F.exp(F.coalesce(F.sum("log_stay"), F.lit(0.0))).alias("stay"))
    expected = stay.groupBy("origin", "target_day", "months_ahead").agg(F.sum(F.col("balance").cast("double") * F.col("stay")).alias("forecast"))
    return ahead.drop("days").join(expected, ["origin", "target_day", "months_ahead"], "left").fillna(0.0, "forecast")


def past_errors(periods: DataFrame, day: str | dt.date, months: int = 12) -> DataFrame:
    """How far forecasts of the last ``months`` month ends were off: ``months_ahead``, ``mean_error`` and ``mean_error_unchanged``.

    The latter is the error of expecting no change since the day of the forecast.
    """
    day = as_date(day)
    origins = month_ends(day, -months)
    actual = dormant_money(periods, sorted({*origins, *(t for o in origins for t in month_ends(o, MONTHS) if t <= day)}))
    then = actual.select(F.col("target_day").alias("origin"), F.col("dormant_balance").alias("unchanged"))
    checked = forecasts(periods, origins).where(F.col("target_day") <= F.lit(day)).join(actual, "target_day", "left").join(then, "origin", "left").fillna(0)
    truth = F.coalesce("dormant_balance", F.lit(0)).cast("double")
    return checked.groupBy("months_ahead").agg(
        F.avg(F.abs(F.col("forecast") - truth)).alias("mean_error"),
        F.avg(F.abs(F.coalesce("unchanged", F.lit(0)).cast("double") - truth)).alias("mean_error_unchanged"),
    )


def forecast_dormant_money(accounts: DataFrame, posted: DataFrame, day: str | dt.date) -> DataFrame:
    """The money expected in dormant accounts at each of the next month ends after ``day``, with the usual error so far ahead."""
    ensure_checkpoint_dir(posted.sparkSession)
    periods = long_periods(accounts, posted, day).checkpoint()
    result = forecasts(periods, [as_date(day)]).join(past_errors(periods, day), "months_ahead", "left")
    return result.select("target_day", "months_ahead", F.col("forecast").cast(M.MONEY_SUM).alias("dormant_balance"), "mean_error", "mean_error_unchanged")
