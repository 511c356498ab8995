"""Which active, funded accounts are likely to drift out of activity: a trained risk score.

Examples are accounts that were active (band A) and funded on an anchor
snapshot date; the label says whether they had left band A (more than 90
days without a transaction) on a later snapshot date. Features describe the
account at the anchor, from the snapshot (days inactive, balance) and from
the posted ledger up to the anchor (recent posting counts and amounts,
distinct transaction types, account age and kind). A logistic regression is
trained with Spark ML (distributed gradient steps, no data on the driver),
checked on a held-out share of accounts, then applied to the accounts that
are active and funded on the scoring date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlefunds.functions.bands import ACTIVE_LABEL, band_label
from idlefunds.functions.dates import as_date, date_literal, end_of_day
from idlefunds.operators.dedup import latest_snapshot_rows
from idlefunds.session import ensure_checkpoint_dir

NUMERIC_FEATURES = (
    "days_inactive",
    "log_balance",
    "posted_30d",
    "posted_90d",
    "posted_365d",
    "net_90d",
    "debit_share_90d",
    "types_365d",
    "account_age_days",
)


def _signed_log(c) -> F.Column:
    return F.signum(c) * F.log1p(F.abs(c))


def active_funded(snapshot: DataFrame, day: str | dt.date) -> DataFrame:
    """Accounts in band A with a balance above zero on ``day`` (latest versions)."""
    rows = latest_snapshot_rows(snapshot.where(F.col("balance_date") == date_literal(day)))
    return rows.where(
        F.col("max_transaction_created_at").isNotNull()
        & (band_label("days_inactive") == F.lit(ACTIVE_LABEL))
        & (F.col("balance") > 0)
    ).select("fox_id", "days_inactive", "balance")


def features_at(snapshot: DataFrame, posted: DataFrame, accounts: DataFrame, day: str | dt.date) -> DataFrame:
    """Model features of the accounts active and funded on ``day``, as known at its end."""
    day = as_date(day)
    end = end_of_day(day)
    created = F.col("created_at")

    def since(days: int):
        return created >= F.lit(dt.datetime.combine(day - dt.timedelta(days=days - 1), dt.time()))

    recent = posted.where((created < end) & since(365))
    activity = recent.groupBy("fox_id").agg(
        F.count(F.when(since(30), F.lit(1))).alias("posted_30d"),
        F.count(F.when(since(90), F.lit(1))).alias("posted_90d"),
        F.count(F.lit(1)).alias("posted_365d"),
        F.sum(F.when(since(90), F.col("amount"))).cast("double").alias("net_90d"),
        F.count(F.when(since(90) & (F.col("amount") < 0), F.lit(1))).alias("debits_90d"),
        F.countDistinct("transaction_type").alias("types_365d"),
    )
    register = accounts.select(
        "fox_id",
        F.datediff(date_literal(day), F.to_date("created_at")).alias("account_age_days"),
        F.coalesce(F.col("account_kind"), F.lit("unknown")).alias("account_kind"),
    )
    base = active_funded(snapshot, day)
    joined = base.join(activity, "fox_id", "left").join(register, "fox_id", "left")
    return joined.select(
        "fox_id",
        "balance",
        F.col("days_inactive").cast("double").alias("days_inactive"),
        _signed_log(F.col("balance").cast("double")).alias("log_balance"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("posted_30d", "posted_90d", "posted_365d")],
        _signed_log(F.coalesce(F.col("net_90d"), F.lit(0.0))).alias("net_90d"),
        F.when(F.col("posted_90d") > 0, F.col("debits_90d") / F.col("posted_90d"))
        .otherwise(F.lit(0.0))
        .alias("debit_share_90d"),
        F.coalesce(F.col("types_365d"), F.lit(0)).cast("double").alias("types_365d"),
        F.coalesce(F.col("account_age_days"), F.lit(0)).cast("double").alias("account_age_days"),
        F.coalesce(F.col("account_kind"), F.lit("unknown")).alias("account_kind"),
    )


def labels_at(snapshot: DataFrame, day: str | dt.date) -> DataFrame:
    """1.0 when the account is no longer in band A on ``day`` (or never transacted then), else 0.0."""
    rows = latest_snapshot_rows(snapshot.where(F.col("balance_date") == date_literal(day)))
    still_active = F.col("max_transaction_created_at").isNotNull() & (
        band_label("days_inactive") == F.lit(ACTIVE_LABEL)
    )
    return rows.select("fox_id", F.when(still_active, F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="account_kind", outputCol="kind_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["kind_index"], outputCols=["kind_vector"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "kind_vector"], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def _held_out(share: float) -> F.Column:
    # Split by a hash of the account id: stable across runs and partitionings.
    return (F.pmod(F.xxhash64("fox_id"), F.lit(1000)) < F.lit(int(share * 1000))).alias("held_out")


def train(
    snapshot: DataFrame,
    posted: DataFrame,
    accounts: DataFrame,
    anchor: str | dt.date,
    label_day: str | dt.date,
    held_out_share: float = 0.25,
) -> tuple[PipelineModel | None, float | None]:
    """Fit the model on accounts active and funded on ``anchor``; return it and its held-out AUC (None if there are none)."""
    examples = features_at(snapshot, posted, accounts, anchor).join(labels_at(snapshot, label_day), "fox_id")
    ensure_checkpoint_dir(snapshot.sparkSession)
    examples = examples.withColumn("held_out", _held_out(held_out_share)).checkpoint()
    if examples.where("not held_out").isEmpty():
        return None, None
    model = _pipeline().fit(examples.where(~F.col("held_out")))
    test = model.transform(examples.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)
    return model, auc


def score(
    model: PipelineModel | None,
    snapshot: DataFrame,
    posted: DataFrame,
    accounts: DataFrame,
    day: str | dt.date,
    held_out_auc: float | None = None,
) -> DataFrame:
    """Risk of leaving band A for every account active and funded on ``day``.

    ``model_auc`` carries the model's held-out area under the ROC curve so
    every scored row states how far its score can be trusted. Without a model
    the risk is NULL.
    """
    features = features_at(snapshot, posted, accounts, day)
    scored = model.transform(features) if model else features
    return scored.select(
        "fox_id",
        "balance",
        F.col("days_inactive").cast(T.IntegerType()).alias("days_inactive"),
        F.col("posted_90d").cast(T.LongType()).alias("posted_90d"),
        (vector_to_array("probability")[1] if model else F.lit(None).cast("double")).alias("dormancy_risk"),
        F.lit(held_out_auc).cast(T.DoubleType()).alias("model_auc"),
    )
