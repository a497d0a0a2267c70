"""Which active sellers are likely to stop selling, learned from earlier quarters."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.config import ReportParams
from tradelens.functions.money import as_double
from tradelens.operators.dimensions import orders_in_window
from tradelens.operators.models import ModelResult

HORIZON_DAYS = 90
TRAINING_CUTOFFS = 6
_SPANS = (7, 30, 90, 180, 365)


def shop_days_sold(order_headers: DataFrame, params: ReportParams) -> DataFrame:
    """Orders of any status and their value per shop and day: all that the model needs to know."""
    return orders_in_window(order_headers, params).groupBy("shop_id", "grass_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv_usd").alias("gmv")
    )


def churn_examples(days: DataFrame, cutoffs: list[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per cutoff, the shops that sold in the ``horizon`` before it: features, and whether they then stopped.

    Features use only days before the cutoff, and ``label`` (1 = no order) only the ``horizon`` days from it on.
    Each shop-day is repeated once per cutoff and summed before the shuffle.
    """
    since = F.date_diff(F.col("cutoff"), F.col("grass_date"))
    near = days.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).where(since > -horizon)
    past = since > 0

    def total(value: F.Column, span: int) -> F.Column:
        return F.sum(F.when(past & (since <= span), value).otherwise(F.lit(0)))

    shops = near.groupBy("cutoff", "shop_id").agg(
        F.min(F.when(past, since)).alias("recency"),
        F.max(F.when(past, since)).alias("tenure"),
        F.count_if(past).alias("active_days"),
        *[total(F.col("orders"), n).alias(f"orders_{n}") for n in _SPANS],
        total(F.col("gmv"), horizon).alias("gmv"),
        F.count_if(~past).alias("_after"),
    )
    active = shops.where(F.col("recency") <= horizon)
    gap = F.col("tenure") / F.col("active_days")
    return active.select(
        "cutoff",
        "shop_id",
        (F.col("_after") == 0).cast("double").alias("label"),
        F.log1p("recency").alias("log_recency"),
        F.log1p("tenure").alias("log_tenure"),
        F.log1p(gap).alias("log_gap"),
        (F.col("recency") / (gap + 1)).alias("gaps_silent"),
        *[F.log1p(f"orders_{n}").alias(f"log_orders_{n}") for n in _SPANS],
        F.log1p(F.greatest(as_double("gmv"), F.lit(0.0))).alias("log_gmv"),
    )


def seller_churn_model(days: DataFrame, params: ReportParams, horizon: int = HORIZON_DAYS) -> ModelResult:
    """Score the shops active before ``as_of`` minus ``horizon`` days on their risk of selling nothing since.

    The model learns from earlier cutoffs, ``horizon`` days apart, whose
    outcome was known before the scored cutoff, so it never looks ahead. ``days`` (from
    :func:`shop_days_sold`) is read twice; store it first. Without earlier examples of both outcomes the score
    is the share of the horizon that the shop has been silent.
    """
    p = params.resolved()
    cutoff = p.as_of - dt.timedelta(days=horizon)
    earlier = [cutoff - dt.timedelta(days=horizon * i) for i in range(1, TRAINING_CUTOFFS + 1)]
    train = churn_examples(days.where(F.col("grass_date") < F.lit(cutoff)), earlier, horizon).persist()
    population = churn_examples(days, [cutoff], horizon)
    outcomes = train.select("label").distinct().count()
    if outcomes == 2:
        features = [c for c in train.columns if c not in ("cutoff", "shop_id", "label")]
        stages = [
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
        scored = Pipeline(stages=stages).fit(train).transform(population)
        scored = scored.withColumn("churn_score", vector_to_array("probability")[1])
    else:
        scored = population.withColumn("churn_score", F.expm1("log_recency") / F.lit(float(horizon)))
    train.unpersist()
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(scored)
    return ModelResult(scored.select("shop_id", "churn_score"), "roc_auc", auc)
