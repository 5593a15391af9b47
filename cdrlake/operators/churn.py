"""Churn classifier on per-customer call behaviour and roster attributes.

Features are computed per customer over the whole call table with one
grouped aggregate (partial aggregation keeps a hot customer cheap) and
joined one-to-one to the roster; customers without calls get zero activity.
Training uses ``pyspark.ml`` logistic regression.  Out-of-fold predictions
come from five folds chosen by a hash of the customer id, each predicted by
a model fitted without it.  The label never enters the feature vector.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdrlake.functions.text import norm_or_unknown
from cdrlake.functions.timecols import epoch_seconds
from cdrlake.session import checkpoint_root

PLANS = ("prepaid", "postpaid", "business")
STATUSES = ("active", "suspended", "closed")
NUMERIC = ["log_calls", "log_minutes", "log_spend", "active_days", "recency_days",
           "last_week_share", "sms_share", "data_share", "tenure_days", "no_registration",
           "no_calls"]
FEATURES = NUMERIC + [f"plan_{p}" for p in PLANS] + [f"status_{s}" for s in STATUSES]


def churn_features(cdr: DataFrame, customers: DataFrame) -> DataFrame:
    """One feature row per roster customer."""
    ctype = F.lower(F.trim(F.col("call_type")))
    calls = cdr.where(F.col("customer_id").isNotNull())
    horizon = calls.agg(F.max("call_start_time").alias("horizon"))
    # ``horizon`` is one row: a bounded broadcast.
    calls = calls.crossJoin(F.broadcast(horizon))
    age_days = (epoch_seconds("horizon") - epoch_seconds("call_start_time")) / 86400.0
    per = calls.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum(F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))),
                   F.lit(0)).alias("seconds"),
        F.coalesce(F.sum(F.col("cost").cast("decimal(20,2)")), F.lit(0)).cast("double").alias("spend"),
        F.count_distinct(F.to_date("call_start_time")).alias("active_days"),
        F.min(age_days).alias("recency_days"),
        F.count_if(age_days < 7).alias("last_week"),
        F.count_if(ctype == "sms").alias("sms"),
        F.count_if(ctype == "data").alias("data"))
    roster = customers.select("customer_id", "registration_date",
                              norm_or_unknown("plan_type").alias("plan"),
                              norm_or_unknown("status").alias("status"))
    j = roster.join(per, "customer_id", "left").crossJoin(F.broadcast(horizon))
    n = F.coalesce(F.col("calls"), F.lit(0)).cast("double")
    tenure = (epoch_seconds("horizon") - epoch_seconds("registration_date")) / 86400.0
    cols = [
        F.log1p(n).alias("log_calls"),
        F.log1p(F.coalesce(F.col("seconds"), F.lit(0)) / 60.0).alias("log_minutes"),
        F.log1p(F.greatest(F.coalesce("spend", F.lit(0.0)), F.lit(0.0))).alias("log_spend"),
        F.coalesce("active_days", F.lit(0)).cast("double").alias("active_days"),
        F.coalesce("recency_days", F.lit(60.0)).alias("recency_days"),
        F.coalesce(F.col("last_week") / n, F.lit(0.0)).alias("last_week_share"),
        F.coalesce(F.col("sms") / n, F.lit(0.0)).alias("sms_share"),
        F.coalesce(F.col("data") / n, F.lit(0.0)).alias("data_share"),
        F.coalesce(tenure, F.lit(0.0)).alias("tenure_days"),
        F.col("registration_date").isNull().cast("double").alias("no_registration"),
        (n == 0).cast("double").alias("no_calls"),
        *[(F.col("plan") == p).cast("double").alias(f"plan_{p}") for p in PLANS],
        *[(F.col("status") == s).cast("double").alias(f"status_{s}") for s in STATUSES],
    ]
    return j.select("customer_id", *cols).fillna(0.0, subset=FEATURES)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.01, elasticNetParam=0.0, standardization=True),
    ])


def _probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("churn_probability",
                             vector_to_array(F.col("probability"))[1].cast("double"))


@dataclass
class TrainedChurnModel:
    predictions: DataFrame      # customer_id, fold, churn_probability (out of fold)
    auc: float                  # area under the ROC curve of the out-of-fold scores
    model: PipelineModel        # fitted on every labelled customer


def labelled(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    labels = outcomes.select("customer_id", F.col("churned").cast("double").alias("label"))
    return features.join(labels, "customer_id")


def train_churn_model(features: DataFrame, outcomes: DataFrame, folds: int = 5,
                      parallelism: int = 5) -> TrainedChurnModel:
    """Out-of-fold predictions, their AUC, and a model fitted on every label.

    The fold models are independent, so up to ``parallelism`` of them are
    fitted at once (concurrent Spark jobs from driver threads).
    """
    data = labelled(features, outcomes).withColumn(
        "fold", F.pmod(F.xxhash64("customer_id"), F.lit(folds)).cast("int"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def fit_fold(f: int) -> DataFrame:
            model = _pipeline().fit(data.where(F.col("fold") != f))
            return (_probability(model.transform(data.where(F.col("fold") == f)))
                    .select("customer_id", "fold", "churn_probability", "label"))

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds + 1))) as pool:
            full_future = pool.submit(_pipeline().fit, data)
            parts = list(pool.map(fit_fold, range(folds)))
            full = full_future.result()
        oof = parts[0]
        for p in parts[1:]:
            oof = oof.unionByName(p)
        checkpoint_root(data.sparkSession)
        oof = oof.checkpoint(eager=True)
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label",
                                            metricName="areaUnderROC").evaluate(oof)
    finally:
        data.unpersist()
    return TrainedChurnModel(oof.select("customer_id", "fold", "churn_probability"), auc, full)


def score_customers(model: PipelineModel, features: DataFrame) -> DataFrame:
    return _probability(model.transform(features)).select("customer_id", "churn_probability")
