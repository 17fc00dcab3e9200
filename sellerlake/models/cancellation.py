"""Cancellation prediction for new TikTok orders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import present, sgd_amount
from sellerlake.reports.orders import latest_per_order, filter_order_rows, tiktok_rows
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

# All of these are known when the order is placed.
FEATURES = ["payment_method", "time_of_day", "log_amount"]


def order_cancellation_model(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    score_from: dt.date = dt.date(2024, 10, 1),
) -> DataFrame:
    """Train on the orders before ``score_from``, save the model, and score the rest with it.

    Every run saves a new model under ``models`` in the warehouse. If there is no training data,
    no model is saved and every order gets a probability of 0.5.
    """
    features_df = checkpoint(
        build_order_features(Landing(spark, landing_dir).table("tiktok_order_lines"))
    )
    train_df = features_df.filter(F.col("date") < score_from)
    scoring_df = features_df.filter(F.col("date") >= score_from)
    if train_df.isEmpty():
        return scoring_df.select(
            "order_id", "cancelled", F.lit(0.5).alias("cancel_probability")
        )
    model_path = f"{Warehouse(spark, warehouse_dir).folder}/models/cancellation-{uuid.uuid4().hex}"
    train(train_df).save(model_path)
    return score(PipelineModel.load(model_path), scoring_df)


def build_order_features(order_lines: DataFrame) -> DataFrame:
    """Return one row per order with its ``date``, features and ``cancelled`` label."""
    order_rows_df = filter_order_rows(tiktok_rows(order_lines))
    latest_df = latest_per_order(
        order_rows_df,
        "cancelled",
        "created_at",
        "payment_method",
        "order_amount",
        "amount",
    )
    amount = F.coalesce(sgd_amount(F.col("order_amount")), "amount")
    return latest_df.select(
        "order_id",
        "cancelled",
        F.to_date("created_at").alias("date"),
        present("payment_method").alias("payment_method"),
        F.floor(F.hour("created_at") / 4).cast("string").alias("time_of_day"),
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_amount"),
    )


def train(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Feature hashing handles unseen payment methods without a vocabulary."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=4096)
    regression = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=30, tol=1e-4
    )
    labelled_df = features_df.withColumn("label", F.col("cancelled").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled_df)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict each order's cancellation probability."""
    probability = vector_to_array(F.col("probability"))[1].alias("cancel_probability")
    return model.transform(features_df).select("order_id", "cancelled", probability)
