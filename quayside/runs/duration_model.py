"""Predict run duration from data volume, area and start hour."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.regression import feature_vector, fit_and_save, predict
from quayside.runs.reports import (
    START,
    area,
    duration_seconds,
    file_count,
    extracted_bytes,
)
from quayside.workspace import Workspace


def extract_run_features(runs: DataFrame) -> DataFrame:
    """Extract ``actual_seconds`` and the model's input features from completed runs."""
    return runs.select(
        "job_nm",
        "pos_dt",
        START,
        duration_seconds().alias("actual_seconds"),
        F.greatest(extracted_bytes(), F.lit(0)).alias("bytes"),
        file_count().alias("files"),
        area(),
    )


def _target_encode_areas(training_runs: DataFrame, median_seconds: float) -> DataFrame:
    """Target-encode each area as its mean log(duration / median), shrunk toward zero for areas with few runs."""
    smoothed_mean = F.sum(F.log(F.col("actual_seconds") / median_seconds)) / (
        F.count("*") + 1
    )
    return training_runs.groupBy("area").agg(smoothed_mean.alias("area_level"))


def _with_features_and_label(runs: DataFrame, area_encodings: DataFrame) -> DataFrame:
    numeric_features = [
        F.log1p("bytes"),
        F.col("bytes") == 0,
        F.log1p("files"),
        F.col("area_level"),
    ]
    features = feature_vector(numeric_features, [(F.hour(START), 24)])
    return lookup_join(runs, area_encodings, ["area"]).withColumns(
        {"features": features, "label": F.log("actual_seconds")}
    )


def forecast(
    workspace: Workspace,
    training_runs: DataFrame,
    scoring_runs: DataFrame,
    model_folder: str,
) -> DataFrame:
    """Fit a model on the features in ``training_runs`` and add ``predicted_seconds`` to ``scoring_runs``.

    Effects on duration are multiplicative, so the model is log-linear. Its error is reported alongside
    a baseline that always predicts the training median. With no training runs, it predicts one second.
    """
    median_seconds = training_runs.agg(
        F.percentile_approx("actual_seconds", 0.5)
    ).first()[0]
    if median_seconds is None:
        return scoring_runs.withColumn("predicted_seconds", F.lit(1.0))
    _target_encode_areas(training_runs, median_seconds).write.parquet(
        f"{model_folder}/areas"
    )
    area_encodings = workspace.spark.read.parquet(f"{model_folder}/areas")
    fit_and_save(
        _with_features_and_label(training_runs, area_encodings),
        "gaussian",
        f"{model_folder}/weights",
    )
    predictions = predict(
        _with_features_and_label(scoring_runs, area_encodings),
        f"{model_folder}/weights",
    )
    error_metrics = predictions.agg(
        F.expr("avg(abs(label - prediction)) AS model_log_error"),
        F.avg(F.abs(F.col("label") - math.log(median_seconds))).alias(
            "median_log_error"
        ),
    )
    workspace.report("run_duration_errors", error_metrics)
    return predictions.select(
        *scoring_runs.columns, F.exp("prediction").alias("predicted_seconds")
    )
