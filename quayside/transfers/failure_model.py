"""Predict copy call failures from features available when each call starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordering import with_preceding
from quayside.operators.regression import feature_vector, fit_and_save, predict
from quayside.transfers.audit import MAX_ATTEMPTS
from quayside.workspace import Workspace


def _build_labeled_features(calls_df: DataFrame) -> DataFrame:
    has_size = F.coalesce(F.col("planned_bytes") > 0, F.lit(False))
    numeric_features = [
        F.when(has_size, F.log10("planned_bytes") - 6),
        ~has_size,
        F.least("attempt_no", F.lit(MAX_ATTEMPTS)),
        F.col("attempt_no") > 1,
        ~F.col("file_exists"),
        F.col("allow_zero_file") == "True",
    ]
    features = feature_vector(
        numeric_features, [(F.floor(F.hour("started_at") / 3), 8)]
    )
    return calls_df.select(
        "call_id",
        (F.col("exit_code") != 0).cast("double").alias("label"),
        features.alias("features"),
    )


def area_under_roc(scored_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the scored calls, giving tied scores half credit."""
    counts_df = scored_df.groupBy("failure_probability").agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("successes"),
    )
    ranked_df = with_preceding(
        counts_df,
        [],
        ["failure_probability"],
        {"lower_successes": (F.sum, "successes")},
    )
    return ranked_df.withColumn(
        "outranked", F.expr("coalesce(lower_successes, 0) + successes / 2")
    ).selectExpr(
        "try_divide(sum(failures * outranked), 1D * sum(failures) * sum(successes)) AS area_under_roc"
    )


def score_calls(
    workspace: Workspace, train_df: DataFrame, test_df: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and predict ``failure_probability`` for the calls in ``test_df``.

    If the training set is empty or has only one class, skip fitting and give every call its smoothed failure rate.
    """
    call_count, failure_count = train_df.selectExpr(
        "count(*)", "count_if(exit_code <> 0)"
    ).first()
    if 0 < failure_count < call_count:
        fit_and_save(_build_labeled_features(train_df), "binomial", model_folder)
        predictions_df = predict(_build_labeled_features(test_df), model_folder)
    else:
        predictions_df = _build_labeled_features(test_df).withColumn(
            "prediction", F.lit((failure_count + 1) / (call_count + 2))
        )
    scored_df = predictions_df.selectExpr(
        "call_id", "label = 1 AS failed", "prediction AS failure_probability"
    )
    workspace.report("transfer_failure_quality", area_under_roc(scored_df))
    return scored_df
