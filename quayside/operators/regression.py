"""Generalised linear models with features defined as column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_vector(
    numeric_features: Sequence[Column],
    categorical_features: Sequence[tuple[Column, int]],
) -> Column:
    """Assemble a vector from numeric features and one-hot encoded ``(index, cardinality)`` pairs.

    Nulls are encoded as zeros. The encoding is not fitted to the data, so unseen values need no special handling.
    """
    arrays = [
        F.array(
            *(
                F.coalesce(feature.cast("double"), F.lit(0.0))
                for feature in numeric_features
            )
        )
    ]
    arrays += [_one_hot_encode(index, size) for index, size in categorical_features]
    return array_to_vector(F.concat(*arrays))


def _one_hot_encode(index: Column, size: int) -> Column:
    positions = F.sequence(F.lit(0), F.lit(size - 1))
    return F.zip_with(
        positions,
        F.array_repeat(index, size),
        lambda pos, value: pos.eqNullSafe(value).cast("double"),
    )


def fit_and_save(train_df: DataFrame, family: str, model_path: str) -> None:
    """Fit a model that predicts ``label`` from ``features`` and save it to ``model_path``, which must not exist.

    Each iteration aggregates the rows into a small matrix. ``gaussian`` needs one iteration, ``binomial`` a few.
    """
    cached_df = train_df.select("label", "features").persist()
    try:
        GeneralizedLinearRegression(
            family=family, regParam=0.001, tol=0.01, maxIter=10
        ).fit(cached_df).save(model_path)
    finally:
        cached_df.unpersist()


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``prediction`` column using a saved model."""
    return GeneralizedLinearRegressionModel.load(model_path).transform(df)
