"""Shared model utilities: the holdout date, feature encoding and binary classification."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import DAY, floor_to_multiple
from shopsignal.storage import join_path

_REGULARIZATION = 0.01


def get_last_date_start(df: DataFrame, time_col: str) -> int:
    """Return the start of the last UTC date in an epoch-seconds column, or 0 if there is none."""
    return df.agg(floor_to_multiple(F.max(time_col), DAY)).first()[0] or 0


def encode_time_of_day(time_col: str) -> list[Column]:
    """Encode the time of day as sine and cosine to avoid a discontinuity at midnight."""
    angle = F.pmod(time_col, F.lit(DAY)) * (2 * math.pi / DAY)
    return [F.sin(angle), F.cos(angle)]


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the log ratio of two counts, with add-one smoothing so that either may be 0."""
    return F.log1p(numerator) - F.log1p(denominator)


def train_classifier(
    examples: DataFrame, features: Sequence[Column], label_col: str, model_path: str
) -> None:
    """Fit a logistic regression for a boolean ``label_col`` and save it under ``model_path``.

    One low-weight, all-zero example per class acts as a prior, so training also succeeds when the
    data is empty or contains only one class.
    """
    observed = examples.select(
        _assemble_features(features),
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        _assemble_features([F.lit(0)] * len(features)),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, tol=1e-4
    )
    model = estimator.fit(observed.union(prior))
    model.write().overwrite().save(join_path(model_path, "classifier"))


def with_probability(
    df: DataFrame,
    features: Sequence[Column],
    model_path: str,
    output_col: str = "probability",
) -> DataFrame:
    """Add the positive-class probability, using the model saved by :func:`train_classifier`."""
    model = LogisticRegressionModel.load(join_path(model_path, "classifier"))
    scored = model.transform(df.select("*", _assemble_features(features)))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def _assemble_features(features: Sequence[Column]) -> Column:
    values = (F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    return array_to_vector(F.array(*values)).alias("features")
