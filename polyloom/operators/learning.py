"""Classification and regression using Spark ML pipelines with built-in preprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polyloom.functions.columns import alias_columns
from polyloom.functions.numeric import finite_or_null, fraction_where

# Partial sums are combined in nondeterministic order, which adds floating-point noise. Rounding makes predictions reproducible.
_PREDICTION_DIGITS = 6


def train_classifier(
    rows: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit logistic regression on a boolean label. The model predicts the sole class if there is only one, or 0.5 for empty input."""
    return _train(
        rows,
        features,
        label,
        LogisticRegression(labelCol="_label", family="binomial"),
        0.5,
    )


def train_regressor(
    rows: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit least squares with an intercept in a single pass. With no training rows, the model predicts 0."""
    return _train(rows, features, label, LinearRegression(labelCol="_label"), 0.0)


def predict(model: PipelineModel, rows: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col` with the predicted value or, for a classifier, the positive-class probability."""
    scored = model.transform(rows)
    prediction = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(
        *rows.columns, F.round(prediction, _PREDICTION_DIGITS).alias(output_col)
    )


def evaluate_classifier(
    scored: DataFrame, label: str, probability_col: str
) -> dict[str, float | None]:
    """Return the row count, accuracy and ROC AUC. The AUC is None unless both classes are present."""
    is_correct = (F.col(probability_col) >= 0.5) == F.col(label)
    rows, positives, accuracy = scored.agg(
        F.count("*"), F.count_if(label), fraction_where(is_correct)
    ).first()
    roc_auc = None
    if 0 < positives < rows:
        eval_df = scored.select(
            F.col(probability_col).alias("rawPrediction"),
            F.col(label).cast("double").alias("label"),
        )
        roc_auc = BinaryClassificationEvaluator().evaluate(eval_df)
    return {"rows": rows, "accuracy": accuracy, "roc_auc": roc_auc}


def evaluate_regressor(
    scored: DataFrame, label: str, prediction_col: str
) -> dict[str, float | None]:
    """Return the row count, root mean squared error and mean absolute error."""
    error = F.col(prediction_col) - F.col(label).cast("double")
    metrics = alias_columns(
        rows=F.count("*"), rmse=F.sqrt(F.avg(error * error)), mae=F.avg(F.abs(error))
    )
    return scored.agg(*metrics).first().asDict()


def _train(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    estimator: Estimator,
    default: float,
) -> PipelineModel:
    """Fit a pipeline that imputes missing and non-finite features with their training mean instead of dropping rows."""
    train_df = rows.select(
        *features, finite_or_null(F.col(label).cast("double")).alias("_label")
    ).dropna(subset="_label")
    mean_exprs = (
        F.coalesce(F.avg(finite_or_null(F.col(name).cast("double"))), F.lit(0.0))
        for name in features
    )
    min_label, max_label, *means = train_df.agg(
        F.min("_label"), F.max("_label"), *mean_exprs
    ).first()
    if min_label == max_label:
        constant = default if min_label is None else min_label
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {constant!r}D AS prediction FROM __THIS__"
                )
            ]
        )

    impute_exprs = {
        f"_feature_{index}": f"IF(abs(double(`{name}`)) < double('inf'), double(`{name}`), {mean!r}D)"
        for index, (name, mean) in enumerate(zip(features, means, strict=True))
    }
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in impute_exprs.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=list(impute_exprs), outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df)
