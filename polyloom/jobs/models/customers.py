"""Customer features, and the churn and revenue models built on them. User IDs divisible by 5 form the test set."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polyloom.functions.temporal import TimestampLike, days_until
from polyloom.jobs.run import Run
from polyloom.jobs.shop import AS_OF, load
from polyloom.operators import learning
from polyloom.operators.statistics import normalize

FEATURES = ["age", "logins_30d", "support_tickets", "tenure_days"]


def feature_normalization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute z-scores and [0, 1] min-max scaled values of each customer's numeric features, and save them as CSV."""
    features = {"age": "age", "logins": "logins_30d", "tickets": "support_tickets"}
    users = load(spark, data_dir, "user_profiles").select("user_id", *features.values())
    scaled = normalize(users, features).drop(*features.values())
    return Run(spark, "feature_normalization", output).save(
        "processed/features", scaled, "csv"
    )


def churn_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Train and save a churn model, report evaluation metrics on the test set, and score all users."""
    run = Run(spark, "churn_classifier", output)
    predictions = _train_and_score(
        run, data_dir, as_of, learning.train_classifier, "churned", "churn_probability"
    )
    test_predictions = predictions.filter(F.col("split") == "test")
    run.report(
        held_out=learning.evaluate_classifier(
            test_predictions, "churned", "churn_probability"
        )
    )
    predicted_churn = (F.col("churn_probability") >= 0.5).alias("predicted_churn")
    return predictions.select("user_id", "split", "churn_probability", predicted_churn)


def revenue_regressor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: TimestampLike = AS_OF,
) -> DataFrame:
    """Train and save a revenue model, report error metrics on the test set, and score all users."""
    run = Run(spark, "revenue_regressor", output)
    predictions = _train_and_score(
        run, data_dir, as_of, learning.train_regressor, "revenue", "predicted_revenue"
    )
    test_predictions = predictions.filter(F.col("split") == "test")
    run.report(
        held_out=learning.evaluate_regressor(
            test_predictions, "revenue", "predicted_revenue"
        )
    )
    return predictions.select("user_id", "split", "predicted_revenue")


def _train_and_score(
    run: Run,
    data_dir: str,
    as_of: TimestampLike,
    train_fn: Callable[..., PipelineModel],
    label_column: str,
    prediction_column: str,
) -> DataFrame:
    """Train and save a model, then score all users with the reloaded model to verify that it was saved in full."""
    split = (
        F.when(F.col(label_column).isNull(), "score")
        .when(F.col("user_id") % 5 == 0, "test")
        .otherwise("train")
    )
    derived_columns = {"split": split, "tenure_days": days_until("created_at", as_of)}
    users = (
        load(run.spark, data_dir, "user_profiles")
        .withColumns(derived_columns)
        .select("user_id", "split", label_column, *FEATURES)
    )
    model_path = run.new_folder("model")
    train_fn(users.filter(F.col("split") == "train"), FEATURES, label_column).save(
        model_path
    )
    run.report(model_path=model_path)
    return learning.predict(PipelineModel.load(model_path), users, prediction_column)
