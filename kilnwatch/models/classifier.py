"""Train, save and evaluate a binary classifier with MLlib."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOG = logging.getLogger(__name__)


def train_and_save(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> None:
    """Fit a logistic regression on the rows with a non-null ``label_col`` and save it to ``<model_dir>/model``.

    If either class is missing from the training data, save a fallback model that predicts 0.5 for every row.
    """
    train_df = df.where(F.isnotnull(label_col)).select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    if train_df.select("label").distinct().count() < 2:
        zero_features = [F.lit(0.0).alias(name) for name in feature_cols]
        train_df = df.sparkSession.range(2).select(
            *zero_features, F.col("id").cast("double").alias("label")
        )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30),
    ]
    Pipeline(stages=stages).fit(train_df).save(f"{model_dir}/model")


def score_with_saved_model(df: DataFrame, model_dir: str, score_col: str) -> DataFrame:
    """Add the saved model's positive-class probability as the column ``score_col``."""
    scored = PipelineModel.load(f"{model_dir}/model").transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(score_col)
    )


def report_roc_auc(
    scored: DataFrame, score_col: str, label_col: str, model_dir: str
) -> None:
    """Report the ROC AUC on labelled holdout rows. The AUC is null unless both classes are present."""
    eval_df = scored.where(F.isnotnull(label_col)).select(
        score_col, F.col(label_col).cast("double").alias("label")
    )
    counts = eval_df.agg(
        F.count("*").alias("n_cases"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )
    n_rows, n_pos = counts.first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(eval_df)
        if 0 < n_pos < n_rows
        else None
    )
    report_metrics(
        counts.withColumn("area_under_roc", F.lit(auc).cast("double")), model_dir
    )


def report_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write a one-row summary to ``<model_dir>/quality`` as JSON, and log it."""
    metrics_dir = f"{model_dir}/quality"
    metrics.write.json(metrics_dir, ignoreNullFields=False)
    if _LOG.isEnabledFor(logging.INFO):
        _LOG.info(
            "%s: %s",
            metrics_dir,
            metrics.sparkSession.read.text(metrics_dir).first().value,
        )
