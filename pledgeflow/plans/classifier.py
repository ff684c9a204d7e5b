"""Fit the success classifier on past campaigns and score the latest full year."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pledgeflow.operators import classifier
from pledgeflow.plans.reports import working_rows
from pledgeflow.plans.workspace import new_run_dir
from pledgeflow.sources import sinks


def train_and_score(rows: DataFrame, out_dir: str) -> DataFrame:
    """Fit on decided campaigns launched 2010-2016, save the model, write 2017 scores."""
    model = classifier.fit(rows)
    if model is not None:
        model_path = os.path.join(out_dir, "model")
        model.write().save(model_path)
        model = PipelineModel.load(model_path)
    scores_path = os.path.join(out_dir, "scores")
    sinks.write_new_table(classifier.score(model, classifier.scoring_rows(rows)),
                          scores_path)
    return rows.sparkSession.read.parquet(scores_path)


def success_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of success of each decided campaign launched in 2017, from launch-time facts."""
    return train_and_score(working_rows(spark, data_dir), new_run_dir(spark, "success_classifier"))


def classifier_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per category on campaigns launched after those the classifier learned from."""
    rows = working_rows(spark, data_dir)
    return classifier.accuracy_by_segment(classifier.fit(rows), classifier.scoring_rows(rows))


def success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of category, country, goal and length, each with the others held equal."""
    return classifier.success_factors(working_rows(spark, data_dir))
