"""Evaluation jobs over the churn scores logged in the campaign results.

The logged churn_score of each model version is compared with the observed
outcome churned; rows missing either are left out, repeated rows count each
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import metrics as M
from churnlens.operators.calibration import calibrate
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CAMPAIGNS, read_table

THRESHOLD = 0.5
TOP_RATE = 0.30


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAMPAIGNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model version's churn scores."""
    return M.roc_auc(_results(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each model version's churn scores."""
    return M.log_loss(_results(spark, data_dir))


def prf_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at score >= 0.5."""
    return M.prf_at_threshold(_results(spark, data_dir), THRESHOLD)


def prf_at_top_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 when the top 30% by score are contacted."""
    return M.prf_at_top_rate(_results(spark, data_dir), TOP_RATE)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points per model version, collinear inner points dropped."""
    return M.roc_curve(_results(spark, data_dir))


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-metric report per model version, written as name-value rows."""
    report = M.classifier_report(_results(spark, data_dir), THRESHOLD, TOP_RATE)
    return write_table(report, output_path(spark, "classifier_report"))


def best_model_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best version of each model family by AUC."""
    return M.best_model_by_auc(M.roc_auc(_results(spark, data_dir)))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn probability that each model version's scores stand for, learned from customers who weren't contacted; written.

    Contacted customers are left out, as contact would hide churn.
    """
    return write_table(calibrate(_results(spark, data_dir).where("treatment = 0")), output_path(spark, "calibration"))
