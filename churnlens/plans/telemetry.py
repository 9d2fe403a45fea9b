"""Session telemetry jobs: activity features, the customer 360 view, activity before scoring, risk at each session, active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.timelines import last_known
from churnlens.operators import sessions as S
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CAMPAIGNS, CUSTOMERS, SESSIONS, read_table


def build_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer session count and activity sums, written as the feature table."""
    features = S.session_features(read_table(spark, data_dir, SESSIONS))
    return write_table(features, output_path(spark, "session_features"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's churn flag joined with its session features."""
    features = S.session_features(read_table(spark, data_dir, SESSIONS))
    return S.customer_360(read_table(spark, data_dir, CUSTOMERS), features)


def activity_before_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known campaign outcome with the customer's activity up to the moment of scoring; written.

    Models trained on it learn from telemetry without knowing the future:
    sessions at or after ``scored_at`` never change a row.
    """
    kept = ["customerID", "scored_at", "treatment", "churned"]
    outcomes = read_table(spark, data_dir, CAMPAIGNS).where("churned is not null").groupBy("result_id").agg(
        F.min(F.struct(*kept)).alias("o")).select("result_id", "o.*")
    accounts = read_table(spark, data_dir, CUSTOMERS).where("account_id is not null").select("customerID", "account_id").distinct()
    activity = S.activity_before(outcomes.join(accounts, "customerID", "left"), read_table(spark, data_dir, SESSIONS),
                                 ["result_id", *kept], at="scored_at")
    return write_table(activity, output_path(spark, "activity_before_scoring"))


def risk_at_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session with the last churn score that the customer had by then; written.

    It shows whether customers called risky really have more failed payments and
    support tickets. Sessions before the first score have none; of scores of the
    same time the highest counts.
    """
    accounts = read_table(spark, data_dir, CUSTOMERS).where("account_id is not null").select("customerID", "account_id").distinct()
    scores = read_table(spark, data_dir, CAMPAIGNS).where("churn_score is not null").join(accounts, "customerID").select(
        "account_id", "scored_at", "churn_score", "model_version")
    sessions = read_table(spark, data_dir, SESSIONS).where("customer_id is not null and timestamp is not null").select(
        "customer_id", "timestamp", "payment_failure", "support_ticket", "add_on_click")
    known = last_known(sessions, scores, "customer_id", "timestamp", "account_id", "scored_at", name="risk")
    return write_table(known.select(*sessions.columns, "risk.*"), output_path(spark, "risk_at_session"))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers active on each day and in the 7 and 30 days that end with it, within about 1%.

    The daily summaries are written, so that other periods need no look at the sessions.
    """
    daily = write_table(S.daily_active(read_table(spark, data_dir, SESSIONS)), output_path(spark, "daily_active_customers"))
    return S.active_customers(daily, {"active_day": 1, "active_week": 7, "active_month": 30})


def payment_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often in a row each customer's payment failed, at most: whom to offer another way to pay; written."""
    return write_table(S.longest_failure_runs(read_table(spark, data_dir, SESSIONS)), output_path(spark, "payment_failure_runs"))
