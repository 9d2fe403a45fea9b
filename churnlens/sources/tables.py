"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CUSTOMERS = "telco_customers"
SESSIONS = "customer_sessions"
REQUESTS = "score_requests"
CAMPAIGNS = "campaign_results"
TREES = "churn_trees"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, read as Parquet (filters and columns are pushed down)."""
    return spark.read.parquet(table_path(folder, name))


# Declared schemas of the tables, for readers that must not infer types
# (streams, CSV exports).
CUSTOMERS_SCHEMA = (
    "customerID string, gender string, SeniorCitizen int, Partner string, Dependents string, tenure int, "
    "PhoneService string, MultipleLines string, InternetService string, OnlineSecurity string, "
    "OnlineBackup string, DeviceProtection string, TechSupport string, StreamingTV string, "
    "StreamingMovies string, Contract string, PaperlessBilling string, PaymentMethod string, "
    "MonthlyCharges double, TotalCharges string, Churn string, Churn_Reason string, account_id bigint, "
    "treatment int"
)
SESSIONS_SCHEMA = (
    "customer_id bigint, timestamp timestamp, pages_viewed int, session_minutes double, "
    "payment_failure int, support_ticket int, add_on_click int"
)
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, payload string"
CAMPAIGNS_SCHEMA = (
    "result_id bigint, customerID string, campaign string, model_version string, scored_at timestamp, "
    "churn_score double, uplift_score double, treatment int, churned int"
)
