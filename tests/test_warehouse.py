import pytest
from churnlens.plans import telemetry as T
from churnlens.plans import warehouse as W
from .conftest import data_dir

JOBS = {
    "stg_customers": W.stg_customers,
    "stg_customers_lenient": W.stg_customers_lenient,
    "mart_ordinal_codes": W.mart_ordinal_codes,
    "check_not_null": W.check_not_null,
    "check_unique": W.check_unique,
    "build_churn_mart": W.build_churn_mart,
    "build_session_features": T.build_session_features,
    "customer_360": T.customer_360,
    "activity_before_scoring": T.activity_before_scoring,
}


def test_staging_view_is_registered(spark):
    W.stg_customers(spark, data_dir("sf0.001"))
    assert spark.table("stg_telco_customers").count() > 0
