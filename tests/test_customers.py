import pytest

from churnlens.plans import customers as P
from .conftest import data_dir

JOBS = {
    "drop_duplicates": P.drop_duplicates,
    "blank_to_null": P.blank_to_null,
    "impute_median": P.impute_median,
    "impute_mode": P.impute_mode,
    "one_hot_drop_first": P.one_hot_drop_first,
    "normalize_names": P.normalize_names,
    "churn_flag": P.churn_flags,
    "coerce_numeric": P.coerce_numeric,
    "avg_monthly_value": P.avg_monthly_value,
    "yes_no_encode": P.yes_no_encode,
    "category_codes": P.category_codes,
    "fill_zero": P.fill_zero,
    "drop_leakage": P.drop_leakage,
    "profile_columns": P.profile_columns,
    "describe_numeric": P.describe_numeric,
    "correlation_matrix": P.correlation_matrix,
    "target_balance": P.target_balance,
    "binary_columns": P.binary_columns,
    "churn_rate_by_segment": P.churn_rate_by_segment,
    "retention_curve": P.retention_curve,
    "clean_customers": P.clean_customers,
    "engineer_features": P.engineer_features,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_targets_are_found(spark, scale):
    folder = data_dir(scale)
    assert P.infer_target(spark, folder).first()["target"] == "Churn"
    assert P.resolve_target(spark, folder).first()["target"] == "churn"
