"""Jobs over the raw customer export: profiling, cleaning and feature engineering.

Each job reads ``telco_customers`` from a data folder. Jobs that deliver a
table (the cleaned table, the feature matrix, fitted vocabularies) write it
under the session's output folder, overwriting the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import category, churn_flag, quoted
from churnlens.operators import clean as CL
from churnlens.operators import features as FE
from churnlens.operators import profile as PR
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CUSTOMERS, read_table

KEY = "customerID"
LABEL = "Churn"
IMPUTED_NUMBERS = ["SeniorCitizen", "tenure", "MonthlyCharges", "treatment"]
CLEAN_NUMBERS = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges", "account_id", "treatment"]


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def _one_row(spark: SparkSession, column: str, value: str | None) -> DataFrame:
    return spark.createDataFrame([(value,)], f"{column} string")


# Profiling ------------------------------------------------------------------

def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the export and, per column, its type and missing count."""
    return PR.profile_columns(_customers(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, exact quartiles and max of each numeric column."""
    return PR.describe_numeric(_customers(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles for very large columns."""
    return PR.describe_numeric(_customers(spark, data_dir), approximate=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return PR.correlation_matrix(_customers(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the numeric churn features, without the label and leakage columns."""
    features, _ = FE.engineer_features(_customers(spark, data_dir))
    return PR.correlation_matrix(features, FE.numeric_feature_columns(features))


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label value, largest first."""
    return PR.target_balance(_customers(spark, data_dir), LABEL)


def infer_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label column found from the export's names and values."""
    return _one_row(spark, "target", PR.infer_target(_customers(spark, data_dir)))


def binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding exactly two distinct values, the label excepted."""
    return PR.binary_columns(_customers(spark, data_dir), exclude=[LABEL])


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by contract and internet service."""
    df = _customers(spark, data_dir)
    out = PR.churn_rate_by_segment(df, churn_flag(quoted(LABEL)), ["Contract", "InternetService"])
    return out.withColumnRenamed("Contract", "contract").withColumnRenamed("InternetService", "internet_service")


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still there after each month of tenure, by contract (Kaplan-Meier estimate).

    Customers who are still there count as long as they have been observed. An
    account counts once: its longest tenure, its first contract in alphabetical
    order, and as churned if any of its rows says so.
    """
    accounts = _customers(spark, data_dir).groupBy("account_id").agg(
        F.max("tenure").alias("tenure"), F.min(category("Contract")).alias("contract"), F.max(churn_flag(quoted(LABEL))).alias("left"))
    months = accounts.where("tenure is not null").groupBy("contract", "tenure").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("left").cast("long").alias("churned"))
    by_month = Window.partitionBy("contract").orderBy("tenure")  # as many rows as there are months of tenure
    at_risk = F.sum("accounts").over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = months.select("contract", "tenure", at_risk.alias("at_risk"), "churned").withColumn("stay", 1 - F.col("churned") / F.col("at_risk"))
    return stay.select("contract", "tenure", "at_risk", "churned", F.product("stay").over(by_month).alias("retention"))


# Cleaning -------------------------------------------------------------------

def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated in every column kept once."""
    return CL.drop_duplicates(_customers(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty and white-space-only text turned into nulls."""
    return CL.blank_to_null(_customers(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps filled with exact medians."""
    df = _customers(spark, data_dir).select("account_id", KEY, *IMPUTED_NUMBERS)
    filled, _ = CL.impute_median(df, IMPUTED_NUMBERS)
    return filled


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps filled with sketch-based medians."""
    df = _customers(spark, data_dir).select("account_id", KEY, *IMPUTED_NUMBERS)
    filled, _ = CL.impute_median(df, IMPUTED_NUMBERS, approximate=True)
    return filled


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text gaps filled with the most frequent value."""
    df = _customers(spark, data_dir)
    filled, _ = CL.impute_mode(df, PR.text_columns(df, exclude=[KEY]))
    return filled


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary of the text columns, stored for reuse on new data."""
    df = _customers(spark, data_dir)
    cols = PR.text_columns(df, exclude=[KEY])
    vocabulary = CL.one_hot_vocabulary(df, cols)
    CL.refuse_equal_names(vocabulary, existing=[c for c in df.columns if c not in cols])
    return write_table(vocabulary, output_path(spark, "one_hot_vocabulary"))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, blank to null, impute medians and modes; write the one-hot cleaned table."""
    df = _customers(spark, data_dir)
    model, cleaned = CL.fit_clean(df, CLEAN_NUMBERS, KEY, numeric_text=["TotalCharges"])
    stored = write_table(cleaned, output_path(spark, "clean_customers", "table"))
    levels = write_table(CL.one_hot_vocabulary(stored, list(model.modes)), output_path(spark, "clean_customers", "levels"))
    model.fit_levels(levels, existing=[c for c in stored.columns if c not in model.modes])
    write_table(model.to_frame(spark), output_path(spark, "clean_customers", "fitted"))
    write_table(model.encode(stored), output_path(spark, "clean_customers", "encoded"))
    return stored


# Features -------------------------------------------------------------------

def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names trimmed, spaces to underscores, lower case."""
    return FE.normalize_names(_customers(spark, data_dir))


def resolve_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label column of the name-normalised export."""
    return _one_row(spark, "target", FE.resolve_target(FE.normalize_names(_customers(spark, data_dir))))


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw label of each row and its 0/1 flag."""
    df = _customers(spark, data_dir)
    return df.select("account_id", quoted(LABEL).alias("churn"), churn_flag(quoted(LABEL)).alias("churn_flag"))


def _coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _customers(spark, data_dir).select(
        "account_id", F.col("tenure"), F.col("MonthlyCharges").alias("monthlycharges"), F.col("TotalCharges").alias("totalcharges"))
    coerced, _ = FE.coerce_numeric(df)
    return coerced


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure and both charges read as numbers, failures filled with the median."""
    return _coerced(spark, data_dir)


def avg_monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total charges over tenure, or the monthly charge for new customers."""
    return FE.avg_monthly_value(_coerced(spark, data_dir))


def yes_no_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-valued text columns as 1 for yes, 0 for no."""
    df = _customers(spark, data_dir)
    cols = PR.binary_text_columns(df, exclude=[KEY, LABEL])
    return FE.yes_no_encode(df, cols).select("account_id", *[quoted(c) for c in cols])


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract coded by its rank among the sorted contract values."""
    df = _customers(spark, data_dir).select("account_id", F.col("Contract").alias("contract"))
    return FE.category_codes(df, "contract", "contract_type", FE.category_vocabulary(df, "contract"))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap replaced by 0 or '0'."""
    return FE.fill_zero(_customers(spark, data_dir))


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label and churn-derived columns removed, the 0/1 label last."""
    named = FE.normalize_names(_customers(spark, data_dir))
    return FE.drop_leakage(FE.add_churn_flag(named, "churn"))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn feature matrix, written with churn_flag as the last column."""
    features, _ = FE.engineer_features(_customers(spark, data_dir))
    return write_table(features, output_path(spark, "churn_features"))
