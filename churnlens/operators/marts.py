"""Warehouse models of the customer export and their data tests.

The strict staging model renames and types the export and quarantines rows
whose casts fail; the mart adds spend and 0/1 service flags. A lenient
eight-column staging model and its ordinal codes serve small seed files. The
data tests count null keys and labels and list duplicated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import DECIMAL_PATTERN, parse_decimal_number, quoted, utrim
from churnlens.operators.clean import blank_to_null

MONEY = "decimal(18,3)"
SPEND = "decimal(18,6)"

# Staged column name -> export column name, in staging order.
STAGED_TEXT = [
    ("contract", "Contract"), ("paperless_billing", "PaperlessBilling"), ("payment_method", "PaymentMethod"),
    ("internet_service", "InternetService"), ("online_security", "OnlineSecurity"), ("online_backup", "OnlineBackup"),
    ("device_protection", "DeviceProtection"), ("tech_support", "TechSupport"), ("streaming_tv", "StreamingTV"),
    ("streaming_movies", "StreamingMovies"), ("phone_service", "PhoneService"), ("multiple_lines", "MultipleLines"),
]
KEPT = ["gender", "SeniorCitizen", "Partner", "Dependents"]
STAGING_MODEL = "stg_telco_customers"
MART_MODEL = "mart_churn_features"


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


def _strict_money(df: DataFrame, c: str) -> F.Column:
    """Text or number as decimal(18,3), rounded half up; null stays null."""
    value = utrim(quoted(c)) if _is_text(df, c) else quoted(c)
    return value.try_cast(MONEY)


def _cast_fails(df: DataFrame, c: str) -> F.Column:
    """A non-null value that is not a decimal number or too large for decimal(18,3)."""
    fails = _strict_money(df, c).isNull()
    if _is_text(df, c):
        fails = fails | ~utrim(quoted(c)).rlike(DECIMAL_PATTERN)
    return quoted(c).isNotNull() & fails


def stage_customers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict staging: (staged rows, quarantined rows with a reason).

    Blank text becomes null first; a row whose TotalCharges or MonthlyCharges
    holds something other than a decimal number that fits is quarantined.
    """
    clean = blank_to_null(raw)
    fails = _cast_fails(clean, "TotalCharges") | _cast_fails(clean, "MonthlyCharges")
    churn = F.when(quoted("Churn") == "Yes", 1).when(quoted("Churn") == "No", 0).cast("int")
    staged = clean.where(~fails).select(
        quoted("customerID").alias("customer_id"), churn.alias("churn"), quoted("tenure").cast("int").alias("tenure_months"),
        _strict_money(clean, "MonthlyCharges").alias("monthly_charges"),
        _strict_money(clean, "TotalCharges").alias("total_charges"),
        *[quoted(src).alias(dst) for dst, src in STAGED_TEXT],
        *[quoted(c) for c in KEPT],
    )
    reason = F.concat_ws(", ", F.when(_cast_fails(clean, "TotalCharges"), F.lit("TotalCharges")),
                         F.when(_cast_fails(clean, "MonthlyCharges"), F.lit("MonthlyCharges")))
    quarantine = clean.where(fails).withColumn("failed_casts", reason)
    return staged, quarantine


def churn_mart(staged: DataFrame) -> DataFrame:
    """Spend per month and eight 0/1 flags per staged row; a null input gives 0."""
    def yes(c: str) -> F.Column:
        return F.coalesce((F.col(c) == "Yes").cast("int"), F.lit(0))

    spend = F.when(F.col("tenure_months") > 0, F.round(F.col("total_charges") / F.col("tenure_months"), 6)).cast(SPEND)
    return staged.select(
        "customer_id", "churn", "tenure_months", "monthly_charges", "total_charges", spend.alias("avg_monthly_spend"),
        F.coalesce(F.col("contract").isin("One year", "Two year").cast("int"), F.lit(0)).alias("is_long_contract"),
        F.coalesce(F.lower(F.col("payment_method")).contains("electronic check").cast("int"), F.lit(0)).alias("is_electronic_check"),
        yes("paperless_billing").alias("is_paperless_billing"),
        F.coalesce((F.col("internet_service") == "Fiber optic").cast("int"), F.lit(0)).alias("has_fiber_internet"),
        yes("online_security").alias("has_online_security"), yes("tech_support").alias("has_tech_support"),
        yes("streaming_tv").alias("has_streaming_tv"), yes("streaming_movies").alias("has_streaming_movies"),
    )


def stage_customers_lenient(raw: DataFrame) -> DataFrame:
    """Eight columns; numbers that do not read as numbers become null."""
    flag = F.when(quoted("Churn").isin("Yes", "1", "true", "TRUE"), 1).otherwise(0).cast("int")
    return raw.select(
        quoted("customerID").cast("string").alias("customer_id"), quoted("tenure").cast("int").alias("tenure"),
        parse_decimal_number("MonthlyCharges").alias("monthly_charges"), parse_decimal_number("TotalCharges").alias("total_charges"),
        flag.alias("churn_flag"), quoted("Contract").alias("contract_type"), quoted("PaymentMethod").alias("payment_method"),
        quoted("InternetService").alias("internet_service"),
    )


def ordinal_codes(lenient: DataFrame) -> DataFrame:
    """Contract and internet service as ordinal codes; first case-insensitive match wins."""
    contract = (F.when(F.col("contract_type").ilike("%two year%"), 2)
                .when(F.col("contract_type").ilike("%one year%"), 1).otherwise(0))
    internet = (F.when(F.col("internet_service").ilike("%fiber%"), 2)
                .when(F.col("internet_service").ilike("%dsl%"), 1).otherwise(0))
    return lenient.select(
        "customer_id", "tenure", "monthly_charges", "total_charges", "churn_flag",
        contract.cast("int").alias("contract_type_code"), internet.cast("int").alias("internet_service_code"),
    )


def check_not_null(model: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """(model, column, failures, status) for each column's null count."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(c).alias("column"), F.col(c).cast("long").alias("failures"))
                        for c in cols])
    return agg.select(F.inline(entries)).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def check_unique(model: str, df: DataFrame, key: str) -> DataFrame:
    """(model, key, occurrences) for each non-null key held by more than one row."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1).select(F.lit(model).alias("model"), key, "occurrences"))
