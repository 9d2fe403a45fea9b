"""Warehouse jobs: staging view, churn mart and their data tests.

``build_churn_mart`` is the whole warehouse run: it stages the export
(quarantining rows whose strict casts fail), registers the staging view,
writes the mart and records the not-null and uniqueness tests of both models
without stopping on failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import marts as W
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CUSTOMERS, read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, quarantine = W.stage_customers(_customers(spark, data_dir))
    write_table(quarantine, output_path(spark, "warehouse", "stg_quarantine"))
    staged.createOrReplaceTempView(W.STAGING_MODEL)
    return staged


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed staging rows, registered as the staging view; failed casts quarantined."""
    return _staged(spark, data_dir)


def stg_customers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient eight-column staging where unreadable numbers become null."""
    return W.stage_customers_lenient(_customers(spark, data_dir))


def mart_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal contract and internet codes over the lenient staging model."""
    return W.ordinal_codes(W.stage_customers_lenient(_customers(spark, data_dir)))


def _models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = _staged(spark, data_dir)
    return staged, W.churn_mart(staged)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of customer_id and churn in the staging model and the mart."""
    staged, mart = _models(spark, data_dir)
    cols = ["customer_id", "churn"]
    return W.check_not_null(W.STAGING_MODEL, staged, cols).unionByName(W.check_not_null(W.MART_MODEL, mart, cols))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys held by more than one row of the staging model or the mart."""
    staged, mart = _models(spark, data_dir)
    return W.check_unique(W.STAGING_MODEL, staged, "customer_id").unionByName(W.check_unique(W.MART_MODEL, mart, "customer_id"))


def build_churn_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, register the view, write the mart and record both data tests; returns the mart."""
    staged, mart = _models(spark, data_dir)
    stored = write_table(mart, output_path(spark, "warehouse", W.MART_MODEL))
    cols = ["customer_id", "churn"]
    not_null = W.check_not_null(W.STAGING_MODEL, staged, cols).unionByName(W.check_not_null(W.MART_MODEL, stored, cols))
    write_table(not_null, output_path(spark, "warehouse", "tests", "not_null"))
    unique = W.check_unique(W.STAGING_MODEL, staged, "customer_id").unionByName(
        W.check_unique(W.MART_MODEL, stored, "customer_id"))
    write_table(unique, output_path(spark, "warehouse", "tests", "unique"))
    return stored
