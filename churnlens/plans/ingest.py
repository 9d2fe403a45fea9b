"""Landing the raw customer export as a table.

The required columns are checked by exact name before anything is written,
so a malformed export fails without leaving a partial table behind. The
landed table is the export unchanged, overwriting any earlier landing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import output_path
from churnlens.sources.landed import refresh_table
from churnlens.sources.tables import CUSTOMERS, read_table

REQUIRED_COLUMNS = ("customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn")


class MissingColumnsError(ValueError):
    """The export lacks columns the downstream jobs need."""


def check_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns missing: {', '.join(missing)}")


def land(df: DataFrame, path: str, name: str, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Check, write ``df`` to ``path`` and report (table, rows, columns) of what was landed."""
    check_columns(df, required)
    df.write.mode("overwrite").parquet(path)
    landed = df.sparkSession.read.parquet(path)
    return df.sparkSession.createDataFrame([(name, landed.count(), len(landed.columns))],
                                           "table string, rows bigint, columns int")


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer export under the output folder and report its size."""
    return land(read_table(spark, data_dir, CUSTOMERS), output_path(spark, "landed", CUSTOMERS), CUSTOMERS)


def refresh_customers(spark: SparkSession, path: str, export: DataFrame) -> DataFrame:
    """Apply what changed in a new customer export to the landed table in ``path``; returns the accounts that changed.

    Nothing is changed if a required column is missing.
    """
    check_columns(export)
    return refresh_table(spark, path, export, output_path(spark, "landed", "customer_changes", uuid.uuid4().hex))
