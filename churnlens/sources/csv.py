"""Header CSV exports: writing them and reading them back with declared types.

Files follow RFC 4180: comma separated, double quotes around values,
a quote inside a value doubled, UTF-8, nulls as empty fields. Text is never
trimmed. Reading always takes a declared schema, so types do not depend on
what one file happens to hold, and no pass is spent inferring them.

Quoted values may hold line breaks, so the reader parses whole files
(``multiLine``); a large export should therefore arrive as many files, which
Spark reads in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.tables import CUSTOMERS_SCHEMA, SESSIONS_SCHEMA

# Text that spreadsheet and data-frame exports write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# ISO-8601 in UTC with microseconds, e.g. 2026-06-01T00:30:24.704543Z.
WRITE_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
READ_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_FORMAT = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a header CSV folder: every value quoted, text kept exactly, timestamps ISO-8601 UTC."""
    (df.write.mode(mode).options(**_FORMAT)
     .option("quoteAll", "true").option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", WRITE_TIMESTAMP).option("timeZone", "UTC")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType,
             missing: Sequence[str] = MISSING_TOKENS, multiline: bool = True) -> DataFrame:
    """Read a header CSV folder with ``schema``; text equal to a ``missing`` token becomes null."""
    df = (spark.read.options(**_FORMAT).schema(schema)
          .option("mode", "PERMISSIVE").option("multiLine", str(multiline).lower())
          .option("nullValue", "").option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("timestampFormat", READ_TIMESTAMP)
          .csv(path))
    tokens = [F.lit(t) for t in missing]
    return df.select(*[
        F.when(~F.col(f"`{f.name}`").isin(*tokens), F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) and tokens else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The customer export from CSV, with the customer table's own schema."""
    return read_csv(spark, path, CUSTOMERS_SCHEMA)


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Session telemetry from CSV, timestamps parsed as ISO-8601 instants.

    It has no text columns and so no line breaks within values; large files are split over tasks.
    """
    return read_csv(spark, path, SESSIONS_SCHEMA, multiline=False)
