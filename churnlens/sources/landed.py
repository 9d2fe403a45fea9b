"""A landed table that takes new exports by storing only what changed.

The table is a folder of versions. The first holds the whole export. Each later
one holds, for every account that changed, a marker and the account's rows in
the new export; a removed account has only its marker. An account's current
rows are those of its last marker's version. Nothing stored is ever rewritten,
so readers of an earlier state go on undisturbed, and a refresh that failed
half-way is put right by the next one, which compares with what is really there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import quoted

_MARKER, _VERSION = "_marker", "_version"


def _write(rows: DataFrame, path: str, version: int) -> None:
    rows.write.parquet(os.path.join(path, f"{_VERSION}={version}"))


def land_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the first version of a new table; fails if ``path`` already holds one."""
    _write(df.withColumn(_MARKER, F.lit(False)), path, 0)


def landed_table(spark: SparkSession, path: str, key: str = "account_id") -> DataFrame:
    """The current rows of a landed table, repeats included. Rows without a key belong together like those of an account."""
    stored = spark.read.parquet(path)
    last = stored.where(_MARKER).groupBy(quoted(key).alias("_changed")).agg(F.max(_VERSION).alias("_last"))
    rows = stored.where(~F.col(_MARKER)).join(last, quoted(key).eqNullSafe(F.col("_changed")), "left")
    current = rows.where(F.col(_VERSION) >= F.coalesce("_last", F.lit(0)))
    return current.select(*[quoted(c) for c in stored.columns if c not in (_MARKER, _VERSION)])


def changed_keys(before: DataFrame, after: DataFrame, key: str = "account_id") -> DataFrame:
    """(key, change, rows_before, rows_after) for keys whose rows differ, in any column or in how often they occur.

    ``change`` is added, removed or changed. Equal rows are counted where they
    lie, so only one row per distinct row and task is shuffled.
    """
    sides = before.select("*", F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(after.select("*", F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    counts = sides.groupBy(*[quoted(c) for c in before.columns]).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    keys = counts.groupBy(quoted(key).alias(key)).agg(
        F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"), F.bool_or(F.col("_b") != F.col("_a")).alias("_differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(quoted(key), change.alias("change"), "rows_before", "rows_after")


def refresh_table(spark: SparkSession, path: str, export: DataFrame, report: str, key: str = "account_id") -> DataFrame:
    """Bring the table in ``path`` up to date with ``export``; the changes are written to ``report`` and returned.

    ``export`` has the table's columns, in any order.
    """
    current = landed_table(spark, path, key)
    changed_keys(current, export.select(*[quoted(c) for c in current.columns]), key).write.mode("overwrite").parquet(report)
    changes = spark.read.parquet(report)
    if not changes.isEmpty():
        names = changes.select(quoted(key).alias("_changed"))
        rows = export.join(names, quoted(key).eqNullSafe(F.col("_changed")), "left_semi").withColumn(_MARKER, F.lit(False))
        markers = names.select(F.col("_changed").alias(key), F.lit(True).alias(_MARKER))
        version = spark.read.parquet(path).agg(F.max(_VERSION)).first()[0] + 1
        _write(rows.unionByName(markers, allowMissingColumns=True), path, version)
    return changes
