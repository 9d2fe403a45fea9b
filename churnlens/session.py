"""Session helpers: the settings the jobs rely on and the shared folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.churnlens.output.dir"


def build_session(master: str | None = None, app_name: str = "churnlens", **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI switched off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Spark's warehouse folder, the cluster's shared table location."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints.

    Uses spark.checkpoint.dir when the session names one. Otherwise a
    ``_checkpoints`` folder under the warehouse folder is set, which is shared
    storage on a cluster; no machine-local temporary folder is ever invented.
    """
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(warehouse_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    spark.churnlens.output.dir when set, else a ``churnlens`` folder under the
    warehouse folder.
    """
    return spark.conf.get(OUTPUT_DIR_KEY, None) or os.path.join(warehouse_dir(spark), "churnlens")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_dir(spark), *parts)
