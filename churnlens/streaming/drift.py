"""Drift of each arriving batch of scoring requests against the customer baseline.

The baseline snapshot (the customer export, numbers read as numbers) is counted
value by value before the stream starts; no batch reads it again. Every micro-batch's valid records
form the current snapshot; the per-column tests and the dataset verdict of
the batch are written to two sinks keyed by ``batch_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators import drift as D
from churnlens.plans.monitoring import KEY, NUMERIC, baseline_snapshot, current_snapshot
from churnlens.session import checkpoint_dir
from churnlens.sources import records as R
from churnlens.sources.tables import REQUESTS_SCHEMA
from churnlens.streaming.sinks import batch_folder, read_batches, write_batch

COLUMNS_SCHEMA = "column string, test string, score double, drifted boolean"
SUMMARY_SCHEMA = ("baseline_rows bigint, current_rows bigint, columns int, drifted_columns int, "
                  "share_drifted double, dataset_drift boolean")


@dataclass(frozen=True)
class Baseline:
    """What the tests need of the baseline: its columns by kind, the counts of their values, and its size."""

    numeric: list[str]
    categorical: list[str]
    numbers: DataFrame
    texts: DataFrame
    rows: int


def count_baseline(customers: DataFrame) -> Baseline:
    """Count the customer export once; the counts are checkpointed."""
    checkpoint_dir(customers.sparkSession)
    snapshot = baseline_snapshot(customers)
    shared = D.shared_columns(snapshot.columns, R.FIELDS)
    numeric = [c for c in shared if c in NUMERIC]
    categorical = [c for c in shared if c not in NUMERIC and c != KEY]
    counts = [D.count_values(snapshot, cols, as_number).checkpoint() for cols, as_number in ((numeric, True), (categorical, False))]
    return Baseline(numeric, categorical, *counts, snapshot.count())


def batch_drift(baseline: Baseline, current: DataFrame) -> DataFrame:
    """Per-column results of one batch's valid records against the baseline."""
    numeric = D.numeric_drift(baseline.numbers, D.count_values(current, baseline.numeric, True), baseline.rows)
    categorical = D.categorical_drift(baseline.texts, D.count_values(current, baseline.categorical, False), baseline.rows)
    return numeric.unionByName(categorical).withColumn("score", F.col("score").cast("double"))


def start(spark: SparkSession, landing: str, customers: DataFrame, columns_sink: str, summary_sink: str,
          checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start monitoring the request files in ``landing`` against ``customers``."""
    baseline = count_baseline(customers)

    def process(batch: DataFrame, batch_id: int) -> None:
        current = current_snapshot(batch)
        write_batch(batch_drift(baseline, current), columns_sink, batch_id)
        per_column = batch.sparkSession.read.schema(COLUMNS_SCHEMA).parquet(batch_folder(columns_sink, batch_id))
        write_batch(D.drift_summary(per_column, baseline.rows, current.count()), summary_sink, batch_id)

    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = reader.parquet(landing).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def batch_summaries(spark: SparkSession, summary_sink: str) -> DataFrame:
    """One drift verdict per processed batch."""
    return read_batches(spark, summary_sink, SUMMARY_SCHEMA)


def batch_columns(spark: SparkSession, columns_sink: str) -> DataFrame:
    """Per-column drift results of every processed batch."""
    return read_batches(spark, columns_sink, COLUMNS_SCHEMA)
