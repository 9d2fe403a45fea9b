"""Scoring requests validated, scored and turned into contact decisions as they arrive.

The tree model is read from its node table and compiled into one column
expression once, before the stream starts; every micro-batch reuses it, so
nothing is loaded per record or per batch. Each micro-batch is validated,
its valid records scored and decided, and the invalid ones written with
their reasons to a quarantine sink. Scoring a row depends only on that row,
so arrival order, lateness and batch boundaries do not change any result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators import trees as TR
from churnlens.plans.scoring import recommendations
from churnlens.sources import records as R
from churnlens.sources.tables import REQUESTS_SCHEMA
from churnlens.streaming.sinks import read_batches, write_batch

ACTIONS_SCHEMA = ("request_id bigint, customer_id string, churn_probability double, recommend_contact boolean, "
                  "decision_rule string, expected_profit_if_contact double, expected_profit_if_no_contact double, "
                  "model_version string")
QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, payload string, reasons array<string>"
REQUEST_COLUMNS = ("request_id", "received_at", "endpoint", "payload")


def score_batch(batch: DataFrame, model: TR.Ensemble) -> tuple[DataFrame, DataFrame]:
    """(decisions for the valid requests, invalid requests with reasons) of one batch of requests."""
    checked = R.validate(batch, REQUEST_COLUMNS)
    rejected = checked.where(~F.col("is_valid")).select(*REQUEST_COLUMNS, "reasons")
    records = R.normalize_checked(checked, ("request_id",), raw_flags=True)
    return recommendations(records, model), rejected


def start(spark: SparkSession, landing: str, model: TR.Ensemble, actions: str, quarantine: str, checkpoint: str,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start scoring the request files in ``landing`` with an already loaded ``model``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        decided, rejected = score_batch(batch, model)
        write_batch(decided, actions, batch_id)
        write_batch(rejected, quarantine, batch_id)

    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = reader.parquet(landing).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def decisions(spark: SparkSession, actions: str) -> DataFrame:
    """Every decision written so far."""
    return read_batches(spark, actions, ACTIONS_SCHEMA).drop("batch_id")


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every rejected request written so far, with its reasons."""
    return read_batches(spark, quarantine, QUARANTINE_SCHEMA).drop("batch_id")
