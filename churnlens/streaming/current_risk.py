"""One current churn risk and contact decision per customer while scoring requests arrive.

A customer's row is that of the newest valid request: the latest arrival time,
then the largest request number. Taking the newest of rows is the same in any
order and however often a row comes, so late and repeated requests, batch
boundaries and replayed batches don't change the result, and no state has to be
held between batches beyond the sink itself. Invalid requests change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators import trees as TR
from churnlens.plans.scoring import recommendations
from churnlens.sources import records as R
from churnlens.sources.tables import REQUESTS_SCHEMA
from churnlens.streaming.sinks import SUMMARY_EVERY, current_keeper, current_rows

RISK_SCHEMA = "customer_id string, request_id bigint, received_at timestamp, churn_probability double, recommend_contact boolean"


def newest(rows: DataFrame) -> DataFrame:
    """Each customer's row of the newest request."""
    row = F.struct("received_at", "request_id", "churn_probability", "recommend_contact")
    return rows.groupBy("customer_id").agg(F.max(row).alias("r")).select(
        "customer_id", "r.request_id", "r.received_at", "r.churn_probability", "r.recommend_contact")


def batch_risks(requests: DataFrame, model: TR.Ensemble) -> DataFrame:
    """The newest valid request of each customer among ``requests``, scored and decided."""
    records = R.normalized_records(requests, ("request_id", "received_at"), raw_flags=True)
    return newest(recommendations(records, model, keep=("request_id", "received_at", "customer_id")))


def start(spark: SparkSession, landing: str, model: TR.Ensemble, sink: str, checkpoint: str, files_per_batch: int | None = None,
          available_now: bool = True, summary_every: int = SUMMARY_EVERY) -> StreamingQuery:
    """Keep the current risks in ``sink`` for the request files in ``landing``; a restart resumes from ``checkpoint``."""
    keep = current_keeper(sink, RISK_SCHEMA, newest, summary_every)
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = (reader.parquet(landing).writeStream.foreachBatch(lambda batch, batch_id: keep(batch_risks(batch, model), batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_risks(spark: SparkSession, sink: str) -> DataFrame:
    """Each customer's current churn risk and contact decision."""
    return current_rows(spark, sink, RISK_SCHEMA, newest)
