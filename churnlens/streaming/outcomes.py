"""Scored requests matched with the campaign outcomes that follow them, both read as streams.

Two streams run one after the other or side by side. The first validates and
scores arriving requests. The second reads the scored requests and the arriving
campaign results together. Each batch is stored, and the requests that it brings
or may bring an outcome for are laid on one time line with the results known by
then, so no pairs are made and Spark holds no state. What a batch finds goes to a
log, whose rows per request are reduced to the earliest outcome; that gives the
same in any order, and rows that come twice change nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.timelines import last_known
from churnlens.operators import trees as TR
from churnlens.plans.scoring import recommendations
from churnlens.sources import records as R
from churnlens.sources.tables import CAMPAIGNS_SCHEMA, REQUESTS_SCHEMA
from churnlens.streaming.sinks import SUMMARY_EVERY, current_keeper, current_rows, read_batches, write_batch

WITHIN = "720 hours"
SCORED_SCHEMA = "request_id bigint, received_at timestamp, customer_id string, churn_probability double"
_OUTCOME = ["scored_at", "result_id", "treatment", "churned"]
OUTCOMES_SCHEMA = f"{SCORED_SCHEMA}, scored_at timestamp, result_id bigint, treatment int, churned int"


def start_scoring(spark: SparkSession, landing: str, model: TR.Ensemble, scored: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score the valid requests among the files in ``landing`` into the folder ``scored``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        records = R.normalized_records(batch, ("request_id", "received_at"), raw_flags=True)
        rows = recommendations(records, model, keep=("request_id", "received_at", "customer_id"))
        write_batch(rows.select("request_id", "received_at", "customer_id", "churn_probability").distinct(), scored, batch_id)

    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = reader.parquet(landing).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def new_outcomes(arrived: DataFrame, batch_id: int, within: str = WITHIN) -> DataFrame:
    """The requests of a batch, and earlier ones that it brings an outcome, each with the first known outcome ``within`` that time.

    ``arrived`` holds the requests and results of all batches up to this one; a result has no ``request_id``.
    """
    own, span = F.col("batch_id") == batch_id, F.expr(f"interval {within}")
    known = arrived.where("request_id is null and churned is not null")
    first, last = known.where(own).agg(F.min("scored_at"), F.max("scored_at")).first()
    followed = (F.col("received_at") < F.lit(last)) & (F.col("received_at") >= F.lit(first) - span)
    requests = arrived.where(F.col("request_id").isNotNull() & (own | followed))
    first, last = requests.agg(F.min("received_at"), F.max("received_at")).first()
    # On a time line that runs backwards, the next result is the last one known; of equal times the smallest number counts.
    results = known.where((F.col("scored_at") > F.lit(first)) & (F.col("scored_at") <= F.lit(last) + span)).select(
        "customer_id", (-F.unix_micros("scored_at")).alias("_time"), F.bitwise_not("result_id").alias("_order"), *_OUTCOME, "batch_id")
    asked = requests.select("request_id", "received_at", "customer_id", "churn_probability", own.alias("_own"),
                            (-F.unix_micros("received_at") - 1).alias("_before"))
    found = last_known(asked, results, "customer_id", "_before", "customer_id", "_time", "_next")
    in_time = F.col("_next.scored_at") <= F.col("received_at") + span
    outcome = [F.when(in_time, F.col(f"_next.{c}")).alias(c) for c in _OUTCOME]
    return found.where(F.col("_own") | (in_time & (F.col("_next.batch_id") == batch_id))).select(
        "request_id", "received_at", "customer_id", "churn_probability", *outcome)


def outcome_keeper(sink: str, within: str = WITHIN, summary_every: int = SUMMARY_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the outcomes in ``sink``; a batch that comes again changes nothing."""
    keep, folder = current_keeper(sink, OUTCOMES_SCHEMA, earliest, summary_every), os.path.join(sink, "arrived")

    def process(rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, folder, batch_id)
        arrived = read_batches(rows.sparkSession, folder, OUTCOMES_SCHEMA).where(F.col("batch_id") <= batch_id)
        keep(new_outcomes(arrived, batch_id, within), batch_id)

    return process


def earliest(log: DataFrame) -> DataFrame:
    """One row per request with its earliest outcome, ties to the smallest ``result_id``."""
    outcome = F.when(F.col("result_id").isNotNull(), F.struct(*_OUTCOME))
    rows = log.groupBy("request_id").agg(F.max(F.struct("received_at", "customer_id", "churn_probability")).alias("r"), F.min(outcome).alias("o"))
    return rows.select("request_id", "r.*", "o.*")


def start(spark: SparkSession, scored: str, results: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
          available_now: bool = True, within: str = WITHIN, summary_every: int = SUMMARY_EVERY) -> StreamingQuery:
    """Keep the matches in ``sink`` for the scored requests and the campaign result files; a restart resumes from ``checkpoint``.

    Rows may be late by any time. A batch reads only stored rows of the time span that it touches.
    """
    reader = spark.readStream.option("ignoreMissingFiles", "true")  # a scored batch that comes again replaces its files
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    requests = reader.schema(SCORED_SCHEMA).parquet(f"{scored}/*")
    outcomes = reader.schema(CAMPAIGNS_SCHEMA).parquet(results).select(F.col("customerID").alias("customer_id"), *_OUTCOME)
    writer = (requests.unionByName(outcomes, allowMissingColumns=True).writeStream
              .foreachBatch(outcome_keeper(sink, within, summary_every)).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def request_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """Every scored request with its outcome as far as it is known."""
    return current_rows(spark, sink, OUTCOMES_SCHEMA, earliest).select(
        "request_id", "customer_id", "received_at", "churn_probability", "result_id", "scored_at", "treatment", "churned")
