"""Per-customer session features maintained while session rows arrive.

Session files landing in a folder are read as a stream with the declared
schema. Spark's stateful aggregation keeps one running row per customer in
the state store (count, sums and the pieces of the mean), so late or
out-of-order rows are counted like any other: there is no watermark and
nothing is dropped. Each micro-batch emits the customers it changed
(update mode) into a log that is summed up every few batches; the current
features are each customer's row from its latest batch. The state grows with the number of
customers, not with the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators import sessions as S
from churnlens.sources.tables import SESSIONS_SCHEMA
from churnlens.streaming.sinks import SUMMARY_EVERY, current_keeper, current_rows

KEY = "customer_id"
FEATURES_SCHEMA = ("customer_id bigint, sess_count bigint, pages_mean double, minutes_sum double, "
                   "pay_fail_sum bigint, support_sum bigint, add_on_sum bigint")


def session_updates(sessions: DataFrame) -> DataFrame:
    """The running feature rows of a session stream, the same aggregates as the batch job."""
    return S.session_features(sessions, KEY)


def start(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
          available_now: bool = True, summary_every: int = SUMMARY_EVERY) -> StreamingQuery:
    """Start the feature stream over the files in ``landing``.

    ``available_now`` processes what has landed and stops (a scheduled job);
    otherwise the query keeps running and picks up new files. A restart with
    the same ``checkpoint`` resumes the state and the file log, so no row is
    counted twice.
    """
    reader = spark.readStream.schema(SESSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = (session_updates(reader.parquet(landing)).writeStream.outputMode("update")
              .foreachBatch(current_keeper(sink, FEATURES_SCHEMA, _latest, summary_every)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(log: DataFrame) -> DataFrame:
    """Each customer's row from its latest batch."""
    latest = log.groupBy(KEY).agg(F.max_by(F.struct(*S.FEATURES), "batch_id").alias("f"))
    return latest.select(KEY, "f.*")


def current_features(spark: SparkSession, sink: str) -> DataFrame:
    """Each customer's features as of the latest batch that changed them."""
    return current_rows(spark, sink, FEATURES_SCHEMA, _latest)
