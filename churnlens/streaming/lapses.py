"""Customers who stay away after a failed payment, reported while sessions arrive.

A customer has lapsed when nothing follows a session with a failed payment for
a given time. That session is then the last of a spell of activity without a
longer gap, so the stored spells hold all that is needed. The clock is the
latest session time of the whole stream: each batch moves it on, and a case is
reported once it is due even if its customer sends nothing more. A late session
that shows the customer was there withdraws the case.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators import sessions as S
from churnlens.sources.tables import SESSIONS_SCHEMA
from churnlens.streaming import spells
from churnlens.streaming.sinks import SUMMARY_EVERY, current_keeper, current_rows, read_batches, write_batch

AWAY = 14 * 24 * 3600
CASES_SCHEMA = "customer_id bigint, failed_at timestamp, due_at timestamp, lapsed boolean"


def _moments(sessions: DataFrame) -> DataFrame:
    """Session rows as moments; how often a time counts doesn't matter here, as long as it does."""
    flags = [F.coalesce((F.col(f) == 1).cast("int"), F.lit(0)).alias(f) for f in ("payment_failure", "support_ticket", "add_on_click")]
    return sessions.select("customer_id", "timestamp", F.lit(1).cast("long").alias("sessions"), *flags)


def newest(log: DataFrame) -> DataFrame:
    """The open cases of a log of changes."""
    last = log.groupBy("customer_id", "failed_at").agg(F.max_by(F.struct("due_at", "lapsed"), "batch_id").alias("c"))
    return last.select("customer_id", "failed_at", "c.*").where("lapsed")


def due_cases(current: DataFrame, latest: object, away_seconds: int) -> DataFrame:
    """Spells that ended with a failed payment at least ``away_seconds`` before ``latest``, as cases."""
    due = F.col("spell_end") + F.expr(f"interval {away_seconds} seconds")
    return current.where("end_failure = 1").select(
        "customer_id", F.col("spell_end").alias("failed_at"), due.alias("due_at"), F.lit(True).alias("lapsed")).where(F.col("due_at") <= F.lit(latest))


def case_keeper(sink: str, away_seconds: int, summary_every: int = SUMMARY_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps spells, clock and cases in ``sink``; a batch that comes again changes nothing."""
    spell_sink, clock, cases = (os.path.join(sink, part) for part in ("spells", "clock", "cases"))
    keep_spells = spells.spell_keeper(spell_sink, away_seconds, summary_every)
    keep_cases = current_keeper(cases, CASES_SCHEMA, newest, summary_every)

    def process(sessions: DataFrame, batch_id: int) -> None:
        spark = sessions.sparkSession
        write_batch(sessions.agg(F.max("timestamp").alias("latest")), clock, batch_id)
        keep_spells(_moments(sessions), batch_id)
        latest = read_batches(spark, clock, "latest timestamp").agg(F.max("latest")).first()[0]
        due = due_cases(spells.spell_ends(spark, spell_sink), latest, away_seconds)
        known = current_rows(spark, cases, CASES_SCHEMA, newest, before=batch_id).select("customer_id", "failed_at", F.col("due_at").alias("_known"))
        # What is on one side only is new or withdrawn; one join finds both, so the spells are put together once.
        changed = due.join(known, ["customer_id", "failed_at"], "full").where("lapsed is null or _known is null")
        keep_cases(changed.select("customer_id", "failed_at", F.coalesce("due_at", "_known").alias("due_at"), F.col("lapsed").isNotNull().alias("lapsed")), batch_id)

    return process


def start(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
          available_now: bool = True, away_seconds: int = AWAY, summary_every: int = SUMMARY_EVERY) -> StreamingQuery:
    """Report lapsed customers in ``sink`` for the session files in ``landing``; a restart resumes from ``checkpoint``."""
    reader = spark.readStream.schema(SESSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = reader.parquet(landing).writeStream.foreachBatch(case_keeper(sink, away_seconds, summary_every)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_cases(spark: SparkSession, sink: str) -> DataFrame:
    """Customers who have lapsed as far as the sessions read so far show."""
    return current_rows(spark, os.path.join(sink, "cases"), CASES_SCHEMA, newest).drop("lapsed")


def lapsed_customers(sessions: DataFrame, away_seconds: int = AWAY) -> DataFrame:
    """The same cases from a finished table of sessions."""
    latest = sessions.agg(F.max("timestamp")).first()[0]
    return due_cases(S.session_spells(sessions, away_seconds), latest, away_seconds).drop("lapsed")
