"""Spells of customer activity kept up to date while sessions arrive.

A spell is a run of sessions without a gap longer than a given time. A
micro-batch's sessions form pieces of spells. They are joined with the stored
spells that they touch, and only what changed is written: the new spells, and a
row without sessions for every stored one that no longer starts where it did.
Joining pieces gives the same spells in any order, so late sessions lengthen a
spell or join two of them like any others, however late they are.

Each session time must count once though log lines repeat. So the distinct times
of every micro-batch are stored, and a time counts in the first batch that has
it. They are compared by customer and time, so a busy customer doesn't make a hot
spot, and a batch reads only the stored times between its own first and last.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.operators import sessions as S
from churnlens.sources.tables import SESSIONS_SCHEMA
from churnlens.streaming.sinks import SUMMARY_EVERY, batch_folder, current_keeper, current_rows, read_batches, write_batch

VISIT_GAP = 30 * 60
_FACTS = ["payment_failure", "support_ticket", "add_on_click"]
_STORED = S.SPELL_SCHEMA
MOMENTS_SCHEMA = "customer_id bigint, timestamp timestamp, payment_failure int, support_ticket int, add_on_click int"


def new_moments(sessions: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """The distinct session times of a batch with their flags, stored in ``sink``; ``sessions`` is 0 for those that an earlier batch had."""
    flags = [F.max(F.coalesce((F.col(f) == 1).cast("int"), F.lit(0))).alias(f) for f in _FACTS]
    known = sessions.where("customer_id is not null and timestamp is not null")
    write_batch(known.groupBy("customer_id", "timestamp").agg(*flags), sink, batch_id)
    log = read_batches(sessions.sparkSession, sink, MOMENTS_SCHEMA).where(F.col("batch_id") <= batch_id)
    own = F.col("batch_id") == batch_id
    first, last = log.where(own).agg(F.min("timestamp"), F.max("timestamp")).first()
    times = log.where(F.col("timestamp").between(F.lit(first), F.lit(last))).groupBy("customer_id", "timestamp").agg(
        F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last"), *[F.max(F.when(own, F.col(f))).alias(f) for f in _FACTS])
    return times.where(F.col("_last") == batch_id).select("customer_id", "timestamp", (F.col("_first") == batch_id).cast("long").alias("sessions"), *_FACTS)


def newest(log: DataFrame, rest: Sequence[str] = tuple(c.split()[0] for c in _STORED.split(", "))[2:]) -> DataFrame:
    """The spells of a log of changes: the last row for each customer and start, unless it says that no spell starts there.

    ``rest`` names the columns besides these two, ``sessions`` among them.
    """
    last = log.groupBy("customer_id", "spell_start").agg(F.max_by(F.struct(*rest), "batch_id").alias("s"))
    return last.select("customer_id", "spell_start", "s.*").where("sessions > 0")


def _touched(stored: DataFrame, pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Stored spells of the customers in ``pieces`` that lie close enough to the times in it."""
    first, last = pieces.agg(F.min("spell_start"), F.max("spell_end")).first()
    gap = F.expr(f"interval {gap_seconds} seconds")
    near = stored.where((F.col("spell_end") >= F.lit(first) - gap) & (F.col("spell_start") <= F.lit(last) + gap))
    return near.join(pieces.select("customer_id").distinct(), "customer_id", "left_semi")


def spell_changes(stored: DataFrame, pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """What ``pieces`` change in the ``stored`` spells, for :func:`newest`."""
    touched = _touched(stored, pieces, gap_seconds)
    spells = S.join_spells(touched.unionByName(pieces), gap_seconds)
    gone = touched.join(spells, ["customer_id", "spell_start"], "left_anti")
    return spells.unionByName(gone.withColumn("sessions", F.lit(0).cast("long")))


def spell_keeper(sink: str, gap_seconds: int, summary_every: int = SUMMARY_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the spells in ``sink``; a batch that comes again changes nothing."""
    keep = current_keeper(sink, _STORED, newest, summary_every)

    def process(moments: DataFrame, batch_id: int) -> None:
        spark, folder = moments.sparkSession, os.path.join(sink, "pieces")
        write_batch(S.session_pieces(moments, gap_seconds), folder, batch_id)
        pieces = spark.read.schema(_STORED).parquet(batch_folder(folder, batch_id))
        keep(spell_changes(current_rows(spark, sink, _STORED, newest, before=batch_id), pieces, gap_seconds), batch_id)

    return process


def visit_keeper(sink: str, gap_seconds: int = VISIT_GAP, summary_every: int = SUMMARY_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function like :func:`spell_keeper` for session rows, each time of which counts once."""
    keep = spell_keeper(sink, gap_seconds, summary_every)
    return lambda sessions, batch_id: keep(new_moments(sessions, os.path.join(sink, "moments"), batch_id), batch_id)


def start_visits(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
                 available_now: bool = True, gap_seconds: int = VISIT_GAP, summary_every: int = SUMMARY_EVERY) -> StreamingQuery:
    """Keep each customer's visits in ``sink`` for the session files in ``landing``; a restart resumes from ``checkpoint``."""
    reader = spark.readStream.schema(SESSIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = (reader.parquet(landing).writeStream.foreachBatch(visit_keeper(sink, gap_seconds, summary_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_spells(spark: SparkSession, sink: str) -> DataFrame:
    """Every spell as the sessions read so far show it."""
    return current_rows(spark, sink, _STORED, newest)


def spell_ends(spark: SparkSession, sink: str) -> DataFrame:
    """When each spell ended and whether a payment failed then; leaves out the rest, so that less is moved than for :func:`current_spells`."""
    return current_rows(spark, sink, _STORED, partial(newest, rest=("spell_end", "sessions", "end_failure")))


def current_visits(spark: SparkSession, sink: str) -> DataFrame:
    """The visits that :func:`start_visits` keeps."""
    return current_spells(spark, sink).select(
        "customer_id", F.col("spell_start").alias("visit_start"), F.col("spell_end").alias("visit_end"), "sessions", *_FACTS)
