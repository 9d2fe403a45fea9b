"""Micro-batch sinks that survive retries and restarts.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite,
so a batch that is replayed after a failure (``foreachBatch`` is
at-least-once) replaces its earlier output instead of adding to it. Together
with the query's checkpoint this makes the sinks exactly-once. Reading the
sink root gives the rows of every batch with ``batch_id`` as a column.

A sink that keeps the current row per key is a log of changed rows. Every few
batches the current rows are also written out together, so that a reader needs
only the newest such summary and the changes since.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Batches between two summaries of a log of changed rows.
SUMMARY_EVERY = 20


def batch_folder(sink: str, batch_id: int) -> str:
    return os.path.join(sink, f"batch_id={int(batch_id)}")


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batches written to ``sink`` so far, with their ``batch_id``; empty before the first batch."""
    declared = f"{schema}, batch_id int"
    try:
        return spark.read.schema(declared).parquet(sink)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)


def _log(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest finished summary and all changes since, with the ``batch_id`` of each row."""
    summaries, changes = (read_batches(spark, os.path.join(sink, part), schema) for part in ("summaries", "changes"))
    if before is not None:
        summaries, changes = (rows.where(F.col("batch_id") < before) for rows in (summaries, changes))
    last = changes.agg(F.max("batch_id")).first()[0]
    # A batch's summary is complete once a later batch has written changes.
    finished = summaries.where(F.col("batch_id") < F.lit(last)).agg(F.max("batch_id")).first()[0]
    if finished is None:
        return changes
    return summaries.where(F.col("batch_id") == finished).unionByName(changes.where(F.col("batch_id") > finished))


def current_rows(spark: SparkSession, sink: str, schema: str, newest: Callable[[DataFrame], DataFrame],
                 before: int | None = None) -> DataFrame:
    """The current row per key of a sink kept by :func:`current_keeper`; with ``before``, as it was before that batch."""
    return newest(_log(spark, sink, schema, before))


def current_keeper(sink: str, schema: str, newest: Callable[[DataFrame], DataFrame],
                   summary_every: int = SUMMARY_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that logs changed rows and sums the log up every ``summary_every`` batches.

    ``newest`` reduces rows with a ``batch_id`` to one row per key, in the columns of ``schema``.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(sink, "changes"), batch_id)
        if (batch_id + 1) % summary_every == 0:
            write_batch(current_rows(batch.sparkSession, sink, schema, newest), os.path.join(sink, "summaries"), batch_id)
    return keep
