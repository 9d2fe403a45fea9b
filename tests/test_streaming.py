"""Streams give the batch result whatever the batching, and resume without repeating rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from churnlens.operators import sessions as S
from churnlens.plans.scoring import CHURN_MODEL, recommendations
from churnlens.sources.tables import  SESSIONS_SCHEMA
from churnlens.streaming import sessions as SS


def _ts(minute):
    return dt.datetime(2026, 6, 1, 0, minute, 0, 123456)


# Made-up session rows: a repeated row, a late row, a null customer and a null timestamp.
SESSION_FILES = [
    [(1, _ts(10), 3, 2.5, 0, 0, 1), (2, _ts(11), 7, 10.0, 1, 0, 0), (1, _ts(10), 3, 2.5, 0, 0, 1)],
    [(1, _ts(1), None, 4.0, 0, 1, 0), (None, _ts(12), 5, 1.0, 1, 1, 1)],
    [(3, None, 2, None, None, 0, 0), (2, _ts(20), 1, 0.5, 0, 0, 0)],
    [(4, _ts(2), 9, 3.0, 0, 0, 1), (1, _ts(30), 6, 6.0, 1, 0, 0)],
]


def _land(spark, landing, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, SESSIONS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(landing, f"arrival_{i:03d}"))


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_session_stream_matches_batch(spark, scratch_dir, files_per_batch):
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, SESSION_FILES)
    sink, checkpoint = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "checkpoint")
    SS.start(spark, landing + "/*", sink, checkpoint, files_per_batch=files_per_batch, summary_every=2).awaitTermination()
    every = spark.createDataFrame([r for rows in SESSION_FILES for r in rows], SESSIONS_SCHEMA)
    assert _rows(SS.current_features(spark, sink)) == _rows(S.session_features(every))


def test_session_stream_resumes_without_double_counting(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    sink, checkpoint = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "checkpoint")
    _land(spark, landing, SESSION_FILES[:2])
    SS.start(spark, landing + "/*", sink, checkpoint, files_per_batch=1).awaitTermination()
    _land(spark, landing + "_more", SESSION_FILES[2:])
    for name in os.listdir(landing + "_more"):
        os.rename(os.path.join(landing + "_more", name), os.path.join(landing, name.replace("arrival_", "later_")))
    SS.start(spark, landing + "/*", sink, checkpoint, files_per_batch=1).awaitTermination()
    every = spark.createDataFrame([r for rows in SESSION_FILES for r in rows], SESSIONS_SCHEMA)
    features = SS.current_features(spark, sink)
    assert _rows(features) == _rows(S.session_features(every))
    assert features.where(F.col("customer_id") == 1).first()["sess_count"] == 4
