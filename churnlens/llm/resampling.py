"""Importance resampling: the documents that resemble a target text collection, with some chance.

Texts are bags of hashed word sequences. The gain of a bucket tells how much
more often it occurs in the target than in the documents, and a document's
weight is the mean gain of its features. A random number per document, the same
on every run, is added, so that the highest sums are a draw without replacement
in which a document's odds grow with its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.radix import radix_rank
from churnlens.llm.words import word_blocks, word_line


def feature_buckets(line: bytes, longest: int, buckets: int) -> Iterator[np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` consecutive words of a word line, block by block."""
    tail: list[bytes] = []
    for block in word_blocks(line):
        words = tail + block
        for n in range(1, longest + 1):
            part = words[max(0, len(tail) - n + 1) :]
            runs = part if n == 1 else [b" ".join(run) for run in zip(*(part[i:] for i in range(n)))]
            yield np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets
        tail = words[len(words) - longest + 1 :] if longest > 1 else []


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(word_line(text.as_py()), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = texts.select(F.col(text_col).cast("binary")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():  # at most one row per bucket
        total[bucket] = n
    return total


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down; counts grow by one."""
    t_all, s_all, buckets = int(target.sum()), int(raw.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_words, n_features, weight) for every row; the weight is the mean gain of its features, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                line, n, gain = word_line(text.as_py()), 0, 0
                for found in feature_buckets(line, longest, len(gains)):
                    n, gain = n + len(found), gain + int(gains[found].sum())
                rows.append((line.count(b" ") - 1, n, gain // n if n else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def chance(seed: int, key: Column) -> Column:
    """A thousand times a Gumbel-distributed number that depends on seed and key alone, rounded down."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_features, weight, score, rank).

    Of the rows with at least ``least_words`` words, ``percent`` per cent with
    the highest scores are drawn and ranked from 1, ties to the smaller id; the
    rank of all others is null. ``target`` has a column ``text_col`` too. Null
    and empty texts have no features and weight 0. Rows without an id are drawn
    like one whose id is empty and come first among ties. Repeated rows are
    ranked one by one. Only counts per bucket reach the driver.
    """
    gains = bucket_gains(bucket_counts(target, text_col, longest, buckets), bucket_counts(docs, text_col, longest, buckets))
    scored = weigh(docs, gains, longest, id_col, text_col)
    scored = scored.withColumn("score", F.col("weight") + chance(seed, F.col(id_col)))
    ranked = radix_rank(scored.withColumn("_short", (F.col("n_words") < least_words).cast("long")), [("_short", False), ("score", True), (id_col, False)])
    drawn = ranked.where("_short = 0").count() * percent // 100
    return ranked.select(id_col, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
