"""Ranks of all rows by a distributed radix sort.

The sort goes over the digits of the composite key, least significant first.
Each pass is a stable counting sort: rows are counted per digit and block of
positions, running totals of these counts say where the rows of each digit and
block go, and a row's place among its equals gives its new position. Digits in
which all rows agree need no pass. No task ever holds more than the rows of one
block with one digit, and the counts of one digit.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir

_SIGN = -(1 << 63)


def _digit(key: str, low: int, bits: int) -> Column:
    return F.shiftrightunsigned(key, low).bitwiseAND(F.lit((1 << bits) - 1).cast("long")).alias("_digit")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read again.

    Unlike a checkpoint this also renews the size that Spark assumes. After
    many passes with joins that number would get too long to work with.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counting_pass(rows: DataFrame, digit: Column, per_block: int) -> DataFrame:
    """Rows in the order of ``digit``, those with the same digit in the order they had."""
    rows = rows.withColumn("_digit", digit)
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    totals = sorted(counts.groupBy("_digit").agg(F.sum("_rows")).collect())  # as many rows as a digit has values
    starts = rows.sparkSession.createDataFrame(
        [(digit, start) for (digit, _), start in zip(totals, accumulate((n for _, n in totals), initial=0))], "_digit long, _start long")
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_digit", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    offsets = offsets.join(F.broadcast(starts), "_digit").select("_digit", "_block", (F.col("_start") + F.col("_before")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at"))
    moved = rows.withColumn("_place", place).join(offsets, ["_digit", "_block"]).withColumn("_at", F.col("_offset") + F.col("_place") - 1)
    kept = [c for c in rows.columns if c not in ("_digit", "_block")]
    return _stored(moved.select(*kept, F.floor(F.col("_at") / per_block).alias("_block")))


def radix_rank(df: DataFrame, keys: Sequence[tuple[str, bool]], rank_col: str = "rank", digit_bits: int = 12) -> DataFrame:
    """``df`` with the rank of every row, from 1, in the order of its integer columns ``keys``.

    Each key is (column, descending), the most significant first. Null counts as
    the smallest value. Rows equal in all keys take their ranks in any order.
    The table should be narrow: every pass shuffles and stores it once.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    # With the sign bit turned over, the unsigned order of the bits is that of the numbers.
    bits = [F.coalesce(F.col(c).cast("long"), F.lit(_SIGN)).bitwiseXOR(F.lit(_SIGN)) for c, _ in keys]
    rows = _stored(df.select("*", *[(F.bitwise_not(b) if down else b).alias(n) for n, b, (_, down) in zip(names, bits, keys)],
                     F.monotonically_increasing_id().alias("_at"), F.spark_partition_id().cast("long").alias("_block")))
    found = rows.agg(F.count(F.lit(1)), *[F.bit_or(n).bitwiseXOR(F.bit_and(n)) for n in names]).first()
    per_block = max(1, found[0] // (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    for name, varying in reversed(list(zip(names, found[1:]))):
        for low in range(0, 64, digit_bits):
            if (varying or 0) >> low & ((1 << digit_bits) - 1):
                rows = _counting_pass(rows, _digit(name, low, digit_bits), per_block)
    if not any(found[1:]):  # all rows are equal, or there are none
        rows = _counting_pass(rows, F.lit(0).cast("long"), per_block)
    return rows.select(*df.columns, (F.col("_at") + 1).alias(rank_col))
