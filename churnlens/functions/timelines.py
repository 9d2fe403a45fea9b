"""The last value known at a moment, for keys of any size.

An as-of join through a plain window brings all rows of a key into one task.
Here rows and facts share one time line, which is cut into ranges over all
tasks; a range whose first key began earlier starts with that key's last fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir


def last_known(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_key: str, fact_time: str,
               name: str = "known", num_ranges: int | None = None) -> DataFrame:
    """Each row of ``rows`` with the latest fact of its key at or before its time, as the struct ``name``.

    The struct has ``fact_time`` first, then the other columns of ``facts``
    without the key. Of several facts of one time the greatest counts. The struct
    is null where nothing was known yet and for rows without a key or a time.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    num_ranges = num_ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    values = [c for c in facts.columns if c not in (fact_key, fact_time)]
    known = facts.where(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()).groupBy(fact_key, fact_time).agg(
        F.max(F.struct(*values)).alias("_values")).select(
        F.col(fact_key).alias("_key"), F.col(fact_time).alias("_time"), F.lit(False).alias("_is_row"),
        F.struct(fact_time, *[F.col(f"_values.{c}") for c in values]).alias("_fact"))
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(True).alias("_is_row"), F.struct(*rows.columns).alias("_row"))
    line = asked.unionByName(known, allowMissingColumns=True).repartitionByRange(num_ranges, "_key", "_time", "_is_row")
    line = line.withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy("_key", "_range").agg(F.max("_fact").alias("_last")).select("_key", "_range", F.max("_last").over(earlier).alias("_carried"))
    # Only the first key of a range can have begun in an earlier one, so there is at most one row a range.
    line = line.join(F.broadcast(carried.where("_carried is not null")), ["_key", "_range"], "left")
    so_far = Window.partitionBy("_range", "_key").orderBy("_time", "_is_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return line.withColumn("_known", F.coalesce(F.max("_fact").over(so_far), "_carried")).where("_is_row").select("_row.*", F.col("_known").alias(name))
