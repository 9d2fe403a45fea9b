"""Ranks and running sums over a global order without a single-task window.

A plain ``Window.partitionBy(group).orderBy(score)`` moves every row of a group
into one task; when one group holds a third of the data that task is the whole
job. ``ranked_scan`` spreads the work instead:

1. ``repartitionByRange`` on (group, order keys) cuts the data into contiguous
   ranges. Spark samples the bounds and sends equal keys to the same range,
   so a hot group or a heavily tied score is split by the tie-break key.
2. The range id is fixed with a reliable checkpoint, so that both uses below
   see exactly the same ranges even if a stage is recomputed.
3. Counts and sums per (group, range) form a table of at most
   ``ranges + groups`` rows; a window over it gives each range's offset.
4. The offsets are joined back on (group, range), which also deals the rows out
   for the last windows, and added to ``row_number`` and running ``sum`` windows inside each range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir

_BUCKET = "_rs_bucket"
_CNT = "_rs_cnt"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(
        *[F.col(f"`{c}`").alias(f"_rj_{i}") if c in keys else F.col(f"`{c}`") for i, c in enumerate(right.columns)]
    )
    cond = None
    for i, c in enumerate(right.columns):
        if c in keys:
            term = F.col(f"_l.`{c}`").eqNullSafe(F.col(f"_r._rj_{i}"))
            cond = term if cond is None else cond & term
    right_cols = [c for c in right.columns if c not in keys]
    return left.alias("_l").join(renamed.alias("_r"), cond, "inner").select(
        *[F.col(f"_l.`{c}`") for c in left.columns], *[F.col(f"_r.`{c}`") for c in right_cols]
    )


def ranked_scan(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    rank_col: str = "rank",
    size_col: str | None = "group_rows",
    num_ranges: int | None = None,
    totals: bool = False,
) -> DataFrame:
    """Add a 1-based rank, running sums and the group size to every row.

    ``order_by`` must be a total order within each group (end it with a key);
    rows equal in every order key may take either of their ranks.
    ``sums`` maps output names to expressions summed from the first row of the
    group to the current one, inclusive. ``size_col`` receives the number of
    rows of the row's group; with ``totals`` each sum's group total is added
    as ``<name>_total``.
    """
    sums = dict(sums or {})
    spark = df.sparkSession
    checkpoint_dir(spark)
    if num_ranges is None:
        num_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    group = list(partition_by)
    inputs = df
    for name, expr in sums.items():
        inputs = inputs.withColumn(f"_rs_in_{name}", expr)
    ordered = (
        inputs.repartitionByRange(num_ranges, *[F.col(g) for g in group], *order_by)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    stats = ordered.groupBy(*group, _BUCKET).agg(
        F.count(F.lit(1)).alias(_CNT), *[F.sum(f"_rs_in_{n}").alias(f"_rs_tot_{n}") for n in sums]
    )
    before = Window.partitionBy(*group).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = stats.select(
        *group,
        _BUCKET,
        F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias("_rs_off_cnt"),
        *[F.sum(f"_rs_tot_{n}").over(before).alias(f"_rs_off_{n}") for n in sums],
        F.sum(_CNT).over(whole).alias("_rs_n"),
        *[F.sum(f"_rs_tot_{n}").over(whole).alias(f"_rs_all_{n}") for n in sums],
    )
    joined = _null_safe_join(ordered, offsets, [*group, _BUCKET])
    within = Window.partitionBy(_BUCKET, *group).orderBy(*order_by)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *df.columns,
        (F.col("_rs_off_cnt") + F.row_number().over(within)).cast("long").alias(rank_col),
        *[_add_offset(f"_rs_off_{n}", F.sum(f"_rs_in_{n}").over(running)).alias(n) for n in sums],
        *([F.col("_rs_n").cast("long").alias(size_col)] if size_col else []),
        *([F.col(f"_rs_all_{n}").alias(f"{n}_total") for n in sums] if totals else []),
    )


def _add_offset(offset_col: str, running: Column) -> Column:
    """running + offset, where a null offset (first range) adds nothing."""
    return F.when(F.col(offset_col).isNull(), running).otherwise(running + F.col(offset_col))


def value_ranks(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Distinct values per group with their count and the rows strictly before.

    Returns (group..., value, cnt, cum_before, cum, group_rows), group_rows being
    the number of rows of the group; groups rows by value first, so heavy ties
    become one row.
    """
    counts = df.groupBy(*partition_by, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    scanned = ranked_scan(counts, [order], partition_by, sums={"cum": F.col("cnt")}, rank_col="_vr_rank",
                          size_col=None, totals=True)
    return (scanned.withColumn("cum_before", F.col("cum") - F.col("cnt"))
            .withColumnRenamed("cum_total", "group_rows").drop("_vr_rank"))
