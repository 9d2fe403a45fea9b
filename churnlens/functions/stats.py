"""Column statistics that stay distributed: exact quantiles, modes, distinct counts.

Spark's ``percentile`` and ``mode`` aggregates keep every distinct value of a
column in one buffer on one task. These helpers unpivot the columns into a
long table, count per (column, value) with map-side combining, and then work
on the counts: quantiles through a ranked scan over distinct values, modes
through a second small aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import quoted
from churnlens.functions.ranking import value_ranks


def long_values(df: DataFrame, cols: Sequence[str], value_type: str = "double", keep_nulls: bool = False) -> DataFrame:
    """(column, value) for every row and listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).cast(value_type).alias("value")) for c in cols])
    out = df.select(F.inline(pairs))
    if keep_nulls:
        return out
    present = F.col("value").isNotNull()
    if value_type == "double":
        present = present & ~F.isnan("value")
    return out.where(present)


def value_counts(df: DataFrame, cols: Sequence[str], value_type: str = "string") -> DataFrame:
    """(column, value, rows) over the non-null values of the listed columns."""
    return long_values(df, cols, value_type).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per column.

    The quantile q of n sorted values is at 0-based position h = (n - 1) q,
    interpolated between positions floor(h) and ceil(h), as numpy and pandas
    do by default. Columns are (column, n, q_0, q_1, ...) following ``probs``.
    """
    counts = long_values(df, cols, "double")
    ranks = value_ranks(counts, "value", ["column"])
    n = F.col("group_rows")
    aggs = []
    for i, q in enumerate(probs):
        h = (n - 1).cast("double") * F.lit(float(q))
        lo = F.floor(h)
        hi = F.ceil(h)
        aggs += [
            F.max(F.when(_covers(lo), F.col("value"))).alias(f"_lo{i}"),
            F.max(F.when(_covers(hi), F.col("value"))).alias(f"_hi{i}"),
            F.max(h - lo).alias(f"_fr{i}"),
        ]
    agg = ranks.groupBy("column").agg(F.max(n).alias("n"), *aggs)
    return agg.select(
        "column", "n",
        *[(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}") for i in range(len(probs))],
    )


def _covers(pos):
    """True on the distinct value whose run of sorted positions contains ``pos``."""
    return (F.col("cum_before") <= pos) & (pos < F.col("cum"))


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each listed column; None for a column without values.

    The result has one number per column, so it is collected as fitted state.
    """
    rows = exact_quantiles(df, cols, [0.5]).collect()
    found = {r["column"]: r["q_0"] for r in rows}
    return {c: found.get(c) for c in cols}


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> dict[str, float | None]:
    """A median per column from Spark's mergeable quantile sketch (rank error 1 / accuracy)."""
    row = df.agg(*[F.percentile_approx(quoted(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null text value per column, ties to the smallest by code point."""
    counts = value_counts(df, cols, "string")
    best = counts.groupBy("column").agg(F.min_by("value", F.struct(-F.col("rows"), F.col("value"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}
