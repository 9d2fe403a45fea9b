"""Profiling a raw customer table: sizes, missing values, statistics, correlations, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import quoted
from churnlens.functions.stats import exact_quantiles, long_values, value_counts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Number columns in table order; booleans are not numbers here."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def profile_columns(df: DataFrame) -> DataFrame:
    """(column, position, data_type, rows, missing) in one aggregation over the table."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(quoted(f.name).isNull()).alias(f"_m{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ])
    return agg.select(F.inline(entries))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, approximate: bool = False,
                     accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of each numeric column.

    Exact quartiles interpolate linearly between order statistics and come from
    a ranked scan over distinct values; ``approximate`` uses Spark's mergeable
    quantile sketch instead, returning stored values within 1 / accuracy in rank.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    long = long_values(df, cols, "double")
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    if approximate:
        quart = long.groupBy("column").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")).select(
            "column", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    else:
        quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).select(
            "column", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"))
    stats = moments.join(quart, "column")
    return stats.select("column", F.col("count").cast("long"), "mean", "stddev", "min", "p25", "p50", "p75", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns over pairwise-complete rows.

    One aggregation computes the co-moments of every unordered pair; r is null
    with fewer than two complete rows or when either column is constant there.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "a string, b string, r double")
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        y, x = quoted(cols[i]).cast("double"), quoted(cols[j]).cast("double")
        aggs += [F.regr_count(y, x).alias(f"_n{i}_{j}"), F.regr_sxy(y, x).alias(f"_sxy{i}_{j}"),
                 F.regr_sxx(y, x).alias(f"_sxx{i}_{j}"), F.regr_syy(y, x).alias(f"_syy{i}_{j}")]
    agg = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}{i}_{j}") for p in ("_n", "_sxy", "_sxx", "_syy"))
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(ok, F.lit(1.0) if i == j else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
        entries.append(F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("a"), F.lit(cols[i]).alias("b"), r.alias("r")))
    return agg.select(F.inline(F.array(*entries)))


def target_balance(df: DataFrame, target: str) -> DataFrame:
    """(value, rows, share) of each non-null label value, largest first."""
    counts = df.where(quoted(target).isNotNull()).groupBy(quoted(target).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("value", "rows", (F.col("rows") / total).alias("share")).orderBy(F.col("rows").desc(), "value")


def binary_columns(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Columns with exactly two distinct non-null values: (column, low, high).

    Values are compared as stored; low is the smaller in numeric order for
    number columns and in code point order for text.
    """
    fields = [f for f in df.schema.fields if f.name not in exclude]
    numeric = {f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)}
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column"), quoted(f.name).cast("string").alias("text"),
                 (quoted(f.name).cast("double") if f.name in numeric else F.lit(None).cast("double")).alias("num"))
        for f in fields
    ])
    long = df.select(F.inline(pairs)).where(F.col("text").isNotNull())
    distinct = long.groupBy("column", "text", "num").agg(F.count(F.lit(1)).alias("_c"))
    per_col = distinct.groupBy("column").agg(
        F.count(F.lit(1)).alias("_d"),
        F.min_by("text", F.struct("num", "text")).alias("low"),
        F.max_by("text", F.struct("num", "text")).alias("high"),
    )
    return per_col.where(F.col("_d") == 2).select("column", "low", "high")


def binary_text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Text columns with exactly two distinct non-null values, in table order."""
    cols = text_columns(df, exclude)
    if not cols:
        return []
    counts = value_counts(df, cols, "string")
    two = {r["column"] for r in counts.groupBy("column").agg(F.count(F.lit(1)).alias("d")).where("d = 2").collect()}
    return [c for c in cols if c in two]


def infer_target(df: DataFrame) -> str | None:
    """The label column of a raw export, found from names and values.

    First of: a column named exactly 'Churn'; one named 'churn'; the first
    whose lower-cased name contains 'churn' and 'yes' with at most two distinct
    non-null values; the first containing 'churn' with at most two; else None.
    """
    names = df.columns
    for exact in ("Churn", "churn"):
        if exact in names:
            return exact
    with_churn = [c for c in names if "churn" in c.lower()]
    if not with_churn:
        return None
    distinct = _distinct_up_to(df, with_churn)
    for c in with_churn:
        if "yes" in c.lower() and distinct[c] <= 2:
            return c
    for c in with_churn:
        if distinct[c] <= 2:
            return c
    return None


def _distinct_up_to(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    counts = value_counts(df, cols, "string")
    found = {r["column"]: r["d"] for r in counts.groupBy("column").agg(F.count(F.lit(1)).alias("d")).collect()}
    return {c: int(found.get(c, 0)) for c in cols}


def churn_rate_by_segment(df: DataFrame, label: F.Column, segments: Sequence[str]) -> DataFrame:
    """(segments..., customers, churners, churn_rate); null segment values form their own group."""
    agg = df.groupBy(*[quoted(s) for s in segments]).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(label).cast("long").alias("churners"))
    return agg.select(*segments, "customers", "churners", (F.col("churners") / F.col("customers")).alias("churn_rate"))
