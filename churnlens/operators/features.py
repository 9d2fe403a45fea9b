"""Turning a customer table into a churn feature matrix with a 0/1 label.

Each step is a DataFrame-to-DataFrame function; :func:`engineer_features`
chains them. Statistics (medians, two-valued columns) come from
distributed aggregations and are applied as literals; category codes are joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import churn_flag as churn_flag_expr
from churnlens.functions.columns import parse_decimal_number, quoted, utrim
from churnlens.functions.ranking import ranked_scan
from churnlens.functions.stats import exact_medians
from churnlens.operators.clean import fill_values
from churnlens.operators.profile import NUMERIC_TYPES, binary_text_columns

LEAKAGE_COLUMNS = ("Churn Label_Yes", "Churn Score", "Churn Value")
NUMERIC_FEATURES = ("tenure", "monthlycharges", "totalcharges")


def normalized_name(name: str) -> str:
    """Strip, spaces to underscores, lower case; hyphens and brackets stay."""
    return name.strip().replace(" ", "_").lower()


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalized_name`; two equal results are an error."""
    new = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.select(*[quoted(o).alias(n) for o, n in zip(df.columns, new)])


def resolve_target(df: DataFrame) -> str:
    """The label of a name-normalised table.

    'churn' if present, else 'churn_flag', else the first column named
    ``churn_*`` whose non-null values all lie in {0, 1}; an error otherwise.
    """
    if "churn" in df.columns:
        return "churn"
    if "churn_flag" in df.columns:
        return "churn_flag"
    candidates = [c for c in df.columns if c.startswith("churn_")]
    if candidates:
        row = df.agg(*[
            F.coalesce(F.bool_and(quoted(c).cast("string").isin("0", "1", "0.0", "1.0")), F.lit(True)).alias(f"_{i}")
            for i, c in enumerate(candidates)
        ]).first()
        for i, c in enumerate(candidates):
            if row[f"_{i}"]:
                return c
    raise ValueError("no churn target column could be resolved")


def add_churn_flag(df: DataFrame, target: str) -> DataFrame:
    """Append ``churn_flag``: parsed from text for 'churn', cast to int otherwise."""
    if target == "churn_flag":
        return df
    if target == "churn":
        return df.withColumn("churn_flag", churn_flag_expr(quoted(target)))
    return df.withColumn("churn_flag", quoted(target).cast("int"))


def coerce_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_FEATURES) -> tuple[DataFrame, dict[str, float | None]]:
    """Read the columns as numbers (non-numbers become null), then fill with exact medians."""
    present = [c for c in cols if c in df.columns]
    parsed = df.select(*[
        (_as_number(df, c) if c in present else quoted(c)).alias(c) for c in df.columns
    ])
    medians = exact_medians(parsed, present)
    return fill_values(parsed, medians), medians


def _as_number(df: DataFrame, c: str) -> F.Column:
    if isinstance(df.schema[c].dataType, NUMERIC_TYPES):
        col = quoted(c).cast("double")
        return F.when(~F.isnan(col), col)
    return parse_decimal_number(quoted(c))


def avg_monthly_value(df: DataFrame, total: str = "totalcharges", tenure: str = "tenure",
                      monthly: str = "monthlycharges") -> DataFrame:
    """total / tenure for tenure > 0, else the monthly charge (0 without that column)."""
    if total not in df.columns or tenure not in df.columns:
        return df
    fallback = quoted(monthly) if monthly in df.columns else F.lit(0.0)
    value = F.when(quoted(tenure) > 0, quoted(total) / quoted(tenure)).otherwise(fallback)
    return df.withColumn("avg_monthly_value", value.cast("double"))


def yes_no_expr(c: str) -> F.Column:
    v = F.lower(utrim(quoted(c)))
    return F.when(v == "yes", 1).when(v == "no", 0).cast("int")


def yes_no_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Listed text columns: trimmed lower-case yes -> 1, no -> 0, anything else null."""
    targets = set(cols)
    return df.select(*[yes_no_expr(c).alias(c) if c in targets else quoted(c) for c in df.columns])


def category_vocabulary(df: DataFrame, col: str) -> DataFrame:
    """(value, code): each distinct non-null value and its zero-based rank by code point."""
    values = df.select(quoted(col).alias("value")).where("value is not null").distinct()
    ranked = ranked_scan(values, [F.col("value").asc()], rank_col="rank", size_col=None)
    return ranked.select("value", (F.col("rank") - 1).cast("int").alias("code"))


def category_codes(df: DataFrame, col: str, out: str, vocabulary: DataFrame) -> DataFrame:
    """Append ``out``: the value's code in ``vocabulary``, -1 when null or unseen."""
    codes = vocabulary.select(F.col("value").alias("_value"), F.col("code").alias("_code"))
    coded = df.join(codes, quoted(col) == F.col("_value"), "left")
    return coded.withColumn(out, F.coalesce("_code", F.lit(-1))).drop("_value", "_code")


def fill_zero(df: DataFrame) -> DataFrame:
    """Every null becomes 0 in number columns and '0' in text columns."""
    out = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, NUMERIC_TYPES):
            out.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit("0")).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            out.append(F.coalesce(c, F.lit(False)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def drop_leakage(df: DataFrame, label: str = "churn_flag") -> DataFrame:
    """Drop 'churn' and every ``churn_*`` column; put the 0/1 label last."""
    keep = [c for c in df.columns if c != label and c != "churn" and not c.startswith("churn_")]
    return df.select(*[quoted(c) for c in keep], quoted(label))


@dataclass
class FeatureModel:
    """Fitted values of :func:`engineer_features`, reusable on new rows."""

    target: str = "churn"
    medians: dict[str, float | None] = field(default_factory=dict)
    yes_no: tuple[str, ...] = ()
    contracts: DataFrame | None = None


def engineer_features(df: DataFrame, key: str = "customerid") -> tuple[DataFrame, FeatureModel]:
    """Names normalised, label resolved and flagged, numbers coerced and median-filled,
    average monthly value, yes/no encoding of two-valued text, contract codes,
    zero-filled gaps, leakage dropped and ``churn_flag`` last."""
    named = normalize_names(df)
    target = resolve_target(named)
    flagged = add_churn_flag(named, target)
    coerced, medians = coerce_numeric(flagged)
    valued = avg_monthly_value(coerced)
    exclude = [key, target, "churn_flag"]
    yes_no = binary_text_columns(valued, exclude=exclude)
    encoded = yes_no_encode(valued, yes_no)
    contracts = None
    if "contract" in encoded.columns:
        contracts = category_vocabulary(encoded, "contract")
        encoded = category_codes(encoded, "contract", "contract_type", contracts)
    features = drop_leakage(fill_zero(encoded))
    return features, FeatureModel(target, medians, tuple(yes_no), contracts)


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns except the label and the known leakage names."""
    skip = set(exclude) | {"churn_flag"} | set(LEAKAGE_COLUMNS)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]
