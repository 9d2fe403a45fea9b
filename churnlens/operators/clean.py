"""Cleaning a raw customer table: duplicates, blanks, imputation and one-hot encoding.

Statistics are fitted with distributed aggregations (see
:mod:`churnlens.functions.stats`) and applied as literals in one projection,
so applying a fitted cleaner is a map-only stage. The fitted values are a
small table that can be saved and applied to new data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import blank_to_null as blank_expr
from churnlens.functions.columns import parse_decimal_number, quoted
from churnlens.functions.stats import approx_medians, exact_medians, modes, value_counts
from churnlens.operators.profile import text_columns
from churnlens.session import checkpoint_dir


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once; null equals null, text compared exactly.

    Partial aggregation collapses copies before the shuffle, so a row repeated
    millions of times costs one row per map task.
    """
    return df.dropDuplicates()


def blank_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Empty or white-space-only text becomes null; other text is left untouched."""
    targets = set(cols if cols is not None else text_columns(df))
    return df.select(*[blank_expr(quoted(c)).alias(c) if c in targets else quoted(c) for c in df.columns])


def fill_values(df: DataFrame, values: dict[str, object], cast: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls of the listed columns by fitted literals, in one projection."""
    cast = cast or {}
    out = []
    for c in df.columns:
        expr = quoted(c)
        if c in cast:
            expr = expr.cast(cast[c])
        if c in values and values[c] is not None:
            expr = F.coalesce(expr, F.lit(values[c]).cast(cast.get(c, df.schema[c].dataType.simpleString())))
        out.append(expr.alias(c))
    return df.select(*out)


def impute_median(df: DataFrame, cols: Sequence[str], approximate: bool = False) -> tuple[DataFrame, dict[str, float | None]]:
    """Fill numeric gaps with the column median; columns become double.

    Exact medians average the two middle values for an even count;
    ``approximate`` takes a stored value from Spark's quantile sketch.
    """
    medians = approx_medians(df, cols) if approximate else exact_medians(df, cols)
    return fill_values(df, medians, {c: "double" for c in cols}), medians


def impute_mode(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, dict[str, str | None]]:
    """Fill text gaps with the most frequent value (ties to the smallest); all-null columns stay null."""
    fitted = modes(df, cols)
    return fill_values(df, fitted), fitted


def one_hot_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, level, indicator, kept, rows): every level of every listed column.

    The smallest level of a column by code point is dropped (kept = false).
    """
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, level string, indicator string, kept boolean, rows bigint")
    counts = value_counts(df, cols, "string").withColumnRenamed("value", "level")
    first = counts.groupBy("column").agg(F.min("level").alias("_first"))
    return counts.join(F.broadcast(first), "column").select(
        "column", "level", F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("indicator"),
        (F.col("level") != F.col("_first")).alias("kept"), F.col("rows").cast("long"),
    )


def refuse_equal_names(vocabulary: DataFrame, existing: Sequence[str] = ()) -> None:
    """Fail when a kept indicator has the name of another one or of an existing column.

    Names are counted on the executors, so a column may have any number of
    levels. Names that differ only in case are distinct.
    """
    columns = vocabulary.sparkSession.createDataFrame([(c,) for c in existing], "indicator string")
    names = vocabulary.where("kept").select("indicator").union(columns)
    twice = names.groupBy("indicator").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("indicator").first()
    if twice:
        raise ValueError(f"one-hot indicator {twice[0]!r} would duplicate a column name")


def apply_one_hot(df: DataFrame, dropped: Mapping[str, str | None], out: str = "indicators") -> DataFrame:
    """Replace the encoded columns by one array that names the row's indicators of value 1.

    ``dropped`` maps each encoded column to its level without an indicator. A
    row has at most one indicator per column, so the table keeps its width
    whatever the number of levels.
    """
    base = [quoted(c) for c in df.columns if c not in dropped]
    names = [F.when(quoted(c) != F.lit(level), F.concat(F.lit(f"{c}_"), quoted(c))) for c, level in dropped.items()
             if level is not None]
    return df.select(*base, F.array_compact(F.array(*names).cast("array<string>")).alias(out))


@dataclass
class CleanModel:
    """Fitted state of :func:`fit_clean`: medians, modes and the level each encoded column drops."""

    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    numeric_text: tuple[str, ...] = ()
    dropped: dict[str, str | None] = field(default_factory=dict)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Blank text to null and text-held numbers to double."""
        out = blank_to_null(df)
        return out.select(*[parse_decimal_number(quoted(c)).alias(c) if c in self.numeric_text else quoted(c)
                            for c in out.columns])

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute a prepared table with the fitted values (columns keep their order)."""
        filled = fill_values(df, self.medians, {c: ("double" if df.schema[c].dataType != T.LongType() else "bigint")
                                                for c in self.medians})
        return fill_values(filled, self.modes)

    def fit_levels(self, vocabulary: DataFrame, existing: Sequence[str]) -> None:
        """Take the dropped levels from the vocabulary of the imputed text columns."""
        refuse_equal_names(vocabulary, existing)
        self.dropped = dict.fromkeys(self.modes) | {r["column"]: r["level"] for r in vocabulary.where("not kept").collect()}

    def encode(self, df: DataFrame) -> DataFrame:
        return apply_one_hot(df, self.dropped)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("median", c, None if v is None else repr(float(v))) for c, v in self.medians.items()]
        rows += [("mode", c, v) for c, v in self.modes.items()]
        rows += [("number_text", c, None) for c in self.numeric_text]
        rows += [("dropped", c, v) for c, v in self.dropped.items()]
        return spark.createDataFrame(rows, "kind string, column string, value string")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "CleanModel":
        m = cls()
        for r in df.collect():
            if r["kind"] == "median":
                m.medians[r["column"]] = None if r["value"] is None else float(r["value"])
            elif r["kind"] == "mode":
                m.modes[r["column"]] = r["value"]
            elif r["kind"] == "number_text":
                m.numeric_text += (r["column"],)
            elif r["kind"] == "dropped":
                m.dropped[r["column"]] = r["value"]
        return m


def fit_clean(df: DataFrame, numeric: Sequence[str], key: str, numeric_text: Sequence[str] = (),
              deduplicated: bool = False) -> tuple[CleanModel, DataFrame]:
    """Fit the cleaner on a raw table; returns the model and the imputed table.

    Order: exact duplicates removed; blank text to null; ``numeric_text``
    columns read as numbers; medians for ``numeric`` columns and modes for the
    other text columns except ``key``, all taken after deduplication. One-hot
    levels are fitted on the stored result, by :meth:`CleanModel.fit_levels`.
    """
    rows = df if deduplicated else drop_duplicates(df)
    model = CleanModel(numeric_text=tuple(numeric_text))
    # Stored, so that medians, modes and the result don't each remove the duplicates again.
    checkpoint_dir(df.sparkSession)
    prepared = model.prepare(rows).checkpoint()
    model.medians = exact_medians(prepared, list(numeric))
    text = [c for c in text_columns(prepared) if c != key]
    model.modes = modes(prepared, text)
    return model, model.transform(prepared)
