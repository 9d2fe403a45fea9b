"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, so that the no-break space counts as blank.
BLANK_PATTERN = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number, optionally signed, with or without a fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An integer written as text.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Label spellings that mean "churned" once trimmed and lower-cased.
CHURN_TRUE_VALUES = ("yes", "true", "1")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> Column:
    """A column reference that survives spaces, dots and brackets in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def blank_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~c.rlike(BLANK_PATTERN), c)


def utrim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def category(c: str | Column) -> Column:
    """Text trimmed of white space and lower-cased, so that spellings of a category agree; blank becomes null."""
    return F.lower(utrim(blank_to_null(c)))


def churn_flag(c: str | Column) -> Column:
    """1 when the trimmed, lower-cased label is yes, true or 1; else 0 (null too)."""
    return F.when(F.lower(utrim(c)).isin(*CHURN_TRUE_VALUES), 1).otherwise(0).cast("int")


def parse_decimal_number(c: str | Column) -> Column:
    """Text holding a decimal number read as double; anything else is null.

    Surrounding white space is ignored; words such as 'n/a', 'NaN' or blanks
    give null.
    """
    t = utrim(col_of(c).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the columns under a seed, the same on every run."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to [0, 1) using its low 53 bits."""
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
