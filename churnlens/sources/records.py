"""Scoring records carried as JSON bodies: typed parsing and contract validation.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of
every value, so a number sent as text can be told from a number and a cut-off
body from a valid one without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, utrim
from churnlens.session import checkpoint_dir

# The record contract: required text, number and whole-number fields, then
# the optional service fields (text, absent or null).
REQUIRED_TEXT = ["customerID", "Contract", "InternetService", "PaymentMethod", "PaperlessBilling", "gender",
                 "Partner", "Dependents", "PhoneService"]
REQUIRED_NUMBER = ["tenure", "MonthlyCharges", "TotalCharges"]
REQUIRED_WHOLE = ["SeniorCitizen"]
OPTIONAL_TEXT = ["MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
                 "StreamingMovies"]
REQUIRED = ["customerID", "tenure", "MonthlyCharges", "TotalCharges", "Contract", "InternetService", "PaymentMethod",
            "PaperlessBilling", "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService"]
FIELDS = REQUIRED + OPTIONAL_TEXT
FLAGS = ["PaperlessBilling", "Partner", "Dependents", "PhoneService"]
KEPT_TEXT = ["Contract", "InternetService", "PaymentMethod", "gender"]

_V = "_body"
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def with_body(df: DataFrame, payload: str = "payload", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Parse the body once and extract every field's JSON type and text, and the number of number fields.

    Adds ``_obj`` (the body is a JSON object) and per field ``_k_<f>`` (its JSON
    type: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID for null; null when
    absent), ``_s_<f>`` (as text) and, where the contract asks for a number,
    ``_d_<f>`` (as double). Later rules only read these columns, so the body is
    parsed once per row. One cast takes all fields from the body, as looking
    each up by its path would go through the body again every time.
    """
    kept = keep if keep is not None else df.columns
    members = ", ".join(f"`{f}`: variant" for f in FIELDS)
    parsed = df.select(*kept, F.expr(f"try_parse_json(`{payload}`)").alias(_V))
    fields = parsed.select(*kept, F.expr(f"try_cast({_V} AS struct<{members}>)").alias(_V))
    cols = [F.col(_V).isNotNull().alias("_obj")]
    for f in FIELDS:
        cols += [F.expr(f"schema_of_variant({_V}.`{f}`)").alias(f"_k_{f}"), F.expr(f"try_cast({_V}.`{f}` AS string)").alias(f"_s_{f}")]
        if f in REQUIRED_NUMBER + REQUIRED_WHOLE:
            cols.append(F.expr(f"try_cast({_V}.`{f}` AS double)").alias(f"_d_{f}"))
    return fields.select(*kept, *cols)


def _kind(field: str) -> Column:
    return F.col(f"_k_{field}")


def is_object() -> Column:
    return F.col("_obj")


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def text_value(field: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(_kind(field) == "STRING", F.col(f"_s_{field}"))


def number_value(field: str) -> Column:
    """The field when it is a JSON number, as double; else null."""
    return F.when(_is_number(_kind(field)), F.col(f"_d_{field}"))


def whole_value(field: str) -> Column:
    """The field when it is a JSON number without fraction, as int; null otherwise and when too large."""
    d = F.col(f"_d_{field}")
    return F.when(_is_number(_kind(field)) & (d % 1 == 0), d.try_cast("int"))


def is_whole(field: str) -> Column:
    """Whether the field is a whole number of any size, or a string holding one."""
    text = (_kind(field) == "STRING") & utrim(F.col(f"_s_{field}")).rlike(INTEGER_PATTERN)
    return F.coalesce(_is_number(_kind(field)) & (F.col(f"_d_{field}") % 1 == 0), F.lit(False)) | F.coalesce(text, F.lit(False))


def lenient_number(field: str) -> Column:
    """A JSON number, or a string holding a decimal number, as double."""
    s = utrim(F.col(f"_s_{field}"))
    return F.when(_is_number(_kind(field)), F.col(f"_d_{field}")).when(
        (_kind(field) == "STRING") & s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def lenient_whole(field: str) -> Column:
    """A JSON whole number, or a string holding an integer, as int."""
    s = utrim(F.col(f"_s_{field}"))
    return F.coalesce(whole_value(field), F.when((_kind(field) == "STRING") & s.rlike(INTEGER_PATTERN), s.try_cast("int")))


def typed_records(df: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at"), payload: str = "payload") -> DataFrame:
    """One row per JSON-object body with the 20 fields in their JSON types; others null."""
    body = with_body(df, payload, keep)
    cols = []
    for f in FIELDS:
        if f in REQUIRED_NUMBER:
            cols.append(number_value(f).alias(f))
        elif f in REQUIRED_WHOLE:
            cols.append(whole_value(f).alias(f))
        else:
            cols.append(text_value(f).alias(f))
    return body.where(is_object()).select(*keep, *cols)


def _violations() -> Column:
    """Names of the fields breaking the contract, ascending; ['payload'] for a non-object body."""
    checks = []
    for f in sorted(FIELDS):
        kind = _kind(f)
        present = kind.isNotNull() & (kind != "VOID")
        if f in REQUIRED_TEXT:
            bad = ~present | (kind != "STRING")
        elif f in REQUIRED_NUMBER:
            bad = ~present | lenient_number(f).isNull()
        elif f in REQUIRED_WHOLE:
            bad = ~present | ~is_whole(f)
        else:
            bad = present & (kind != "STRING")
        checks.append(F.when(F.coalesce(bad, F.lit(True)), F.lit(f)))
    # Spark interprets array_compact and all that it reads row by row; joined names are compiled.
    names = F.concat_ws(",", *checks)
    listed = F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ","))
    return F.when(is_object(), listed).otherwise(F.array(F.lit("payload")))


def validate(df: DataFrame, keep: tuple[str, ...] = ("request_id",), payload: str = "payload") -> DataFrame:
    """The extracted fields plus ``customer_id``, ``is_valid`` and ``reasons`` for every row."""
    body = with_body(df, payload, keep)
    extracted = [c for c in body.columns if c not in keep]
    checked = body.select(
        *keep, *extracted, text_value("customerID").alias("customer_id"), _violations().alias("reasons"),
    ).withColumn("is_valid", F.size("reasons") == 0)
    return settled(checked)


def validation_report(df: DataFrame, payload: str = "payload") -> DataFrame:
    """(request_id, customer_id, is_valid, reasons) per request."""
    return validate(df, ("request_id",), payload).select("request_id", "customer_id", "is_valid", "reasons")


def normalized_records(df: DataFrame, keep: tuple[str, ...] = ("request_id",), payload: str = "payload",
                       raw_flags: bool = False) -> DataFrame:
    """Valid records in model shape: optional services default to 'No', four 0/1 flags, numbers.

    With ``raw_flags`` the four flag fields' text is kept as ``<name>_text``.
    """
    return normalize_checked(validate(df, keep, payload), keep, raw_flags)


def normalize_checked(checked: DataFrame, keep: tuple[str, ...] = ("request_id",), raw_flags: bool = False) -> DataFrame:
    """:func:`normalized_records` of requests already run through :func:`validate`."""
    checked = checked.where("is_valid")
    cols = [*keep, F.col("customer_id")]
    cols += [lenient_number(f).alias(f) for f in REQUIRED_NUMBER]
    cols += [lenient_whole("SeniorCitizen").alias("SeniorCitizen")]
    cols += [F.when(text_value(f) == "Yes", 1).otherwise(0).cast("int").alias(f) for f in FLAGS]
    cols += [text_value(f).alias(f) for f in KEPT_TEXT]
    cols += [F.coalesce(text_value(f), F.lit("No")).alias(f) for f in OPTIONAL_TEXT]
    if raw_flags:
        cols += [text_value(f).alias(f"{f}_text") for f in FLAGS]
    return checked.select(*cols)


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint checked records into the shared checkpoint folder.

    The validation rules form a large expression tree. Cutting the lineage
    before any filter on the verdict keeps the optimizer from inferring
    constraints over that tree (which can exhaust the driver's memory), and
    a retried stage does not parse every body again.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
