"""Scoring jobs: validate request bodies, score them with a fixed tree model, decide, explain.

Requests arrive as JSON bodies in ``score_requests``; the models are node
tables in ``churn_trees``. Every job is one pass over the requests: parse,
validate, and a projection that evaluates the compiled trees. Invalid
requests go to a quarantine table with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import DEFAULT_ECONOMICS
from churnlens.functions.columns import category, churn_flag, parse_decimal_number, quoted
from churnlens.functions.ranking import ranked_scan
from churnlens.operators import trees as TR
from churnlens.sources import records as R
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CUSTOMERS, REQUESTS, TREES, read_table

CHURN_MODEL = "gbt-churn-fixed-1"
TREATED_MODEL = "uplift-treated-fixed-1"
CONTROL_MODEL = "uplift-control-fixed-1"
VALUE = 100.0
COST = 5.0
DECISION_RULE = "contact_if_p_churn * value - cost > 0"
MAX_SHAP_FEATURES = 25

RECORD_NUMBERS = ["tenure", "MonthlyCharges", "TotalCharges", "SeniorCitizen", *R.FLAGS]
RECORD_TEXTS = [*R.KEPT_TEXT, *R.OPTIONAL_TEXT]


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def _model(spark: SparkSession, data_dir: str, version: str) -> TR.Ensemble:
    return TR.load_ensemble(read_table(spark, data_dir, TREES), version)


def record_features(records: DataFrame) -> TR.FeatureFn:
    """Feature resolver over normalised records (see :func:`churnlens.sources.records.normalized_records`)."""
    numbers = {c: F.col(c).cast("double") for c in RECORD_NUMBERS}
    texts = {c: F.col(c) for c in RECORD_TEXTS}
    texts.update({c: F.col(f"{c}_text") for c in R.FLAGS if f"{c}_text" in records.columns})
    return TR.feature_resolver(numbers, texts)


def customer_features(customers: DataFrame) -> TR.FeatureFn:
    """Feature resolver over the raw export: missing numbers read as 0, text compared exactly."""
    numbers: dict[str, Column] = {
        c: F.coalesce(quoted(c).cast("double"), F.lit(0.0)) for c in ("tenure", "MonthlyCharges", "SeniorCitizen")}
    numbers["TotalCharges"] = F.coalesce(parse_decimal_number("TotalCharges"), F.lit(0.0))
    numbers.update({c: F.when(quoted(c) == "Yes", 1.0).otherwise(0.0) for c in R.FLAGS})
    texts = {f.name: quoted(f.name) for f in customers.schema.fields if f.dataType.simpleString() == "string"}
    return TR.feature_resolver(numbers, texts)


REQUEST_COLUMNS = ("request_id", "received_at", "endpoint", "payload")


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its extracted fields and verdict, validated (and checkpointed) once per job."""
    return R.validate(_requests(spark, data_dir), REQUEST_COLUMNS)


def _valid_records(spark: SparkSession, data_dir: str, checked: DataFrame | None = None) -> DataFrame:
    checked = _checked(spark, data_dir) if checked is None else checked
    return R.normalize_checked(checked, ("request_id",), raw_flags=True)


def _quarantine(spark: SparkSession, checked: DataFrame, name: str) -> None:
    rejected = checked.where(~F.col("is_valid")).select(*REQUEST_COLUMNS, "reasons")
    write_table(rejected, output_path(spark, name, "quarantine"))


# Records ---------------------------------------------------------------------

def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the JSON bodies that are objects; absent or mistyped fields null."""
    return R.typed_records(_requests(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request checked against the record contract; valid records and the quarantine written."""
    checked = _checked(spark, data_dir)
    write_table(R.normalize_checked(checked), output_path(spark, "validated", "valid"))
    _quarantine(spark, checked, "validated")
    return checked.select("request_id", "customer_id", "is_valid", "reasons")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records in the model's shape."""
    return R.normalized_records(_requests(spark, data_dir))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record laid out in the fixed model's sorted feature order, missing features 0."""
    records = _valid_records(spark, data_dir)
    model = _model(spark, data_dir, CHURN_MODEL)
    numbers = {c: F.col(c).cast("double") for c in RECORD_NUMBERS}
    texts = {c: F.col(c) for c in RECORD_TEXTS}
    resolve = TR.feature_resolver(numbers, texts)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("feature"), resolve(name).cast("double").alias("value"),
                 F.lit(not TR.provided(name, numbers, texts)).alias("filled"))
        for i, name in enumerate(model.features)
    ])
    return records.select("request_id", F.inline(entries))


# Scores ----------------------------------------------------------------------

def _risk(records: DataFrame, model: TR.Ensemble) -> Column:
    return TR.probability(model, record_features(records))


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every valid request under the fixed churn model; invalid ones quarantined."""
    checked = _checked(spark, data_dir)
    records = _valid_records(spark, data_dir, checked)
    model = _model(spark, data_dir, CHURN_MODEL)
    _quarantine(spark, checked, "predict_risk")
    return records.select("request_id", "customer_id", _risk(records, model).alias("churn_probability"),
                          F.lit(model.version).alias("model_version"))


def recommendations(records: DataFrame, model: TR.Ensemble, value: float = VALUE, cost: float = COST,
                    keep: tuple[str, ...] = ("request_id", "customer_id"), min_risk: float = 0.0) -> DataFrame:
    """Contact when p * value - cost > 0; both expected profits, the rule and the version.

    With ``min_risk`` customers below that churn probability are left in peace,
    whatever profit is expected, and the rule says so.
    """
    p = _risk(records, model)
    scored = records.select(*keep, p.alias("churn_probability"))
    profit = F.lit(float(value)) * F.col("churn_probability") - F.lit(float(cost))
    rule = f"{DECISION_RULE} and p_churn >= {min_risk}" if min_risk > 0 else DECISION_RULE
    return scored.select(
        *keep, "churn_probability", ((profit > 0) & (F.col("churn_probability") >= min_risk)).alias("recommend_contact"),
        F.lit(rule).alias("decision_rule"), profit.alias("expected_profit_if_contact"),
        F.lit(0.0).alias("expected_profit_if_no_contact"), F.lit(model.version).alias("model_version"),
    )


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request and decide whether contacting is worth its cost; written."""
    checked = _checked(spark, data_dir)
    records = _valid_records(spark, data_dir, checked)
    model = _model(spark, data_dir, CHURN_MODEL)
    _quarantine(spark, checked, "recommendations")
    return write_table(recommendations(records, model), output_path(spark, "recommendations", "actions"))


def predict_with_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk and treated-minus-control uplift for every valid request."""
    records = _valid_records(spark, data_dir)
    churn = _model(spark, data_dir, CHURN_MODEL)
    treated = _model(spark, data_dir, TREATED_MODEL)
    control = _model(spark, data_dir, CONTROL_MODEL)
    pt, pc = _risk(records, treated), _risk(records, control)
    return records.select(
        "request_id", "customer_id", _risk(records, churn).alias("churn_probability"),
        pt.alias("p_treated"), pc.alias("p_control"), (pt - pc).alias("uplift"), F.lit(churn.version).alias("model_version"),
    )


def score_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every customer row under the fixed model; written."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    model = _model(spark, data_dir, CHURN_MODEL)
    p = TR.probability(model, customer_features(customers))
    scored = customers.select("account_id", F.col("customerID").alias("customer_id"), p.alias("churn_probability"),
                              F.lit(model.version).alias("model_version"))
    return write_table(scored, output_path(spark, "scored_customers"))


def uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated and control probabilities, uplift, treatment and outcome per customer row; written."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    resolve = customer_features(customers)
    pt = TR.probability(_model(spark, data_dir, TREATED_MODEL), resolve)
    pc = TR.probability(_model(spark, data_dir, CONTROL_MODEL), resolve)
    out = customers.select("account_id", "treatment", churn_flag("Churn").alias("y"), pt.alias("p_treated"),
                           pc.alias("p_control"), (pt - pc).alias("uplift"))
    return write_table(out, output_path(spark, "uplift_evaluation"))


def plan_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The remaining customers worth contacting next by expected profit, best first, up to the contact cap; written.

    Expected profit is the margin times the drop in churn probability that the
    uplift models expect of a contact, less its cost. An account counts once,
    with the best of its rows; one that has churned in any row is left out.
    """
    customers = read_table(spark, data_dir, CUSTOMERS).where("account_id is not null")
    econ, resolve = DEFAULT_ECONOMICS, customer_features(customers)
    drop = TR.probability(_model(spark, data_dir, CONTROL_MODEL), resolve) - TR.probability(_model(spark, data_dir, TREATED_MODEL), resolve)
    profit = F.round(F.lit(float(econ.margin)) * drop - F.lit(float(econ.cost)), 6)
    accounts = customers.select("account_id", churn_flag("Churn").alias("_left"), profit.alias("_profit")).groupBy("account_id").agg(
        F.max("_left").alias("_left"), F.max("_profit").alias("expected_profit"))
    ranked = ranked_scan(accounts.where("_left = 0").drop("_left"), [F.col("expected_profit").desc(), F.col("account_id").asc()], size_col="n")
    cap = F.floor(F.lit(float(econ.max_rate)) * F.col("n").cast("double"))
    plan = ranked.where((F.col("expected_profit") > 0) & (F.col("rank") <= cap)).select("rank", "account_id", "expected_profit")
    return write_table(plan, output_path(spark, "campaign_plan"))


SEGMENTS = {"contract": "Contract", "internet_service": "InternetService", "payment_method": "PaymentMethod"}


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of the remaining customers and what of it churn is expected to take, for all combinations of segments.

    ``grouped_by`` names the segment columns of a row; the others are null and
    hold subtotals, so a null in a named column is a missing value. An account
    counts once, with the row that loses most, and not at all if it has churned
    in any row.
    """
    customers = read_table(spark, data_dir, CUSTOMERS).where("account_id is not null")
    revenue = F.coalesce("MonthlyCharges", F.lit(0.0))
    loss = revenue * TR.probability(_model(spark, data_dir, CHURN_MODEL), customer_features(customers))
    segments = [category(column).alias(name) for name, column in SEGMENTS.items()]
    rows = customers.select("account_id", churn_flag("Churn").alias("_left"), F.struct((-loss).alias("gain"), *segments, revenue.alias("revenue")).alias("row"))
    accounts = rows.groupBy("account_id").agg(F.max("_left").alias("_left"), F.min("row").alias("row")).where("_left = 0").select("row.*")
    names = list(SEGMENTS)
    named = F.array_compact(F.array(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in names]))
    return accounts.cube(*names).agg(
        F.array_join(named, ",").alias("grouped_by"), F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("monthly_revenue"),
        F.sum(-F.col("gain")).alias("revenue_at_risk"),
    ).select("grouped_by", *names, "customers", "monthly_revenue", "revenue_at_risk")


# Explanations ----------------------------------------------------------------

def shap_table(records: DataFrame, model: TR.Ensemble) -> DataFrame:
    """(request_id, feature, shap) for every record and model feature."""
    return TR.shap_values(records, model, record_features(records), "request_id")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent tree SHAP contributions to the fixed model's margin per valid request."""
    return shap_table(_valid_records(spark, data_dir), _model(spark, data_dir, CHURN_MODEL))


def shap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute SHAP value over the valid requests, top 25."""
    records = _valid_records(spark, data_dir)
    model = _model(spark, data_dir, CHURN_MODEL)
    shap = write_table(shap_table(records, model), output_path(spark, "explanations", "shap_values"))
    agg = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"), F.count(F.lit(1)).alias("rows"))
    ranked = ranked_scan(agg, [F.col("mean_abs_shap").desc(), F.col("feature").asc()], rank_col="rank", size_col=None)
    return ranked.where(F.col("rank") <= MAX_SHAP_FEATURES).select(
        F.col("rank").cast("int"), "feature", "mean_abs_shap", F.col("rows").cast("long"))
