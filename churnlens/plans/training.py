"""Training jobs: churn model, uplift models, their splits, diagnostics and the run log.

Features come from :func:`churnlens.operators.features.engineer_features`.
The churn model is trained once per data folder and saved under the output
folder; later jobs (scoring, importances, loss curve) reload it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import category, churn_flag, parse_decimal_number, quoted, seeded_hash
from churnlens.functions.ranking import ranked_scan
from churnlens.operators import campaign as C
from churnlens.operators import features as FE
from churnlens.operators import metrics as M
from churnlens.operators import models as ML
from churnlens.operators.clean import fit_clean
from churnlens.plans.telemetry import activity_before_scoring
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CUSTOMERS, read_table

LABEL = "churn_flag"
NOT_FEATURES = ["customerid", "account_id", "treatment", LABEL]
CHURN_VERSION = "gbt-churn-trained-1"
TREATED_VERSION = "uplift-treated-trained-1"
CONTROL_VERSION = "uplift-control-trained-1"
OUTCOME_VERSION = "gbt-outcomes-trained-1"
SPLIT_SHARES = [("test", 0.2), ("valid", 0.25)]
UPLIFT_SHARES = [("valid", 0.2)]


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def _features(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Features of ``customers``, by default the export as it is."""
    features, _ = FE.engineer_features(_customers(spark, data_dir) if customers is None else customers)
    return features


def _content_id(spark: SparkSession, data_dir: str) -> str:
    """Changes with the customer export, so that a model is only reused for the rows it was trained on."""
    customers = _customers(spark, data_dir)
    row = customers.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*[quoted(c) for c in customers.columns]).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("y", churn_flag(quoted("Churn")))


# Splits -----------------------------------------------------------------------

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test sets, 60/20/20 within each churn class, from seed 42."""
    split = ML.stratified_split(_labelled(_customers(spark, data_dir)), "y", SPLIT_SHARES, "train", key=["account_id"])
    return split.select("account_id", F.col("y").cast("int"), "split")


def assign_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded treatment arm of each customer, or a seeded 30% assignment when none is recorded."""
    return ML.assign_treatment(_customers(spark, data_dir), "account_id").select("account_id", "treatment", "synthetic")


def uplift_arm_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label-stratified 80/20 split crossed with the treated and control arms."""
    split = ML.stratified_split(_labelled(_customers(spark, data_dir)), "y", UPLIFT_SHARES, "train", key=["account_id"])
    arm = F.when(F.col("treatment") == 1, "treated").when(F.col("treatment") == 0, "control")
    return split.select("account_id", F.col("y").cast("int"), F.col("treatment").cast("int"), "split", arm.alias("arm"))


# Churn model -------------------------------------------------------------------

def _split_features(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    features = _features(spark, data_dir, customers)
    return ML.stratified_split(features, LABEL, SPLIT_SHARES, "train", key=["account_id"])


def _at_once(jobs: list[Callable]) -> list:
    """Results of jobs that run side by side; boosting leaves most cores idle between its many short jobs."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(job)) for job in jobs]]


def log_run(spark: SparkSession, model_type: str, metrics: dict[str, float], artifacts: dict[str, str],
            params: dict[str, object]) -> DataFrame:
    """Add one run (numeric metrics, parameters, artifact paths) to the run log, in a folder of its own."""
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, now, model_type, "metric", k, float(v), None) for k, v in metrics.items()
            if isinstance(v, (int, float)) and v is not None]
    rows += [(run_id, now, model_type, "param", k, None, str(v)) for k, v in params.items()]
    rows += [(run_id, now, model_type, "artifact", k, None, v) for k, v in artifacts.items()]
    schema = "run_id string, logged_at timestamp, model_type string, kind string, name string, value double, text string"
    run = spark.createDataFrame(rows, schema)
    run.write.parquet(output_path(spark, "run_log", run_id))
    return run


def _validation_report(scored: DataFrame, version: str) -> DataFrame:
    rows = scored.withColumn("model_version", F.lit(version)).withColumn(
        "_key", seeded_hash(7, *[quoted(c) for c in scored.columns]))
    report = M.classifier_report(rows, group="model_version", score="probability_1", label=LABEL, key="_key")
    return report.select("metric", "value")


def _fit_and_report(spark: SparkSession, split: DataFrame, excluded: list[str], params: ML.TreeParams, name: str, version: str, origin: dict) -> dict:
    """Fit on the rows with split 'train', evaluate on 'valid', save under ``name`` and log; returns the run summary."""
    split = ML.settle(split)
    numeric, text = ML.feature_columns(split, [*excluded, LABEL, "split"])
    model = ML.churn_pipeline(numeric, text, LABEL, params).fit(split.where(F.col("split") == "train"))
    valid = split.where(F.col("split") == "valid")
    report = write_table(_validation_report(ML.positive_probability(model, valid), version),
                         output_path(spark, "models", f"{name}_validation_metrics", uuid.uuid4().hex))
    metrics = {r["metric"]: r["value"] for r in report.collect()}
    path = output_path(spark, "models", name)
    ML.save_model(spark, model, path, version, [*numeric, *text], origin)
    log_run(spark, "BoostedTrees", metrics, {"model": path}, vars(params) | origin)
    return {"path": path, "metrics": report}


def fit_churn_model(spark: SparkSession, data_dir: str, params: ML.TreeParams = ML.CHURN_PARAMS,
                    customers: DataFrame | None = None) -> dict:
    """Split, fit, evaluate on the validation rows, save and log; returns the run summary.

    Trains on ``customers``, by default the export as it is.
    """
    origin = {"trained_on": _content_id(spark, data_dir), "cleaned": customers is not None}
    return _fit_and_report(spark, _split_features(spark, data_dir, customers), NOT_FEATURES, params, "churn", CHURN_VERSION, origin)


def _trained_churn_model(spark: SparkSession, data_dir: str):
    """The saved model of this export, trained now if there is none."""
    path, match = output_path(spark, "models", "churn"), {"trained_on": _content_id(spark, data_dir), "cleaned": False}
    if ML.find_model(spark, path, **match) is None:
        fit_churn_model(spark, data_dir)
    return ML.load_model(spark, path, **match)


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree churn model and return its eight validation metrics."""
    return fit_churn_model(spark, data_dir)["metrics"]


def score_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every customer row under the saved churn model, reloaded from disk."""
    model, meta = _trained_churn_model(spark, data_dir)
    scored = ML.positive_probability(model, _features(spark, data_dir), "churn_probability")
    return scored.select("account_id", "churn_probability", F.lit(meta["version"]).alias("model_version"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained churn model's features ranked by share of total gain, top 25."""
    model, meta = _trained_churn_model(spark, data_dir)
    rows = ML.feature_importance(model, meta["features"])
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def validation_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation log loss of the churn model after each of its boosting rounds."""
    model, _ = _trained_churn_model(spark, data_dir)
    valid = _split_features(spark, data_dir).where(F.col("split") == "valid")
    losses = ML.validation_losses(model, valid, LABEL)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(losses)], "iteration int, valid_logloss double")


# Model of campaign outcomes -------------------------------------------------------

def outcome_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known campaign outcome with what was known when it was scored: treatment, earlier activity and the customer's data.

    A customer exported several times is described by the first of the rows in
    the order of their values; one who isn't in the export has no data. Columns
    that tell of churn are left out.
    """
    customers = _customers(spark, data_dir)
    known = [f for f in customers.schema.fields if f.name not in ("customerID", "account_id", "treatment") and not f.name.startswith("Churn")]
    values = [parse_decimal_number(quoted(f.name)).alias(f.name) if f.name == "TotalCharges"
              else category(quoted(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else quoted(f.name) for f in known]
    described = customers.where("customerID is not null").groupBy("customerID").agg(F.min(F.struct(*values)).alias("_c")).select("customerID", "_c.*")
    return activity_before_scoring(spark, data_dir).join(described, "customerID", "left").withColumnRenamed("churned", LABEL)


def fit_outcome_model(spark: SparkSession, data_dir: str, params: ML.TreeParams = ML.CHURN_PARAMS, share: float = 0.2) -> dict:
    """Fit on the earlier outcomes, evaluate on the latest ``share`` of them, save and log; returns the run summary."""
    ranked = ranked_scan(outcome_examples(spark, data_dir), [F.col("scored_at").asc(), F.col("result_id").asc()], rank_col="_place", size_col="_n")
    late = F.col("_place") > F.col("_n") - F.ceil(F.lit(share) * F.col("_n").cast("double"))
    split = ranked.withColumn("split", F.when(late, "valid").otherwise("train")).drop("_place", "_n")
    origin = {"trained_on": _content_id(spark, data_dir)}
    return _fit_and_report(spark, split, ["result_id", "customerID", "scored_at"], params, "outcomes", OUTCOME_VERSION, origin)


def train_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn model on observed campaign outcomes; returns its eight metrics on later outcomes than it learned from."""
    return fit_outcome_model(spark, data_dir)["metrics"]


# Uplift models ------------------------------------------------------------------

def fit_uplift_models(spark: SparkSession, data_dir: str, params: ML.TreeParams = ML.UPLIFT_PARAMS,
                      customers: DataFrame | None = None) -> DataFrame:
    """Fit one model per arm on its training rows, both at once, and score every row with both."""
    features = _features(spark, data_dir, customers)
    split = ML.settle(ML.stratified_split(features, LABEL, UPLIFT_SHARES, "train", key=["account_id"]))
    numeric, text = ML.feature_columns(split, NOT_FEATURES + ["split"])
    train = split.where(F.col("split") == "train")
    arms = (("treated", 1, TREATED_VERSION), ("control", 0, CONTROL_VERSION))
    fitted = _at_once([partial(ML.churn_pipeline(numeric, text, LABEL, params).fit, train.where(F.col("treatment") == value))
                       for _, value, _ in arms])
    treated, control = fitted
    scored = ML.positive_probability(control, ML.positive_probability(treated, split, "p_treated"), "p_control")
    out = scored.select("account_id", "split", F.col("treatment").cast("int"), F.col(LABEL).cast("int").alias("y"),
                        "p_treated", "p_control", (F.col("p_treated") - F.col("p_control")).alias("uplift"))
    evaluation = output_path(spark, "models", "uplift_evaluation", uuid.uuid4().hex)
    stored = write_table(out, evaluation)
    paths = {arm: output_path(spark, "models", f"uplift_{arm}") for arm, _, _ in arms}
    origin = {"trained_on": _content_id(spark, data_dir), "cleaned": customers is not None, "evaluation": evaluation}
    for (arm, _, version), model in zip(arms, fitted):
        ML.save_model(spark, model, paths[arm], version, [*numeric, *text], origin)
    log_run(spark, "TwoModelUplift", {}, paths, vars(params) | origin)
    return stored


def train_uplift_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-model uplift estimator: treated and control models, and every customer's uplift."""
    return fit_uplift_models(spark, data_dir)


def uplift_qini(scored: DataFrame) -> DataFrame:
    """Qini curves of scored customers, over all of them and over the validation rows alone."""
    scopes = F.when(F.col("split") == "valid", F.array(F.lit("all"), F.lit("valid"))).otherwise(F.array(F.lit("all")))
    return C.qini_curves(scored.withColumn("scope", F.explode(scopes)), "scope", "uplift", "treatment", "y", "account_id")


def trained_uplift_qini(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the trained uplift models rank customers: Qini curves and areas; both written.

    Uses the latest uplift models of this export and trains them if there are none.
    """
    trained = ML.find_model(spark, output_path(spark, "models", "uplift_control"),
                            trained_on=_content_id(spark, data_dir), cleaned=False)
    scored = spark.read.parquet(trained["evaluation"]) if trained else fit_uplift_models(spark, data_dir)
    curve = write_table(uplift_qini(scored), output_path(spark, "trained_uplift", "qini_curve"))
    areas = write_table(C.qini_auc(curve, "scope").select("scope", "auc_qini"), output_path(spark, "trained_uplift", "uplift_summary"))
    return curve.join(F.broadcast(areas), "scope")  # one area per scope


def retrain_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, engineer features, train and evaluate the churn model, fit uplift models, log the run.

    An unknown treatment stays unknown, so that only customers of the two arms train the uplift models.
    """
    customers = _customers(spark, data_dir)
    model, cleaned = fit_clean(customers, ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"],
                               "customerID", numeric_text=["TotalCharges"])
    customers = write_table(cleaned, output_path(spark, "retrain", uuid.uuid4().hex, "clean_customers"))
    write_table(model.to_frame(spark), output_path(spark, "retrain", "clean_fitted"))
    churn, _ = _at_once([partial(fit_churn_model, spark, data_dir, customers=customers),
                         partial(fit_uplift_models, spark, data_dir, customers=customers)])
    return churn["metrics"].withColumn("model_version", F.lit(CHURN_VERSION))


# Run diagnostics -------------------------------------------------------------

def held_out_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the saved churn model on the held-out test split, with the split's size."""
    model, meta = _trained_churn_model(spark, data_dir)
    test = _split_features(spark, data_dir).where(F.col("split") == "test")
    scored = ML.positive_probability(model, test).withColumn("model_version", F.lit(meta["version"]))
    auc = M.roc_auc(scored, group="model_version", score="probability_1", label=LABEL)
    return auc.select("model_version", F.lit("test").alias("split"), "rows", "positives", "auc")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs trained on this export: one row per metric, parameter and artifact of each."""
    _trained_churn_model(spark, data_dir)
    log = spark.read.option("recursiveFileLookup", "true").parquet(output_path(spark, "run_log"))
    here = (F.col("name") == "trained_on") & (F.col("text") == _content_id(spark, data_dir))
    return log.join(log.where(here).select("run_id"), "run_id", "left_semi").select(*log.columns)
