"""Campaign jobs over the logged campaign results.

Each job reads ``campaign_results`` from a data folder, runs the operators of
:mod:`churnlens.operators.campaign` per model version and, where the job
produces a deliverable (curves, the summary, the contact list), writes it
under the session's output folder and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.config import DEFAULT_ECONOMICS
from churnlens.operators import campaign as C
from churnlens.session import output_path
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import CAMPAIGNS, read_table

ECON = DEFAULT_ECONOMICS
TOP_K = 1000
# Days in which a customer should hear from one campaign only.
QUIET_DAYS = 30


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAMPAIGNS)


def profit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of each model version for every contact count up to the 30% cap; written per version."""
    curve = C.profit_curve(_results(spark, data_dir), econ=ECON)
    return write_table(curve, output_path(spark, "profit_curve"), partition_by=["model_version"])


def best_contact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers each model version should contact, and the profit it expects."""
    return C.best_contact_rate(_results(spark, data_dir), econ=ECON)


def roi_at_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on contact spend of each model version's top 1,000 customers."""
    return C.roi_at_k(_results(spark, data_dir), k=TOP_K, econ=ECON)


def profit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum profit and the contact rate reaching it per model; written as the summary table."""
    best = C.best_contact_rate(_results(spark, data_dir), econ=ECON)
    return write_table(C.profit_summary(best), output_path(spark, "profit_summary"))


def qini_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mismatch-count Qini curve of every model version; written per version."""
    curve = C.qini_curve(_results(spark, data_dir), formula="mismatch")
    return write_table(curve, output_path(spark, "qini_curve"), partition_by=["model_version"])


def qini_curves_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published Qini curve of every model version's uplift scores."""
    return C.qini_curve(_results(spark, data_dir), formula="standard")


def qini_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each model version's Qini curve; written as the uplift summary table."""
    curve = C.qini_curve(_results(spark, data_dir), formula="mismatch")
    return write_table(C.qini_auc(curve), output_path(spark, "uplift_summary"))


def observed_uplift_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of contacted against held-out customers in each campaign."""
    return C.observed_uplift(_results(spark, data_dir), group="campaign")


def contact_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows each model version contacts, up to its profit-maximising count; written."""
    points = C.profit_points(_results(spark, data_dir), econ=ECON, keep=("customerID",))
    best = C.best_points(points)
    listed = C.contact_list(points, best, econ=ECON)
    return write_table(listed, output_path(spark, "contact_list"), partition_by=["model_version"])


def profit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model version's expected profit against what contacting its listed customers really saved."""
    results = _results(spark, data_dir)
    points = C.profit_points(results, econ=ECON, keep=("treatment", "churned"))
    return C.profit_backtest(points, C.best_contact_rate(results, econ=ECON), econ=ECON)


def evaluate_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best profit and Qini area per model version, writing curves and both summaries."""
    results = _results(spark, data_dir)
    points = C.profit_points(results, econ=ECON)
    write_table(points.select("model_version", "k", "contact_rate", "profit"),
                output_path(spark, "campaign_eval", "profit_curve"), partition_by=["model_version"])
    best = C.best_contact_rate(results, econ=ECON)
    write_table(C.profit_summary(best), output_path(spark, "campaign_eval", "profit_summary"))
    qini = C.qini_curve(results, formula="mismatch")
    auc = write_table(C.qini_auc(qini), output_path(spark, "campaign_eval", "uplift_summary"))
    versions = results.select("model_version").distinct()
    return C.campaign_summary(versions, best, auc)


def overlapping_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts that reached a customer within 30 days of an earlier one, with the last one before; written.

    Campaign managers see here which campaigns call the same people.
    """
    contacts = _results(spark, data_dir).where("treatment = 1").select("result_id", "customerID", "campaign", "scored_at").distinct()
    history = C.contact_history(contacts, QUIET_DAYS).where("contacts_before > 0")
    return write_table(history, output_path(spark, "overlapping_contacts"))
