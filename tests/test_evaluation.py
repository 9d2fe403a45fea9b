import pytest

from churnlens.plans import evaluation as P
from churnlens.plans import reference_sql

from .compare import assert_same_rows
from .conftest import data_dir

JOBS = {
    "roc_auc": P.roc_auc,
    "log_loss": P.log_loss,
    "prf_at_threshold": P.prf_at_threshold,
    "prf_at_top_rate": P.prf_at_top_rate,
    "roc_curve": P.roc_curve,
    "classifier_report": P.classifier_report,
    "best_model_by_auc": P.best_model_by_auc,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same_rows(JOBS[name](spark, folder), folder, reference_sql.load(name))
