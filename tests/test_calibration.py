"""Calibrated scores against the definition of isotonic regression, and segment totals against the accounts."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from churnlens.operators.calibration import calibrate
from churnlens.plans import evaluation, scoring

from .conftest import data_dir


def isotonic(counts):
    """By definition: for each score the largest of the smallest mean rates of stretches that begin before and end after it."""
    n, y = (np.cumsum([0, *(c[i] for c in counts)]) for i in (1, 2))
    return [max(min((y[b] - y[a]) / (n[b] - n[a]) for b in range(i + 1, len(counts) + 1)) for a in range(i + 1)) for i in range(len(counts))]


@pytest.mark.parametrize("batch", [7, 10_000])
def test_calibration_matches_its_definition(spark, batch):
    rng = np.random.default_rng(batch)
    rows = [(f"m{i % 2}", float(s), int(rng.random() < (s if i % 2 else 1 - s))) for i, s in enumerate(rng.random(600).round(2))] + [("m0", None, 1), ("m0", 0.5, None)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = calibrate(spark.createDataFrame(rows, "model_version string, churn_score double, churned int")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for version in ("m0", "m1"):
        counts = defaultdict(lambda: [0, 0])
        for v, score, churned in rows:
            if v == version and score is not None and churned is not None:
                counts[score][0] += 1
                counts[score][1] += churned
        counts = [(score, *c) for score, c in sorted(counts.items())]
        own = sorted(tuple(r)[1:] for r in got if r["model_version"] == version)
        assert [r[:3] for r in own] == counts and [r[3] for r in own] == pytest.approx(isotonic(counts))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_calibration_keeps_the_number_of_churners(spark, scale):
    rows = evaluation.calibrate_scores(spark, data_dir(scale)).toPandas()
    for _, own in rows.groupby("model_version"):
        own = own.sort_values("churn_score")
        assert own["calibrated_probability"].is_monotonic_increasing
        assert (own["rows"] * own["calibrated_probability"]).sum() == pytest.approx(own["churners"].sum())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_at_risk_adds_up_the_accounts(spark, scale):
    folder = data_dir(scale)
    model, customers = scoring._model(spark, folder, scoring.CHURN_MODEL), spark.read.parquet(f"{folder}/telco_customers.parquet")
    rows = customers.select("*", scoring.TR.probability(model, scoring.customer_features(customers)).alias("p")).collect()
    accounts, left = {}, set()
    for r in rows:
        if (r["Churn"] or "").strip().lower() in ("yes", "true", "1"):
            left.add(r["account_id"])
        revenue = r["MonthlyCharges"] or 0.0
        segment = tuple((r[c] or "").strip().lower() or None for c in ("Contract", "InternetService", "PaymentMethod"))
        key = (-revenue * r["p"], tuple((s is not None, s or "") for s in segment))
        accounts[r["account_id"]] = min(accounts.get(r["account_id"], (key, segment, revenue)), (key, segment, revenue), key=lambda a: a[0])
    expected = defaultdict(lambda: np.zeros(3))
    names = ("contract", "internet_service", "payment_method")
    for account, (key, segment, revenue) in accounts.items():
        if account not in left and account is not None:
            for size in range(4):
                for used in combinations(range(3), size):
                    expected[(",".join(names[i] for i in used), *(segment[i] if i in used else None for i in range(3)))] += (1, revenue, -key[0])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in scoring.revenue_at_risk(spark, folder).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(tuple(v)) for k, v in expected.items())
