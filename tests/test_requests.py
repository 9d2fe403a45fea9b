"""Scoring requests from JSON to decision, with values worked out by hand. Requests and models are made up for the tests."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest

from churnlens.plans import scoring
from churnlens.sources import records
from churnlens.sources.tables import REQUESTS_SCHEMA

BODY = {"customerID": " A", "tenure": 10, "MonthlyCharges": 70.5, "TotalCharges": "705", "Contract": "Month-to-month", "InternetService": "DSL",
        "PaymentMethod": "mailed check ", "PaperlessBilling": "Yes", "gender": "Male", "SeniorCitizen": 0, "Partner": "No", "Dependents": "yes", "PhoneService": "Yes"}
OPTIONAL = ["MultipleLines", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
BODIES = {1: BODY | {"MultipleLines": "Yes", "agent_note": "x"}, 2: BODY | {"tenure": "12", "SeniorCitizen": 1.0, "StreamingTV": None}, 3: BODY | {"tenure": "twelve"},
          4: {k: v for k, v in BODY.items() if k != "Contract"}, 5: BODY | {"gender": 3}}
NODES = ("model_version string, tree_id int, node_id int, feature string, threshold double, left_child int, right_child int, leaf_value double, cover double")


def stump(version, tree, feature, threshold, left, right):
    return [(version, tree, 0, feature, threshold, 1, 2, None, 10.0), (version, tree, 1, None, None, None, None, left, 4.0), (version, tree, 2, None, None, None, None, right, 6.0)]


MODELS = [*stump(scoring.CHURN_MODEL, 0, "tenure", 12.0, 1.0, -4.0), *stump(scoring.CHURN_MODEL, 1, "Contract_Month-to-month", 0.5, -0.5, 0.5),
          *stump(scoring.CHURN_MODEL, 2, "zip", 1.0, 0.0, 9.0), *stump(scoring.TREATED_MODEL, 0, "tenure", 12.0, 0.2, 0.0), *stump(scoring.CONTROL_MODEL, 0, "Partner", 0.5, 0.4, 0.0)]


def chance(margin):
    return pytest.approx(1 / (1 + math.exp(-margin)))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, dt.datetime(2026, 6, i), "predict", json.dumps(body)) for i, body in BODIES.items()] + [(6, dt.datetime(2026, 6, 6), "predict", json.dumps(BODY)[:90])]
    spark.createDataFrame([*rows, rows[0]], REQUESTS_SCHEMA).write.parquet(os.path.join(path, "score_requests.parquet"))
    spark.createDataFrame(MODELS, NODES).write.parquet(os.path.join(path, "churn_trees.parquet"))
    return path


def by_request(df):
    rows = df.collect()
    return [r["request_id"] for r in sorted(rows, key=lambda r: r["request_id"])], {r["request_id"]: r.asDict() for r in rows}


def test_typed_records(spark, folder):
    ids, found = by_request(scoring.scan_json_records(spark, folder))
    assert ids == [1, 1, 2, 3, 4, 5]
    assert found[1] == BODY | dict.fromkeys(OPTIONAL) | {"request_id": 1, "received_at": dt.datetime(2026, 6, 1), "TotalCharges": None, "MultipleLines": "Yes"}
    assert (found[2]["tenure"], found[2]["SeniorCitizen"], found[3]["tenure"], found[4]["Contract"], found[5]["gender"]) == (None, 1, None, None, None)


def test_reasons(spark, folder):
    _, found = by_request(scoring.validate_records(spark, folder))
    assert {i: r["reasons"] for i, r in found.items()} == {1: [], 2: [], 3: ["tenure"], 4: ["Contract"], 5: ["gender"], 6: ["payload"]}


def test_normalised_records(spark, folder):
    ids, found = by_request(scoring.normalize_records(spark, folder))
    expected = {"request_id": 1, "customer_id": " A", "tenure": 10.0, "MonthlyCharges": 70.5, "TotalCharges": 705.0, "SeniorCitizen": 0, "PaperlessBilling": 1, "Partner": 0,
                "Dependents": 0, "PhoneService": 1, "Contract": "Month-to-month", "InternetService": "DSL", "PaymentMethod": "mailed check ", "gender": "Male"}
    assert ids == [1, 1, 2] and found[1] == expected | dict.fromkeys(OPTIONAL, "No") | {"MultipleLines": "Yes"}
    assert found[2] == expected | dict.fromkeys(OPTIONAL, "No") | {"request_id": 2, "tenure": 12.0, "SeniorCitizen": 1}


def test_aligned_features(spark, folder):
    rows = scoring.align_features(spark, folder).where("request_id = 2").collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(1, "Contract_Month-to-month", 1.0, False), (2, "tenure", 12.0, False), (3, "zip", 0.0, True)]


def test_scores_and_decisions(spark, folder):
    _, found = by_request(scoring.predict_with_uplift(spark, folder))
    treated, control = 1 / (1 + math.exp(-0.2)), 1 / (1 + math.exp(-0.4))
    assert found[1]["churn_probability"] == chance(1.5) and found[2]["churn_probability"] == chance(-3.5)
    assert found[1]["uplift"] == pytest.approx(treated - control) and found[2]["p_treated"] == 0.5
    ids, decided = by_request(scoring.recommend_actions(spark, folder))
    assert ids == [1, 1, 2] and decided[1]["recommend_contact"] and not decided[2]["recommend_contact"]
    assert decided[2]["expected_profit_if_contact"] == pytest.approx(100 / (1 + math.exp(3.5)) - 5)


def test_customers_below_the_least_risk_are_not_contacted(spark, folder):
    records, model = scoring._valid_records(spark, folder), scoring._model(spark, folder, scoring.CHURN_MODEL)
    for least, contacted in ((0.8, True), (0.9, False)):  # the first request has a risk of 0.82
        _, decided = by_request(scoring.recommendations(records, model, min_risk=least))
        assert decided[1]["recommend_contact"] == contacted and decided[1]["decision_rule"].endswith(f"and p_churn >= {least}")


def test_bodies_of_other_kinds(spark):
    bodies = {1: "{}", 2: "[1]", 3: '"text"', 4: "null", 5: None, 6: json.dumps(BODY | {"SeniorCitizen": True, "gender": {"a": 1}, "TechSupport": [1], "tenure": 1e3})}
    requests = spark.createDataFrame(list(bodies.items()), "request_id int, payload string")
    found = {r["request_id"]: r["reasons"] for r in records.validation_report(requests).collect()}
    assert found == {1: sorted(records.REQUIRED), **dict.fromkeys((2, 3, 4, 5), ["payload"]), 6: ["SeniorCitizen", "TechSupport", "gender"]}


def test_body_is_gone_through_once(spark):
    requests = spark.createDataFrame([(1, json.dumps(BODY))], "request_id int, payload string")
    plan = records.with_body(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and "variant_get" not in plan
