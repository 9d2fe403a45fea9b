"""Last known values, contact histories and active customers against versions that look at every row."""

import datetime as dt
import random

import pytest

from churnlens.functions.timelines import last_known
from churnlens.operators.sessions import longest_failure_runs
from churnlens.plans import reference_sql, telemetry

from .compare import assert_same_rows, duck_rows
from .conftest import data_dir

START = dt.datetime(2026, 6, 1)


def test_last_known_with_ties_and_a_hot_key(spark):
    rng = random.Random(3)
    moment = lambda: rng.choice([None, *range(40)])
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), moment()) for i in range(400)]
    facts = [(rng.choice([1, 2, None]), moment(), rng.randrange(9), "x") for _ in range(30)]
    got = last_known(spark.createDataFrame(rows, "id int, k int, t int"), spark.createDataFrame(facts, "key int, since int, v int, k string"),
                     "k", "t", "key", "since", num_ranges=7)
    expected = {}
    for i, k, t in rows:
        before = [f[1:] for f in facts if None not in (k, t, f[1]) and f[0] == k and f[1] <= t]
        expected[i] = max(before, default=None)
    assert {r["id"]: r["known"] and tuple(r["known"]) for r in got.collect()} == expected
    assert got.count() == len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["risk_at_session", "payment_failure_runs"])
def test_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same_rows(getattr(telemetry, name)(spark, folder), folder, reference_sql.load(name))


def test_failures_in_a_row_count_once_over_all_tasks(spark):
    rows = [("a", START + dt.timedelta(hours=i), int(i not in (5, 900))) for i in range(1000)] + [("b", START, 0), ("b", None, 1), (None, START, 1)]
    found = longest_failure_runs(spark.createDataFrame(rows, "customer_id string, timestamp timestamp, payment_failure int")).collect()
    assert [tuple(r) for r in found] == [("a", 894, START + dt.timedelta(hours=6), START + dt.timedelta(hours=899))]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_customers_within_the_error_bound(spark, scale):
    folder = data_dir(scale)
    _, exact = duck_rows(folder, """
        WITH s AS (SELECT DISTINCT customer_id, CAST(timestamp AS DATE) AS day FROM customer_sessions WHERE customer_id IS NOT NULL AND timestamp IS NOT NULL)
        SELECT d.day, count(DISTINCT customer_id) FILTER (s.day = d.day), count(DISTINCT customer_id) FILTER (s.day > d.day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day FROM s) d JOIN s ON s.day BETWEEN d.day - 29 AND d.day GROUP BY d.day""")
    got = {r[0]: tuple(r)[1:] for r in telemetry.active_customers(spark, folder).collect()}
    assert got.keys() == {r[0] for r in exact}
    for day, *counts in exact:
        assert got[day] == pytest.approx(counts, rel=0.04, abs=1)
