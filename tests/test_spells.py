"""Visits, lapses and outcomes kept by streams equal a calculation over all rows, for any order, repeats and restarts."""

import datetime as dt
import os
import random

import pytest

from churnlens.operators import sessions as S
from churnlens.sources.tables import CAMPAIGNS_SCHEMA, SESSIONS_SCHEMA
from churnlens.streaming import lapses, outcomes, spells

START = dt.datetime(2026, 6, 1)


def made_up_sessions(seed):
    """Sessions made up for the test: a busy customer, repeated rows, nulls, gaps of exactly the limits."""
    rng = random.Random(seed)
    rows = []
    for customer, n, step in [(1, 300, 20), (2, 40, 3000), (3, 30, 9000), (4, 1, 1), (None, 5, 50_000)]:
        at = START + dt.timedelta(minutes=rng.randrange(5000))
        for _ in range(n):
            at += rng.choice([dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(days=14), dt.timedelta(minutes=rng.randrange(step))]
                             if n < 100 or rng.random() < 0.02 else [dt.timedelta(minutes=rng.randrange(step))])
            row = (customer, at if rng.random() > 0.02 else None, 1, 1.0, int(rng.random() < 0.3), int(rng.random() < 0.1), 0)
            rows += [row] * rng.choice([1, 1, 1, 2]) + ([(*row[:4], 1, 0, 1)] if rng.random() < 0.05 else [])
    rng.shuffle(rows)
    return rows


def runs(rows, gap):
    """(customer, first, last, distinct times, flags, flag of a failure at the last time) by going through the sorted rows."""
    found = []
    for row in sorted(r for r in rows if r[0] and r[1]):
        if not found or found[-1][0] != row[0] or row[1] - found[-1][2] > gap:
            found.append([row[0], row[1], row[1], 0, 0, 0, 0, 0])
        last = found[-1]
        new = last[3] == 0 or row[1] > last[2]
        last[7] = row[4] if new else max(last[7], row[4])
        last[2:7] = row[1], last[3] + new, max(last[4], row[4]), max(last[5], row[5]), max(last[6], row[6])
    return [tuple(r) for r in found]


def land(spark, rows, schema, folder, part, number):
    spark.createDataFrame(rows, schema).repartition(number).write.parquet(os.path.join(folder, part))


@pytest.mark.parametrize("gap", [dt.timedelta(minutes=30), dt.timedelta(days=14)])
def test_spells_of_a_table(spark, gap):
    rows = made_up_sessions(5)
    got = S.session_spells(spark.createDataFrame(rows, SESSIONS_SCHEMA), int(gap.total_seconds())).collect()
    assert sorted(map(tuple, got)) == runs(rows, gap)


def test_streams_equal_the_table_after_a_restart(spark, scratch_dir):
    rows = made_up_sessions(8)
    landing, visits, cases = (os.path.join(scratch_dir, name) for name in ("landing", "visits", "cases"))

    def read_on():
        spells.start_visits(spark, landing + "/*", visits, visits + "_state", files_per_batch=1, summary_every=2).awaitTermination()
        lapses.start(spark, landing + "/*", cases, cases + "_state", files_per_batch=1, summary_every=2).awaitTermination()

    for part, (first, last) in enumerate([(0, 250), (250, len(rows))]):
        land(spark, rows[first:last], SESSIONS_SCHEMA, landing, f"part{part}", 2)
        read_on()
    assert sorted(map(tuple, spells.current_visits(spark, visits).collect())) == [r[:7] for r in runs(rows, dt.timedelta(minutes=30))]
    away, latest = dt.timedelta(days=14), max(r[1] for r in rows if r[1])
    expected = [(r[0], r[2], r[2] + away) for r in runs(rows, away) if r[7] and r[2] + away <= latest]
    assert expected and sorted(map(tuple, lapses.open_cases(spark, cases).collect())) == expected
    assert sorted(map(tuple, lapses.lapsed_customers(spark.createDataFrame(rows, SESSIONS_SCHEMA)).collect())) == expected


def test_a_batch_that_comes_again_changes_nothing(spark, scratch_dir):
    keep = lapses.case_keeper(scratch_dir, lapses.AWAY)
    batches = [spark.createDataFrame(made_up_sessions(seed), SESSIONS_SCHEMA) for seed in (1, 2)]
    for number, batch in enumerate(batches):
        keep(batch, number)
    before = sorted(map(tuple, lapses.open_cases(spark, scratch_dir).collect()))
    keep(batches[1], 1)
    assert sorted(map(tuple, lapses.open_cases(spark, scratch_dir).collect())) == before


def test_visits_keep_no_state_between_batches(spark, scratch_dir):
    keep = spells.visit_keeper(scratch_dir)
    batches = [made_up_sessions(seed) for seed in (1, 2)]
    for number in (0, 1, 1):  # the last batch comes again, and half of the first is repeated in it
        keep(spark.createDataFrame(batches[number] + batches[0][: number * 100], SESSIONS_SCHEMA), number)
    expected = [r[:7] for r in runs(batches[0] + batches[1], dt.timedelta(minutes=30))]
    assert sorted(map(tuple, spells.current_visits(spark, scratch_dir).collect())) == expected


def test_outcomes_follow_requests_in_any_order(spark, scratch_dir):
    rng = random.Random(2)  # requests and results made up for the test
    hour = dt.timedelta(hours=1)
    requests = [(i, START + rng.randrange(2000) * hour, f"C{rng.randrange(8)}" if i % 9 else None, 0.5) for i in range(60)]
    results = [(i, f"C{rng.randrange(9)}", "c", "m", START + rng.randrange(3000) * hour, 0.1, 0.1, 1, rng.choice([0, 1, None])) for i in range(150)]
    scored, landed, sink = (os.path.join(scratch_dir, name) for name in ("scored", "results", "sink"))
    for part in range(2):  # the second half comes after a restart; some rows come twice
        land(spark, requests[part * 25 : part * 25 + 35], outcomes.SCORED_SCHEMA, scored, f"batch_id={part}", 1)
        land(spark, results[part * 70 : part * 70 + 80], CAMPAIGNS_SCHEMA, landed, f"part{part}", 2)
        outcomes.start(spark, scored, landed + "/*", sink, sink + "_state", files_per_batch=1, summary_every=2).awaitTermination()
    expected = []
    for i, at, customer, p in requests:
        after = sorted((r[4], r[0], r[7], r[8]) for r in results if r[1] == customer and r[8] is not None and at < r[4] <= at + 720 * hour)
        scored_at, result, treatment, churned = after[0] if after else (None,) * 4
        expected.append((i, customer, at, p, result, scored_at, treatment, churned))
    assert sorted(map(tuple, outcomes.request_outcomes(spark, sink).collect())) == expected and any(e[4] for e in expected)


def test_a_batch_puts_the_stored_spells_together_once_for_its_cases(spark, scratch_dir, monkeypatch, capsys):
    changes = []
    monkeypatch.setattr(lapses, "current_keeper", lambda *args: lambda batch, batch_id: changes.append(batch))
    lapses.case_keeper(scratch_dir, lapses.AWAY)(spark.createDataFrame(made_up_sessions(1), SESSIONS_SCHEMA), 0)
    changes[0].explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "spell_start" in line]
    assert len(scans) == 1 and changes[0].where("lapsed").count() > 0
