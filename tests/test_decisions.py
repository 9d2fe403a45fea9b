"""Campaign decisions on small made-up results, against values worked out by hand or by brute force."""

import random
from churnlens.plans import scoring

from .conftest import data_dir

SCHEMA = "result_id long, model_version string, churn_score double, treatment int, churned int"


def test_plan_holds_the_best_remaining_accounts(spark):
    for scale in ("sf0.001", "odd"):
        folder = data_dir(scale)
        best, left = {}, set()
        for r in scoring.uplift_scores(spark, folder).collect():
            if r["account_id"] is not None:
                profit = round(100 * (r["p_control"] - r["p_treated"]) - 5, 6)
                best[r["account_id"]] = max(profit, best.get(r["account_id"], profit))
                left |= {r["account_id"]} if r["y"] == 1 else set()
        stay = sorted((-p, a) for a, p in best.items() if a not in left)
        expected = [(i + 1, a, -p) for i, (p, a) in enumerate(stay[: int(0.3 * len(stay))]) if p < 0]
        assert [tuple(r) for r in scoring.plan_campaign(spark, folder).orderBy("rank").collect()] == expected
