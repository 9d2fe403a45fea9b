"""A landed table follows its exports by storing only what changed."""

import os

import pytest

from churnlens.plans.ingest import MissingColumnsError, refresh_customers
from churnlens.sources.landed import land_table, landed_table

SCHEMA = "account_id long, customerID string, tenure int, MonthlyCharges double, TotalCharges string, Churn string"


def rows(*short):
    # Made-up customers: (account, tenure).
    return [(a, f"C{a}", t, 1.0 if t else None, " ", "No") for a, t in short]


def test_refresh_applies_added_removed_and_changed_accounts(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    exports = [rows((1, 1), (2, 2), (2, 2), (3, None), (4, 4), (None, 5), (None, 6)),
               rows((1, 1), (2, 2), (3, None), (3, None), (5, 5), (None, 6)),
               rows((1, 1), (2, 9), (3, None), (4, 4), (None, 6), (None, 6))]
    expected = [{2: ("changed", 2, 1), 3: ("changed", 1, 2), 4: ("removed", 1, 0), 5: ("added", 0, 1), None: ("changed", 2, 1)},
                {2: ("changed", 1, 1), 3: ("changed", 2, 1), 4: ("added", 0, 1), 5: ("removed", 1, 0), None: ("changed", 1, 2)}]
    land_table(spark.createDataFrame(exports[0], SCHEMA), path)
    for export, changes in zip(exports[1:], expected):
        new = spark.createDataFrame(export, SCHEMA)
        assert {r[0]: tuple(r)[1:] for r in refresh_customers(spark, path, new).collect()} == changes
        assert sorted(map(str, landed_table(spark, path).collect())) == sorted(map(str, new.collect()))
        assert refresh_customers(spark, path, new.select(*reversed(new.columns))).count() == 0
    with pytest.raises(MissingColumnsError):
        refresh_customers(spark, path, new.drop("Churn"))
    assert landed_table(spark, path).count() == len(exports[-1])
