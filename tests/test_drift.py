"""Drift tests on small made-up columns, with statistics worked out by hand, and the rules that find a label column."""

import math

import pytest
from churnlens.operators.profile import infer_target


def column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


@pytest.mark.parametrize("columns,target", [
    ({"churn": "abc", "Churn": "abc"}, "Churn"), ({"my_churn": "ab", "churn": "abc"}, "churn"), ({"has_churn": "ab", "churn_yes": "ab"}, "churn_yes"),
    ({"churn_yes": "abc", "CHURN score": "ab"}, "CHURN score"), ({"churn_reason": "abc", "left": "ab"}, None),
])
def test_label_column_is_found_by_name_and_values(spark, columns, target):
    rows = [tuple(values[i % len(values)] for values in columns.values()) for i in range(6)] + [(None,) * len(columns)]
    spark.conf.set("spark.sql.caseSensitive", "true")
    found = infer_target(spark.createDataFrame(rows, list(columns)))
    spark.conf.unset("spark.sql.caseSensitive")
    assert found == target
