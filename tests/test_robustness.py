"""Single odd values must not end a job or change its neighbours."""

import json

from pyspark.sql import functions as F

from churnlens.operators import marts
from churnlens.sources.records import validation_report
from churnlens.sources.sinks import write_table


def test_partitions_keep_text(spark, scratch_dir):
    table = spark.createDataFrame([("01", 1), ("1", 2), ("1e3", 3)], "version string, n int")
    stored = write_table(table, scratch_dir + "/t", partition_by=["version"])
    assert sorted(stored.collect()) == [("01", 1), ("1", 2), ("1e3", 3)]


def test_whole_number_beyond_int_is_valid(spark):
    # A made-up request body.
    body = {"customerID": "c", "tenure": 1, "MonthlyCharges": 2, "TotalCharges": 3, "SeniorCitizen": 3_000_000_000}
    body |= {f: "No" for f in ("Contract", "InternetService", "PaymentMethod", "PaperlessBilling", "gender", "Partner", "Dependents", "PhoneService")}
    table = spark.createDataFrame([(1, json.dumps(body)), (2, json.dumps(body | {"SeniorCitizen": 0.5}))], "request_id long, payload string")
    assert {r["request_id"]: r["reasons"] for r in validation_report(table).collect()} == {1: [], 2: ["SeniorCitizen"]}


def test_amounts_that_do_not_fit_are_quarantined(spark):
    names = [src for _, src in marts.STAGED_TEXT] + marts.KEPT + ["customerID", "Churn"]
    table = spark.range(3).select(*[F.lit("No").alias(n) for n in names], F.lit(1).alias("tenure"),
                                  F.element_at(F.array(F.lit("1.5"), F.lit("12345678901234567.5"), F.lit("2")), (F.col("id") + 1).cast("int")).alias("TotalCharges"),
                                  F.when(F.col("id") == 2, 1e17).otherwise(1.0).alias("MonthlyCharges"))
    staged, quarantined = marts.stage_customers(table)
    assert staged.count() == 1 and sorted(r["failed_casts"] for r in quarantined.collect()) == ["MonthlyCharges", "TotalCharges"]
