"""Text columns may have any number of distinct values."""

import pytest

from churnlens.operators import clean, features

LEVELS = 20_000


def test_codes_of_null_and_unseen_values(spark):
    vocabulary = features.category_vocabulary(spark.createDataFrame([("b",), ("B",), (None,), ("b",)], "c string"), "c")
    new = spark.createDataFrame([("b",), ("B",), (None,), ("x",)], "c string")
    assert sorted((r["c"] or "", r["code"]) for r in features.category_codes(new, "c", "code", vocabulary).collect()) == [
        ("", -1), ("B", 0), ("b", 1), ("x", -1)]


def test_equal_indicator_names_are_refused(spark):
    df = spark.createDataFrame([("a", "a"), ("b_c", "c")], "x string, x_b string")
    with pytest.raises(ValueError, match="x_b_c"):
        clean.refuse_equal_names(clean.one_hot_vocabulary(df, ["x", "x_b"]))
    with pytest.raises(ValueError, match="x_b_c"):
        clean.refuse_equal_names(clean.one_hot_vocabulary(df, ["x"]), ["x_b_c"])


def test_stored_cleaner_treats_new_rows_alike(spark):
    df = spark.createDataFrame([("1", "a", 1.0), ("2", "b", 3.0), ("3", "b", None), ("4", " ", 8.0)], "key string, c string, n double")
    model, cleaned = clean.fit_clean(df, ["n"], "key")
    model.fit_levels(clean.one_hot_vocabulary(cleaned, ["c"]), ["key", "n"])
    reloaded = clean.CleanModel.from_frame(model.to_frame(spark))
    assert reloaded == model
    new = spark.createDataFrame([("9", "", None), ("8", "a", 2.0)], "key string, c string, n double")
    assert sorted(reloaded.encode(reloaded.transform(reloaded.prepare(new))).collect()) == [("8", 2.0, []), ("9", 3.0, ["c_b"])]
