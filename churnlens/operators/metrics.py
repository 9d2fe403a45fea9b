"""Classifier evaluation over scored rows: AUC, log loss, precision and recall, ROC.

Input is a table with a group column (model version), a probability score, a
0/1 label and a tie-break key. Everything is an aggregation or a ranked scan;
ROC quantities group rows by distinct score first, so heavy ties cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.ranking import ranked_scan

CLIP = 1e-15


def scored_rows(df: DataFrame, score: str = "churn_score", label: str = "churned") -> DataFrame:
    """Rows that carry both a score and a label."""
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def _score_counts(rows: DataFrame, group: str, score: str, label: str) -> DataFrame:
    return rows.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )


def _cumulative_by_score(rows: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Distinct scores, descending, with positives and negatives scoring at least that much."""
    counts = _score_counts(rows, group, score, label)
    return ranked_scan(
        counts, [F.col(score).desc()], [group], sums={"tp": F.col("pos"), "fp": F.col("neg")},
        rank_col="r", size_col="points",
    )


def roc_auc(df: DataFrame, group: str = "model_version", score: str = "churn_score", label: str = "churned") -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    AUC = sum over distinct scores of neg * (pos_above + pos / 2) / (P * N),
    summed in decimal so that the count products cannot overflow.
    """
    cum = _cumulative_by_score(scored_rows(df, score, label), group, score, label)
    above = F.col("tp") - F.col("pos")
    pairs = F.col("neg").cast("decimal(38,0)") * (2 * above + F.col("pos")).cast("decimal(38,0)")
    agg = cum.groupBy(group).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("_neg"),
        F.sum(pairs).alias("_pairs"),
    )
    denom = 2.0 * F.col("positives").cast("double") * F.col("_neg").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("_neg") > 0), F.col("_pairs").cast("double") / denom)
    return agg.select(group, F.col("rows").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def log_loss(df: DataFrame, group: str = "model_version", score: str = "churn_score", label: str = "churned") -> DataFrame:
    """Mean binary cross-entropy per group, probabilities clipped to [1e-15, 1 - 1e-15]."""
    q = F.least(F.greatest(F.col(score).cast("double"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col(label).cast("double")
    loss = -(y * F.log(q) + (1 - y) * F.log(1 - q))
    return scored_rows(df, score, label).groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("logloss")
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return precision, recall, f1


def prf_at_threshold(df: DataFrame, threshold: float = 0.5, group: str = "model_version",
                     score: str = "churn_score", label: str = "churned") -> DataFrame:
    """Precision, recall and F1 when rows scoring at least ``threshold`` are positive."""
    pred = F.col(score) >= F.lit(float(threshold))
    pos = F.col(label) == 1
    agg = scored_rows(df, score, label).groupBy(group).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"), F.count_if(~pred & pos).alias("fn")
    )
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return agg.select(
        group, F.lit(float(threshold)).alias("threshold"), F.col("tp").cast("long"), F.col("fp").cast("long"),
        F.col("fn").cast("long"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def prf_at_top_rate(df: DataFrame, rate: float = 0.30, group: str = "model_version", score: str = "churn_score",
                    label: str = "churned", key: str = "result_id") -> DataFrame:
    """Precision, recall and F1 when the top floor(rate * n) rows by score are positive."""
    rows = scored_rows(df, score, label).select(group, score, key, label)
    ranked = ranked_scan(rows, [F.col(score).desc(), F.col(key).asc()], [group], rank_col="_r", size_col="_n")
    k = F.floor(F.lit(float(rate)) * F.col("_n").cast("double"))
    pred = F.col("_r") <= k
    pos = F.col(label) == 1
    agg = ranked.groupBy(group).agg(
        F.max(k).alias("k"),
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"), F.count_if(~pred & pos).alias("fn"),
    )
    precision, recall, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return agg.select(group, F.col("k").cast("long"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def roc_curve(df: DataFrame, group: str = "model_version", score: str = "churn_score", label: str = "churned",
              drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group: an origin at threshold +Infinity, then one per distinct score.

    With ``drop_intermediate`` an inner point is dropped when both the
    false-positive and the true-positive counts rise by the same amount into
    it as out of it (it lies on the segment between its neighbours).
    """
    cum = _cumulative_by_score(scored_rows(df, score, label), group, score, label)
    totals = cum.groupBy(group).agg(F.max("tp").alias("_P"), F.max("fp").alias("_N"))
    pts = cum.join(totals, group).where((F.col("_P") > 0) & (F.col("_N") > 0))
    if drop_intermediate:
        prev = pts.select(group, (F.col("r") + 1).alias("r"), F.col("tp").alias("_tp_prev"), F.col("fp").alias("_fp_prev"))
        nxt = pts.select(group, (F.col("r") - 1).alias("r"), F.col("tp").alias("_tp_next"), F.col("fp").alias("_fp_next"))
        both = pts.join(prev, [group, "r"], "left").join(nxt, [group, "r"], "left")
        inner = F.col("_tp_prev").isNotNull() & F.col("_tp_next").isNotNull()
        collinear = ((F.col("fp") - F.col("_fp_prev")) == (F.col("_fp_next") - F.col("fp"))) & (
            (F.col("tp") - F.col("_tp_prev")) == (F.col("_tp_next") - F.col("tp"))
        )
        pts = both.where(~(inner & collinear)).select(*pts.columns)
    kept = ranked_scan(pts.select(group, "r", score, "tp", "fp", "_P", "_N"), [F.col("r").asc()], [group],
                       rank_col="point", size_col=None)
    curve = kept.select(
        group, F.col("point").cast("int"), F.col(score).cast("double").alias("threshold"),
        (F.col("fp") / F.col("_N")).alias("fpr"), (F.col("tp") / F.col("_P")).alias("tpr"),
    )
    origin = totals.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        group, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve)


def metric_names(threshold: float = 0.5, rate: float = 0.30) -> list[str]:
    pct = f"top{int(rate * 100)}pct"
    return ["auc", "logloss", f"precision@{threshold}", f"recall@{threshold}", f"f1@{threshold}",
            f"precision@{pct}", f"recall@{pct}", f"f1@{pct}"]


def classifier_report(df: DataFrame, threshold: float = 0.5, rate: float = 0.30, group: str = "model_version",
                      score: str = "churn_score", label: str = "churned", key: str = "result_id") -> DataFrame:
    """The eight-metric report per group as a long (group, metric, value) table."""
    names = metric_names(threshold, rate)
    auc = roc_auc(df, group, score, label).select(group, "auc")
    ll = log_loss(df, group, score, label).select(group, "logloss")
    at_t = prf_at_threshold(df, threshold, group, score, label).select(
        group, F.col("precision").alias("_pt"), F.col("recall").alias("_rt"), F.col("f1").alias("_ft"))
    at_k = prf_at_top_rate(df, rate, group, score, label, key).select(
        group, F.col("precision").alias("_pk"), F.col("recall").alias("_rk"), F.col("f1").alias("_fk"))
    wide = auc.join(ll, group).join(at_t, group).join(at_k, group)
    cols = ["auc", "logloss", "_pt", "_rt", "_ft", "_pk", "_rk", "_fk"]
    pairs = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(c).cast("double").alias("value")) for n, c in zip(names, cols)])
    return wide.select(group, F.inline(pairs))


def model_family(version: Column) -> Column:
    """The version name without its last '-v' and everything after it."""
    return F.regexp_replace(version, r"(?s)^(.*)-v.*$", "$1")


def best_model_by_auc(aucs: DataFrame, version: str = "model_version") -> DataFrame:
    """Per model family, the version with the highest AUC (ties to the smallest name)."""
    rows = aucs.where(F.col("auc").isNotNull()).withColumn("family", model_family(F.col(version)))
    pick = F.min_by(F.struct(F.col(version).alias("v"), F.col("auc").alias("a")), F.struct(-F.col("auc"), F.col(version)))
    return rows.groupBy("family").agg(pick.alias("_b"), F.count(F.lit(1)).cast("int").alias("candidates")).select(
        "family", F.col("_b.v").alias("best_model_version"), F.col("_b.a").alias("auc"), "candidates"
    )
