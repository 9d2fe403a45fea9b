"""Per-customer activity features from session telemetry.

Aggregation runs with map-side partial aggregates, so a shared demo account
holding a large share of all sessions is pre-summed in every map task before
the shuffle; only one partial row per task and key crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import churn_flag
from churnlens.functions.ranking import ranked_scan

FEATURES = ["sess_count", "pages_mean", "minutes_sum", "pay_fail_sum", "support_sum", "add_on_sum"]


def session_aggregates(key: str = "customer_id") -> list[Column]:
    """The feature aggregates, shared by the batch and the streaming job."""
    return [
        F.count("timestamp").alias("sess_count"),
        F.avg("pages_viewed").alias("pages_mean"),
        F.coalesce(F.sum("session_minutes"), F.lit(0.0)).alias("minutes_sum"),
        F.coalesce(F.sum("payment_failure"), F.lit(0)).cast("long").alias("pay_fail_sum"),
        F.coalesce(F.sum("support_ticket"), F.lit(0)).cast("long").alias("support_sum"),
        F.coalesce(F.sum("add_on_click"), F.lit(0)).cast("long").alias("add_on_sum"),
    ]


def session_features(sessions: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per non-null customer key: session count and activity sums."""
    return sessions.where(F.col(key).isNotNull()).groupBy(key).agg(*session_aggregates(key))


def customer_360(customers: DataFrame, features: DataFrame, account: str = "account_id",
                 label: str = "Churn", key: str = "customer_id") -> DataFrame:
    """Each distinct account with its churn flag and session features.

    The flag is 1 when any row of the account churned. Accounts without
    sessions get zero counts and sums and a null pages_mean; sessions of
    unknown accounts are left out.
    """
    accounts = customers.groupBy(account).agg(F.max(churn_flag(label)).cast("int").alias("churn_flag"))
    joined = accounts.join(features.withColumnRenamed(key, account), account, "left")
    zero = {"sess_count": 0, "minutes_sum": 0.0, "pay_fail_sum": 0, "support_sum": 0, "add_on_sum": 0}
    return joined.select(
        account, "churn_flag",
        *[F.coalesce(F.col(c), F.lit(zero[c])).cast(t).alias(c) if c in zero else F.col(c)
          for c, t in zip(FEATURES, ["long", "double", "double", "long", "long", "long"])],
    )


def activity_before(moments: DataFrame, sessions: DataFrame, keep: list[str], at: str, account: str = "account_id",
                    key: str = "customer_id") -> DataFrame:
    """Each distinct ``keep`` row of ``moments`` with the activity of its accounts before the time ``at``.

    ``moments`` has one row per account of a ``keep`` row; a null account or
    time has no sessions. Sessions and moments share one time line per account
    and the features are running sums along it, so an account with very many
    of both costs their sum, not their product. A moment comes before sessions
    of the same time, which therefore don't count.
    """
    values = {"sess_count": F.lit(1), "pages_sum": F.col("pages_viewed"), "pages_known": F.col("pages_viewed").isNotNull().cast("int"),
              "minutes_sum": F.col("session_minutes"), "pay_fail_sum": F.col("payment_failure"),
              "support_sum": F.col("support_ticket"), "add_on_sum": F.col("add_on_click")}
    types = {name: "double" if name == "minutes_sum" else "long" for name in values}
    nothing = [F.lit(0).cast(t).alias(name) for name, t in types.items()]
    rows = moments.select(F.col(account).alias("_account"), F.col(at).alias("_time"), F.struct(*keep).alias("_moment"))
    logged = sessions.where(F.col(key).isNotNull() & F.col("timestamp").isNotNull()).select(
        F.col(key).alias("_account"), F.col("timestamp").alias("_time"), F.lit(None).cast(rows.schema["_moment"].dataType).alias("_moment"),
        *[F.coalesce(value, F.lit(0)).cast(types[name]).alias(name) for name, value in values.items()])
    line = rows.where("_account is not null").select("*", *nothing).unionByName(logged)
    sums = ranked_scan(line.select("_account", "_time", "_moment", F.col("_moment").isNull().alias("_session"), *[F.col(v).alias(f"_{v}") for v in values]),
                       [F.col("_time").asc(), F.col("_session").asc()], ["_account"], sums={v: F.col(f"_{v}") for v in values}, size_col=None)
    # The moments themselves, with zeros, keep those without an account.
    found = sums.where("not _session").select("_moment", *values).unionByName(rows.select("_moment", *nothing))
    total = found.groupBy("_moment").agg(*[F.sum(v).alias(v) for v in values])
    return total.select("_moment.*", "sess_count", (F.col("pages_sum") / F.nullif(F.col("pages_known"), F.lit(0))).alias("pages_mean"),
                        "minutes_sum", "pay_fail_sum", "support_sum", "add_on_sum")


def daily_active(sessions: DataFrame, bits: int = 14) -> DataFrame:
    """One row per day: a sketch of the customers active on it, from which any period can be counted.

    A sketch takes at most ``2 ** bits`` bytes and its counts are off by about
    ``1 / 2 ** (bits / 2)``, whatever the number of customers.
    """
    known = sessions.where("customer_id is not null and timestamp is not null")
    return known.groupBy(F.to_date("timestamp").alias("day")).agg(F.hll_sketch_agg("customer_id", bits).alias("customers"))


def active_customers(daily: DataFrame, periods: dict[str, int]) -> DataFrame:
    """Distinct active customers of the periods that end on each day of ``daily``; each period has a name and a length in days."""
    reach = daily.select(F.col("day").alias("_from"), "customers", F.explode(F.sequence(F.lit(0), F.lit(max(periods.values()) - 1))).alias("_later"))
    ended = reach.withColumn("day", F.date_add("_from", F.col("_later"))).join(daily.select("day"), "day", "left_semi")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_later") < days, F.col("customers")))).alias(name) for name, days in periods.items()]
    return ended.groupBy("day").agg(*counts)


def longest_failure_runs(sessions: DataFrame) -> DataFrame:
    """Each customer's longest run of sessions with a failed payment, without one that went through in between.

    Sessions of the same time count as one, failed if any of them did. The
    failures of a run share the number of other sessions before them, so runs are
    groups of a running count, also where a customer's sessions fill many tasks.
    Of equally long runs the latest counts; customers without a failure are left out.
    """
    moments = sessions.where("customer_id is not null and timestamp is not null").groupBy("customer_id", "timestamp").agg(
        F.coalesce(F.max("payment_failure"), F.lit(0)).alias("_failed"))
    counted = ranked_scan(moments, [F.col("timestamp").asc()], ["customer_id"], sums={"_others": 1 - F.col("_failed")}, size_col=None)
    runs = counted.where("_failed = 1").groupBy("customer_id", "_others").agg(
        F.count(F.lit(1)).alias("failures"), F.min("timestamp").alias("first_failure"), F.max("timestamp").alias("last_failure"))
    return runs.groupBy("customer_id").agg(F.max(F.struct("failures", "last_failure", "first_failure")).alias("_run")).select(
        "customer_id", "_run.failures", "_run.first_failure", "_run.last_failure")


# Spells ------------------------------------------------------------------------

SPELL_SCHEMA = ("customer_id bigint, spell_start timestamp, spell_end timestamp, sessions bigint, payment_failure int, "
                "support_ticket int, add_on_click int, end_failure int")
_FLAGS = ["payment_failure", "support_ticket", "add_on_click"]


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Pieces of spells with the same keys put together."""
    return rows.groupBy(*keys).agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("sessions").alias("sessions"),
        *[F.max(flag).alias(flag) for flag in _FLAGS], F.max(F.struct("spell_end", "end_failure"))["end_failure"].alias("end_failure"))


def session_pieces(moments: DataFrame, gap_seconds: int) -> DataFrame:
    """Pieces of spells from ``moments``: rows of one session time each, with its flags and its ``sessions`` count.

    All times of a customer within one stretch of ``gap_seconds`` belong to the
    same spell. They are put together before anything is sorted, so a customer
    with very many sessions leaves at most one row per stretch.
    """
    time = F.unix_micros("timestamp")
    pieces = moments.where("customer_id is not null and timestamp is not null").select(
        "customer_id", (time - F.pmod(time, F.lit(gap_seconds * 1_000_000))).alias("_stretch"),
        F.col("timestamp").alias("spell_start"), F.col("timestamp").alias("spell_end"), "sessions", *_FLAGS,
        F.col("payment_failure").alias("end_failure"))
    return _joined(pieces, ["customer_id", "_stretch"]).drop("_stretch")


def join_spells(pieces: DataFrame, gap_seconds: int) -> DataFrame:
    """Spells from their pieces: a piece goes on with the spell before it if it starts at most ``gap_seconds`` after its end."""
    order = Window.partitionBy("customer_id").orderBy("spell_start", "spell_end")
    reached = F.max("spell_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = reached.isNull() | (F.unix_micros("spell_start") - F.unix_micros(reached) > gap_seconds * 1_000_000)
    numbered = pieces.withColumn("_new", starts.cast("int")).withColumn("_spell", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return _joined(numbered, ["customer_id", "_spell"]).drop("_spell")


def session_spells(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Each customer's spells of activity: sessions that start at most ``gap_seconds`` after the one before.

    ``sessions`` counts distinct times, the flags are 1 if any row has 1, and
    ``end_failure`` tells whether a payment failed at the spell's last time.
    """
    flags = [F.max(F.coalesce((F.col(flag) == 1).cast("int"), F.lit(0))).alias(flag) for flag in _FLAGS]
    moments = sessions.groupBy("customer_id", "timestamp").agg(*flags).withColumn("sessions", F.lit(1).cast("long"))
    return join_spells(session_pieces(moments, gap_seconds), gap_seconds)
