"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue up in a shuffled order. Each gets a virtual finish
time: the words queued in its source up to and including it, divided by the
source's target. Reading all queues by finish time serves every source in
proportion to its target at any point of the mix, and the mix ends when the
word budget is spent. A source whose target exceeds its size queues again.

Positions in the queues and in the mix are running sums over cut-up ranges of
the order keys, whose sums are added as offsets; no queue is ever sorted in one
task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
# Ranges that a queue, and a unit of virtual time, are cut into.
RANGES = 512
# How often a document may be repeated in a mix.
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sizes: Mapping[str | None, int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words each source gets: all words shared by weight, none above ``max_repeats`` times its size.

    Sources in code point order (null last) take the weights in turn, repeating
    them. What a full source can't take is shared again among the others.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(names)}
    left, open_weight, targets = float(sum(sizes.values())), sum(weight.values()), {}
    for name in sorted(names, key=lambda s: max_repeats * sizes[s] / weight[s]):  # the soonest full come first
        targets[name] = min(float(max_repeats * sizes[name]), left * weight[name] / open_weight if open_weight > 0 else 0.0)
        left, open_weight = left - targets[name], open_weight - weight[name]
    return targets


def _running_sum(rows: DataFrame, value: str, group: Sequence[str], cut: str, order: Sequence[Column], name: str) -> DataFrame:
    """``value`` summed up to each row within its group, which ``cut`` divides into ordered ranges."""
    before = Window.partitionBy(*group).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*group, cut).agg(F.sum(value).alias("range_sum")).select(
        *[F.col(c).alias(f"o_{c}") for c in (*group, cut)],
        F.coalesce(F.sum("range_sum").over(before), F.lit(0)).alias("offset"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in (*group, cut)]
    inside = Window.partitionBy(*group, cut).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.join(offsets, same, "left")
    return joined.select(*rows.columns, (F.col("offset") + F.sum(value).over(inside)).alias(name))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: (id, source, size, source_size, target, copies).

    ``copies`` is how often the mix takes the document, at most ``max_repeats``
    times; the words taken are ``size * copies``. The order is shuffled by a
    seeded hash of the id, so reruns agree. Null texts and texts without words
    have size 0 and are taken once if the mix gets to their place. Null ids and
    repeated rows are rows of their own; a null source is a source like any
    other. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        docs[id_col].cast("long").alias("id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size")
    ).select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64(F.lit(seed), "id").alias("shuffle")).checkpoint()
    # One row per source, however many documents there are.
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_targets(sizes, weights, max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "plan_source string, source_size long, target double"
    )
    queued = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")
    queued = queued.withColumn("queue_cut", F.floor((F.col("shuffle") / F.lit(2.0**64) + 0.5) * RANGES))
    queued = _running_sum(queued, "size", ["source"], "queue_cut", [F.col("shuffle"), F.col("row")], "queued_words")
    turns = F.sequence(F.lit(0), F.greatest(F.lit(1), F.least(F.lit(max_repeats), F.ceil(F.col("target") / F.col("source_size")))).cast("int") - 1)
    turns = F.when((F.col("source_size") > 0) & (F.col("target") > 0), turns)
    finish = (F.col("turn") * F.col("source_size") + F.col("queued_words")) / F.col("target")
    copies = (
        queued.select("row", "size", "source_size", "target", "queued_words", F.explode(turns).alias("turn"))
        .select("row", "turn", "size", finish.alias("finish"))
        .withColumn("time_cut", F.floor(F.col("finish") * RANGES))
    )
    budget = math.fsum(targets.values())
    order = [F.col("finish"), F.col("row"), F.col("turn")]
    mixed = _running_sum(copies, "size", [], "time_cut", order, "mixed_words").where(F.col("mixed_words") <= budget)
    taken = mixed.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    return queued.join(taken, "row", "left").select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        F.coalesce("copies", F.lit(0)).alias("copies"),
    )


def apply_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, all columns kept.

    Rows that share an id are each repeated as often as the most taken of them.
    """
    mix = mix_sources(docs, id_col=id_col, **options).groupBy(id_col).agg(F.max("copies").alias("n"))
    counts = mix.where("n > 0").select(F.col(id_col).alias("mix_id"), F.sequence(F.lit(1), F.col("n").cast("int")).alias("mix_turns"))
    rows = docs.select(docs[id_col].cast("long").alias("row_id"), F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("document"))
    joined = rows.join(counts, F.col("row_id").eqNullSafe(F.col("mix_id")))
    return joined.select("document", F.explode("mix_turns")).select(
        *[F.col(f"document.c{i}").alias(c) for i, c in enumerate(docs.columns)]
    )
