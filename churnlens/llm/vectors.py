"""Near-duplicate vectors by dual traversal of cover trees.

A cover tree nests a set of vectors in balls whose radii halve from level to
level. Two trees are walked together: a pair of balls is left out when their
centres are further apart than both radii and the threshold, taken as linked as
a whole when everything in them must be closer than the threshold, and else
split into the balls of the next level. What is left are exact pairs.

Vectors are compared within their label. A label's vectors are dealt into blocks
of bounded size and every two blocks meet in one task, so a label that holds
most vectors is spread over many tasks. A task returns one row per vector, with
the number of its links and one vector it is joined to, never the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.session import checkpoint_dir

# Vectors in a block, about.
BLOCK = 2048
_SLACK = 1e-9  # keeps rounding from deciding for a whole ball; single pairs are compared exactly


@dataclass
class Ball:
    """Vectors ``members`` around the first of them; ``balls`` is None for a single vector or copies of it."""

    members: np.ndarray
    reach: float
    balls: list[Ball] | None = None


def cover_tree(x: np.ndarray, members: np.ndarray | None = None, radius: float = 2.0, stop: float = 0.05) -> Ball:
    """Cover tree of unit vectors; balls that reach no further than ``stop`` list their vectors singly."""
    members = np.arange(len(x)) if members is None else members
    distance = np.sqrt(np.maximum(2 - 2 * (x[members] @ x[members[0]]), 0))
    ball = Ball(members, float(distance.max()))
    if len(members) == 1:
        ball.reach = 0.0
        return ball
    if ball.reach <= stop:
        ball.balls = [Ball(members[i : i + 1], 0.0) for i in range(len(members))]
        return ball
    while radius >= ball.reach:
        radius /= 2
    rest, ball.balls = members, []
    while len(rest):
        near = x[rest] @ x[rest[0]] >= 1 - radius**2 / 2
        near[0] = True
        inside = rest[near]
        ball.balls.append(cover_tree(x, inside, radius / 2, stop) if len(inside) > 1 else Ball(inside, 0.0))
        rest = rest[~near]
    return ball


def linked_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) of all pairs of unit vectors with cosine ``least`` or more, by dual traversal."""
    limit, left, right = np.sqrt(2 - 2 * least), [], []
    first = cover_tree(x)
    stack = [(first, first if y is x else cover_tree(y))]
    while stack:
        a, b = stack.pop()
        mine, yours = a.balls or [a], b.balls or [b]
        cosine = x[[m.members[0] for m in mine]] @ y[[m.members[0] for m in yours]].T
        reach = np.array([m.reach for m in mine])[:, None] + np.array([m.reach for m in yours])[None, :]
        single = np.array([m.balls is None for m in mine])[:, None] & np.array([m.balls is None for m in yours])[None, :]
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
        i, j = np.nonzero(single & (cosine >= least))
        left.append(np.array([m.members[0] for m in mine])[i])
        right.append(np.array([m.members[0] for m in yours])[j])
        whole = ~single & (distance + reach < limit - _SLACK)
        for i, j in zip(*np.nonzero(whole)):
            left.append(np.repeat(mine[i].members, len(yours[j].members)))
            right.append(np.tile(yours[j].members, len(mine[i].members)))
        stack += [(mine[i], yours[j]) for i, j in zip(*np.nonzero(~single & ~whole & (distance <= reach + limit + _SLACK)))]
    return np.concatenate(left), np.concatenate(right)


def _lowest(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each node over the links (a, b)."""
    low = np.arange(nodes)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _meet(least: float):
    def run(table: pa.Table) -> pa.Table:
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        order = np.lexsort((ids, block))
        ids, block = ids[order], block[order]
        x = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(ids), -1)[order]
        cut = int(np.searchsorted(block, block[-1]))  # the second block's first row, 0 if there is one block only
        counts = np.zeros(len(ids), np.int64)
        if cut:
            i, j = linked_pairs(x[:cut], x[cut:], least)
            j = j + cut
            counts += np.bincount(j, minlength=len(ids))
        elif table["lonely"][0].as_py():  # only one of two blocks has come: the other is empty
            i = j = np.zeros(0, np.int64)
        else:
            i, j = linked_pairs(x, x, least)
            i, j = i[i != j], j[i != j]
        counts += np.bincount(i, minlength=len(ids))
        by_id = np.argsort(ids)  # so that the lowest place is the lowest id
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        low = ids[by_id][_lowest(len(ids), place[i], place[j])][place]
        has = counts > 0
        return pa.table({"id": ids[has], "links": counts[has], "joined": low[has]})

    return run


def _units(batches):
    """Unit vectors in double precision as bytes; rows that can't link are left out."""
    for batch in batches:
        keep, units = [], []
        for row, vector in enumerate(batch.column("vector").to_pylist()):
            values = np.array([np.nan if v is None else v for v in vector or []], np.float64)
            largest = np.abs(values).max() if len(values) else 0
            if np.isfinite(largest) and largest > 0:
                keep.append(row)
                units.append((values / largest / np.linalg.norm(values / largest)).tobytes())
        some = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([some.column("id"), some.column("label"), pa.array(units, pa.binary())], names=["id", "label", "unit"])


def near_vectors(
    vectors: DataFrame, least: float = 0.98, block: int = BLOCK,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """One row per row of ``vectors``: (id, n_links, component_id, kept).

    Vectors of the same label and length link at cosine ``least`` or more.
    ``component_id`` is the smallest id reachable over links, ``kept`` marks it.
    A null label, a null, empty or zero vector and one with null or non-finite
    components link with nothing. An id that repeats is one vector, the first
    by label and components. Rows without an id link with nothing and are not
    kept. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[label_col].cast("string").alias("label"), vectors[vector_col].alias("vector"))
    usable = rows.where("id is not null and label is not null").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.*")
    units = usable.mapInArrow(_units, "id long, label string, unit binary").withColumn("size", F.octet_length("unit")).checkpoint()
    sizes = units.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = units.join(sizes, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "id", "unit", "block", (F.col("block") != F.col("other")).alias("lonely"))
    links = met.groupBy("label", "size", "low", "high").applyInArrow(_meet(least), "id long, links long, joined long").checkpoint()
    components = connected_components(links.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links")).join(components, F.col("id") == F.col("node"), "left")
    counts = counts.select(F.col("id").alias("linked"), "n_links", "component")
    return rows.select("id").join(counts, F.col("id") == F.col("linked"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(False)).alias("kept"))
