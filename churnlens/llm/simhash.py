"""SimHash near-duplicates: all texts whose 64-bit fingerprints differ in few bits.

Search follows the general pigeonhole principle. The bits are grouped into
parts, correlated bits together, and each part gets its own threshold: if the
thresholds of m parts add up to ``max_bits - m + 1``, two fingerprints within
``max_bits`` agree within the threshold in at least one part. Dynamic
programming picks the thresholds with the fewest estimated candidates; a part
may be left out (threshold -1). Fingerprints are indexed by their parts, probed
with every variation within the threshold, and candidates are verified on all
64 bits.

A group of near copies can put very many fingerprints under one index key.
Such fingerprints are not paired with each other. Two fingerprints are within
``max_bits`` exactly if a third one lies half-way between them, so each is sent
to its half-way points, and whoever meets there is linked. A point has at most
65 visitors for two bits, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.session import checkpoint_dir

BITS = 64
# Fingerprints under one index key that are still compared pair by pair.
PAIRED = 64
# Fingerprints on which parts and thresholds are planned; it steers speed, never results.
PLAN_SAMPLE = 2048
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if set in over half of the XXH64 hashes of its shingles.

    A-Z are lower-cased, words lie between ASCII white space, shingles are
    joined by a space and count as often as they occur. Fewer words than a
    shingle make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    total, ones, digest, join = len(words) - shingle + 1, np.zeros(BITS, np.int64), xxhash.xxh64_intdigest, b" ".join
    for at in range(0, total, _CHUNK):
        part = words[at : min(at + _CHUNK, total) + shingle - 1]
        hashes = np.array([digest(join(s), seed) for s in zip(*(part[i:] for i in range(shingle)))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int, seed: int) -> DataFrame:
    """(id, fp) for every row; fp is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or b"", shingle, seed) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fp"])

    rows = docs.select(docs[id_col].cast("long").alias("id"), F.encode(docs[text_col].cast("string"), "UTF-8").alias("text"))
    return rows.mapInArrow(run, "id long, fp long")


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into equal parts, each grown around the bits that correlate most."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0))
    norm[norm == 0] = 1
    related = np.abs((bits / norm).T @ (bits / norm))
    np.fill_diagonal(related, 0)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [max(free, key=lambda b: (related[b, free].max(), -b))]
        free.remove(group[0])
        while len(group) < (len(free) + len(group)) // left:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(cost: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds from -1 up, one per part, that add up to ``budget`` at the least cost.

    ``cost[i][t + 1]`` is the estimated cost of threshold t in part i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for t, c in enumerate(part, -1):
                if spent + t not in step or total + c < step[spent + t][0]:
                    step[spent + t] = (total + c, [*chosen, t])
        best = step
    return best[budget]


def plan_parts(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[int, int]]:
    """(bit mask, threshold) of each part used, for a table of ``rows`` fingerprints."""
    plans = []
    for parts in range(max_bits, max_bits + 3) if max_bits else [1]:
        if parts < 1:
            continue
        groups = group_bits(sample, parts)
        masks = [sum(1 << b for b in group) for group in groups]
        cost = []
        for group, mask in zip(groups, masks):
            own = sample & np.uint64(mask)
            near = np.bincount(np.bitwise_count(own[:, None] ^ own[None, :]).ravel(), minlength=max_bits + 1)[: max_bits + 1]
            near = np.cumsum(np.maximum(near - np.eye(1, max_bits + 1, dtype=int)[0] * len(own), 0)) + 1
            probes = np.cumsum([comb(len(group), k) for k in range(max_bits + 1)])
            cost.append([0.0, *(near / len(sample) ** 2 * rows + probes)])
        plans.append((*allocate(cost, max_bits - parts + 1), masks))
    _, thresholds, masks = min(plans, key=lambda p: p[0])
    return [(m, t) for m, t in zip(masks, thresholds) if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(mask: int, most: int, least: int = 0) -> list[int]:
    bits = [b for b in range(BITS) if mask >> b & 1]
    return [_signed(sum(1 << b for b in c)) for k in range(least, most + 1) for c in combinations(bits, k)]


def _variations(prints: DataFrame, flips: list[int], name: str, fp: str = "fp"):
    table = F.array(*[F.lit(x).cast("long") for x in flips])
    return prints.select("*", F.explode(table).alias("flip")).withColumn(name, F.col(fp).bitwiseXOR(F.col("flip"))).drop("flip")


def near_links(prints: DataFrame, max_bits: int = 2, paired: int = PAIRED) -> DataFrame:
    """Links (a, b) between representatives that connect all of ``prints(fp, rep)`` within ``max_bits``.

    ``fp`` must be distinct. Every link joins fingerprints within ``max_bits``,
    and every two fingerprints that close are linked or joined through others.
    """
    sample = prints.orderBy(F.xxhash64("fp")).limit(PLAN_SAMPLE).select("fp").toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    rows = prints.count()
    if rows < 2:
        return prints.select(F.col("rep").alias("a"), F.col("rep").alias("b")).limit(0)
    index, probe = [], []
    for part, (mask, threshold) in enumerate(plan_parts(sample, rows, max_bits)):
        own = prints.select(F.lit(part).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("value"), "fp", "rep")
        index.append(own)
        probe.append(_variations(own, _flips(mask, threshold), "value", "value").select("part", "value", "fp", "rep"))
    for several in (index, probe):
        while len(several) > 1:
            several.append(several.pop(0).unionByName(several.pop(0)))
    keys = index[0].groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    light = index[0].join(keys.where((F.col("n") <= paired)), ["part", "value"]).select(
        "part", "value", F.col("fp").alias("fp2"), F.col("rep").alias("rep2"))
    pairs = probe[0].join(light, ["part", "value"]).where(
        (F.col("fp") < F.col("fp2")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_bits)
    ).select(F.col("rep").alias("a"), F.col("rep2").alias("b"))
    crowded = probe[0].join(keys.where(F.col("n") > paired), ["part", "value"], "left_semi").select("fp", "rep").distinct()
    whole, near, far = (1 << BITS) - 1, max_bits // 2, (max_bits + 1) // 2
    visits = _variations(crowded, _flips(whole, near), "point").withColumn("host", F.col("rep"))
    if far > near:  # an odd distance: one side is a step further from the point than the other
        visits = visits.unionByName(_variations(crowded, _flips(whole, far, far), "point").withColumn("host", F.lit(None).cast("long")))
    hosts = visits.groupBy("point").agg(F.min("host").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1 and b is not null")
    met = visits.join(hosts, "point").where("rep <> b").select(F.col("rep").alias("a"), "b")
    return pairs.unionByName(met).distinct()


def simhash_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint, component_id).

    ``component_id`` is the smallest id reachable over links of fingerprints
    that differ in at most ``max_bits`` bits. Null, empty and blank texts have
    fingerprint 0 and link like any other. Rows without an id take part only
    by belonging to the group of their fingerprint; a group without any id has
    a null component. Repeated rows come out repeated; an empty table gives an
    empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle, seed).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("id").alias("rep")).where("rep is not null").checkpoint()
    # Representatives are unique unless an id repeats with other texts; then both its fingerprints meet in it.
    components = connected_components(near_links(prints, max_bits))
    named = prints.join(components, F.col("rep") == F.col("node"), "left").select(
        F.col("fp").alias("named_fp"), F.coalesce("component", "rep").alias("component_id"))
    return rows.join(named, F.col("fp") == F.col("named_fp"), "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows that are near duplicates of a row with a smaller id; all columns stay.

    Rows without an id are kept only if no row with an id is near.
    """
    groups = simhash_groups(docs, id_col=id_col, **options)
    gone = groups.where(F.col("component_id").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("component_id")))
    gone = gone.select(F.coalesce(id_col, F.lit(None).cast("long")).alias("gone_id")).distinct()
    return docs.join(gone, docs[id_col].cast("long").eqNullSafe(F.col("gone_id")), "left_anti")
