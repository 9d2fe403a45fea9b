"""Exact deduplication by sorting the content.

Rows are range-partitioned on (normalised text, id) with splitters that Spark
samples, and sorted externally inside each range, so equal texts lie next to
each other and a text shared by very many rows spreads over several ranges.
One pass over the sorted rows compares every text in full with its neighbour.
Only runs at the edges of a range can go on in the next one; they are at most
two per range and are put together in a small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.session import checkpoint_dir

SPLITTER_LETTERS = 64
_RUN_FIELDS = T.StructType([
    T.StructField("first", T.BooleanType()), T.StructField("edge", T.BooleanType()),
    T.StructField("run_keep", T.LongType()), T.StructField("run_size", T.LongType()),
])


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in one sorted range: per row its run's first id, length and place."""
    done: list[pa.RecordBatch] = []  # rows of the open run, without their text
    size, last_text, keep, first_run = 0, None, None, True

    def close(edge: bool) -> Iterator[pa.RecordBatch]:
        at_start = True
        for rest in done:
            n = rest.num_rows
            starts = np.zeros(n, bool)
            starts[0], at_start = at_start, False
            columns = [pa.array(starts), pa.array([edge] * n), pa.array([keep] * n, pa.int64()), pa.array([size] * n, pa.int64())]
            yield pa.RecordBatch.from_arrays(rest.columns + columns, names=[*rest.schema.names, "first", "edge", "run_keep", "run_size"])

    for batch in batches:
        if not batch.num_rows:
            continue
        text, rest = batch.column(0), batch.drop_columns(["norm"])
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        new[0] = last_text is None or text[0].as_py() != last_text
        starts = np.flatnonzero(new)
        cut = int(starts[0]) if len(starts) else batch.num_rows
        if cut:  # the open run goes on
            done.append(rest.slice(0, cut))
            size += cut
        if len(starts):
            if done:
                yield from close(first_run)
                first_run = False
            ends = np.append(starts[1:], batch.num_rows)
            inner, tail = int(starts[-1]), rest.slice(int(starts[-1]))
            if len(starts) > 1:  # runs that begin and end in this batch; the range's first run is an edge
                sizes = (ends - starts)[:-1]
                row_ids = rest.column("id").take(pa.array(np.repeat(starts[:-1], sizes)))
                edge = np.zeros(inner - cut, bool)
                if first_run:
                    edge[: sizes[0]], first_run = True, False
                yield pa.RecordBatch.from_arrays(
                    rest.slice(cut, inner - cut).columns
                    + [pa.array(new[cut:inner]), pa.array(edge), row_ids, pa.array(np.repeat(sizes, sizes).astype("int64"))],
                    names=[*rest.schema.names, "first", "edge", "run_keep", "run_size"],
                )
            done, size, keep = [tail], tail.num_rows, tail.column("id")[0].as_py()
        last_text = text[len(text) - 1].as_py()
    if done:
        yield from close(True)


def _sorted_runs(rows: DataFrame, keep: str) -> DataFrame:
    """``rows(norm, id, ...)`` without norm, with their run; fixed by a checkpoint."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    spark = rows.sparkSession
    checkpoint_dir(spark)
    # Splitters go through the driver, so they hold the first letters and a hash of the text, not all of it.
    front = [F.substring("norm", 1, SPLITTER_LETTERS), F.xxhash64("norm")]
    last = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, *front, last).sortWithinPartitions(*front, "norm", last)
    ordered = ordered.select(*rows.columns, F.sha2("norm", 256).alias("digest"), F.spark_partition_id().alias("part"))
    fields = [f for f in ordered.schema if f.name != "norm"]
    runs = ordered.mapInArrow(_runs, T.StructType(fields + _RUN_FIELDS.fields)).checkpoint()
    # Runs that touch the edge of a range: at most two per range, so small enough to broadcast.
    edges = (
        runs.where("edge and first").groupBy("digest")
        .agg(F.min("part").alias("whole_part"), F.min_by("run_keep", "part").alias("whole_keep"),
             F.sum("run_size").alias("whole_size"))
    )
    whole = runs.join(F.broadcast(edges), "digest", "left")
    return whole.select(
        *[c for c in rows.columns if c != "norm"], "digest",
        F.when(F.col("edge"), F.col("whole_keep")).otherwise(F.col("run_keep")).alias("keep_id"),
        F.when(F.col("edge"), F.col("whole_size")).otherwise(F.col("run_size")).alias("group_size"),
        (F.col("first") & (~F.col("edge") | (F.col("part") == F.col("whole_part")))).alias("kept"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; null text counts as
    empty. Of equal texts the row with the smallest (or largest) id stays; null
    ids stay only where no other id has the text. Of repeated rows with the
    same id one is kept. An empty table gives an empty result; other columns
    of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(lower_ascii(docs[text_col]).alias("norm"), docs[id_col].cast("long").alias("id"))
    return _sorted_runs(rows, keep).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    rows = docs.select(
        lower_ascii(docs[text_col]).alias("norm"), docs[id_col].cast("long").alias("id"),
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(docs.columns)]).alias("document"),
    )
    return _sorted_runs(rows, keep).where("kept").select(
        *[F.col(f"document.c{i}").alias(c) for i, c in enumerate(docs.columns)]
    )
