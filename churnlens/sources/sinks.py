"""Writing job outputs: overwrite a table and read it back for the caller.

Reading the written files back cuts the lineage, so later stages and the
caller start from stored data instead of re-running the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    header: bool = True,
) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table with the same column order."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", str(header).lower())
    writer.save(path)
    # With the written schema, partition values keep their type: the text "01" stays "01".
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", str(header).lower())
    stored = reader.load(path)
    return stored.select(*[stored[f"`{name}`"] for name in df.columns])
