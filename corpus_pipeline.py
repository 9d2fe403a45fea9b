"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All stages but the
last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, mixing, queries, simhash, toxicity
from churnlens.session import output_path
from churnlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, calls clean."""
    labels = read_table(spark, data_dir, "labels").where("toxic is not null").select(F.col("doc_id").alias("label_id"), "toxic")
    labelled = docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("label_id"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group whose fingerprints differ in at most two bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources, weighing 5, 2, 1 in turn, takes them."""
    return mixing.apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return queries.packed_digest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each stage's result stays under the output folder."""
    docs, folder = read_table(spark, data_dir, "documents"), output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
