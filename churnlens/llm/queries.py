"""Corpus jobs over a data folder, one function (spark, data_dir) -> DataFrame each."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    chat, exact_dedup, html_text, language, licenses, mixing, packing, resampling, sharding, simhash, toxicity, vectors,
)
from churnlens.session import output_path
from churnlens.sources.tables import read_table


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document when its sources weigh 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes.

    The slot map is stored per data folder. The next run finds it there and moves
    only the slots that new sizes demand.
    """
    folder = output_path(spark, "slot_maps", re.sub(r"\W+", "_", data_dir))
    current = sharding.load_map(spark, folder)
    placed, slot_map = sharding.shard_documents(read_table(spark, data_dir, "documents"), 24, current=current)
    if current is None or slot_map.shards != current.shards:
        sharding.save_map(spark, slot_map, folder)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def simhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most two bits."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    taught = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(taught, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_word"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, related documents together.

    The vocabulary is the file byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    return packed_digest(read_table(spark, data_dir, "documents"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """The pieces of the packed documents with a checksum of their ids."""
    pieces = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out).select("text", "lang"))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all conversations that aren't the beginning of a longer one."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of the same label that are linked at cosine 0.98 or more."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"), least=0.98)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes; the score is the share of its words that do so."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    phrases = F.filter("places", lambda p: p["name"] == "phrase")
    labels = [F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",") for places in (phrases, F.col("places"))]
    starts = F.transform(phrases, lambda p: p["first"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"), F.coalesce(F.try_divide("covered", "n_words"), F.lit(0.0)).alias("score"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents with at least 20 words, drawn for their likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
