"""Prepare a training corpus from raw documents: filter, deduplicate, mix and encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir), works
on all documents that the one before it kept, and returns a DataFrame with the
columns of ``docs``; the last returns the encoded corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, lines, mixing, near_texts, quality
from tarmac.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the classifier, learned from the labelled ones, rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = quality.score_quality(docs, model, score_column="_quality")
    return scored.where(F.col("_quality") >= quality.ACCEPTED_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that match an earlier line of the corpus; documents stay."""
    cleaned = lines.remove_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(cleaned.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without words."""
    groups = near_texts.link_near_duplicates(docs)
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("_dropped_id")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped_id"), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their target weights."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, checked by decoding them again.

    The tokenizer file is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), path, decoded_column="decoded")
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
