"""A pipeline that turns crawled documents into token ids for training.

Each stage takes what the one before it kept.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm import contamination, near_duplicates, piece_tokenizer, quality_neighbours, toxicity
from tallyfeed.llm.jobs import piece_model_path
from tallyfeed.llm.work import saved
from tallyfeed.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity network rejects."""
    model = toxicity.train(docs, spark.read.parquet(table_path(sf_dir, "labels")), "toxic")
    return docs.filter(toxicity.toxicity_score(docs, model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours vote down."""
    model = quality_neighbours.train(docs, spark.read.parquet(table_path(sf_dir, "labels")), "quality")
    return docs.filter(quality_neighbours.quality_score(docs, model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, linked from a similarity of 0.8."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return contamination.without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens``, ``tokens``, ``round_trip``."""
    encoded = piece_tokenizer.encode_documents(docs.select("doc_id", "text"), piece_model_path())
    return encoded.select("doc_id", F.col("encoded.*"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    # Fail now, not after hours of work, if the last stage has no model.
    piece_model_path()
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
