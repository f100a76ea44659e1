"""Corpus jobs over the landed tables: ``(spark, root) -> DataFrame``.

Learned scores hold rows back by a checksum of their id, so that their accuracy can be
measured on documents that the model has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm import (contamination, importance_sampling, language_id, licenses, main_text, near_duplicates,
                           piece_tokenizer, quality_neighbours, quality_rules, toxicity, url_rules)
from tallyfeed.sources.tables import table_path

#: URL rules: what each does, its host and its path prefix.
SITE_RULES: tuple[url_rules.Rule, ...] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: The SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def piece_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def held_out(parts: int, part: int) -> Column:
    """True for rows whose id falls into one of several parts by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the least id of its near-duplicate group; ``kept`` marks that document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores by neighbour voting; a third of the documents is held out."""
    documents, out = _table(spark, root, "documents"), held_out(3, 1)
    model = quality_neighbours.train(documents, _table(spark, root, "labels").filter(~out), "quality")
    return quality_neighbours.score_quality(documents, model).select("doc_id", out.alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of quality rules with the verdict of the current policy."""
    return quality_rules.judged(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of the convolutional network; a fifth of the documents is held out."""
    documents, out = _table(spark, root, "documents"), held_out(5, 0)
    model = toxicity.train(documents, _table(spark, root, "labels").filter(~out), "toxic")
    return toxicity.score_toxicity(documents, model).select("doc_id", out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, with a round-trip check."""
    encoded = piece_tokenizer.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), piece_model_path())
    return encoded.select("doc_id", "encoded.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages; a third of the documents is held out."""
    documents, out = _table(spark, root, "documents"), held_out(3, 1)
    model = language_id.train(documents.filter(~out))
    return language_id.predict_languages(documents, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Documents that carry a known licence notice, with the licence."""
    return licenses.license_notices(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which of its items."""
    found = contamination.scan_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the site rules on every page."""
    return url_rules.judge_urls(_table(spark, root, "pages"), SITE_RULES)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A weighted draw of the documents that read most like the benchmark, ranked; the others have no rank."""
    drawn = importance_sampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_articles(_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")
