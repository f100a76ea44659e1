"""Quality scores by votes of the nearest labelled texts.

A text is a vector of hashed term weights: byte trigrams, which carry style (case,
punctuation, markup) as well as words, and a term for every word that repeats the two
before it.  Truncated singular value decomposition of a labelled sample gives a
latent-semantic space of a few dozen dimensions.  The vectors of the sample are broadcast.  Each
stands for all labelled texts that are nearest to it, and has the share of their labels.  Every
document is compared with all vectors by blocked matrix products, and the nearest vote, weighted
by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import balanced_sample, collected_matrix, matrix_columns, per_text, sampled_texts, total
from tallyfeed.operators.joins import broadcast_if_bounded

#: Trigrams are hashed to all places but the last, which counts repeated words.
PLACES = 1 << 12
DIMENSIONS = 48
#: Labelled texts of each class whose vectors are kept, and how many of them vote.
PER_CLASS, VOTERS = 1500, 15
#: Similarities are raised to this power, so that near texts outweigh far ones.
SHARPNESS = 4


@dataclass
class NeighbourModel:
    """Vectors of unit length, the share of label 1 of each and how to get there from term weights.

    ``prior`` is the share of label 1 among all labelled texts.
    """

    term_weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_vectors(texts: ta.Texts) -> np.ndarray:
    """One row for each text: square roots of the shares of its terms."""
    data = texts.data.astype(np.uint32)
    size = max(len(data) - 2, 0)
    gram = data[:size] | (data[1:size + 1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    place = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(8)) % np.uint32(PLACES - 1)
    rows = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    inside = rows[:size] == rows[2:]
    counts = np.bincount(rows[:size][inside] * PLACES + place[inside], minlength=len(texts) * PLACES)
    counts = counts.reshape(len(texts), PLACES).astype(np.float32)
    found = ta.words(texts)
    hashes, owner = found.hashes(), found.rows()
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    # A word stands for several trigrams.
    counts[:, -1] = 6 * np.bincount(owner[2:][again[1:] & again[:-1]], minlength=len(texts))
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(terms: np.ndarray, labels: np.ndarray, prior: float) -> NeighbourModel:
    """Fit the latent space on term vectors and keep their places in it.  Overwrites ``terms``."""
    # Terms that all texts share say little.
    share = (terms > 0).mean(axis=0) if len(terms) else np.zeros(PLACES)
    term_weights = (np.log((1 + len(terms)) / (1 + share * len(terms))) + 0.3).astype(np.float32)
    weighted = np.multiply(terms, term_weights, out=terms)
    # Subspace iteration finds the space of the leading singular vectors.
    axes = np.random.default_rng(7).standard_normal((PLACES, DIMENSIONS), np.float32)
    for _ in range(8):
        axes, _ = np.linalg.qr(weighted.T @ (weighted @ axes))
    return NeighbourModel(term_weights, axes, _unit(weighted @ axes), labels.astype(np.float32), prior)


def train(documents: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS) -> NeighbourModel:
    """Fit a model on texts whose ``label`` (0 or 1) is known by ``doc_id``.

    Vectors come from a bounded, balanced sample, and their labels from all these texts.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label IN (0, 1)")
    prior = known.agg(F.avg("label")).first()[0]
    vectors = per_text(lambda texts: matrix_columns(term_vectors(texts)), "places array<int>, shares array<float>")
    sample = sampled_texts(documents, balanced_sample(known, "label", per_class))
    terms, sampled = collected_matrix(sample.select("doc_id", "label", vectors("text").alias("v")).select("doc_id", "label", "v.*"), PLACES)
    model = fit(terms, np.array(sampled, np.float32), 0.5 if prior is None else prior)
    del terms
    known = broadcast_if_bounded(known.dropna().dropDuplicates(["doc_id"]))
    labelled = documents.select("doc_id", "text").dropna().join(known, "doc_id")
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count_distinct("doc_id").alias("n")).collect()}
    if sum(counts.values()) <= len(sampled):
        return model
    return replace(model, labels=_shares(model, labelled.select("text", "label")))


def _shares(model: NeighbourModel, labelled: DataFrame) -> np.ndarray:
    """The share of label 1 among the texts nearest to each vector, each class counting the same."""
    shared, size = labelled.sparkSession.sparkContext.broadcast(model), len(model.vectors)

    def nearest(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(2 * size)
        with np.errstate(over="ignore"):
            for batch in batches:
                for texts in ta.slices(batch["text"]):
                    labels = batch["label"].slice(texts.first, len(texts)).to_numpy()
                    near = similarities(term_vectors(texts), shared.value).argmax(axis=1)
                    found += np.bincount(labels * size + near, minlength=2 * size)
        return found

    by_class = total(labelled, nearest).reshape(2, size)
    by_class /= np.maximum(by_class.sum(axis=1, keepdims=True), 1)
    every = by_class.sum(axis=0)
    # A vector that is nearest to no text, such as a later copy of another, keeps its own label.
    return np.where(every > 0, by_class[1] / np.where(every > 0, every, 1), model.labels).astype(np.float32)


def similarities(terms: np.ndarray, model: NeighbourModel) -> np.ndarray:
    """Cosine similarities of rows of term weights to all vectors of the model."""
    return _unit((terms * model.term_weights) @ model.axes) @ model.vectors.T


def vote(terms: np.ndarray, model: NeighbourModel) -> np.ndarray:
    """Scores from 0 to 1 for rows of term weights."""
    near = np.maximum(similarities(terms, model), 0)
    voters = min(VOTERS, near.shape[1])
    if not voters:
        return np.full(len(terms), model.prior)
    nearest = np.argpartition(-near, voters - 1, axis=1)[:, :voters]
    weights = np.take_along_axis(near, nearest, axis=1).astype(np.float64) ** SHARPNESS
    total = weights.sum(axis=1)
    votes = (weights * model.labels[nearest]).sum(axis=1)
    return np.where(total > 0, votes / np.maximum(total, 1e-12), model.prior)


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    Only ``text`` is used.  Null texts, and those too short for a term, get the share of label 1
    among the labelled texts; so does every text if no labels were known.
    """
    return documents.select("doc_id", quality_score(documents, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def quality_score(documents: DataFrame, model: NeighbourModel, text: str = "text"):
    """The score as a column."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return per_text(lambda texts: [vote(term_vectors(texts), shared.value)], "score double")(text)["score"]
