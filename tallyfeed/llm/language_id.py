"""Language identification with string kernels.

Two texts are as alike as the share of byte n-grams, of one to four bytes, that occur in
both: the blended-spectrum presence kernel, normalised to 1 for equal sets.  A long text is
cut into blocks, since the n-grams of a whole one would fill all places, and counts as the mean
of its blocks; so its value is the mean of theirs.  A Nyström
approximation stands every text by its kernel values against a few hundred landmark texts,
and a one-versus-rest kernel ridge regression on top gives each language a value.  Both are
folded into two matrices, so a batch is scored by two matrix products.

Only the landmarks are picked from a sample.  The regression needs no more than sums over texts,
which Spark adds up over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import balanced_sample, collected_matrix, matrix_columns, per_text, sampled_texts, total

LONGEST = 4
#: N-grams are hashed to so many places.
PLACES = 1 << 12
#: Bytes in a block of a longer text, at most, and blocks that are held at a time.
BLOCK_BYTES, BLOCKS = 1 << 10, 1 << 9
#: Texts of each language that landmarks are picked from, and the number of landmarks.
PER_LANGUAGE, LANDMARKS = 400, 256
RIDGE = 1e-3
UNDETERMINED = "und"

_LETTER = ta.byte_table([*range(97, 123), *range(128, 256)])


@dataclass
class LanguageModel:
    """Landmarks as columns, and what each adds to each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: ta.Texts) -> np.ndarray:
    """One row for each text: the mean of its blocks, by their sizes.

    A block has equal values at the places of its n-grams, scaled to unit length.  An n-gram
    belongs to the block that it starts in.
    A to Z count as lower case, and all ASCII characters but letters as a space.
    """
    data = texts.lower().data
    data = np.where(_LETTER[data], data, 32).astype(np.uint32)
    sizes = np.diff(texts.bounds)
    counts = -(-sizes // BLOCK_BYTES)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    edges = np.append(texts.bounds[owner] + number * sizes[owner] // counts[owner], len(data))
    mean = np.zeros((len(texts), PLACES), np.float32)
    for start in range(0, len(owner), BLOCKS):
        own, ends = owner[start:start + BLOCKS], edges[start:start + BLOCKS + 1]
        lengths = np.diff(ends)
        rows = np.repeat(np.arange(len(own)), lengths)
        left = np.repeat(texts.bounds[own + 1], lengths) - np.arange(ends[0], ends[-1])
        part = data[ends[0]:ends[-1] + LONGEST - 1]
        seen = np.zeros((len(own), PLACES), np.float32)
        gram = np.zeros(len(part), np.uint32)
        for n in range(1, LONGEST + 1):
            size = max(len(part) - n + 1, 0)
            gram = (gram[:size] << np.uint32(8)) | part[n - 1:]
            inside = np.flatnonzero(left[:size] >= n)
            place = ((gram[inside] ^ np.uint32(n * 0x3D4D51CB)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
            seen[rows[inside], place] = 1
        seen *= (lengths / sizes[own] / np.sqrt(seen.sum(axis=1))).astype(np.float32)[:, None]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        mean[own[first]] += np.add.reduceat(seen, first, axis=0)
    return mean


def _has_letter(texts: ta.Texts) -> np.ndarray:
    """True for texts with a letter of any script."""
    ascii_letters = texts.count(_LETTER[texts.lower().data] & (texts.data < 128)) > 0
    for row in np.flatnonzero(~ascii_letters):
        text = texts.data[texts.bounds[row]:texts.bounds[row + 1]].tobytes().decode()
        ascii_letters[row] = any(character.isalpha() for character in text)
    return ascii_letters


def _space(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Landmarks as columns, and what turns kernel values against them into features."""
    picked = np.random.default_rng(7).permutation(len(vectors))[:LANDMARKS]
    landmarks = vectors[picked].T.copy()
    values, axes = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    strong = values > 1e-4
    return landmarks, axes[:, strong] / np.sqrt(values[strong])


def _products(features: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums that the regression needs: features by features, then features by languages.

    Every language weighs the same, however many texts it has.
    """
    weight = (1 / counts)[wanted.argmax(axis=1)][:, None]
    return np.concatenate([features.T @ (weight * features), features.T @ (weight * wanted)], axis=1)


def _solved(names: list[str], landmarks: np.ndarray, to_features: np.ndarray, products: np.ndarray) -> LanguageModel:
    size = to_features.shape[1]
    weights = to_features @ np.linalg.solve(products[:, :size] + RIDGE * np.eye(size), products[:, size:])
    return LanguageModel(names, landmarks, weights.astype(np.float32))


def _one_hot(languages: list[str], names: list[str]) -> np.ndarray:
    return (np.array(languages)[:, None] == np.array(names)).astype(np.float64)


def fit(vectors: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit a model on presence vectors and their languages."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((PLACES, 0), np.float32), np.zeros((0, 0), np.float32))
    landmarks, to_features = _space(vectors)
    wanted = _one_hot(languages, names)
    return _solved(names, landmarks, to_features,
                   _products((vectors @ landmarks) @ to_features, wanted, wanted.sum(axis=0)))


def train(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of all documents that have both.

    Landmarks come from a bounded, balanced sample.
    """
    sample = balanced_sample(documents.select("doc_id", "lang"), "lang", per_language)
    vectors = per_text(lambda texts: matrix_columns(presence(texts)), "places array<int>, shares array<float>")
    seen, languages = collected_matrix(sampled_texts(documents, sample).select(
        "doc_id", F.col("lang").alias("label"), vectors("text").alias("v")).select("doc_id", "label", "v.*"), PLACES)
    known = documents.select("doc_id", "text", "lang").dropna()
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count_distinct("doc_id").alias("n")).collect()}
    if sum(counts.values()) <= len(seen):
        return fit(seen, languages)
    names = sorted(counts)
    landmarks, to_features = _space(seen)
    del seen
    sizes = np.array([counts[name] for name in names], np.float64)
    shared = documents.sparkSession.sparkContext.broadcast((landmarks, to_features))

    def products(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        found, (marks, axes) = None, shared.value
        with np.errstate(over="ignore"):
            for batch in batches:
                for texts in ta.slices(batch["text"]):
                    wanted = _one_hot(batch["lang"].slice(texts.first, len(texts)).to_pylist(), names)
                    own = _products((presence(texts) @ marks) @ axes, wanted, sizes)
                    found = own if found is None else found + own
        return found

    return _solved(names, landmarks, to_features,
                   total(known.select("text", "lang"), products).reshape(to_features.shape[1], -1))


def identify(texts: ta.Texts, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The number of the likeliest language of each text, and its value from 0 to 1."""
    values = (presence(texts) @ model.landmarks) @ model.weights
    best = values.argmax(axis=1)
    return best, np.clip(values[np.arange(len(best)), best], 0, 1).astype(np.float64)


def _predict(texts: ta.Texts, model: LanguageModel) -> list:
    known = _has_letter(texts) if model.languages else np.zeros(len(texts), bool)
    if not known.any():
        return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
    best, score = identify(texts, model)
    names = np.array([*model.languages, UNDETERMINED])
    return [pa.array(names[np.where(known, best, -1)].tolist()), np.where(known, score, 0.0)]


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score``.

    Null texts, and texts without a letter, are ``und`` with score 0; so is every text if the
    model was fitted on nothing.  Only ``text`` is used.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    predicted = per_text(lambda texts: _predict(texts, shared.value), "lang_pred string, score double")
    return documents.select("doc_id", predicted("text").alias("p")).select("doc_id", "p.*")
