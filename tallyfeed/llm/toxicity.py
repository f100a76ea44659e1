"""Toxicity scores from a small convolutional network.

Words are looked up in two tables of embeddings, one by a hash of the word and one by a hash
of its first bytes, so that inflected forms share what is learned.  Filters over one, two and
three words run along the text, the largest response of each filter stays, and a logistic
layer turns them into a value.  The network starts on a bounded sample.  Then all labelled texts
are dealt out to shards: each trains a copy of the network on its texts, and the copies are averaged.

How far values spread differs between languages, so each language has a threshold, set on
all labelled texts that the network was not trained on, a quarter of them.  The language is guessed from the text by string
kernels.  Scores are shifted so that the threshold lies at 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.llm import language_id
from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.contamination import SEPARATORS
from tallyfeed.llm.work import balanced_sample, list_array, per_text, sampled_texts, saved, total
from tallyfeed.operators.joins import broadcast_if_bounded

WORD_PLACES, STEM_PLACES, STEM_BYTES = 1 << 17, 1 << 16, 5
#: Embedding size in each table, filter widths in words and filters of each width.
SIZE, WIDTHS, FILTERS = 6, (1, 2, 3), 8
#: Labelled texts of each class that training starts on.
PER_CLASS = 2000
#: Words of each class that the start holds in memory.  The longest texts of a larger sample come later.
MOST_WORDS = 8 << 20
#: Texts of a shard, about.
SHARD_TEXTS = 5000
EPOCHS, BATCH, RATE = 12, 32, 0.02
#: Words and stems of fewer training texts count as unknown: their embedding is zero.
LEAST_TEXTS = 3
#: A language needs so many calibration texts of each class for a threshold of its own.
LEAST_CALIBRATION = 8


@dataclass
class ToxicityModel:
    """Embedding tables, filters by width, the logistic layer and thresholds by language."""

    words: np.ndarray
    stems: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: language_id.LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0

    def parts(self) -> list[np.ndarray]:
        return [*self.filters, *self.biases, self.weights]


def word_places(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all words in both tables, and the bounds of each text."""
    found = ta.words(texts.lower(), SEPARATORS)
    word = found.hashes()
    found.ends = np.minimum(found.ends, found.starts + STEM_BYTES)
    stem = found.hashes()
    return ((word >> np.uint64(40)) % np.uint64(WORD_PLACES)).astype(np.int32), \
        ((stem >> np.uint64(40)) % np.uint64(STEM_PLACES)).astype(np.int32), found.bounds


def _new_model() -> ToxicityModel:
    rng = np.random.default_rng(11)
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return ToxicityModel(
        draw(WORD_PLACES, SIZE, scale=0.02), draw(STEM_PLACES, SIZE, scale=0.02),
        [draw(width, 2 * SIZE, FILTERS, scale=0.3) for width in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], draw(len(WIDTHS) * FILTERS, scale=0.3), 0.0)


def pooled(model: ToxicityModel, inputs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The largest response of each filter in each text; 0 where none is positive.

    ``inputs`` has a row for each word.  A text shorter than a filter has no response of it.
    """
    texts, out = len(bounds) - 1, []
    for filters, bias in zip(model.filters, model.biases):
        width = len(filters)
        counts = np.maximum(np.diff(bounds) - width + 1, 0)
        best = np.zeros((texts, FILTERS), np.float32)
        if counts.any():
            size = len(inputs) - width + 1
            response = sum(inputs[i:i + size] @ filters[i] for i in range(width)) + bias
            # Windows that reach into the next text never win.
            for i in range(1, width):
                over = bounds[1:-1] - i
                response[over[(over >= 0) & (over < size)]] = 0
            full = np.flatnonzero(counts)
            best[full] = np.maximum(np.maximum.reduceat(response, bounds[:-1][full]), 0)
        out.append(best)
    return np.concatenate(out, axis=1)


def _inputs(model: ToxicityModel, word: np.ndarray, stem: np.ndarray) -> np.ndarray:
    return np.concatenate([model.words[word], model.stems[stem]], axis=1)


def logits(model: ToxicityModel, texts: ta.Texts) -> np.ndarray:
    word, stem, bounds = word_places(texts)
    return pooled(model, _inputs(model, word, stem), bounds) @ model.weights + model.bias


def _step(model: ToxicityModel, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, moments: list,
          weights: np.ndarray | float = 1.0) -> None:
    """One step of Adagrad on a batch.  Only the winning window of each filter has a gradient."""
    word, stem = (np.concatenate([x[i] for x in texts]) for i in (0, 1))
    bounds = np.concatenate([[0], np.cumsum([len(x[0]) for x in texts])])
    inputs = _inputs(model, word, stem)
    best = pooled(model, inputs, bounds)
    error = (1 / (1 + np.exp(-(best @ model.weights + model.bias))) - labels).astype(np.float32) / len(texts)
    error = (error * weights).astype(np.float32)
    to_best = np.where(best > 0, error[:, None] * model.weights, 0)
    grads = [np.zeros_like(x) for x in model.parts()]
    grads[-1] = best.T @ error
    touched, slopes = [], []
    for k, filters in enumerate(model.filters):
        width, flow = len(filters), to_best[:, k * FILTERS:(k + 1) * FILTERS]
        for row in np.flatnonzero(flow.any(axis=1)):
            own = inputs[bounds[row]:bounds[row + 1]]
            size = len(own) - width + 1
            at = sum(own[i:i + size] @ filters[i] for i in range(width)).argmax(axis=0)
            for i in range(width):
                grads[k][i] += own[at + i].T * flow[row]
                touched.append(bounds[row] + at + i)
                slopes.append(flow[row][:, None] * filters[i].T)
        grads[len(WIDTHS) + k] = flow.sum(axis=0)
    for value, grad, moment in zip(model.parts(), grads, moments):
        moment += grad * grad
        value -= RATE * grad / (np.sqrt(moment) + 1e-6)
    model.bias -= RATE * float(error.sum())
    if touched:
        at, slope = np.concatenate(touched), np.concatenate(slopes)
        for table, place, columns, moment in ((model.words, word[at], slice(0, SIZE), moments[-2]),
                                              (model.stems, stem[at], slice(SIZE, None), moments[-1])):
            rows, inverse = np.unique(place, return_inverse=True)
            total = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(total, inverse, slope[:, columns])
            moment[rows] += (total * total).mean(axis=1)
            table[rows] -= 2 * RATE * total / (np.sqrt(moment[rows]) + 1e-6)[:, None]
            table[0] = 0


def _known_only(texts: list[tuple[np.ndarray, np.ndarray]], table: int, places: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Places of one table with rare ones set to 0, and flags of those that are rare."""
    counts = np.bincount(np.concatenate([np.unique(x[table]) for x in texts]), minlength=places)
    rare = counts < LEAST_TEXTS
    rare[0] = True
    return [np.where(rare[x[table]], 0, x[table]) for x in texts], rare


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[ToxicityModel, list[np.ndarray]]:
    """Train a network on the word places of texts and their labels (0 or 1).

    Also returns the sums of squared gradients, with which training can go on.
    """
    model, rng = _new_model(), np.random.default_rng(5)
    moments = [np.zeros_like(x) for x in model.parts()] + [np.zeros(WORD_PLACES, np.float32), np.zeros(STEM_PLACES, np.float32)]
    groups = [np.flatnonzero(labels == value) for value in (0, 1)]
    if not len(texts) or not all(map(len, groups)):
        model.weights[:], model.bias = 0, 4.0 * (float(labels.mean()) - 0.5) if len(labels) else -2.0
        return model, moments
    words, rare_words = _known_only(texts, 0, WORD_PLACES)
    stems, rare_stems = _known_only(texts, 1, STEM_PLACES)
    texts = list(zip(words, stems))
    model.words[rare_words] = model.stems[rare_stems] = 0
    for _ in range(EPOCHS):
        # Both classes in equal numbers, whichever is rarer.
        size = max(map(len, groups))
        order = np.stack([rng.permutation(np.resize(rng.permutation(group), size)) for group in groups], axis=1).ravel()
        for start in range(0, len(order), BATCH):
            batch = order[start:start + BATCH]
            _step(model, [texts[i] for i in batch], labels[batch].astype(np.float32), moments)
    return model, moments


def _shard_sums(model: ToxicityModel, moments: list[np.ndarray], weights: np.ndarray,
                batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
    """Train a copy of the model on ``text`` and ``label`` of a shard; its parameters, ready to be added up.

    Parameters of the layers are multiplied by the shard's number of texts, and an embedding by the number
    of texts that have the word.  These numbers come last.
    """
    model = replace(model, words=model.words.copy(), stems=model.stems.copy(), filters=[x.copy() for x in model.filters],
                    biases=[x.copy() for x in model.biases], weights=model.weights.copy())
    moments = [x.copy() for x in moments]
    uses, n = [np.zeros(WORD_PLACES), np.zeros(STEM_PLACES)], 0
    with np.errstate(over="ignore"):
        for batch in batches:
            for texts in ta.slices(batch["text"]):
                labels = batch["label"].slice(texts.first, len(texts)).to_numpy()
                word, stem, bounds = word_places(texts)
                own = [(word[i:j], stem[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
                for table, used in enumerate(uses):
                    used += np.bincount(np.concatenate([np.unique(x[table]) for x in own]), minlength=len(used))
                for start in range(0, len(own), BATCH):
                    some = labels[start:start + BATCH]
                    _step(model, own[start:start + BATCH], some.astype(np.float32), moments, weights[some])
                n += len(own)
    if not n:
        return None
    layers = np.concatenate([*(x.ravel() for x in model.parts()), [model.bias]]).astype(np.float64)
    return np.concatenate([layers * n, (model.words * uses[0][:, None]).ravel(), (model.stems * uses[1][:, None]).ravel(),
                           *uses, [n]])


def _averaged(model: ToxicityModel, sums: np.ndarray) -> ToxicityModel:
    """The model with the parameters that the sums of all shards give."""
    shapes = [x.shape for x in model.parts()]
    ends = np.cumsum([*(int(np.prod(x)) for x in shapes), 1, WORD_PLACES * SIZE, STEM_PLACES * SIZE, WORD_PLACES, STEM_PLACES])
    *parts, bias, words, stems, word_uses, stem_uses, n = np.split(sums, ends)
    parts = [(x / n).astype(np.float32).reshape(shape) for x, shape in zip(parts, shapes)]
    tables = [np.where(uses >= LEAST_TEXTS, table.reshape(-1, SIZE).T / np.maximum(uses, 1), 0).T.astype(np.float32)
              for table, uses in ((words, word_uses), (stems, stem_uses))]
    return replace(model, words=tables[0], stems=tables[1], filters=parts[:len(WIDTHS)], biases=parts[len(WIDTHS):-1],
                   weights=parts[-1], bias=float(bias[0] / n[0]))


def best_threshold(values: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The middle of the widest gap among the cuts with the fewest errors, each class counting the same.

    ``counts`` tells how many texts a value and label stand for, if not one.
    """
    counts = np.ones(len(values)) if counts is None else counts
    values, place = np.unique(values, return_inverse=True)
    below = [np.concatenate([[0], np.cumsum(np.bincount(place, counts * (labels == y), len(values)))]) for y in (0, 1)]
    edges = np.concatenate([[values[0] - 2], values, [values[-1] + 2]])
    errors = below[1] / max(below[1][-1], 1) + 1 - below[0] / max(below[0][-1], 1)
    cuts = np.flatnonzero(errors <= errors.min() + 1e-9)
    cut = cuts[np.argmax(edges[cuts + 1] - edges[cuts])]
    return float((edges[cut] + edges[cut + 1]) / 2)


def _set_thresholds(model: ToxicityModel, values: np.ndarray, labels: np.ndarray, spoken: np.ndarray,
                    counts: np.ndarray) -> None:
    """Set the common threshold, and those of languages with enough texts of both classes."""
    if len(set(labels.tolist())) == 2:
        model.threshold = best_threshold(values, labels, counts)
    for i, name in enumerate(model.languages.languages):
        own = spoken == i
        if min(counts[own & (labels == y)].sum() for y in (0, 1)) >= LEAST_CALIBRATION:
            model.thresholds[name] = best_threshold(values[own], labels[own], counts[own])


def shortest_texts(rows: DataFrame, most_words: int) -> DataFrame:
    """The shortest texts of each class that have at most ``most_words`` words together."""
    sizes = rows.select("doc_id", "label", F.size("word").cast("long").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("label").orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(sizes.withColumn("upto", upto).filter(F.col("upto") <= most_words).select("doc_id"), "doc_id", "left_semi")


def train(documents: DataFrame, labels: DataFrame, label: str, per_class: int = PER_CLASS) -> ToxicityModel:
    """Fit and calibrate a model on texts whose ``label`` (0 or 1) is known by ``doc_id``.

    ``lang`` of these rows teaches the language guess and is used nowhere else.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label IN (0, 1)")
    sample = balanced_sample(known, "label", per_class)
    known = broadcast_if_bounded(known.dropna().dropDuplicates(["doc_id"]))
    languages = language_id.train(documents.join(known, "doc_id", "left_semi"))

    def features(texts: ta.Texts) -> list:
        word, stem, bounds = word_places(texts)
        return [list_array(word, bounds), list_array(stem, bounds), _spoken(texts, languages)]

    found = per_text(features, "word array<int>, stem array<int>, language bigint")
    rows = saved(sampled_texts(documents, sample).select("doc_id", "label", found("text").alias("f"))
                 .select("doc_id", "label", "f.*"), "training-words")
    rows = shortest_texts(rows, MOST_WORDS).toArrow().sort_by("doc_id")
    texts = [(np.asarray(w.values), np.asarray(s.values)) for w, s in zip(rows["word"], rows["stem"])]
    wanted, spoken = np.array(rows["label"].to_pylist(), np.int64), np.array(rows["language"].to_pylist(), np.int64)
    held = np.zeros(len(texts), bool)
    for value in (0, 1):
        held[np.flatnonzero(wanted == value)[::4]] = True
    model, moments = fit([x for x, out in zip(texts, held) if not out], wanted[~held])
    model.languages = languages
    values = np.array([
        pooled(model, _inputs(model, *texts[i]), np.array([0, len(texts[i][0])]))[0] @ model.weights + model.bias
        for i in np.flatnonzero(held)])
    _set_thresholds(model, values, wanted[held], spoken[held], np.ones(len(values)))
    labelled = documents.select("doc_id", "text").dropna().join(known, "doc_id")
    counts = {r.label: r.n for r in labelled.groupBy("label").agg(F.count_distinct("doc_id").alias("n")).collect()}
    if len(counts) < 2 or sum(counts.values()) <= len(texts):
        return model
    # What the start has trained on must not set thresholds.
    started = documents.sparkSession.createDataFrame(pa.table({"doc_id": rows["doc_id"], "held": held}))
    labelled = labelled.join(F.broadcast(started), "doc_id", "left").withColumn(
        "held", F.coalesce("held", F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0))
    return _calibrated(_trained_on_all(model, moments, labelled.filter("NOT held"), counts), labelled.filter("held"))


def _trained_on_all(model: ToxicityModel, moments: list[np.ndarray], labelled: DataFrame, counts: dict[int, int]) -> ToxicityModel:
    """Go on training with every text, in shards, and average what they learn."""
    n = sum(counts.values())
    # Both classes weigh the same, whichever is rarer.
    weights = np.array([n / (2 * counts[y]) for y in (0, 1)])
    shared = labelled.sparkSession.sparkContext.broadcast((model, moments))
    # Shards and their order follow from the ids, so that repeated tasks learn the same.
    shards = labelled.select("doc_id", "text", "label").repartition(-(-n // SHARD_TEXTS), "doc_id").sortWithinPartitions(
        F.xxhash64("doc_id"))
    return _averaged(model, total(shards, lambda batches: _shard_sums(*shared.value, weights, batches)))


def _calibrated(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Set the thresholds on all given texts, by counts of their values to three decimals."""
    model = replace(model, thresholds={})
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    value = per_text(lambda texts: [np.round(logits(shared.value, texts).astype(np.float64), 3),
                                    _spoken(texts, shared.value.languages)], "value double, language bigint")
    rows = labelled.select("label", value("text").alias("v")).groupBy("label", "v.value", "v.language").count().toArrow()
    _set_thresholds(model, *(rows[name].to_numpy() for name in ("value", "label", "language", "count")))
    return model


def _spoken(texts: ta.Texts, languages: language_id.LanguageModel) -> np.ndarray:
    """The number of each text's likeliest language; -1 if none is known."""
    return language_id.identify(texts, languages)[0] if languages.languages else np.full(len(texts), -1)


def scores(texts: ta.Texts, model: ToxicityModel) -> np.ndarray:
    """Calibrated scores from 0 to 1."""
    limits = np.full(len(texts), model.threshold)
    if model.languages is not None and model.languages.languages and model.thresholds:
        by_language = np.array([model.thresholds.get(x, model.threshold) for x in model.languages.languages])
        limits = by_language[language_id.identify(texts, model.languages)[0]]
    return 1 / (1 + np.exp(np.clip(limits - logits(model, texts), -50, 50)))


def toxicity_score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score as a column.  Null and empty texts are scored as texts without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return per_text(lambda texts: [scores(texts, shared.value).astype(np.float64)], "score double")(text)["score"]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5)."""
    return documents.select("doc_id", toxicity_score(documents, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
