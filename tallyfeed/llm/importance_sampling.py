"""Draws documents that read like a target corpus, by importance resampling on hashed n-grams.

All runs of one to three words count into a fixed number of buckets, once for the raw
documents and once for the target texts.  A bucket's gain is the log ratio of its shares in
the two; a document's weight is the sum of the gains of its n-grams.  Gumbel noise, derived
from a hash of the id, turns the top scores into a weighted draw without replacement that
every run repeats.

The draw never sorts the corpus.  The scores are saved once, and count jobs over them narrow
down the cutoff, first among the scores, then among the ids that tie on it.  Only the drawn
rows are partitioned by range and ranked.

Null, empty and wordless texts have no n-grams and weight 0; they get a row but are too short
to be drawn.  A null id counts as an empty one and loses ties.  Repeated rows are drawn one by
one.  An empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.contamination import SEPARATORS
from tallyfeed.llm.work import per_text, saved

BUCKETS = 10_000
LONGEST_RUN = 3
# Words longer than this many bytes get their checksum one at a time.
LONG_WORD = 32
# Thresholds that one count job tries: each job narrows the cutoff to a sixteenth.
TRIES = 15
# monotonically_increasing_id holds the partition above this many bits and the row below.
_ROW_BITS = 33


def _byte_changes() -> np.ndarray:
    """What each byte does to the register of the reflected CRC-32 polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _byte_changes()


def extend_checksums(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 checksums carried on over one more span of ``data`` each."""
    order = np.argsort(starts - ends, kind="stable")
    state, at, lengths = ~sums[order], starts[order], (ends - starts)[order]
    n_long = int(np.count_nonzero(lengths > LONG_WORD))
    for i in range(n_long):
        state[i] = ~np.uint32(zlib.crc32(data[at[i]:at[i] + lengths[i]].tobytes(), int(~state[i])))
    # The other spans advance together, one byte at a time; the longest come first.
    for k in range(int(lengths[n_long]) if n_long < len(at) else 0):
        n = int(np.searchsorted(-lengths, -k))
        part = state[n_long:n]
        state[n_long:n] = _CRC[(part ^ data[at[n_long:n] + k]) & 255] ^ (part >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    return out


def word_runs(texts: ta.Texts, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of one word, of two and so on: their buckets, their rows, and each row's word count."""
    found = ta.words(texts.lower(), SEPARATORS)
    data, rows, counts = found.texts.data, found.rows(), found.counts()
    first = np.arange(len(found))
    sums = extend_checksums(np.zeros(len(found), np.uint32), data, found.starts, found.ends)
    for size in range(1, LONGEST_RUN + 1):
        yield (sums % buckets).astype(np.int64), rows[first], counts
        going_on = first + size < found.bounds[rows[first] + 1]
        first, state = first[going_on], ~sums[going_on]
        after_space = ~(_CRC[(state ^ 32) & 255] ^ (state >> 8))
        sums = extend_checksums(after_space, data, found.starts[first + size], found.ends[first + size])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket.

    Every task sends one row for each bucket at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in ta.slices(batch.column(0)):
                for found, _, _ in word_runs(part, buckets):
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        totals[bucket] = n
    return totals


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's shares, every bucket counted once more than seen."""
    raw, target = raw.astype(float), target.astype(float)
    ratio = (target + 1) * (raw.sum() + len(raw)) / ((raw + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(gains: np.ndarray):
    """A column function from texts to ``n_words``, ``n_features`` and ``weight``."""
    def weights(texts: ta.Texts) -> list:
        n_features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for found, rows, n_words in word_runs(texts, len(gains)):
            n_features += np.bincount(rows, minlength=len(texts))
            weight += np.bincount(rows, gains[found], len(texts)).astype(np.int64)
        return [n_words.astype(np.int64), n_features, weight]

    return per_text(weights, "n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def first_rows(rows: DataFrame, order: Sequence[str], n: int) -> Column:
    """A condition that holds for the first ``n`` rows in ascending ``order`` of integer columns.

    Nothing is sorted: count jobs bisect the values of the first column for the one that the
    cutoff falls on, then those of the next column among the rows that tie on it.
    """
    taken, tied = F.lit(False), F.lit(True)
    for name in order:
        column, at_cutoff = F.col(name), rows.filter(tied)
        low, high = at_cutoff.agg(F.min(column), F.max(column)).first()
        if n <= 0 or low is None:
            return taken
        below, upto = 0, None
        while low < high or upto is None:
            step = max(1, (high - low) // (TRIES + 1))
            tries = sorted({min(low + i * step, high) for i in range(TRIES)} | {high})
            counts = at_cutoff.agg(*[F.count_if(column <= F.lit(v)) for v in tries]).first()
            hit = next((i for i, c in enumerate(counts) if c >= n), None)
            if hit is None:
                return taken | tied
            high, upto = tries[hit], counts[hit]
            if hit:
                low, below = tries[hit - 1] + 1, counts[hit - 1]
        taken, tied, n = taken | (tied & (column < F.lit(high))), tied & (column == F.lit(high)), n - below
        if n == upto - below:
            return taken | tied
    return taken


def ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, from 1 in ascending ``order``, by range partitions and the sizes of those before."""
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = saved(placed, "drawn").withColumn("_part", F.shiftright("_place", _ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    local = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_start") + local + 1).drop("_part", "_start", "_place"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, weighted towards ``target``.

    ``documents`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Every document comes
    back with ``n_words``, ``n_features``, ``weight`` and ``score``; ``rank`` numbers the drawn
    ones from the best score on and is null for the others.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = documents.select("doc_id", weigh(gains)(F.col("text")).alias("_w")).select("doc_id", "_w.*")
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = saved(scored.select(
        "*", (-F.col("score")).alias("_best"), F.col("doc_id").isNull().cast("int").alias("_unnamed"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("_id"),
        F.monotonically_increasing_id().alias("_row")), "importance")
    order = ["_best", "_unnamed", "_id", "_row"]
    long_enough = F.col("n_words") >= min_words
    candidates = scored.filter(long_enough)
    drawn = long_enough & first_rows(candidates, order, candidates.count() * percent // 100)
    result = ranked(scored.filter(drawn), order).unionByName(
        scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return result.drop(*order)
