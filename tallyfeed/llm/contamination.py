"""Benchmark decontamination with a broadcast set of test windows.

A window is a run of 13 consecutive words of a benchmark item; a shorter item is one
window as a whole.  Words are runs of ASCII letters, digits and non-ASCII characters,
with A to Z in lower case.  Every window of every document is looked up by hash in the
broadcast set, and a match is confirmed on the words themselves.

A benchmark too large to broadcast stays a table.  Then only a bitmap of its hashes, of fixed size, is
broadcast; it passes over most windows of the documents, and the others are joined with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import free_name, list_array, map_batches, per_text, saved

WORDS_PER_WINDOW = 13
#: The most benchmark text behind a broadcast set; the windows of a larger benchmark are joined.
BROADCAST_BYTES = 8 << 20
#: Bits of a window's hash that the bitmap of a larger benchmark tells apart: 2^28 flags, or 32 MB.
BITMAP_BITS = 28

SEPARATORS = ta.byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: The same for texts that still have upper case.
SEPARATORS_ANY_CASE = SEPARATORS & ~ta.byte_table(range(65, 91))
_FLAG_SHIFT = np.uint64(44)


@dataclass
class WindowSet:
    """Windows of one length: sorted hashes, the words of each, and the items that hold it.

    ``flags`` marks the leading bits of all hashes, to pass over most other windows fast.
    """

    length: int
    flags: np.ndarray
    hashes: np.ndarray
    words: list[bytes]
    items: list[list[str]]


def _joined(found: ta.Words, first: int, last: int) -> bytes:
    data = found.texts.data
    return b" ".join(data[a:b].tobytes() for a, b in zip(found.starts[first:last], found.ends[first:last]))


def window_sets(items: pa.Table) -> list[WindowSet]:
    """The windows of benchmark items (``item_id``, ``text``), one set for each length.

    Items without words have none.  Windows of items without an id count, but name no item.
    """
    by_length: dict[int, dict[int, tuple[bytes, set[str]]]] = {}
    ids = items["item_id"].to_pylist()
    with np.errstate(over="ignore"):
        for texts in ta.slices(items["text"]):
            found = ta.words(texts.lower(), SEPARATORS)
            first, last, bounds = ta.windows(found, WORDS_PER_WINDOW, short=True)
            hashes = ta.span_hashes(found.hashes(), first, last)
            for row in range(len(texts)):
                for i in range(bounds[row], bounds[row + 1]):
                    kept = by_length.setdefault(int(last[i] - first[i]), {})
                    _, owners = kept.setdefault(int(hashes[i]), (_joined(found, first[i], last[i]), set()))
                    if (item := ids[texts.first + row]) is not None:
                        owners.add(str(item))
    sets = []
    for length, windows in sorted(by_length.items()):
        hashes = np.array(sorted(windows), np.uint64)
        flags = np.zeros(1 << 20, bool)
        flags[hashes >> _FLAG_SHIFT] = True
        sets.append(WindowSet(length, flags, hashes, [windows[int(h)][0] for h in hashes],
                              [sorted(windows[int(h)][1]) for h in hashes]))
    return sets


def find_windows(texts: ta.Texts, sets: list[WindowSet]) -> list:
    """For each text: its number of words, runs of hit words and the items found.

    Runs are a flat list of first and end word numbers.
    """
    found = ta.words(texts.lower(), SEPARATORS)
    hashes = found.hashes()
    edges = np.zeros(len(found) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for known in sets:
        first, last, _ = ta.windows(found, known.length, short=False)
        values = ta.span_hashes(hashes, first, last)
        likely = np.flatnonzero(known.flags[values >> _FLAG_SHIFT])
        place = np.minimum(np.searchsorted(known.hashes, values[likely]), len(known.hashes) - 1)
        same = known.hashes[place] == values[likely]
        likely, place = likely[same], place[same]
        rows = np.searchsorted(found.bounds, first[likely], "right") - 1
        for i, entry, row in zip(likely.tolist(), place.tolist(), rows.tolist()):
            if _joined(found, first[i], last[i]) == known.words[entry]:
                edges[first[i]] += 1
                edges[last[i]] -= 1
                items[row].update(known.items[entry])
    hit = np.zeros(len(found) + 1, bool)
    hit[:-1] = np.cumsum(edges)[:-1] > 0
    # Runs start at a hit word after one that isn't, or at the first word of a text.
    opens = np.zeros(len(found) + 1, bool)
    opens[found.bounds] = True
    starts = hit & (opens | ~np.roll(hit, 1))
    ends = np.flatnonzero((np.roll(hit, 1) & (opens | ~hit))[1:]) + 1
    starts = np.flatnonzero(starts)
    rows = np.searchsorted(found.bounds, starts, "right") - 1
    runs = np.stack([starts, ends], 1) - found.bounds[rows][:, None]
    bounds = np.concatenate([[0], np.cumsum(2 * np.bincount(rows, minlength=len(texts)))])
    return [found.counts(), list_array(runs.ravel(), bounds), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]


FOUND = "n_words bigint, runs array<bigint>, items array<string>"


def _item_windows(batch: pa.RecordBatch) -> list:
    """The windows of a batch of benchmark items, with the leading bits of their hashes."""
    ids, rows, lengths, places, windows = batch["item_id"].cast(pa.string()), [], [], [], []
    for texts in ta.slices(batch["text"]):
        found = ta.words(texts.lower(), SEPARATORS)
        first, last, bounds = ta.windows(found, WORDS_PER_WINDOW, short=True)
        rows.append(texts.first + np.repeat(np.arange(len(texts)), np.diff(bounds)))
        lengths.append(last - first)
        places.append(_places(ta.span_hashes(found.hashes(), first, last)))
        windows += [_joined(found, a, b).decode() for a, b in zip(first, last)]
    return [pa.array(windows, pa.string()), pa.array(np.concatenate(lengths)), pa.array(np.concatenate(places)),
            ids.take(pa.array(np.concatenate(rows)))]


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for every value of the leading hash bits, set where a window has it."""
    # Spark's bitmap functions count from 1.
    spot = F.col("place") + 1
    parts = windows.groupBy(F.bitmap_bucket_number(spot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bits = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for part, found in parts.toLocalIterator():
        bits[(part - 1) * len(found):part * len(found)] = np.frombuffer(found, np.uint8)
    return bits


def _likely_windows(texts: ta.Texts, lengths: list[int], bitmap: np.ndarray) -> list:
    """For each text, the windows whose hash bits are set: first and end word numbers, and the words."""
    found = ta.words(texts.lower(), SEPARATORS)
    hashes = found.hashes()
    firsts, lasts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in lengths:
        first, last, _ = ta.windows(found, length, short=False)
        place = _places(ta.span_hashes(hashes, first, last))
        likely = (bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        firsts.append(first[likely])
        lasts.append(last[likely])
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    rows = np.searchsorted(found.bounds, first, "right") - 1
    bounds = np.searchsorted(first, found.bounds)
    offsets = found.bounds[rows]
    windows = pa.array([_joined(found, a, b).decode() for a, b in zip(first, last)], pa.string())
    return [list_array(first - offsets, bounds), list_array(last - offsets, bounds),
            pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), windows)]


def _count_words(texts: ta.Texts) -> list:
    return [ta.words(texts, SEPARATORS_ANY_CASE).counts()]


def _with_joined_windows(documents: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """``with_contamination`` for a benchmark of any size.

    What is found depends on the text alone, so equal texts are looked up once.
    """
    windows = saved(map_batches(items, _item_windows, "window string, length bigint, place bigint, item string"), "windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(windows))
    likely = per_text(lambda texts: _likely_windows(texts, lengths, bitmap.value),
                      "first array<bigint>, last array<bigint>, window array<string>")
    key = free_name(documents, "_text_key")
    spots = saved(documents.select(F.md5("text").alias(key), likely("text").alias("w"))
                  .select(key, F.explode(F.arrays_zip("w.first", "w.last", "w.window")).alias("w"))
                  .select(key, "w.*").distinct(), "likely-windows")
    runs = (spots.join(windows.select("window").distinct(), "window").groupBy(key)
            .agg(_merged_runs(F.flatten(F.collect_list(F.array("first", "last")))).alias("_runs")))
    held = (spots.select(key, "window").distinct().join(windows.select("window", "item").distinct(), "window")
            .groupBy(key).agg(F.array_sort(F.collect_set("item")).alias("_items")))
    found = runs.join(held, key).select(key, F.struct("_runs", "_items").alias(name))
    empty = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    keyed = documents.withColumn(key, F.md5("text")).join(found, key, "left")
    return keyed.withColumn(name, _summary(
        per_text(_count_words, "n bigint")("text")["n"], F.coalesce(F.col(name)["_runs"], empty[0]),
        F.coalesce(F.col(name)["_items"], empty[1]))).drop(key)


def _summary(n_words: Column, runs: Column, items: Column) -> Column:
    return F.struct(n_words.alias("n_words"), _run_words(runs).alias("n_hit"), runs.alias("runs"), items.alias("items"))


def with_contamination(documents: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``documents`` with a column ``name`` that tells what their ``text`` shares with the benchmark.

    It is a struct: ``n_words``, ``n_hit`` (words inside a window's occurrence), ``runs`` (first and
    end word numbers of stretches of hit words) and ``items`` (ids with a window in the text,
    sorted as strings).  A null text, or one without words, has zeros and empty lists.  An
    empty benchmark hits nothing.  Repeated rows stay, each with the same result.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > BROADCAST_BYTES:
        return _with_joined_windows(documents, items, name)
    known = documents.sparkSession.sparkContext.broadcast(window_sets(items.toArrow()))
    found = per_text(lambda texts: find_windows(texts, known.value), FOUND)("text")
    return documents.withColumn(name, _summary(found["n_words"], found["runs"], found["items"]))


def _run_words(runs: Column) -> Column:
    """Words in a flat list of runs: the ends less the starts."""
    signed = F.transform(runs, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _merged_runs(runs: pa.Array) -> pa.Array:
    """Overlapping and touching runs as one."""
    merged = []
    for flat in runs.to_pylist():
        out: list[int] = []
        for start, end in sorted(zip(flat[::2], flat[1::2])):
            if out and start <= out[-1]:
                out[-1] = max(out[-1], end)
            else:
                out += [start, end]
        merged.append(out)
    return pa.array(merged, pa.list_(pa.int64()))


def is_contaminated(found: Column) -> Column:
    """True if at least a twentieth of the words are hit."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def scan_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the fields of ``with_contamination`` and ``contaminated``."""
    found = with_contamination(documents.select("doc_id", "text"), benchmark, "found")
    return found.select("doc_id", "found.*", is_contaminated(F.col("found")).alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    name = free_name(documents, "_found")
    return with_contamination(documents, benchmark, name).filter(~is_contaminated(F.col(name))).drop(name)


@F.arrow_udf(T.StringType())
def _cut(text: pa.Array, runs: pa.Array) -> pa.Array:
    lengths = [len(flat) // 2 if flat else 0 for flat in (x.as_py() for x in runs)]
    out = []
    for texts in ta.slices(text):
        found = ta.words(texts, SEPARATORS_ANY_CASE)
        for row in range(len(texts)):
            at, pieces = int(texts.bounds[row]), []
            flat = runs[texts.first + row].as_py() if lengths[texts.first + row] else []
            for start, end in zip(flat[::2], flat[1::2]):
                pieces.append(texts.data[at:found.starts[found.bounds[row] + start]].tobytes())
                at = int(found.ends[found.bounds[row] + end - 1])
            out.append(b"".join([*pieces, texts.data[at:texts.bounds[row + 1]].tobytes()]).decode())
    return pa.compute.if_else(text.is_valid(), pa.array(out, pa.string()), pa.scalar(None, pa.string()))


def without_contaminated_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the stretches of hit words cut out of ``text``."""
    name = free_name(documents, "_found")
    found = with_contamination(documents, benchmark, name)
    return found.withColumn("text", _cut("text", F.col(name)["runs"])).drop(name)
