"""Hard negatives for contrastive training, by exact scores from subset-sum tables.

For an anchor vector, its positives are the nearest rows of its own label.  A hard negative is a
row of another label that scores almost as high as a positive, within a band below it, since
rows above the band may well be mislabelled.

Scores are exact inner products of integer vectors.  The dimensions are cut into groups of eight.
For every group an anchor has a table with the sums of its components over each of the 256
subsets of dimensions.  A candidate's components are packed into bit planes: one byte says which
of eight dimensions have a given bit set.  That byte picks a sum from the table; shifted by the
place of the bit and added up over groups and planes, the sums give the whole inner product.

Anchors and candidates are dealt into a grid of cells of bounded size, so that no task and no
broadcast holds either side whole.  A cell returns its best few rows for each anchor, which are
then ranked across cells.

Rows without an id or a label, without a vector, or with a component that is null, not finite or
beyond ``LARGEST`` once scaled take no part.  Missing dimensions of shorter vectors count as zero.
Of rows that share an id, the one with the least label and then the least vector counts.  Ties go
to the smaller id.  Anchors without positives, or without rows in the band, return nothing; so
does an empty table.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.llm.work import saved

#: Components are whole numbers up to this size, so that a hundred times any score fits a bigint.
LARGEST = 1 << 22
GROUP = 8
# A cell holds about this many anchors and at most about this many candidates.
CELL_ANCHORS, CELL_CANDIDATES = 1024, 1 << 17
# Candidates that are scored at a time.
BLOCK = 2048

# Stands for "no score": less than all scores.
_NONE = np.iinfo(np.int64).min


def scaled(vector: Column, factor: int) -> Column:
    """Each component times ``factor``, rounded down; null if one is null, not finite or too large."""
    def fits(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double") * factor) <= LARGEST, F.lit(False))

    return F.when(F.forall(vector, fits), F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("int")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group and row: which of a group's eight dimensions have the plane's bit set.

    The last plane is the sign of the two's complement.
    """
    n_planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    bits = (vectors >> np.arange(n_planes)[:, None, None]) & 1
    groups = bits.astype(np.uint8).reshape(n_planes, len(vectors), -1, GROUP)
    return np.packbits(groups, axis=3, bitorder="little")[..., 0].transpose(0, 2, 1)


def subset_sums(vectors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each subset of them, the sums of all vectors' components."""
    groups = vectors.reshape(len(vectors), -1, GROUP).transpose(1, 2, 0)
    table = np.zeros((len(groups), 1, len(vectors)), vectors.dtype)
    for dimension in range(GROUP):
        table = np.concatenate([table, table + groups[:, dimension, None, :]], axis=1)
    return table


def inner_products(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of candidates (rows) and anchors (columns), by lookups, shifts and sums."""
    total = np.zeros((planes.shape[2], table.shape[2]), table.dtype)
    for place, plane in enumerate(planes):
        part = table[0][plane[0]]
        for sums, subsets in zip(table[1:], plane[1:]):
            part += sums[subsets]
        part <<= place
        if place < len(planes) - 1:
            total += part
        else:
            total -= part
    return total


def _padded(column: pa.ChunkedArray, fill: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up to the longest."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.full((len(column), int(lengths.max(initial=0))), fill, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _best_of_cell(same_label: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` candidates of a cell within each band of each anchor."""
    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        slots, lows, highs = (_padded(anchors[c], f) for c, f in (("slots", 0), ("lows", 1), ("highs", 0)))
        candidates = candidates.sort_by("vec_id")
        widest = max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (anchors, candidates))
        width = max(1, -(-widest // GROUP)) * GROUP
        own, others = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width)
        # Small scores, the usual case, are summed in half the memory.
        largest = 4 * width * int(np.abs(own).max(initial=0)) * int(np.abs(others).max(initial=0))
        table = subset_sums(own.astype(np.int32 if largest < 1 << 31 else np.int64))
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        own_ids, own_labels = anchors["vec_id"].to_numpy()[:, None], anchors["label"].to_numpy()[:, None]
        best = np.full((*slots.shape, k), _NONE)
        best_ids = np.zeros(best.shape, np.int64)
        for start in range(0, len(ids), BLOCK):
            part = slice(start, start + BLOCK)
            found = inner_products(table, bit_planes(others[part])).T.astype(np.int64)
            found[((labels[part] == own_labels) != same_label) | (ids[part] == own_ids)] = _NONE
            # Stable sorts keep equal scores in the order of their ids.
            order = np.argsort(~found, axis=1, kind="stable")
            found = np.take_along_axis(found, order, 1)
            for slot in range(slots.shape[1]):
                above = np.count_nonzero(found > highs[:, slot, None], axis=1)
                places = above[:, None] + np.arange(k)
                inside = np.minimum(places, found.shape[1] - 1)
                values = np.take_along_axis(found, inside, 1)
                values[(places != inside) | (values < lows[:, slot, None])] = _NONE
                values = np.concatenate([best[:, slot], values], axis=1)
                value_ids = np.concatenate([best_ids[:, slot], ids[part][np.take_along_axis(order, inside, 1)]], axis=1)
                top = np.argsort(~values, axis=1, kind="stable")[:, :k]
                best[:, slot] = np.take_along_axis(values, top, 1)
                best_ids[:, slot] = np.take_along_axis(value_ids, top, 1)
        row, slot, _ = hit = np.nonzero(best != _NONE)
        return pa.table({"anchor_id": own_ids[row, 0], "slot": slots[row, slot],
                         "found_id": best_ids[hit], "score": best[hit]})

    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows in each band of each anchor, numbered by ``rank``.

    ``anchors`` lists its bands in ``slots`` (their names), ``lows`` and ``highs``.
    """
    n_rows, n_anchors = sizes
    across = max(1, -(-n_anchors // CELL_ANCHORS))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Enough cells to keep all tasks busy, as long as each has a block to score.
    down = max(1, -(-n_rows // CELL_CANDIDATES), min(-(-tasks // across), n_rows // BLOCK))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def everywhere(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # Both sides come from one table; new columns tell them apart.
    left = anchors.toDF(*anchors.columns).withColumn("_across", dealt(across)).withColumn("_down", everywhere(down))
    right = rows.withColumn("_down", dealt(down)).withColumn("_across", everywhere(across))
    found = left.groupBy("_across", "_down").cogroup(right.groupBy("_across", "_down")).applyInArrow(
        _best_of_cell(same_label, k), "anchor_id long, slot long, found_id long, score long")
    place = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)


def _percent(score: str, share: int) -> Column:
    """``share`` percent of a whole score, rounded down without floating point."""
    return F.expr(f"({share} * {score} - pmod({share} * {score}, 100)) div 100")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, factor: int = 256, n_positives: int = 5,
                        n_negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a band of the positive's score.

    ``rows`` has ``vec_id``, ``label`` and the numbers ``vector``, which are multiplied by ``factor``
    and rounded down.  ``band`` gives the least and greatest score in percent of the positive's.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    taken = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled(F.col("vector"), factor).alias("vector"))
    whole = taken.dropna().groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_r"))
    whole = saved(whole.select("vec_id", "_r.*"), "vectors")
    anchors = whole.filter(is_anchor)
    sizes = whole.count(), anchors.count()
    anything = anchors.select("*", F.array(F.lit(0).cast("long")).alias("slots"), F.array(F.lit(-(1 << 62))).alias("lows"),
                              F.array(F.lit(1 << 62)).alias("highs"))
    positives = _best_rows(whole, anything, sizes, True, n_positives).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    positives = saved(positives, "positives")
    least, greatest = band
    bands = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("slots"), (-_percent("positive_score", -least)).alias("lows"),
        _percent("positive_score", greatest).alias("highs"))).alias("_b"))
    banded = anchors.join(bands, "vec_id").select("vec_id", "label", "vector", "_b.slots", "_b.lows", "_b.highs")
    negatives = _best_rows(whole, banded, sizes, False, n_negatives).withColumnRenamed("slot", "positive_id")
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
