"""Skew-safe ordered scans: running aggregates without one task per key.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` sends every
row of a key to one task.  When a single key holds a third of the data that
task becomes the whole job.  These helpers split the order range into chunks
instead:

1. each row gets a chunk id (a slice of the order range, shared by all keys);
2. rows are aggregated within ``(key, chunk)``, a small table with at most
   ``keys + chunks`` rows per slice of data, combined map-side;
3. a window over that small table gives each chunk the aggregate of all
   earlier chunks of its key;
4. a local window partitioned by ``(key, chunk)`` gives the running value
   inside the chunk, and the two are combined.

Only associative operations are supported: ``sum``, ``count``, ``min`` and
``max`` (``min``/``max`` also order structs, which gives arg-min/arg-max).
The chunk table never holds more than one row per non-empty ``(key, chunk)``.

Numeric orders are cut at approximate quantiles, and between two of them into
equal slices, so chunks hold like numbers of rows where values crowd together;
composite and text orders are partitioned by range over their whole values.
Both steps read the rows.  Rows that are cheap to produce again, such as parsed
lines, are simply read twice; others are written once to the shared work folder,
so chained scans never repeat the work before them.  The window and the prefix
join share explicit null-safe key columns, so the rows are shuffled once.  A
keyed scan whose whole input fits one chunk runs as one window per key; a keyless
scan always uses chunks, never a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.session import written_once

# Rows per chunk of the order range.  A hot key's share of one chunk is what a
# single task handles, so this bounds per-task work regardless of key skew.
DEFAULT_ROWS_PER_CHUNK = 4_000_000

Aggs = Mapping[str, tuple[str, Column]]

_CHUNK = "_scan_chunk"


def _within(op: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[op](c)


def _across(op: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[op](c)


def _combine(op: str, before: Column, local: Column) -> Column:
    if op == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    if op == "sum":
        return F.when(before.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if op == "min":
        return F.least(before, local)
    if op == "max":
        return F.greatest(before, local)
    raise ValueError(f"unsupported running operation: {op}")


def _check(aggs: Aggs) -> None:
    for name, (op, _) in aggs.items():
        if op not in ("sum", "count", "min", "max"):
            raise ValueError(f"{name}: unsupported running operation {op!r}")


def _frame(window, exclusive: bool, peers: bool = False):
    if peers:
        # Value-based frame: ties in the order column are all in or all out.
        return window.rangeBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    return window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)


def key_totals(df: DataFrame, aggs: Aggs, keys: Sequence[str], earlier: DataFrame | None = None) -> DataFrame:
    """The final value of each running aggregate for the keys of ``df``, carried on from ``earlier`` totals."""
    totals = df.groupBy(*keys).agg(*[_within(op, c).alias(name) for name, (op, c) in aggs.items()])
    return totals if earlier is None else continued(totals, aggs, keys, earlier)


def continued(scanned: DataFrame, aggs: Aggs, keys: Sequence[str], earlier: DataFrame) -> DataFrame:
    """Running aggregates of later rows, carried on from the ``earlier`` totals of their keys."""
    before = earlier.select(*[F.col(k).alias(f"_before_{k}") for k in keys],
                            *[F.col(name).alias(f"_before_{name}") for name in aggs])
    same = [scanned[k].eqNullSafe(before[f"_before_{k}"]) for k in keys]
    joined = scanned.join(before, same, "left")
    return joined.select(*[
        _combine(aggs[c][0], F.col(f"_before_{c}"), F.col(c)).alias(c) if c in aggs else F.col(c)
        for c in scanned.columns])


def _plain(df: DataFrame, order_cols: Sequence[str], aggs: Aggs, keys: Sequence[str],
           exclusive: bool, peers: bool = False) -> DataFrame:
    w = _frame(Window.partitionBy(*keys).orderBy(*order_cols), exclusive, peers)
    out = df
    for name, (op, c) in aggs.items():
        value = _within(op, c).over(w)
        if op == "count":
            value = F.coalesce(value, F.lit(0))
        out = out.withColumn(name, value)
    return out


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add, per key, its value with nulls replaced and an is-null flag.

    Partitioning the window and joining the chunk prefixes on these plain
    columns lets the join reuse the window's partitioning; a null-safe join
    condition would be rewritten into other hash keys and reshuffle every row.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            fill = F.lit("")
        elif isinstance(dtype, T.BooleanType):
            fill = F.lit(False)
        elif isinstance(dtype, T.NumericType):
            fill = F.lit(0).cast(dtype)
        else:
            fill = None
        if fill is None:
            value = F.col(k)
        else:
            value = F.coalesce(F.col(k), fill)
        df = df.withColumn(f"_scan_kv{i}", value).withColumn(f"_scan_kn{i}", F.col(k).isNull())
        cols += [f"_scan_kv{i}", f"_scan_kn{i}"]
    return df, cols


def _chunked(df: DataFrame, order_cols: Sequence[str], aggs: Aggs, keys: Sequence[str],
             exclusive: bool, peers: bool = False, stored: bool = True) -> DataFrame:
    """Scan ``df``, which already carries the chunk column ``_CHUNK``."""
    names = list(aggs)
    values = {f"_scan_v{i}": aggs[n][1] for i, n in enumerate(names)}
    ops = {f"_scan_v{i}": aggs[n][0] for i, n in enumerate(names)}
    staged, part = _null_safe_keys(df.select("*", *[c.alias(v) for v, c in values.items()]), keys)
    if stored:
        staged = written_once(staged, "scan")

    # Per (key, chunk) totals, then the totals of all earlier chunks of the key.
    totals = staged.groupBy(*part, _CHUNK).agg(
        *[_within(ops[v], F.col(v)).alias(v) for v in values])
    earlier = Window.partitionBy(*part).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *part, _CHUNK,
        *[_across(ops[v], F.col(v)).over(earlier).alias(f"{v}_b") for v in values])

    # Running values inside each (key, chunk).
    local_w = _frame(Window.partitionBy(*part, _CHUNK).orderBy(*order_cols), exclusive, peers)
    local = staged.select(
        "*", *[_within(ops[v], F.col(v)).over(local_w).alias(f"{v}_l") for v in values])

    joined = local.join(before, [*part, _CHUNK], "left")
    out = joined.select(
        *df.columns,
        *[_combine(ops[v], F.col(f"{v}_b"), F.col(f"{v}_l")).alias(n)
          for v, n in zip(values, names)])
    return out.drop(_CHUNK)


#: Ascending values of an order column, from its least to its greatest, and the row count.
Bounds = tuple[list[int], int]

# Quantiles that chunks are cut at; the outermost ones keep extreme values apart.
QUANTILES = [0.0, 0.001, *[i / 64 for i in range(1, 64)], 0.999, 1.0]


def scan_bounds(df: DataFrame, *cols: str) -> dict[str, Bounds]:
    """Quantiles and row count of each order column in one pass, for :func:`running`.

    Chained scans over the same rows can share these bounds, so sizing a later
    scan does not recompute earlier ones.
    """
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.percentile_approx(c, QUANTILES, 10_000).alias(f"_q_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (sorted(set(row[f"_q_{i}"] or [])), row["_n"]) for i, c in enumerate(cols)}


def with_chunk(df: DataFrame, name: str, order: str, bounds: Bounds, chunks: int) -> DataFrame:
    """Add the number of the chunk that holds each row; it never falls as ``order`` rises.

    Each stretch between two quantiles gives an equal share of the ``chunks``.
    """
    edges, _ = bounds
    # Few chunks need few of the quantiles.
    edges = [*edges[:-1:max(1, (len(edges) - 1) // chunks)], edges[-1]]
    stretches = list(zip(edges, edges[1:])) or [(edges[0], edges[0])]
    share = math.ceil(chunks / len(stretches))
    value = F.col(order)

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value < F.lit(stretches[mid][0]), search(lo, mid - 1)).otherwise(search(mid, hi))

    found = df.withColumn(name, search(0, len(stretches) - 1).cast("long"))
    if share == 1:
        return found
    low = F.get(F.array(*[F.lit(float(a)) for a, _ in stretches]), F.col(name).cast("int"))
    scale = F.get(F.array(*[F.lit(share / max(b - a, 1)) for a, b in stretches]), F.col(name).cast("int"))
    slot = F.least(F.greatest((value.cast("double") - low) * scale, F.lit(0.0)), F.lit(share - 1.0))
    return found.withColumn(name, F.col(name) * share + slot.cast("long"))


def running(df: DataFrame, order: str, aggs: Aggs, keys: Sequence[str] = (),
            exclusive: bool = False, rows_per_chunk: int | None = None,
            peers: bool = False, bounds: Bounds | None = None, stored: bool = True) -> DataFrame:
    """Add running aggregates per ``keys`` in ascending ``order`` (a number).

    ``aggs`` maps each output column to ``(op, column)`` with op one of
    ``sum``, ``count``, ``min``, ``max``.  With ``exclusive`` the current row
    is left out (the aggregate of strictly earlier rows).  ``order`` should be
    unique within a key; with ``peers`` it may repeat, and rows with an equal
    order value are treated alike (all included, or with ``exclusive`` all
    left out).  Batch frames only.

    With ``stored=False`` the rows are computed twice instead of being written:
    right for rows read straight from a table, whose unused columns are then
    never read.
    """
    _check(aggs)
    keys = list(keys)
    per_chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    bounds = bounds if bounds is not None else scan_bounds(df, order)[order]
    edges, n = bounds
    # Without keys a plain window would put every row in one task, so a
    # keyless scan always uses at least one chunk per shuffle partition.
    least = 1 if keys else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not edges or (keys and n <= per_chunk):
        return _plain(df, [order], aggs, keys, exclusive, peers)
    chunks = max(least, math.ceil(n / per_chunk))
    return _chunked(with_chunk(df, _CHUNK, order, bounds, chunks), [order], aggs, keys, exclusive, peers, stored)


def running_sorted(df: DataFrame, order: Sequence[tuple[str, bool]], aggs: Aggs,
                   keys: Sequence[str] = (), exclusive: bool = False,
                   chunks: int | None = None, rows_per_chunk: int | None = None) -> DataFrame:
    """Like :func:`running` for a composite order of columns of any sortable type.

    ``order`` lists ``(column, descending)`` pairs and must be unique within a
    key (ties get an arbitrary but fixed order).  The chunks are Spark's range
    partitions over the keys and the order, so whole values part them, a hot key
    gets as many as its share of the rows, and their number grows with the rows.
    """
    _check(aggs)
    keys = list(keys)
    sort_cols = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    total = df.count()
    per_chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    if chunks is None:
        least = 1 if keys else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = max(least, math.ceil(total / per_chunk))
    if total == 0 or (keys and chunks == 1):
        return _plain(df, sort_cols, aggs, keys, exclusive)
    ranged = df.repartitionByRange(chunks, *[F.col(k).asc() for k in keys], *sort_cols)
    return _chunked(ranged.withColumn(_CHUNK, F.spark_partition_id().cast("long")), sort_cols, aggs, keys, exclusive)
