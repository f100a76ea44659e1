"""Count-based windows and keyed buffer-and-flush cycles over typed ticks.

All of these depend on each tick's position ``n`` within its name, in
arrival (``offset``) order.  ``n`` comes from the chunked running count, and
every output group is then a bounded slice of positions (at most ``every``
or ``size + 1`` ticks), so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.ingest import VALID_TICKS_SQL
from tallyfeed.operators.scan import Bounds, running

# The columns of ticks that count windows need.
USED = ("offset", "name", "time", "row_num")


def count_trigger_sum(ticks: DataFrame, every: int = 10, rows_per_chunk: int | None = None,
                      offset_bounds: Bounds | None = None) -> DataFrame:
    """On every ``every``-th tick of a name, the cumulative row-number sum and count.

    The window never purges, so ``first_time`` stays the name's first tick.
    """
    scanned = running(ticks.select(*USED), "offset", {
        "cnt": ("count", F.lit(1)),
        "total": ("sum", F.col("row_num").cast("long")),
        "_first": ("min", F.struct("offset", "time")),
    }, keys=["name"], rows_per_chunk=rows_per_chunk, bounds=offset_bounds)
    return scanned.filter(F.col("cnt") % every == 0).select(
        "name", F.col("cnt").cast("long").alias("cnt"), "total",
        F.col("_first.time").alias("first_time"), "offset")


_POSITIONED_SQL = f"""
WITH v AS ({VALID_TICKS_SQL}),
p AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY "offset") AS n,
           CAST(sum(row_num) OVER (PARTITION BY name ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run,
           first_value(time) OVER (PARTITION BY name ORDER BY "offset") AS first_t
    FROM v
)
"""

# Cumulative sum and count on every tenth tick of a name.
COUNT_TRIGGER_SUM_SQL = _POSITIONED_SQL + """
SELECT name, n AS cnt, run AS total, first_t AS first_time, "offset" FROM p WHERE n % 10 = 0
"""


def positions(ticks: DataFrame, rows_per_chunk: int | None = None,
              offset_bounds: Bounds | None = None) -> DataFrame:
    """Ticks with ``n``, their position within their name in arrival order."""
    scanned = running(ticks.select(*USED), "offset", {"n": ("count", F.lit(1))}, keys=["name"],
                      rows_per_chunk=rows_per_chunk, bounds=offset_bounds)
    return scanned.withColumn("n", F.col("n").cast("long"))


def count_evictor_sum(ticks: DataFrame, every: int = 10, keep: int = 6,
                      rows_per_chunk: int | None = None,
                      offset_bounds: Bounds | None = None) -> DataFrame:
    """On every ``every``-th tick of a name, aggregate only its last ``keep`` ticks."""
    return _last_ticks(positions(ticks, rows_per_chunk, offset_bounds), every, keep)


def _last_ticks(pos: DataFrame, every: int, keep: int) -> DataFrame:
    """The last ``keep`` ticks at every firing, aggregated, from ticks with their positions."""
    # The n-th tick belongs to every firing among the n-th to the (n + keep - 1)-th tick.
    first = F.ceil(F.col("n") / every).cast("long")
    last = F.floor((F.col("n") + keep - 1) / every).cast("long")
    tail = pos.filter(first <= last).withColumn("_g", F.explode(F.sequence(first, last)))
    grouped = tail.groupBy("name", "_g").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min(F.struct("n", "time")).getField("time").alias("first_time"),
        F.sum(F.col("row_num").cast("long")).alias("total"),
        F.max(F.struct("n", "offset")).alias("_last"))
    full = grouped.filter(F.col("_last.n") == F.col("_g") * every)
    return full.select("name", F.col("_last.n").alias("n"), "first_time", "total",
                       F.col("cnt").cast("long").alias("cnt"), F.col("_last.offset").alias("offset"))


def count_trigger_sum_on(ticks: DataFrame, earlier: DataFrame | None, every: int = 10) -> tuple[DataFrame, DataFrame]:
    """``count_trigger_sum`` of ticks that follow others, and the new totals of their names.

    Totals have ``name``, ``cnt``, ``total`` and ``first_time``.  ``earlier`` holds those after the
    ticks before, or is None at the start.
    """
    fired = count_trigger_sum(ticks, 1)
    totals = ticks.groupBy("name").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("row_num").cast("long")).alias("total"),
        F.min(F.struct("offset", "time")).getField("time").alias("first_time"))
    if earlier is not None:
        before = earlier.select("name", F.struct("cnt", "total", "first_time").alias("_b"))
        fired, totals = ((
            df.join(before, "name", "left")
            .withColumn("cnt", F.col("cnt") + F.coalesce("_b.cnt", F.lit(0)))
            .withColumn("total", F.col("total") + F.coalesce("_b.total", F.lit(0)))
            .withColumn("first_time", F.coalesce("_b.first_time", "first_time")).drop("_b")) for df in (fired, totals))
    return fired.filter(F.col("cnt") % every == 0), totals


def count_evictor_sum_on(ticks: DataFrame, earlier: DataFrame | None, every: int = 10,
                         keep: int = 6) -> tuple[DataFrame, DataFrame]:
    """``count_evictor_sum`` of ticks that follow others, and the new last ticks of their names.

    The latter have ``name``, its number of ticks ``done`` and its last ``keep - 1`` ones in ``tail``.
    ``earlier`` holds those after the ticks before, or is None at the start.
    """
    rows = ticks.select(*USED)
    if earlier is not None:
        earlier = earlier.join(rows.select("name").distinct(), "name", "left_semi")
        tails = earlier.select("name", F.explode("tail").alias("_t"))
        rows = rows.unionByName(tails.select("name", "_t.*"))
    pos = positions(rows)
    if earlier is not None:
        skipped = earlier.select("name", (F.col("done") - F.size("tail")).alias("_skipped"))
        pos = pos.join(skipped, "name", "left").withColumn("n", F.col("n") + F.coalesce("_skipped", F.lit(0))).drop("_skipped")
    fired = _last_ticks(pos, every, keep)
    if earlier is not None:
        # The last tick before may have fired already.
        fired = fired.join(earlier.select("name", "done"), "name", "left").filter(
            F.col("n") > F.coalesce("done", F.lit(0))).drop("done")
    done = pos.groupBy("name").agg(F.max("n").alias("done"))
    recent = F.when(F.col("n") > F.col("done") - (keep - 1), F.struct("offset", "time", "row_num"))
    tails = pos.join(done, "name").groupBy("name", "done").agg(F.sort_array(F.collect_list(recent)).alias("tail"))
    return fired, tails


# Last six ticks' sum on every tenth tick of a name.
COUNT_EVICTOR_SUM_SQL = _POSITIONED_SQL + """
, e AS (
    SELECT name, n, "offset",
           first_value(time) OVER w AS first_time,
           CAST(sum(row_num) OVER w AS BIGINT) AS total, count(*) OVER w AS cnt
    FROM p
    WINDOW w AS (PARTITION BY name ORDER BY n ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT name, n, first_time, total, cnt, "offset" FROM e WHERE n % 10 = 0
"""


def flush_cycles(ticks: DataFrame, size: int = 10, rows_per_chunk: int | None = None,
                 offset_bounds: Bounds | None = None, drop_trigger: bool = True) -> DataFrame:
    """Completed buffer cycles per name: ``size`` buffered ticks and one trigger tick.

    Ticks ``1..size`` of a cycle are buffered; tick ``size + 1`` flushes the
    buffer and is itself discarded.  Returns ``name, cycle, row_nums`` (the
    buffered row numbers in arrival order) for cycles whose trigger arrived.
    With ``drop_trigger=False`` nothing is discarded: every ``size`` ticks form
    a cycle, emitted once complete.
    """
    pos = positions(ticks, rows_per_chunk, offset_bounds)
    span = size + 1 if drop_trigger else size
    return _row_nums(_gathered(pos, size, span).filter(F.col("_top") == span))


def _gathered(pos: DataFrame, size: int, span: int) -> DataFrame:
    """Each cycle's highest slot so far, ``_top``, and its buffered ticks in order, ``_buf``."""
    staged = pos.select(
        "name", "row_num", "offset",
        (F.floor((F.col("n") - 1) / span).cast("long") + 1).alias("cycle"),
        ((F.col("n") - 1) % span + 1).alias("slot"))
    return staged.groupBy("name", "cycle").agg(
        F.max("slot").alias("_top"),
        F.sort_array(F.collect_list(F.when(F.col("slot") <= size, F.struct("offset", "row_num")))).alias("_buf"))


def _row_nums(cycles: DataFrame) -> DataFrame:
    return cycles.select("name", "cycle", F.transform("_buf", lambda x: x.getField("row_num")).alias("row_nums"))


def flush_cycles_on(ticks: DataFrame, earlier: DataFrame | None, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """Buffer cycles of ticks that follow others: the completed ones, and the new buffers of their names.

    Buffers have ``name``, the number of cycles ``done`` and the ticks in ``open``, of which there are at
    most ``size``.  ``earlier`` holds those after the ticks before, or is None at the start.
    """
    span = size + 1
    rows = ticks.select(*USED)
    if earlier is not None:
        earlier = earlier.join(rows.select("name").distinct(), "name", "left_semi")
        waiting = earlier.select("name", F.explode("open").alias("_t")).select(
            "_t.offset", "name", F.lit(None).cast("long").alias("time"), "_t.row_num")
        rows = rows.unionByName(waiting)
    cycles = _gathered(positions(rows), size, span)
    if earlier is not None:
        cycles = cycles.join(earlier.select("name", "done"), "name", "left").withColumn(
            "cycle", F.col("cycle") + F.coalesce("done", F.lit(0))).drop("done")
    full = F.col("_top") == span
    buffers = cycles.groupBy("name").agg(
        (F.max("cycle") - F.max((~full).cast("int"))).alias("done"), F.max(F.when(~full, F.col("_buf"))).alias("open"))
    return _row_nums(cycles.filter(full)), buffers


def with_totals(cycles: DataFrame) -> DataFrame:
    """Flushed buffers with their true sum and the original series total.

    ``legacy_total`` is ``10 * last - 50``, what the original series formula
    reduces to for a buffer of ten, rather than the buffer's sum.
    """
    last = F.element_at("row_nums", -1).cast("long")
    return cycles.select(
        "name", "cycle", "row_nums",
        F.aggregate("row_nums", F.lit(0).cast("long"), lambda acc, x: acc + x).alias("total"),
        (F.lit(10) * last - F.lit(50)).alias("legacy_total"))


def value_state_flush(ticks: DataFrame, size: int = 10, rows_per_chunk: int | None = None,
                      offset_bounds: Bounds | None = None) -> DataFrame:
    """Flushed buffers of ten with their totals."""
    return with_totals(flush_cycles(ticks, size, rows_per_chunk, offset_bounds))


def with_list_text(cycles: DataFrame) -> DataFrame:
    """Flushed buffers with the last row number and the list written as ``[a, b, ...]``."""
    text = F.concat(F.lit("["), F.array_join(F.transform("row_nums", lambda x: x.cast("string")), ", "),
                    F.lit("]"))
    return cycles.select("name", "cycle", F.element_at("row_nums", -1).alias("last_row_num"),
                         text.alias("row_nums"))


def list_state_flush(ticks: DataFrame, size: int = 10, rows_per_chunk: int | None = None,
                     offset_bounds: Bounds | None = None) -> DataFrame:
    """Flushed buffers with their list as text."""
    return with_list_text(flush_cycles(ticks, size, rows_per_chunk, offset_bounds))


def with_total_text(cycles: DataFrame) -> DataFrame:
    """Flushed buffers with the last row number and the buffer's sum as text."""
    total = F.aggregate("row_nums", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return cycles.select("name", "cycle", F.element_at("row_nums", -1).alias("last_row_num"),
                         total.cast("string").alias("total"))


def reducing_state_flush(ticks: DataFrame, size: int = 10, rows_per_chunk: int | None = None,
                         offset_bounds: Bounds | None = None) -> DataFrame:
    """Flushed buffers with their sum as text."""
    return with_total_text(flush_cycles(ticks, size, rows_per_chunk, offset_bounds))


_CYCLES_SQL = _POSITIONED_SQL + """
, c AS (
    SELECT name, (n - 1) // 11 + 1 AS cycle, (n - 1) % 11 + 1 AS slot, row_num FROM p
),
g AS (
    SELECT name, cycle, max(slot) AS top,
           list(row_num ORDER BY slot) FILTER (WHERE slot <= 10) AS row_nums
    FROM c GROUP BY name, cycle
)
"""

# Ten buffered row numbers per completed cycle.
FLUSH_CYCLES_SQL = _CYCLES_SQL + """
SELECT name, cycle, row_nums FROM g WHERE top = 11
"""

# Ten buffered row numbers per cycle with true and legacy totals.
VALUE_STATE_FLUSH_SQL = _CYCLES_SQL + """
SELECT name, cycle, row_nums, CAST(list_sum(row_nums) AS BIGINT) AS total,
       CAST(10 * row_nums[10] - 50 AS BIGINT) AS legacy_total
FROM g WHERE top = 11
"""

# Ten buffered row numbers per cycle, written as a list.
LIST_STATE_FLUSH_SQL = _CYCLES_SQL + """
SELECT name, cycle, row_nums[10] AS last_row_num,
       '[' || array_to_string(row_nums, ', ') || ']' AS row_nums
FROM g WHERE top = 11
"""

# Ten buffered row numbers per cycle, summed and written as text.
REDUCING_STATE_FLUSH_SQL = _CYCLES_SQL + """
SELECT name, cycle, row_nums[10] AS last_row_num, CAST(list_sum(row_nums) AS VARCHAR) AS total
FROM g WHERE top = 11
"""
