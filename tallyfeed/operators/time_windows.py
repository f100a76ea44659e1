"""Event-time windows over typed ticks: tumbling, sliding and session windows.

Lateness follows a per-record watermark: for a tick ``r``, ``W(r)`` is the
largest event time among ticks that arrived before it (lower ``offset``),
minus the tolerated delay.  A tick is dropped from a window that ``W(r)``
has already closed.  ``W`` is an exclusive running maximum over the whole
feed, computed with the chunked scan so no single task reads every tick.

Times are epoch milliseconds; windows are epoch-aligned and half-open.  Any
bigint is a valid time: window bounds that no timestamp can hold are null, and
a window that would begin below the least bigint is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions.text import millis_to_timestamp
from tallyfeed.operators.ingest import VALID_TICKS_SQL
from tallyfeed.operators.scan import Bounds, running, scan_bounds

WATERMARK = "watermark"


def with_watermark(ticks: DataFrame, delay_ms: int = 0, rows_per_chunk: int | None = None,
                   bounds: Bounds | None = None) -> DataFrame:
    """Add ``watermark``: max ``time`` of all earlier-arrived ticks minus ``delay_ms``."""
    scanned = running(ticks, "offset", {"_seen": ("max", F.col("time"))},
                      exclusive=True, rows_per_chunk=rows_per_chunk, bounds=bounds, stored=False)
    return scanned.withColumn(WATERMARK, minus(F.col("_seen"), delay_ms)).drop("_seen")


def plus(time: Column, ms: int) -> Column:
    """``time + ms``; null past the end of the bigint range."""
    return F.try_add(time, F.lit(ms).cast("long"))


def minus(time: Column, ms: int | Column) -> Column:
    """``time - ms``; null past the end of the bigint range."""
    return F.try_subtract(time, (ms if isinstance(ms, Column) else F.lit(ms)).cast("long"))


def window_start(time: Column, size_ms: int) -> Column:
    """Start of the window of ``size_ms`` that holds ``time``."""
    return minus(time, F.pmod(time, F.lit(size_ms)))


def sliding_starts(time: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of all windows of ``size_ms``, one every ``slide_ms``, that hold ``time``."""
    since = F.pmod(time, F.lit(slide_ms)).cast("long")
    back = F.sequence(since, F.lit(size_ms - 1).cast("long"), F.lit(slide_ms).cast("long"))
    return F.when(since < size_ms, F.transform(back, lambda ms: F.try_subtract(time, ms)))


def still_open(end: Column, watermark: Column) -> Column:
    """True while a window ending at ``end`` takes ticks; a null end lies past every watermark."""
    return F.coalesce(end > watermark, F.lit(True))


def _open(end: Column) -> Column:
    """The window ending at ``end`` is still open at the tick's watermark."""
    return still_open(end, F.col(WATERMARK))


def _first_time() -> Column:
    return F.min_by("time", "offset").alias("first_time")


def _bounds(start: Column, size_ms: int) -> list[Column]:
    return [millis_to_timestamp(start).alias("window_start"),
            millis_to_timestamp(plus(start, size_ms)).alias("window_end")]


def tumbling_sum(ticks: DataFrame, size_ms: int = 3000, delay_ms: int = 0,
                 rows_per_chunk: int | None = None, offset_bounds: Bounds | None = None) -> DataFrame:
    """Sum of ``qty`` per name and tumbling window, late ticks dropped.

    ``offset_bounds`` (min, max, rows of ``offset``) may come from the landed
    table, which saves a pass over the parsed feed.
    """
    marked = with_watermark(ticks, delay_ms, rows_per_chunk, offset_bounds)
    start = window_start(F.col("time"), size_ms)
    kept = marked.withColumn("_ws", start).filter(F.col("_ws").isNotNull() & _open(plus(F.col("_ws"), size_ms)))
    return (kept.groupBy("name", "_ws")
            .agg(_first_time(), F.sum(F.col("qty").cast("long")).alias("total"))
            .select("name", *_bounds(F.col("_ws"), size_ms), "first_time", "total"))


def _watermarked_sql(delay_ms: int) -> str:
    return f"""
WITH v AS ({VALID_TICKS_SQL}),
m AS (
    SELECT *, max(time) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - {delay_ms} AS wm
    FROM v
)
"""


def tumbling_sql(size_ms: int = 3000, delay_ms: int = 0) -> str:
    """SQL stating the expected result of :func:`tumbling_sum`."""
    return _watermarked_sql(delay_ms) + f"""
, k AS (
    SELECT *, time - (((time % {size_ms}) + {size_ms}) % {size_ms}) AS ws FROM m
)
SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + {size_ms}) AS window_end,
       arg_min(time, "offset") AS first_time, CAST(sum(qty) AS BIGINT) AS total
FROM k WHERE wm IS NULL OR ws + {size_ms} > wm
GROUP BY name, ws
"""


# Quantity per name in 3-second windows, late ticks dropped.
TUMBLING_SUM_SQL = tumbling_sql()


def sliding_sum(ticks: DataFrame, size_ms: int = 3000, slide_ms: int = 1000, delay_ms: int = 0,
                rows_per_chunk: int | None = None, offset_bounds: Bounds | None = None) -> DataFrame:
    """Sum of ``row_num`` per name and sliding window; a tick is dropped only
    from those of its windows that its watermark has closed."""
    marked = with_watermark(ticks, delay_ms, rows_per_chunk, offset_bounds)
    exploded = marked.withColumn("_ws", F.explode(sliding_starts(F.col("time"), size_ms, slide_ms)))
    kept = exploded.filter(F.col("_ws").isNotNull() & _open(plus(F.col("_ws"), size_ms)))
    return (kept.groupBy("name", "_ws")
            .agg(_first_time(), F.sum(F.col("row_num").cast("long")).alias("total"))
            .select("name", *_bounds(F.col("_ws"), size_ms), "first_time", "total"))


def sliding_sql(size_ms: int = 3000, slide_ms: int = 1000, delay_ms: int = 0) -> str:
    """SQL stating the expected result of :func:`sliding_sum`."""
    return _watermarked_sql(delay_ms) + f"""
, k AS (
    SELECT m.*, ws FROM m,
         generate_series(time - {size_ms} + 1 + ((({size_ms} - 1 - time) % {slide_ms}) + {slide_ms}) % {slide_ms},
                         time, {slide_ms}) AS g(ws)
)
SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + {size_ms}) AS window_end,
       arg_min(time, "offset") AS first_time, CAST(sum(row_num) AS BIGINT) AS total
FROM k WHERE wm IS NULL OR ws + {size_ms} > wm
GROUP BY name, ws
"""


# Row numbers per name in 3-second windows sliding by 1 second.
SLIDING_SUM_SQL = sliding_sql()


def merge_sessions(spans: DataFrame, gap_ms: int, rows_per_chunk: int | None = None,
                   time_bounds: Bounds | None = None) -> DataFrame:
    """Merge time spans per name into sessions split by gaps longer than ``gap_ms``.

    ``spans`` has ``name, start, last, _first`` (struct of offset and time),
    ``total`` and ``cnt``; a single tick is the span ``[time, time]``.  Ordered
    by start, a span opens a new session when it starts more than ``gap_ms``
    after every earlier span of its name has ended; spans exactly ``gap_ms``
    apart merge.  Two chunked scans over ``(name, start)`` find the latest end
    before each span and then the start of its session.
    """
    # Of spans with an equal start only the first in this scan may open a session; all join it.
    prev = running(spans, "start", {"_prev": ("max", F.col("last"))}, keys=["name"],
                   exclusive=True, rows_per_chunk=rows_per_chunk, bounds=time_bounds)
    flagged = prev.withColumn(
        "_opens", F.coalesce(F.try_subtract("start", "_prev") > gap_ms, F.lit(True)))
    started = running(flagged, "start",
                      {"_session": ("max", F.when(F.col("_opens"), F.col("start")))},
                      keys=["name"], rows_per_chunk=rows_per_chunk, peers=True, bounds=time_bounds)
    return (started.groupBy("name", "_session")
            .agg(F.min("start").alias("start"), F.max("last").alias("last"),
                 F.min("_first").alias("_first"), F.sum("total").alias("total"),
                 F.sum("cnt").alias("cnt"))
            .drop("_session"))


def tick_spans(ticks: DataFrame, gap_ms: int) -> DataFrame:
    """Ticks as spans for :func:`merge_sessions`, one for each name and ``gap_ms`` of time.

    Ticks of one such cell are less than ``gap_ms`` apart, so they always share a session.
    """
    return (ticks.groupBy("name", window_start(F.col("time"), max(gap_ms, 1)).alias("_cell"))
            .agg(F.min("time").alias("start"), F.max("time").alias("last"),
                 F.min(F.struct("offset", "time")).alias("_first"),
                 F.sum(F.col("row_num").cast("long")).alias("total"), F.count(F.lit(1)).alias("cnt"))
            .drop("_cell"))


def session_rows(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Merged sessions in output form."""
    return sessions.select(
        "name", millis_to_timestamp(F.col("start")).alias("session_start"),
        millis_to_timestamp(plus(F.col("last"), gap_ms)).alias("session_end"),
        F.col("_first.time").alias("first_time"), "total", "cnt")


def session_sum(ticks: DataFrame, gap_ms: int = 1000, delay_ms: int = 0,
                rows_per_chunk: int | None = None, offset_bounds: Bounds | None = None) -> DataFrame:
    """Sum of ``row_num`` and count per name and session, late ticks dropped.

    A tick is late when ``time + gap <= W``.  Kept ticks of a name ordered by
    time form sessions; a new one starts where time exceeds the previous
    time by more than ``gap``, so ticks exactly ``gap`` apart share one.
    """
    bounds = scan_bounds(ticks, "time") if offset_bounds else scan_bounds(ticks, "offset", "time")
    marked = with_watermark(ticks, delay_ms, rows_per_chunk, offset_bounds or bounds["offset"])
    kept = marked.filter(_open(plus(F.col("time"), gap_ms)))
    merged = merge_sessions(tick_spans(kept, gap_ms), gap_ms, rows_per_chunk, bounds["time"])
    return session_rows(merged, gap_ms)


def session_sql(gap_ms: int = 1000, delay_ms: int = 0) -> str:
    """SQL stating the expected result of :func:`session_sum`."""
    return _watermarked_sql(delay_ms) + f"""
, k AS (SELECT * FROM m WHERE wm IS NULL OR time + {gap_ms} > wm),
f AS (
    SELECT *, CASE WHEN lag(time) OVER (PARTITION BY name ORDER BY time, "offset") IS NULL
                     OR time - lag(time) OVER (PARTITION BY name ORDER BY time, "offset") > {gap_ms}
                   THEN 1 ELSE 0 END AS opens
    FROM k
),
s AS (
    SELECT *, sum(opens) OVER (PARTITION BY name ORDER BY time, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM f
)
SELECT name, epoch_ms(min(time)) AS session_start, epoch_ms(max(time) + {gap_ms}) AS session_end,
       arg_min(time, "offset") AS first_time, CAST(sum(row_num) AS BIGINT) AS total, count(*) AS cnt
FROM s GROUP BY name, sid
"""


# Sessions per name split by 1-second gaps, no tolerated disorder.
SESSION_SUM_SQL = session_sql()
# Sessions per name with 1 second of tolerated disorder.
WATERMARK_BOUNDED_SESSION_SQL = session_sql(delay_ms=1000)


def watermark_bounded_session(ticks: DataFrame, rows_per_chunk: int | None = None,
                              offset_bounds: Bounds | None = None) -> DataFrame:
    """Sessions over the disordered feed with 1 second of tolerated lateness."""
    return session_sum(ticks, gap_ms=1000, delay_ms=1000, rows_per_chunk=rows_per_chunk,
                       offset_bounds=offset_bounds)


def watermark_monotonic(ticks: DataFrame, size_ms: int = 3000,
                        rows_per_chunk: int | None = None,
                        offset_bounds: Bounds | None = None) -> DataFrame:
    """Tick counts per name in tumbling windows already closed by event time.

    Only windows ending at or before the largest event time of the feed are
    emitted; the last windows are still open when the feed ends.
    """
    marked = with_watermark(ticks, 0, rows_per_chunk, offset_bounds)
    horizon = ticks.agg(F.max("time")).first()[0]
    start = window_start(F.col("time"), size_ms)
    kept = marked.withColumn("_ws", start).filter(F.col("_ws").isNotNull() & _open(plus(F.col("_ws"), size_ms)))
    closed = kept.filter(plus(F.col("_ws"), size_ms) <= F.lit(horizon))
    return (closed.groupBy("name", "_ws").agg(F.count(F.lit(1)).alias("cnt"))
            .select("name", *_bounds(F.col("_ws"), size_ms), "cnt"))


# Kept ticks per name in 3-second windows closed by the feed's last event time.
WATERMARK_MONOTONIC_SQL = _watermarked_sql(0) + """
, k AS (SELECT *, time - (((time % 3000) + 3000) % 3000) AS ws FROM m)
SELECT name, epoch_ms(ws) AS window_start, epoch_ms(ws + 3000) AS window_end, count(*) AS cnt
FROM k WHERE (wm IS NULL OR ws + 3000 > wm) AND ws + 3000 <= (SELECT max(time) FROM v)
GROUP BY name, ws
"""


def late_data_drop(ticks: DataFrame, size_ms: int = 3000, delay_ms: int = 0,
                   rows_per_chunk: int | None = None, offset_bounds: Bounds | None = None) -> DataFrame:
    """Ticks a tumbling window job discards because their window had closed."""
    marked = with_watermark(ticks, delay_ms, rows_per_chunk, offset_bounds)
    start = window_start(F.col("time"), size_ms)
    late = marked.withColumn("_ws", start).filter(F.col("_ws").isNotNull() & ~_open(plus(F.col("_ws"), size_ms)))
    return late.select("offset", "name", "time",
                       millis_to_timestamp(F.col("_ws")).alias("window_start"), WATERMARK)


# Ticks dropped by the 3-second tumbling job.
LATE_DATA_DROP_SQL = _watermarked_sql(0) + """
, k AS (SELECT *, time - (((time % 3000) + 3000) % 3000) AS ws FROM m)
SELECT "offset", name, time, epoch_ms(ws) AS window_start, wm AS watermark
FROM k WHERE wm IS NOT NULL AND ws + 3000 <= wm
"""
