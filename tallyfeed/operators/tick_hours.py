"""Ticks per name and event hour, resent copies counted once and late ones in their own hour.

The totals work on batch and streaming frames alike: a stream keeps the distinct ticks and the
totals in Spark's state store, spread over all of a tick's fields, so that no name is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.engagement import value_at_shares
from tallyfeed.operators.ingest import VALID_TICKS_SQL, is_tick_line, parse_tick_lines
from tallyfeed.session import written_once

#: Two ticks that are equal in all of these are copies of one.
TICK = ["id", "name", "qty", "time", "row_num"]
MS_PER_HOUR = 3_600_000


def epoch_hour(time: str) -> Column:
    """Whole hours since 1970 of a column of epoch milliseconds, rounded down for earlier times too."""
    return F.expr(f"{time} div {MS_PER_HOUR} - if({time} % {MS_PER_HOUR} < 0, 1, 0)")


def tick_hour_totals(ticks: DataFrame) -> DataFrame:
    """Number of distinct ticks per name and event hour, with the sum, minimum and maximum of ``qty``."""
    distinct = ticks.select(*TICK).dropDuplicates(TICK)
    return distinct.groupBy("name", epoch_hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum(F.col("qty").cast("long")).alias("total_qty"),
        F.min("qty").alias("min_qty"), F.max("qty").alias("max_qty"))


# Distinct ticks per name and event hour.
TICK_HOUR_TOTALS_SQL = f"""
SELECT name, CAST(floor(time / 3600000.0) AS BIGINT) AS hour, count(*) AS ticks, CAST(sum(qty) AS BIGINT) AS total_qty,
       min(qty) AS min_qty, max(qty) AS max_qty
FROM (SELECT DISTINCT id, name, qty, time, row_num FROM ({VALID_TICKS_SQL}))
GROUP BY ALL
"""


def tick_surges(totals: DataFrame, hours: int = 24, factor: int = 3) -> DataFrame:
    """Hours in which a name sends at least ``factor`` times the ticks of any of the ``hours`` before.

    ``totals`` has ``name``, ``hour`` and ``ticks``.  Every hour hands its count to the hours that look back
    on it, so names are never compared with one another or held in one task.
    """
    own = totals.select("name", "hour", "ticks", F.lit(None).cast("long").alias("earlier"))
    ahead = totals.select("name", F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + hours)).alias("hour"),
                          F.lit(None).cast("long").alias("ticks"), F.col("ticks").alias("earlier"))
    seen = own.unionByName(ahead).groupBy("name", "hour").agg(
        F.max("ticks").alias("ticks"), F.max("earlier").alias("peak_before"))
    return seen.filter(F.col("ticks") >= factor * F.col("peak_before"))


# Hours of a name with three times the ticks of any hour of the day before.
TICK_SURGES_SQL = f"""
WITH totals AS ({TICK_HOUR_TOTALS_SQL})
SELECT t.name, t.hour, t.ticks, max(b.ticks) AS peak_before
FROM totals t JOIN totals b ON b.name = t.name AND b.hour BETWEEN t.hour - 24 AND t.hour - 1
GROUP BY t.name, t.hour, t.ticks HAVING t.ticks >= 3 * max(b.ticks)
"""


def feed_health(lines: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Broken and resent lines per landing hour, and how long the other ticks took to land.

    A tick counts as resent unless it is the first of its copies in the feed, however long ago that
    one landed.  Delays beyond the bigint range count as the nearest end of it.
    """
    landed = lines.withColumn("_landed", F.unix_millis("landed_at"))
    every = landed.groupBy(epoch_hour("_landed").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~is_tick_line(F.col("value"))).alias("invalid"))
    ticks = parse_tick_lines(landed, keep=["_landed"])
    firsts = ticks.groupBy(*TICK).agg(F.min_by("_landed", "offset").alias("_landed"))
    delay = F.coalesce(F.try_subtract("_landed", "time"), F.when(F.col("time") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-2**63)))
    counts = written_once(firsts.groupBy(epoch_hour("_landed").alias("hour"), delay.alias("delay"))
                          .agg(F.count(F.lit(1)).alias("n")), "delays")
    delays = value_at_shares(counts, ["hour"], "delay", {"median_delay_ms": 50, "p99_delay_ms": 99}, rows_per_chunk)
    fresh = F.coalesce("total", F.lit(0))
    return every.join(delays, "hour", "left").select(
        "hour", "lines", "invalid", (F.col("lines") - F.col("invalid") - fresh).alias("resent"), "median_delay_ms", "p99_delay_ms")


# Broken lines, resent ticks and delays per landing hour.
FEED_HEALTH_SQL = f"""
WITH ticks AS (
    SELECT t.*, epoch_ms(l.landed_at) AS landed,
           row_number() OVER (PARTITION BY id, name, qty, time, row_num ORDER BY t."offset") > 1 AS resent
    FROM ({VALID_TICKS_SQL}) t JOIN tick_lines l ON l."offset" = t."offset"
),
delays AS (
    SELECT CAST(floor(landed / 3600000.0) AS BIGINT) AS hour, count(*) AS valid, count_if(resent) AS resent,
           quantile_disc(landed - time, 0.5) FILTER (WHERE NOT resent) AS median_delay_ms,
           quantile_disc(landed - time, 0.99) FILTER (WHERE NOT resent) AS p99_delay_ms
    FROM ticks GROUP BY 1
)
SELECT h.hour, h.lines, h.lines - coalesce(valid, 0) AS invalid, coalesce(resent, 0) AS resent, median_delay_ms, p99_delay_ms
FROM (SELECT CAST(floor(epoch_ms(landed_at) / 3600000.0) AS BIGINT) AS hour, count(*) AS lines FROM tick_lines GROUP BY 1) h
LEFT JOIN delays USING (hour)
"""
