"""How much a tumbling window job would lose at each tolerated delay, so that a user can choose one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.ingest import VALID_TICKS_SQL
from tallyfeed.operators.scan import Bounds
from tallyfeed.operators.time_windows import WATERMARK, with_watermark

#: Tolerated delays to compare, in milliseconds.
DELAYS_MS = (0, 1_000, 10_000, 60_000, 600_000, 3_600_000, 7_200_000)


def late_loss_by_delay(ticks: DataFrame, size_ms: int = 3000, delays_ms: Sequence[int] = DELAYS_MS,
                       rows_per_chunk: int | None = None, offset_bounds: Bounds | None = None) -> DataFrame:
    """Ticks and windows lost at each delay, all from one pass.

    A tick's slack is how far the feed's largest earlier time lies past the end of its window.  The tick is
    lost at every delay up to its slack, and a window is lost whole up to the least slack of its ticks.
    """
    if any(d < 0 for d in delays_ms):
        raise ValueError("delays must not be negative")
    seen = with_watermark(ticks.select("offset", "name", "time"), 0, rows_per_chunk, offset_bounds)
    # The end of the window is null past the bigint range, where no time can reach it.
    end = F.try_add("time", size_ms - F.pmod("time", F.lit(size_ms)))
    past = F.when(F.col(WATERMARK) >= end, F.coalesce(F.try_subtract(F.col(WATERMARK), end), F.lit(2**63 - 1)))
    # Rounded down, also for times before 1970.
    number = F.expr(f"time div {size_ms} - if(time % {size_ms} < 0, 1, 0)")
    slack = seen.select("name", number.alias("_window"), F.coalesce(past, F.lit(-1)).alias("_slack"))
    windows = slack.groupBy("name", "_window").agg(
        F.count(F.lit(1)).alias("n"), F.min("_slack").alias("least"), F.max("_slack").alias("most"),
        *[F.count_if(F.col("_slack") >= F.lit(d)).alias(f"lost_{i}") for i, d in enumerate(delays_ms)])
    totals = windows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[
        F.struct(F.lit(d).cast("long").alias("delay_ms"), F.coalesce(F.sum(f"lost_{i}"), F.lit(0)).alias("lost"),
                 F.count_if((F.col("most") >= d) & (F.col("least") < d)).alias("windows_short"),
                 F.count_if(F.col("least") >= d).alias("windows_gone")).alias(f"d{i}")
        for i, d in enumerate(delays_ms)])
    rows = totals.select("n", F.explode(F.array(*[f"d{i}" for i in range(len(delays_ms))])).alias("d"))
    return rows.select("d.delay_ms", "d.lost", (F.col("n") - F.col("d.lost")).alias("kept"),
                       F.when(F.col("n") > 0, F.col("d.lost") / F.col("n")).alias("lost_share"),
                       "d.windows_short", "d.windows_gone")


# Losses of the 3-second tumbling job at each of the delays.
LATE_LOSS_BY_DELAY_SQL = f"""
WITH v AS ({VALID_TICKS_SQL}),
m AS (
    SELECT name, CAST(time AS HUGEINT) - ((time % 3000) + 3000) % 3000 AS ws,
           max(CAST(time AS HUGEINT)) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM v
),
d AS (SELECT unnest([{", ".join(map(str, DELAYS_MS))}])::BIGINT AS delay_ms),
w AS (
    SELECT delay_ms, name, ws, count(ws) AS n, count_if(coalesce(ws + 3000 <= seen - delay_ms, false)) AS lost
    FROM d LEFT JOIN m ON true GROUP BY ALL
)
SELECT delay_ms, CAST(sum(lost) AS BIGINT) AS lost, CAST(sum(n - lost) AS BIGINT) AS kept,
       CASE WHEN sum(n) > 0 THEN sum(lost) / sum(n) END AS lost_share,
       count_if(lost > 0 AND lost < n) AS windows_short, count_if(n > 0 AND lost = n) AS windows_gone
FROM w GROUP BY delay_ms
"""
