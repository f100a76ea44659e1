"""How long visitors stay on each website, and where most of its visits come from.

Percentiles are exact.  Visits are first counted by website and duration; a running sum
over these counts then finds the duration that a given share of visits does not exceed, so a
busy website is never collected or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.scan import running
from tallyfeed.session import written_once


def value_at_shares(counts: DataFrame, keys: list[str], value: str, shares: dict[str, int],
                    rows_per_chunk: int | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per key, from rows that count ``n`` for each key and value.

    The counts are read twice, so they should come from a table.  ``shares`` maps output columns to percents: the smallest value that at least so many percent do
    not exceed.  Also returns ``total``, the sum of ``n``.
    """
    upto = running(counts, value, {"_upto": ("sum", F.col("n"))}, keys=keys, rows_per_chunk=rows_per_chunk)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("total") * percent, F.col(value)))

    return upto.join(totals, keys).groupBy(*keys).agg(
        F.first("total").alias("total"), *[reached(p).alias(name) for name, p in shares.items()])


def _most_frequent(visits: DataFrame, column: str, name: str, count: str) -> DataFrame:
    """The most frequent value per website and its number; ties go to the lowest."""
    counts = visits.groupBy("website", column).agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col(column).isNotNull(), F.struct((-F.col("n")).alias("n"), F.col(column).alias("v"))))
    return counts.groupBy("website").agg(best.alias("_b")).select(
        "website", F.col("_b.v").alias(name), F.coalesce(-F.col("_b.n"), F.lit(0)).alias(count))


def site_engagement(visits: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Timed visits, mean, median and 95th percentile of seconds, and top country and network per website.

    Visits without a duration, or with a negative one, aren't timed but count for the rest.
    """
    timed = visits.filter(F.col("time_spent_seconds") >= 0)
    counts = written_once(timed.groupBy("website", "time_spent_seconds").agg(F.count(F.lit(1)).alias("n")), "durations")
    times = value_at_shares(counts, ["website"], "time_spent_seconds", {"median_seconds": 50, "p95_seconds": 95},
                            rows_per_chunk)
    means = timed.groupBy("website").agg(F.avg("time_spent_seconds").alias("avg_seconds"))
    countries = _most_frequent(visits, "user_country", "top_country", "country_visits")
    networks = _most_frequent(visits, "network_name", "top_network", "_n")
    return (countries.join(networks, "website").join(times, "website", "left").join(means, "website", "left")
            .select("website", F.coalesce("total", F.lit(0)).alias("timed_visits"), "avg_seconds", "median_seconds",
                    "p95_seconds", "top_country", "country_visits", "top_network"))


# Durations and main origins of the visits to each website.
SITE_ENGAGEMENT_SQL = """
WITH timed AS (SELECT * FROM visit_records WHERE time_spent_seconds >= 0),
times AS (
    SELECT website, count(*) AS timed_visits, avg(time_spent_seconds) AS avg_seconds,
           quantile_disc(time_spent_seconds, 0.5) AS median_seconds, quantile_disc(time_spent_seconds, 0.95) AS p95_seconds
    FROM timed GROUP BY website
),
countries AS (
    SELECT website, user_country, count(*) AS n FROM visit_records WHERE user_country IS NOT NULL
    GROUP BY website, user_country
    QUALIFY row_number() OVER (PARTITION BY website ORDER BY n DESC, user_country) = 1
),
networks AS (
    SELECT website, network_name, count(*) AS n FROM visit_records WHERE network_name IS NOT NULL
    GROUP BY website, network_name
    QUALIFY row_number() OVER (PARTITION BY website ORDER BY n DESC, network_name) = 1
)
SELECT s.website, coalesce(timed_visits, 0) AS timed_visits, avg_seconds, median_seconds, p95_seconds,
       user_country AS top_country, coalesce(countries.n, 0) AS country_visits, network_name AS top_network
FROM (SELECT DISTINCT website FROM visit_records) s LEFT JOIN times USING (website)
LEFT JOIN countries USING (website) LEFT JOIN networks USING (website)
"""
