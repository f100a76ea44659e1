"""Website visit log analyses: clicks, distinct users, top-1 and ordering.

All counts are two-phase aggregates (combined map-side before the shuffle),
so a website holding a large share of the log does not overload one task.
Exact distinct counts aggregate ``(website, user_id)`` pairs first, which
spreads a hot website over many tasks.  Jobs that need an aggregate more than once
write it to the shared work folder, so that the log itself is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.joins import broadcast_if_bounded
from tallyfeed.operators.scan import running_sorted
from tallyfeed.session import written_once


def clicks_per_site(visits: DataFrame) -> DataFrame:
    """Rows per website, exact repeats included; websites compared exactly."""
    return visits.groupBy("website").agg(F.count(F.lit(1)).alias("clicks"))


# Clicks per website.
CLICKS_PER_SITE_SQL = "SELECT website, count(*) AS clicks FROM visit_records GROUP BY website"


def distinct_users_per_site(visits: DataFrame) -> DataFrame:
    """Visits and exact distinct ``user_id`` values per website."""
    return visits.groupBy("website").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("user_id").alias("users"))


# Visits and distinct users per website.
DISTINCT_USERS_PER_SITE_SQL = """
SELECT website, count(*) AS visits, count(DISTINCT user_id) AS users
FROM visit_records GROUP BY website
"""

# Log2 of the distinct-user sketch's bucket count: 2^16 buckets give a
# relative standard error near 0.4%, so every estimate stays well inside 5%.
SKETCH_LG_K = 16
# Sites of fewer distinct users than this get an exact count.
EXACT_BELOW = 100
# Sites estimated up to this factor above it are counted too, many times the sketch's error.
EXACT_MARGIN = 1.1


def approx_distinct_users_per_site(visits: DataFrame, lg_k: int = SKETCH_LG_K,
                                   exact_below: int = EXACT_BELOW) -> DataFrame:
    """Visits and an estimate of distinct users per website.

    A HyperLogLog sketch per website gives the estimate in one pass; sketches
    are merged map-side, so a site's buffer never grows with its traffic.
    Sites whose estimate is small are counted exactly in a second, narrow
    pass over just those sites, so small counts are exact while large sites
    never need an exact distinct.
    """
    sketch = written_once(visits.groupBy("website").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("estimate")), "site-sketches")
    # The small-site list is broadcast when bounded, so the log is filtered
    # map-side and a hot site's rows are never shuffled just to be dropped.
    small = broadcast_if_bounded(sketch.filter(F.col("estimate") < exact_below * EXACT_MARGIN).select("website"))
    exact = (visits.join(small, "website", "left_semi")
             .groupBy("website").agg(F.count_distinct("user_id").alias("exact")))
    return (sketch.join(exact, "website", "left")
            .select("website", "visits",
                    F.coalesce(F.col("exact"), F.col("estimate")).cast("double")
                    .alias("users_estimate")))


def site_click_summary(visits: DataFrame, chunks: int | None = None) -> DataFrame:
    """Clicks, distinct users and click rank per website in one job.

    Rank orders websites by clicks descending, then website ascending; it is
    computed with a chunked scan, so no single task ranks every website.
    """
    per_site = written_once(distinct_users_per_site(visits).withColumnRenamed("visits", "clicks"), "sites")
    ranked = running_sorted(per_site, [("clicks", True), ("website", False)],
                            {"rank": ("count", F.lit(1))}, chunks=chunks)
    return ranked.select("website", "clicks", "users", "rank")


# Clicks, distinct users and click rank per website.
SITE_CLICK_SUMMARY_SQL = """
SELECT website, count(*) AS clicks, count(DISTINCT user_id) AS users,
       row_number() OVER (ORDER BY count(*) DESC, website) AS rank
FROM visit_records GROUP BY website
"""


def most_clicked_site(visits: DataFrame) -> DataFrame:
    """The website with the most clicks; ties go to the lowest name."""
    return clicks_per_site(visits).orderBy(F.desc("clicks"), F.asc("website")).limit(1)


# Website with the most clicks.
MOST_CLICKED_SITE_SQL = CLICKS_PER_SITE_SQL + " ORDER BY clicks DESC, website LIMIT 1"


def least_clicked_site(visits: DataFrame) -> DataFrame:
    """The website with the fewest clicks; ties go to the lowest name."""
    return clicks_per_site(visits).orderBy(F.asc("clicks"), F.asc("website")).limit(1)


# Website with the fewest clicks.
LEAST_CLICKED_SITE_SQL = CLICKS_PER_SITE_SQL + " ORDER BY clicks, website LIMIT 1"

# Positions of one (website, user) pair are generated in blocks of this size,
# so no single array or task holds the positions of a very frequent pair.
POSITION_BLOCK = 100_000


def sort_within_group(visits: DataFrame, chunks: int | None = None,
                      block: int = POSITION_BLOCK) -> DataFrame:
    """Each website's visits ordered by ``user_id`` as text, with positions.

    Rows with equal ``(website, user_id)`` are indistinguishable, so the job
    counts each pair, finds the pair's first position with a chunked running
    sum over the pairs, and generates positions ``start + 1 .. start + count``.
    Large pairs are cut into blocks that are spread over tasks.
    """
    pairs = written_once(visits.groupBy("website", "user_id").agg(F.count(F.lit(1)).alias("c")), "site-users")
    starts = running_sorted(pairs, [("user_id", False)], {"before": ("sum", F.col("c"))},
                            keys=["website"], exclusive=True, chunks=chunks)
    starts = starts.withColumn("start", F.coalesce(F.col("before"), F.lit(0)))
    blocks = starts.select(
        "website", "user_id", "start", "c",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("c") - 1,
                             F.lit(block).cast("long"))).alias("b"))
    big = blocks.filter(F.col("c") > block).repartition("website", "user_id", "b")
    spread = blocks.filter(F.col("c") <= block).unionByName(big)
    return spread.select(
        "website",
        F.explode(F.sequence(F.col("start") + F.col("b") + 1,
                             F.col("start") + F.least(F.col("b") + block, F.col("c")))).alias("pos"),
        "user_id")


# Each website's visits ordered by user id.
SORT_WITHIN_GROUP_SQL = """
SELECT website, row_number() OVER (PARTITION BY website ORDER BY user_id) AS pos, user_id
FROM visit_records
"""
