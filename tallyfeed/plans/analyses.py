"""The multi-output jobs: the visit-log analysis and the cab trip analysis.

Each reads its input once, keeps the typed rows for the branches that share
them, and produces several results.  As a query they return the results as
one tagged table; as a job (:func:`run_click_analysis`,
:func:`run_cab_trip_analysis`) each branch is written to its own folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.operators import running, visits
from tallyfeed.session import checkpoint_root
from tallyfeed.sources.tables import read_table


def click_branches(visit_log: DataFrame) -> dict[str, DataFrame]:
    """Clicks per site, the most and least clicked site, distinct users per site."""
    return {
        "clicks_per_site": visits.clicks_per_site(visit_log),
        "most_clicked_site": visits.most_clicked_site(visit_log),
        "least_clicked_site": visits.least_clicked_site(visit_log),
        "distinct_users_per_site": visits.distinct_users_per_site(visit_log),
    }


def click_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The visit-log job in one pass: per website its clicks, distinct users and
    whether it is the most or the least clicked site (ties to the lowest name).

    Derived from a single aggregate of the log, so the four results agree.
    """
    summary = visits.site_click_summary(read_table(spark, root, "visit_records"))
    sites = summary.count()
    return summary.select("website", "clicks", "users",
                          (F.col("rank") == 1).alias("most_clicked"),
                          (F.col("rank") == F.lit(sites)).alias("least_clicked"))


def trip_branches(trips: DataFrame) -> dict[str, DataFrame]:
    """Leader, pickup and driver branches over the same trip records."""
    return {
        "running_top_destination": running.running_top_destination(trips),
        "avg_pax_by_pickup": running.avg_pax_by_pickup(trips),
        "avg_pax_by_driver": running.avg_pax_by_driver(trips),
    }


def cab_trip_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The cab job in one table: ``branch, seq, key, trips, avg_pax, legacy_avg``.

    ``branch`` is ``leader`` (``key`` a destination, one row per new leading
    count), ``pickup`` or ``driver`` (one row per ongoing trip with a
    passenger count).  Trips are read once: the ongoing ones are kept as a
    checkpoint in the session's shared checkpoint folder and feed all three
    branches.  The ongoing filter runs before passenger counts are typed.
    """
    checkpoint_root(spark)
    trips = (read_table(spark, root, "trip_records").filter(F.col("is_ongoing") == "yes")
             .checkpoint(eager=True))
    b = trip_branches(trips)
    leader = b["running_top_destination"].select(
        F.lit("leader").alias("branch"), "seq", F.col("dest_loc").alias("key"), "trips",
        F.lit(None).cast("double").alias("avg_pax"), F.lit(None).cast("long").alias("legacy_avg"))
    pickup = b["avg_pax_by_pickup"].select(
        F.lit("pickup").alias("branch"), "seq", F.col("pickup_loc").alias("key"), "trips",
        "avg_pax", "legacy_avg")
    driver = b["avg_pax_by_driver"].select(
        F.lit("driver").alias("branch"), "seq", F.col("driver_name").alias("key"), "trips",
        "avg_pax", "legacy_avg")
    return leader.unionByName(pickup).unionByName(driver)


def _write_all(results: dict[str, DataFrame], output: str) -> None:
    for name, df in results.items():
        df.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{name}")


def run_click_analysis(spark: SparkSession, input_root: str, output: str) -> None:
    """Run the visit-log job: four result folders under ``output``."""
    visit_log = read_table(spark, input_root, "visit_records").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_all(click_branches(visit_log), output)
    finally:
        visit_log.unpersist()


def run_cab_trip_analysis(spark: SparkSession, input_root: str, output: str) -> None:
    """Run the cab job: one read, then leader, pickup and driver folders under ``output``."""
    trips = read_table(spark, input_root, "trip_records").filter(
        F.col("is_ongoing") == "yes").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_all(trip_branches(trips), output)
    finally:
        trips.unpersist()
