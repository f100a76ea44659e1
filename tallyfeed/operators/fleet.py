"""Where every cab stands now, and where trips and cabs go next.

A cab's state can be merged with its state over later records, so a stream reduces each micro-batch
to one row per cab, and the records of a very busy cab are counted map-side like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.ingest import TRIP_FIELDS
from tallyfeed.operators.joins import broadcast_if_bounded
from tallyfeed.operators.scan import running


def cab_states(trips: DataFrame) -> DataFrame:
    """One state per cab: its ``latest`` record, where it was last ``headed``, ``idle`` records since, and ``trips``."""
    ongoing = F.coalesce(F.col("is_ongoing") == "yes", F.lit(False))
    last = trips.groupBy("id").agg(F.max(F.when(ongoing, F.col("seq"))).alias("_left"))
    # A cab that was never on a trip has been idle for all of its records.
    since = ~ongoing & (F.col("_left").isNull() | (F.col("seq") > F.col("_left")))
    return trips.join(broadcast_if_bounded(last), "id").groupBy("id").agg(
        F.max(F.struct("seq", "number", "cab_type", "driver_name")).alias("latest"),
        F.max(F.when(ongoing, F.struct("seq", "dest_loc"))).alias("headed"),
        F.count_if(since).alias("idle"), F.count_if(ongoing).alias("trips"))


def merge_cab_states(states: DataFrame) -> DataFrame:
    """One state per cab from its states over separate stretches of the feed, of which there must be few."""
    merged = states.groupBy("id").agg(
        F.max("latest").alias("latest"), F.max("headed").alias("headed"), F.sum("trips").alias("trips"),
        F.collect_list(F.struct(F.col("latest.seq").alias("upto"), "idle")).alias("_parts"))
    # Stretches that ended before the last trip began no longer count as idle.
    since = F.filter("_parts", lambda part: F.col("headed").isNull() | (part["upto"] >= F.col("headed.seq")))
    idle = F.aggregate(since, F.lit(0).cast("long"), lambda total, part: total + part["idle"])
    return merged.select("id", "latest", "headed", idle.alias("idle"), "trips")


def fleet_rows(states: DataFrame) -> DataFrame:
    """Cab states as a table for dispatchers."""
    return states.select(
        "id", F.col("latest.seq").alias("last_seq"), "latest.number", "latest.cab_type", "latest.driver_name",
        (F.col("idle") == 0).alias("busy"), F.col("headed.dest_loc").alias("last_loc"), F.col("idle").alias("idle_records"), "trips")


def fleet_status(trips: DataFrame) -> DataFrame:
    """Each cab's current state: busy or not, who drives it and where it was last headed."""
    return fleet_rows(cab_states(trips))


# The current state of each cab.
FLEET_STATUS_SQL = """
WITH marked AS (
    SELECT *, is_ongoing = 'yes' AS ongoing, max(CASE WHEN is_ongoing = 'yes' THEN seq END) OVER (PARTITION BY id) AS left_at
    FROM trip_records
)
SELECT id, max(seq) AS last_seq, arg_max(number, seq) AS number, arg_max(cab_type, seq) AS cab_type,
       arg_max(driver_name, seq) AS driver_name, arg_max(ongoing, seq) AS busy,
       arg_max(dest_loc, seq) FILTER (WHERE ongoing) AS last_loc,
       count_if(left_at IS NULL OR seq > left_at) AS idle_records, count_if(ongoing) AS trips
FROM marked GROUP BY id
"""


def location_flows(trips: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Trips from each location to each other one, and pickups there after a drop-off here.

    A record that repeats the cab's trip before it adds a trip but no pickup.
    """
    record = F.struct("seq", *TRIP_FIELDS)
    ongoing = trips.filter(F.col("is_ongoing") == "yes").select("seq", *TRIP_FIELDS)
    rows = running(ongoing, "seq", {"_before": ("max", record)}, keys=["id"], exclusive=True, rows_per_chunk=rows_per_chunk)
    repeated = F.struct(*TRIP_FIELDS).eqNullSafe(F.struct(*[F.col(f"_before.{name}").alias(name) for name in TRIP_FIELDS]))
    trip = F.struct(F.col("pickup_loc").alias("from_loc"), F.col("dest_loc").alias("to_loc"), F.lit(1).alias("trip"), F.lit(0).alias("next"))
    pickup = F.struct(F.col("_before.dest_loc").alias("from_loc"), F.col("pickup_loc").alias("to_loc"), F.lit(0).alias("trip"), F.lit(1).alias("next"))
    moves = rows.select(F.explode(F.when(F.col("_before").isNull() | repeated, F.array(trip)).otherwise(F.array(trip, pickup))).alias("_m"))
    return moves.groupBy("_m.from_loc", "_m.to_loc").agg(
        F.sum("_m.trip").alias("trips"), F.sum("_m.next").alias("next_pickups"))


# Trips and next pickups per ordered pair of locations.
LOCATION_FLOWS_SQL = """
WITH moves AS (
    SELECT *, row(number, cab_type, driver_name, pickup_loc, dest_loc, passenger_cnt) AS fields,
           lag(row(number, cab_type, driver_name, pickup_loc, dest_loc, passenger_cnt)) OVER w AS before, lag(dest_loc) OVER w AS left_at
    FROM trip_records WHERE is_ongoing = 'yes' WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT from_loc, to_loc, CAST(sum(trip) AS BIGINT) AS trips, CAST(sum(next) AS BIGINT) AS next_pickups FROM (
    SELECT pickup_loc AS from_loc, dest_loc AS to_loc, 1 AS trip, 0 AS next FROM moves
    UNION ALL
    SELECT left_at, pickup_loc, 0, 1 FROM moves WHERE before IS NOT NULL AND fields IS DISTINCT FROM before
) GROUP BY from_loc, to_loc
"""
