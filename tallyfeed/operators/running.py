"""Running (per-record) aggregates over purchases and cab trips.

Each job emits one row per input record, in the record's arrival order
``seq``.  They all use the chunked scan of :mod:`tallyfeed.operators.scan`,
so a month or destination holding a large share of the feed is spread over
many tasks.  Final per-key totals are plain two-phase aggregates.

Two of the original averages carry an arithmetic slip; the true value is
given and the old one is kept beside it in a ``legacy_*`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.ingest import ONGOING_TRIPS_SQL, VALID_PURCHASES_SQL, ongoing_trips, valid_purchases
from tallyfeed.operators.running_job import RunningJob, run

# ---------------------------------------------------------------------------
# Purchases, keyed by month name (years merge, case matters).
# ---------------------------------------------------------------------------


RUNNING_MIN = RunningJob(valid_purchases, "month", ({"min_qty": ("min", "qty")},), ("seq", "month", "min_qty"))


def running_min(purchases: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Lowest ``qty`` so far per month, one row per valid purchase."""
    return run(RUNNING_MIN, purchases, rows_per_chunk)


_PURCHASES = f"WITH p AS ({VALID_PURCHASES_SQL})"
_MONTH_RUNNING = "(PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

# Running minimum quantity per month.
RUNNING_MIN_SQL = _PURCHASES + f"""
SELECT seq, month, min(qty) OVER {_MONTH_RUNNING} AS min_qty FROM p
"""


RUNNING_MIN_KEEP_FIRST = RunningJob(
    valid_purchases, "month",
    ({"_first": ("min", "struct(seq, date, cat, product)"), "_min_qty": ("min", "qty")},),
    ("seq", "_first.date AS date", "month", "_first.cat AS cat", "_first.product AS product", "_min_qty AS qty"))


def running_min_keep_first(purchases: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Running minimum that replaces only ``qty``.

    The other fields stay those of the month's first valid purchase, so a
    row may combine two records; that is the intended behaviour.
    """
    return run(RUNNING_MIN_KEEP_FIRST, purchases, rows_per_chunk)


# Month's first record with the running minimum quantity.
RUNNING_MIN_KEEP_FIRST_SQL = _PURCHASES + f"""
SELECT seq,
       first_value(date) OVER {_MONTH_RUNNING} AS date, month,
       first_value(cat) OVER {_MONTH_RUNNING} AS cat,
       first_value(product) OVER {_MONTH_RUNNING} AS product,
       min(qty) OVER {_MONTH_RUNNING} AS qty
FROM p
"""


RUNNING_MIN_BY = RunningJob(
    valid_purchases, "month", ({"_best": ("min", "struct(qty, seq, date, month, cat, product)")},),
    ("seq", "_best.seq AS src_seq", "_best.date AS date", "_best.month AS month", "_best.cat AS cat",
     "_best.product AS product", "_best.qty AS qty"))


def running_min_by(purchases: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """The whole record with the lowest ``qty`` so far per month; earliest wins ties."""
    return run(RUNNING_MIN_BY, purchases, rows_per_chunk)


# Record with the running lowest quantity per month, earliest on ties.
RUNNING_MIN_BY_SQL = _PURCHASES + f"""
, best AS (
    SELECT seq, min({{'qty': qty, 'seq': seq}}) OVER {_MONTH_RUNNING} AS b FROM p
)
SELECT best.seq, src.seq AS src_seq, src.date, src.month, src.cat, src.product, src.qty
FROM best JOIN p src ON src.seq = best.b.seq
"""


RUNNING_MONTH_AVG = RunningJob(
    valid_purchases, "month",
    ({"num_products": ("count", "1"), "total_price": ("sum", "CAST(qty AS bigint)")},),
    ("seq", "month", "num_products", "total_price", "total_price / num_products AS avg_profit",
     "total_price - qty + qty div num_products AS legacy_avg"))


def running_month_avg(purchases: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Running count, total and average ``qty`` per month, with the old average.

    ``legacy_avg`` is the earlier total plus ``qty div n`` (integer division
    truncating toward zero), what the original reduce computed for the n-th
    record of a month.
    """
    return run(RUNNING_MONTH_AVG, purchases, rows_per_chunk)


# Running count, total, true and legacy average per month.
RUNNING_MONTH_AVG_SQL = _PURCHASES + f"""
, r AS (
    SELECT seq, month, qty, count(*) OVER {_MONTH_RUNNING} AS n,
           CAST(sum(qty) OVER {_MONTH_RUNNING} AS BIGINT) AS total
    FROM p
)
SELECT seq, month, n AS num_products, total AS total_price, total / n AS avg_profit,
       CAST(total - qty + CAST(trunc(qty / n) AS BIGINT) AS BIGINT) AS legacy_avg
FROM r
"""


def month_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Count, quantity total and average quantity per month of valid purchases."""
    return (valid_purchases(purchases).groupBy("month")
            .agg(F.count(F.lit(1)).alias("num_products"),
                 F.sum(F.col("qty").cast("long")).alias("total_qty"))
            .withColumn("avg_qty", F.col("total_qty") / F.col("num_products")))


# Count, total and average quantity per month.
MONTH_PURCHASE_TOTALS_SQL = _PURCHASES + """
SELECT month, count(*) AS num_products, CAST(sum(qty) AS BIGINT) AS total_qty,
       sum(qty) / count(*) AS avg_qty
FROM p GROUP BY month
"""

# ---------------------------------------------------------------------------
# Cab trips: only ongoing trips, keyed by destination, pickup or driver.
# ---------------------------------------------------------------------------


RUNNING_COUNT = RunningJob(ongoing_trips, "dest_loc", ({"trips": ("count", "1")},), ("seq", "dest_loc", "trips"))


def running_count(trips: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Ongoing trips so far per destination, one row per ongoing trip."""
    return run(RUNNING_COUNT, trips, rows_per_chunk)


_TRIPS = f"WITH t AS ({ONGOING_TRIPS_SQL})"

# Running ongoing trips per destination.
RUNNING_COUNT_SQL = _TRIPS + """
SELECT seq, dest_loc,
       count(*) OVER (PARTITION BY dest_loc ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trips
FROM t
"""


def leaders(counts: DataFrame, beyond: int = 0) -> DataFrame:
    """The first trip to reach each count above ``beyond``, from running counts.

    A destination that only ties does not take the lead.  Grouping by the count
    replaces the single global stream of the original, so no task sees every trip.
    """
    return (counts.filter(F.col("trips") > beyond).groupBy("trips")
            .agg(F.min(F.struct("seq", "dest_loc")).alias("_first"))
            .select(F.col("_first.seq").alias("seq"), F.col("_first.dest_loc").alias("dest_loc"),
                    "trips"))


def running_top_destination(trips: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """The leading destination each time the leading count rises."""
    return leaders(running_count(trips, rows_per_chunk))


# First trip reaching each leading count.
RUNNING_TOP_DESTINATION_SQL = f"""
WITH c AS ({RUNNING_COUNT_SQL})
SELECT min(seq) AS seq, arg_min(dest_loc, seq) AS dest_loc, trips FROM c GROUP BY trips
"""


def destination_trip_counts(trips: DataFrame) -> DataFrame:
    """Ongoing trips per destination."""
    return ongoing_trips(trips).groupBy("dest_loc").agg(F.count(F.lit(1)).alias("trips"))


# Ongoing trips per destination.
DESTINATION_TRIP_COUNTS_SQL = _TRIPS + " SELECT dest_loc, count(*) AS trips FROM t GROUP BY dest_loc"


def pax_job(key: str) -> RunningJob:
    """Running trips and average passengers per ``key`` over ongoing trips with pax.

    ``legacy_avg`` is the running sum of ``pax div n``, the value the original
    job produced by feeding its mis-parenthesised average back into itself.
    It needs ``n`` first, so it is a second scan.
    """
    return RunningJob(
        lambda trips: ongoing_trips(trips).filter(F.col("pax").isNotNull()).select("seq", key, "pax"), key,
        ({"trips": ("count", "1"), "_total": ("sum", "CAST(pax AS bigint)")},
         {"legacy_avg": ("sum", "pax div trips")}),
        ("seq", key, "trips", "_total / trips AS avg_pax", "legacy_avg"))


def running_pax(trips: DataFrame, key: str, rows_per_chunk: int | None = None) -> DataFrame:
    """The result of :func:`pax_job` over a table of trips."""
    return run(pax_job(key), trips, rows_per_chunk)


def avg_pax_by_pickup(trips: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Running average passengers per pickup location."""
    return running_pax(trips, "pickup_loc", rows_per_chunk)


def avg_pax_by_driver(trips: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Running average passengers per driver name (cabs sharing a name merge)."""
    return running_pax(trips, "driver_name", rows_per_chunk)


def running_pax_sql(key: str) -> str:
    """SQL stating the expected result of :func:`running_pax` for ``key``."""
    w = f"(PARTITION BY {key} ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return _TRIPS + f"""
, r AS (
    SELECT seq, {key}, pax, count(*) OVER {w} AS trips, sum(pax) OVER {w} AS total
    FROM t WHERE pax IS NOT NULL
)
SELECT seq, {key}, trips, total / trips AS avg_pax,
       CAST(sum(CAST(trunc(pax / trips) AS BIGINT)) OVER {w} AS BIGINT) AS legacy_avg
FROM r
"""


# Running trips, average and legacy average passengers per pickup location.
AVG_PAX_BY_PICKUP_SQL = running_pax_sql("pickup_loc")
# Running trips, average and legacy average passengers per driver.
AVG_PAX_BY_DRIVER_SQL = running_pax_sql("driver_name")


def pax_totals(trips: DataFrame, key: str) -> DataFrame:
    """Trips, passengers and average passengers per ``key`` over ongoing trips with pax."""
    return (ongoing_trips(trips).filter(F.col("pax").isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(F.col("pax").cast("long")).alias("total_pax"))
            .withColumn("avg_pax", F.col("total_pax") / F.col("trips")))


def pax_totals_sql(key: str) -> str:
    """SQL stating the expected result of :func:`pax_totals` for ``key``."""
    return _TRIPS + f"""
SELECT {key}, count(*) AS trips, CAST(sum(pax) AS BIGINT) AS total_pax, sum(pax) / count(*) AS avg_pax
FROM t WHERE pax IS NOT NULL GROUP BY {key}
"""


# Trips and passengers per pickup location.
PICKUP_PAX_TOTALS_SQL = pax_totals_sql("pickup_loc")
# Trips and passengers per driver name.
DRIVER_PAX_TOTALS_SQL = pax_totals_sql("driver_name")


# Running count, total and minimum quantity per month.
RUNNING_MONTH_FOLD_SQL = _PURCHASES + f"""
SELECT seq, month, count(*) OVER {_MONTH_RUNNING} AS num_products,
       CAST(sum(qty) OVER {_MONTH_RUNNING} AS BIGINT) AS total_price,
       min(qty) OVER {_MONTH_RUNNING} AS min_qty
FROM p
"""
