"""Ingestion: landed lines and text records into typed tables.

Each parser is a projection plus a filter, so it runs inside whole-stage
codegen right after the scan; bad records are split off by the same
predicate into a quarantine output instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions.text import millis_to_timestamp, strict_int

# ---------------------------------------------------------------------------
# Event feed lines: "id name qty time row_num", single spaces.
# ---------------------------------------------------------------------------


# A field of id or name: anything but space, tab or carriage return.
_WORD = r"[^ \t\r]+"
# Sign and digits that always fit: up to 9 significant digits for an int,
# 18 for a bigint.  Longer numbers take the slow path with a range check.
_INT_FITS = r"[+-]?0*[0-9]{1,9}"
_LONG_FITS = r"[+-]?0*[0-9]{1,18}"
_NUMBER = r"[+-]?[0-9]+"
# The whole line; \z is the absolute end, so a trailing \r never matches.
TICK_FAST_PATTERN = rf"^{_WORD} {_WORD} {_INT_FITS} {_LONG_FITS} {_INT_FITS} *\z"
TICK_SHAPE_PATTERN = rf"^{_WORD} {_WORD} {_NUMBER} {_NUMBER} {_NUMBER} *\z"


def _tick_fields(value: Column) -> Column:
    # Only trailing spaces are dropped; everything else must already be clean.
    return F.split(F.regexp_replace(value, r" +\z", ""), " ", -1)


def _tick_is_valid(value: Column) -> Column:
    """One regex for nearly every line; the range check only for long numbers."""
    fields = _tick_fields(value)
    fits = (F.get(fields, 2).try_cast("int").isNotNull()
            & F.get(fields, 3).try_cast("bigint").isNotNull()
            & F.get(fields, 4).try_cast("int").isNotNull())
    return F.coalesce(value.rlike(TICK_FAST_PATTERN)
                      | (value.rlike(TICK_SHAPE_PATTERN) & fits), F.lit(False))


def parse_tick_lines(lines: DataFrame, on_error: str = "drop", keep: Sequence[str] = ()) -> DataFrame:
    """Typed ticks from event feed lines ``(offset, value)``; invalid lines give no row.

    A line is valid when, after dropping trailing spaces, it splits on single
    spaces into exactly five non-empty fields with ``qty`` and ``row_num``
    ints and ``time`` a bigint, each a sign and ASCII digits in range; a tab
    or carriage return anywhere makes it invalid.  ``ts`` is the UTC
    timestamp of ``time`` ms.  Validation is a single anchored regex, and the
    line is split once, in the projection.  Works on batch and streaming
    frames alike.  With ``on_error="raise"`` the job fails on the first
    invalid line instead of leaving it out.  ``keep`` names columns of the
    feed to hand on.
    """
    if on_error not in ("drop", "raise"):
        raise ValueError(f"on_error must be 'drop' or 'raise', not {on_error!r}")
    checked = _tick_is_valid(F.col("value"))
    if on_error == "raise":
        checked = F.when(checked, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("invalid tick line at offset "), F.col("offset").cast("string"))))
    valid = lines.select("offset", "value", *keep).filter(checked)
    fields = _tick_fields(F.col("value"))
    typed = valid.select(
        "offset",
        F.get(fields, 0).alias("id"), F.get(fields, 1).alias("name"),
        F.get(fields, 2).try_cast("int").alias("qty"),
        F.get(fields, 3).try_cast("bigint").alias("time"),
        F.get(fields, 4).try_cast("int").alias("row_num"), *keep)
    return typed.withColumn("ts", millis_to_timestamp(F.col("time")))


def is_tick_line(value: Column) -> Column:
    """True for feed lines that :func:`parse_tick_lines` takes."""
    return _tick_is_valid(value)


def reject_tick_lines(lines: DataFrame) -> DataFrame:
    """Event feed lines that fail the tick format, unchanged, for quarantine."""
    return lines.select("offset", "value").filter(~_tick_is_valid(F.col("value")))


TICK_RULE_SQL = """
WITH split AS (
    SELECT "offset", value, string_split(regexp_replace(value, ' +$', ''), ' ') AS f
    FROM tick_lines
), typed AS (
    SELECT "offset", value, f,
           CASE WHEN len(f) = 5 AND regexp_full_match(f[3], '[+-]?[0-9]+')
                THEN TRY_CAST(f[3] AS INTEGER) END AS qty,
           CASE WHEN len(f) = 5 AND regexp_full_match(f[4], '[+-]?[0-9]+')
                THEN TRY_CAST(f[4] AS BIGINT) END AS time,
           CASE WHEN len(f) = 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                THEN TRY_CAST(f[5] AS INTEGER) END AS row_num
    FROM split
), judged AS (
    SELECT *, coalesce(len(f) = 5 AND f[1] <> '' AND f[2] <> ''
                       AND strpos(value, chr(9)) = 0 AND strpos(value, chr(13)) = 0
                       AND qty IS NOT NULL AND time IS NOT NULL AND row_num IS NOT NULL,
                       false) AS valid
    FROM typed
)
"""

# Valid ticks of the event feed, as the tick format defines them.
VALID_TICKS_SQL = TICK_RULE_SQL + """
SELECT "offset", f[1] AS id, f[2] AS name, qty, time, row_num, epoch_ms(time) AS ts
FROM judged WHERE valid
"""

# Lines of the event feed that fail the tick format.
TICK_REJECTS_SQL = TICK_RULE_SQL + """
SELECT "offset", value FROM judged WHERE NOT valid
"""

# ---------------------------------------------------------------------------
# Record feeds.
# ---------------------------------------------------------------------------

TRIP_FIELDS = ["id", "number", "cab_type", "driver_name", "is_ongoing",
               "pickup_loc", "dest_loc", "passenger_cnt"]


def type_cab_trips(trips: DataFrame) -> DataFrame:
    """Trip records with their eight text fields kept as they are, plus ``pax``.

    ``pax`` is ``passenger_cnt`` as an int when it is sign and digits in
    range, else null (idle trips hold the text ``'null'`` there).
    """
    return trips.select("seq", *TRIP_FIELDS,
                        strict_int(F.col("passenger_cnt"), "int").alias("pax"))


def ongoing_trips(trips: DataFrame) -> DataFrame:
    """Trips whose ``is_ongoing`` is exactly ``yes``, typed afterwards.

    The filter comes first so that idle trips never reach the passenger cast.
    """
    return type_cab_trips(trips.filter(F.col("is_ongoing") == "yes"))


# Typed trip records.
CAB_TRIPS_SQL = """
SELECT seq, id, number, cab_type, driver_name, is_ongoing, pickup_loc, dest_loc, passenger_cnt,
       CASE WHEN regexp_full_match(passenger_cnt, '[+-]?[0-9]+')
            THEN TRY_CAST(passenger_cnt AS INTEGER) END AS pax
FROM trip_records
"""

# Trips in progress, typed.
ONGOING_TRIPS_SQL = CAB_TRIPS_SQL + " WHERE is_ongoing = 'yes'"


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase records with a quantity; records with null ``qty`` are set aside."""
    return purchases.filter(F.col("qty").isNotNull()).select(
        "seq", "date", "month", "cat", "product", "qty")


def purchase_rejects(purchases: DataFrame) -> DataFrame:
    """Purchase records without a quantity, for quarantine."""
    return purchases.filter(F.col("qty").isNull())


# Purchases with a quantity.
VALID_PURCHASES_SQL = """
SELECT seq, date, month, cat, product, qty FROM purchase_records WHERE qty IS NOT NULL
"""


def project_month_qty(purchases: DataFrame) -> DataFrame:
    """Valid purchases narrowed to ``seq, month, qty`` with a constant ``one``."""
    return valid_purchases(purchases).select(
        "seq", "month", "qty", F.lit(1).cast("int").alias("one"))


# Month and quantity of valid purchases with a constant one.
PROJECT_MONTH_QTY_SQL = """
SELECT seq, month, qty, 1 AS one FROM purchase_records WHERE qty IS NOT NULL
"""

EMPLOYEE_FIELDS = ["seq", "employee_id", "name", "role", "department", "department_id"]


# The employee feed as landed.
EMPLOYEES_SQL = "SELECT seq, employee_id, name, role, department, department_id FROM staff_records"


def type_employees(staff: DataFrame) -> DataFrame:
    """Employee feed rows, all six fields unchanged."""
    return staff.select(*EMPLOYEE_FIELDS)


CLICK_FIELDS = ["user_id", "network_name", "user_ip", "user_country", "website",
                "time_spent_seconds"]


# The visit log as landed.
CLICKS_SQL = """
SELECT user_id, network_name, user_ip, user_country, website, time_spent_seconds FROM visit_records
"""


def type_clicks(visits: DataFrame) -> DataFrame:
    """Visit log rows with their six typed fields unchanged."""
    return visits.select(*CLICK_FIELDS)


def id_pairs(places: DataFrame, persons: DataFrame) -> DataFrame:
    """Both inputs of the join job as ``(side, id, label)`` rows."""
    return (places.select(F.lit("left").alias("side"), "id", "label")
            .unionByName(persons.select(F.lit("right").alias("side"), "id", "label")))


# Both join inputs tagged with their side.
ID_PAIRS_SQL = """
SELECT 'left' AS side, id, label FROM place_names
UNION ALL
SELECT 'right' AS side, id, label FROM person_places
"""
