"""Declared schemas of every landed input and of the typed records.

Nothing is inferred from data: each feed is read with the schema below.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``name type, ...`` text, built without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Landed inputs, as they arrive.
TICK_LINES = _schema("offset bigint, landed_at timestamp, value string")
TRIP_RECORDS = _schema(
    "seq bigint, id string, number string, cab_type string, driver_name string, "
    "is_ongoing string, pickup_loc string, dest_loc string, passenger_cnt string")
VISIT_RECORDS = _schema(
    "user_id string, network_name string, user_ip bigint, user_country string, "
    "website string, time_spent_seconds int")
PURCHASE_RECORDS = _schema(
    "seq bigint, date string, month string, cat string, product string, qty int")
STAFF_RECORDS = _schema(
    "seq bigint, employee_id string, name string, role string, department string, "
    "department_id string")
STAFF_EXCLUSIONS = _schema(
    "employee_id string, name string, role string, department string, "
    "department_id string, effective_seq bigint")
TEXT_LINES = _schema("line_no bigint, value string")
PLACE_NAMES = _schema("id bigint, label string")
PERSON_PLACES = _schema("id bigint, label string")
MESSAGE_FEED = _schema("offset bigint, received_at timestamp, value string")
NUMBER_FEED = _schema("seq bigint, value int")
DART_POINTS = _schema("point_id bigint, x double, y double")

TABLES: dict[str, T.StructType] = {
    "tick_lines": TICK_LINES,
    "trip_records": TRIP_RECORDS,
    "visit_records": VISIT_RECORDS,
    "purchase_records": PURCHASE_RECORDS,
    "staff_records": STAFF_RECORDS,
    "staff_exclusions": STAFF_EXCLUSIONS,
    "text_lines": TEXT_LINES,
    "place_names": PLACE_NAMES,
    "person_places": PERSON_PLACES,
    "message_feed": MESSAGE_FEED,
    "number_feed": NUMBER_FEED,
    "dart_points": DART_POINTS,
}

# Typed records produced by the ingestion jobs.
TICKS = _schema(
    "offset bigint, id string, name string, qty int, time bigint, row_num int, ts timestamp")
CAB_TRIPS = _schema(
    "seq bigint, id string, number string, cab_type string, driver_name string, "
    "is_ongoing string, pickup_loc string, dest_loc string, passenger_cnt string, pax int")
