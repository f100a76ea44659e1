"""Batch jobs: each reads the landed tables under ``root`` and returns its result.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the landed tables (``<root>/<table>.parquet``), and returns a DataFrame; some
write intermediate tables to the shared work folder while they are built.
:mod:`tallyfeed.plans.cli` runs any of them as a named job that writes its
result to an output folder.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.operators import count_windows, engagement, exclusion, fleet, ingest, joins, lateness, lines, messages
from tallyfeed.operators import numbers, running, sales, site_links, staff_history, tick_hours, time_windows, udf, visits
from tallyfeed.operators.scan import Bounds, scan_bounds
from tallyfeed.sources.tables import read_table


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_tick_lines(read_table(spark, root, "tick_lines"))


def _offsets(spark: SparkSession, root: str) -> Bounds:
    """Offset range and row count of the landed feed, read without parsing a line."""
    return scan_bounds(read_table(spark, root, "tick_lines"), "offset")["offset"]


# --- text files -------------------------------------------------------------

def text_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the text file, unchanged."""
    return read_table(spark, root, "text_lines").select("line_no", "value")


def first_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of the text file."""
    return lines.first_n(read_table(spark, root, "text_lines"), n)


def prefix_filter(spark: SparkSession, root: str, prefix: str = "n") -> DataFrame:
    """Lines starting with ``prefix``."""
    return lines.prefix_filter(read_table(spark, root, "text_lines"), prefix)


def prefix_line_count(spark: SparkSession, root: str, prefix: str = "n") -> DataFrame:
    """Occurrences of each whole line starting with ``prefix``."""
    return lines.prefix_line_count(read_table(spark, root, "text_lines"), prefix)


def split_fields(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """Each line split on ``delimiter`` without trailing empty pieces."""
    return lines.split_fields(read_table(spark, root, "text_lines"), delimiter)


def first_two_tokens(spark: SparkSession, root: str) -> DataFrame:
    """First two space-separated pieces of each line."""
    return lines.first_two_tokens(read_table(spark, root, "text_lines"))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word of the text file, and the lines that hold it."""
    return lines.word_counts(read_table(spark, root, "text_lines"))


# --- event feed -------------------------------------------------------------

def stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks of the event feed."""
    return _ticks(spark, root)


def tick_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Event feed lines failing the tick format."""
    return ingest.reject_tick_lines(read_table(spark, root, "tick_lines"))


def export_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks rendered back into feed lines."""
    return lines.render_tick_lines(_ticks(spark, root))


def tumbling_sum(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per name in 3-second tumbling windows."""
    return time_windows.tumbling_sum(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def sliding_sum(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers per name in 3-second windows sliding by 1 second."""
    return time_windows.sliding_sum(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def session_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per name split by 1-second gaps."""
    return time_windows.session_sum(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def watermark_bounded_session(spark: SparkSession, root: str) -> DataFrame:
    """Sessions with 1 second of tolerated disorder."""
    return time_windows.watermark_bounded_session(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def watermark_monotonic(spark: SparkSession, root: str) -> DataFrame:
    """Tick counts in tumbling windows already closed by event time."""
    return time_windows.watermark_monotonic(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def late_data_drop(spark: SparkSession, root: str) -> DataFrame:
    """Ticks a tumbling window job drops as late."""
    return time_windows.late_data_drop(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def tick_hour_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ticks per name and event hour."""
    return tick_hours.tick_hour_totals(_ticks(spark, root))


def tick_surges(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a name sends far more ticks than in any hour of the day before."""
    return tick_hours.tick_surges(tick_hour_totals(spark, root))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Broken and resent lines and delays per landing hour of the event feed."""
    return tick_hours.feed_health(read_table(spark, root, "tick_lines"))


def late_loss_by_delay(spark: SparkSession, root: str) -> DataFrame:
    """Ticks and windows that the tumbling job would lose at each tolerated delay."""
    return lateness.late_loss_by_delay(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def count_trigger_sum(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative sums on every tenth tick of a name."""
    return count_windows.count_trigger_sum(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def count_evictor_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sums of the last six ticks on every tenth tick of a name."""
    return count_windows.count_evictor_sum(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def value_state_flush(spark: SparkSession, root: str) -> DataFrame:
    """Flushed ten-tick buffers with true and legacy totals."""
    return count_windows.value_state_flush(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def list_state_flush(spark: SparkSession, root: str) -> DataFrame:
    """Flushed ten-tick buffers written as lists."""
    return count_windows.list_state_flush(_ticks(spark, root), offset_bounds=_offsets(spark, root))


def reducing_state_flush(spark: SparkSession, root: str) -> DataFrame:
    """Flushed ten-tick buffers summed as text."""
    return count_windows.reducing_state_flush(_ticks(spark, root), offset_bounds=_offsets(spark, root))


# --- cab trips ---------------------------------------------------------------

def cab_trips(spark: SparkSession, root: str) -> DataFrame:
    """All trip records, typed."""
    return ingest.type_cab_trips(read_table(spark, root, "trip_records"))


def ongoing_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trips in progress."""
    return ingest.ongoing_trips(read_table(spark, root, "trip_records"))


def running_count(spark: SparkSession, root: str) -> DataFrame:
    """Running ongoing trips per destination."""
    return running.running_count(read_table(spark, root, "trip_records"))


def running_top_destination(spark: SparkSession, root: str) -> DataFrame:
    """Leading destination each time the leading count rises."""
    return running.running_top_destination(read_table(spark, root, "trip_records"))


def avg_pax_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Running average passengers per pickup location."""
    return running.avg_pax_by_pickup(read_table(spark, root, "trip_records"))


def avg_pax_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Running average passengers per driver."""
    return running.avg_pax_by_driver(read_table(spark, root, "trip_records"))


def destination_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ongoing trips per destination."""
    return running.destination_trip_counts(read_table(spark, root, "trip_records"))


def pickup_pax_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips and passengers per pickup location."""
    return running.pax_totals(read_table(spark, root, "trip_records"), "pickup_loc")


def driver_pax_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips and passengers per driver name."""
    return running.pax_totals(read_table(spark, root, "trip_records"), "driver_name")


def fleet_status(spark: SparkSession, root: str) -> DataFrame:
    """The current state of each cab."""
    return fleet.fleet_status(read_table(spark, root, "trip_records"))


def location_flows(spark: SparkSession, root: str) -> DataFrame:
    """Trips and next pickups between locations."""
    return fleet.location_flows(read_table(spark, root, "trip_records"))


# --- messages ----------------------------------------------------------------

def typed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that no delete notice names, typed."""
    return messages.typed_messages(read_table(spark, root, "message_feed"))


def daily_tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags most used on each day."""
    return messages.daily_tag_trends(typed_messages(spark, root))


# --- visit log ---------------------------------------------------------------

def related_sites(spark: SparkSession, root: str) -> DataFrame:
    """The five websites that share most visitors with each website."""
    return site_links.related_sites(read_table(spark, root, "visit_records"))


def site_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The five unvisited websites closest to those each user visited."""
    return site_links.site_suggestions(read_table(spark, root, "visit_records"))


def site_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Durations and main origins of the visits to each website."""
    return engagement.site_engagement(read_table(spark, root, "visit_records"))


def clicks(spark: SparkSession, root: str) -> DataFrame:
    """The visit log, typed."""
    return ingest.type_clicks(read_table(spark, root, "visit_records"))


def clicks_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per website."""
    return visits.clicks_per_site(read_table(spark, root, "visit_records"))


def distinct_users_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Visits and exact distinct users per website."""
    return visits.distinct_users_per_site(read_table(spark, root, "visit_records"))


def approx_distinct_users_per_site(spark: SparkSession, root: str) -> DataFrame:
    """Visits and estimated distinct users per website."""
    return visits.approx_distinct_users_per_site(read_table(spark, root, "visit_records"))


def site_click_summary(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, distinct users and rank per website."""
    return visits.site_click_summary(read_table(spark, root, "visit_records"))


def most_clicked_site(spark: SparkSession, root: str) -> DataFrame:
    """Website with the most clicks."""
    return visits.most_clicked_site(read_table(spark, root, "visit_records"))


def least_clicked_site(spark: SparkSession, root: str) -> DataFrame:
    """Website with the fewest clicks."""
    return visits.least_clicked_site(read_table(spark, root, "visit_records"))


def sort_within_group(spark: SparkSession, root: str) -> DataFrame:
    """Each website's visits ordered by user id."""
    return visits.sort_within_group(read_table(spark, root, "visit_records"))


# --- purchases ---------------------------------------------------------------

def purchases(spark: SparkSession, root: str) -> DataFrame:
    """Valid purchases (records with a quantity)."""
    return ingest.valid_purchases(read_table(spark, root, "purchase_records"))


def project_fields(spark: SparkSession, root: str) -> DataFrame:
    """Month and quantity of valid purchases with a constant one."""
    return ingest.project_month_qty(read_table(spark, root, "purchase_records"))


def running_min(spark: SparkSession, root: str) -> DataFrame:
    """Running minimum quantity per month."""
    return running.running_min(read_table(spark, root, "purchase_records"))


def running_min_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Running minimum keeping the month's first record fields."""
    return running.running_min_keep_first(read_table(spark, root, "purchase_records"))


def running_min_by(spark: SparkSession, root: str) -> DataFrame:
    """Running record with the lowest quantity per month."""
    return running.running_min_by(read_table(spark, root, "purchase_records"))


def running_month_avg(spark: SparkSession, root: str) -> DataFrame:
    """Running count, total and averages per month."""
    return running.running_month_avg(read_table(spark, root, "purchase_records"))


def month_purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and average quantity per month."""
    return running.month_purchase_totals(read_table(spark, root, "purchase_records"))


def category_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per calendar month and category."""
    return sales.category_month_report(read_table(spark, root, "purchase_records"))


# --- employees ---------------------------------------------------------------

def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Numbered versions of every employee's record."""
    return staff_history.employee_history(read_table(spark, root, "staff_records"))


def employees(spark: SparkSession, root: str) -> DataFrame:
    """The employee feed, typed."""
    return ingest.type_employees(read_table(spark, root, "staff_records"))


def broadcast_exclude(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows not excluded at their position."""
    return exclusion.broadcast_exclude(read_table(spark, root, "staff_records"),
                                       read_table(spark, root, "staff_exclusions"))


def broadcast_exclude_count(spark: SparkSession, root: str) -> DataFrame:
    """Kept and total rows per department so far."""
    return exclusion.broadcast_exclude_count(read_table(spark, root, "staff_records"),
                                             read_table(spark, root, "staff_exclusions"))


def department_exclusion_totals(spark: SparkSession, root: str) -> DataFrame:
    """Kept, excluded and total rows per department."""
    return exclusion.department_exclusion_totals(read_table(spark, root, "staff_records"),
                                                 read_table(spark, root, "staff_exclusions"))


# --- places and persons --------------------------------------------------------

def id_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Both join inputs as typed pairs."""
    return ingest.id_pairs(read_table(spark, root, "place_names"),
                           read_table(spark, root, "person_places"))


def join_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Places and persons paired on id."""
    return joins.join_pairs(read_table(spark, root, "place_names"),
                            read_table(spark, root, "person_places"))


def join_project(spark: SparkSession, root: str) -> DataFrame:
    """Id with place and person labels."""
    return joins.join_project(read_table(spark, root, "place_names"),
                              read_table(spark, root, "person_places"))


# --- numbers and points --------------------------------------------------------

def parity_split(spark: SparkSession, root: str) -> DataFrame:
    """Route of each non-null integer."""
    return numbers.parity_split(read_table(spark, root, "number_feed"))


def bulk_iterate(spark: SparkSession, root: str, iterations: int = 9) -> DataFrame:
    """Counters after ``iterations`` whole-table steps."""
    return numbers.bulk_iterate(read_table(spark, root, "number_feed"), iterations)


def sample_hit_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Monte Carlo estimate of pi over the points table."""
    return numbers.sample_hit_ratio(read_table(spark, root, "dart_points"))


# --- user-function hooks ----------------------------------------------------------

def _add_one(frame: pd.DataFrame) -> pd.DataFrame:
    return frame.assign(one=1)


def udf_map(spark: SparkSession, root: str) -> DataFrame:
    """A user function per row: valid purchases narrowed, with a constant one."""
    valid = ingest.valid_purchases(read_table(spark, root, "purchase_records"))
    return udf.map_rows(valid.select("seq", "month", "qty"), _add_one,
                        "seq long, month string, qty int, one int")


def _month_reduce(a: dict, b: dict) -> dict:
    return {"num_products": a["num_products"] + b["num_products"],
            "total_price": a["total_price"] + b["total_price"],
            "min_qty": min(a["min_qty"], b["min_qty"])}


def udf_keyed_reduce(spark: SparkSession, root: str) -> DataFrame:
    """A user reduce folded per month: running count, total and minimum quantity."""
    valid = ingest.valid_purchases(read_table(spark, root, "purchase_records"))
    staged = valid.select("seq", "month", F.lit(1).cast("long").alias("num_products"),
                          F.col("qty").cast("long").alias("total_price"), "qty")
    staged = staged.withColumnRenamed("qty", "min_qty")
    schema = T.StructType([T.StructField("num_products", T.LongType()),
                           T.StructField("total_price", T.LongType()),
                           T.StructField("min_qty", T.IntegerType())])
    return udf.keyed_reduce(staged, "month", "seq", ["num_products", "total_price", "min_qty"],
                            _month_reduce, schema)


def _flush_group(ticks: list[dict]) -> list[dict]:
    if ticks[-1]["slot"] < 11:
        return []
    return [{"name": ticks[0]["name"], "cycle": ticks[0]["cycle"], "row_nums": [tick["row_num"] for tick in ticks[:10]]}]


def udf_group_reduce(spark: SparkSession, root: str) -> DataFrame:
    """A user function per sorted group: each name's eleven-tick cycles flushed as lists."""
    pos = count_windows.positions(_ticks(spark, root), offset_bounds=_offsets(spark, root))
    cycles = pos.select("name", "row_num",
                        (F.floor((F.col("n") - 1) / 11).cast("long") + 1).alias("cycle"),
                        ((F.col("n") - 1) % 11 + 1).alias("slot"))
    return udf.group_reduce(cycles, ["name", "cycle"], ["slot"], _flush_group,
                            "name string, cycle long, row_nums array<int>")
