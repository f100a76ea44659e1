"""Streaming jobs over landed feeds.

Each job takes the landing folder of its feed, an output location and a
checkpoint folder, starts one or more streaming queries and returns them.
The default trigger checkpoints a micro-batch every second; pass
``{"availableNow": True}`` to drain what has landed and stop.  Restarting a
job on the same checkpoint resumes after the last committed batch.

The matching ``read_*`` functions read a job's output back as a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfeed import schemas
from tallyfeed.operators import count_windows, exclusion, fleet, ingest, lines, messages, numbers, running, tick_hours
from tallyfeed.operators.running_job import RunningJob
from tallyfeed.streaming import sinks, state
from tallyfeed.streaming.sinks import SNAPSHOT_EVERY
from tallyfeed.streaming.sources import landed_stream


def _sub(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


# --- pass-through ingestion ------------------------------------------------------

def line_feed_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Land every feed line, unchanged and in arrival order, as a table."""
    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    return [sinks.start_file_sink(feed.select("offset", "value"), output, checkpoint,
                                  trigger=trigger)]


def json_feed_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Pass raw JSON messages through unchanged; nothing is parsed or validated."""
    feed = landed_stream(spark, landing, schemas.MESSAGE_FEED)
    return [sinks.start_file_sink(feed.select("offset", "received_at", "value"), output,
                                  checkpoint, trigger=trigger)]


def text_stream_scan(spark: SparkSession, landing: str, output: str,
                     checkpoint: str) -> list[StreamingQuery]:
    """Read a text file's lines as a stream that stops once all lines are read."""
    feed = landed_stream(spark, landing, schemas.TEXT_LINES)
    return [sinks.start_file_sink(feed.select("line_no", "value"), output, checkpoint,
                                  trigger={"availableNow": True})]


def read_table_output(spark: SparkSession, output: str) -> DataFrame:
    """Rows committed by a file sink (only files listed in its commit log)."""
    return spark.read.parquet(output)


# --- typed event stream ------------------------------------------------------------

def tick_ingest(spark: SparkSession, landing: str, output: str, quarantine: str,
                checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Parse the event feed into typed ticks with exactly-once file commits.

    Invalid lines go, with their offset, to ``quarantine`` through a second
    query over the same landed files.
    """
    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    return [
        sinks.start_file_sink(ingest.parse_tick_lines(feed), output, _sub(checkpoint, "ticks"),
                              trigger=trigger),
        sinks.start_file_sink(ingest.reject_tick_lines(feed), quarantine,
                              _sub(checkpoint, "rejects"), trigger=trigger),
    ]


def socket_token_pairs(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """First two space-separated pieces of every landed line, as lines arrive."""
    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    return [sinks.start_file_sink(lines.first_two_tokens(feed, key="offset"), output, checkpoint,
                                  trigger=trigger)]


def stateful_cycles(spark: SparkSession, landing: str, output: str, checkpoint: str,
                    size: int = 10, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keyed ten-row buffers by a user function that gets each name's rows and its state."""
    ticks = ingest.parse_tick_lines(landed_stream(spark, landing, schemas.TICK_LINES)).select("name", "offset", "row_num")
    cycles = state.ordered_flat_map(ticks, ["name"], "offset", state.flush_cycle_step(size),
                                    state.FLUSH_OUTPUT, state.FLUSH_STATE)
    return [sinks.start_file_sink(cycles, output, checkpoint, trigger=trigger)]


def flush_cycles(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 size: int = 10, trigger: dict | None = None,
                 form: Callable[[DataFrame], DataFrame] = lambda cycles: cycles) -> list[StreamingQuery]:
    """Keyed ten-row buffers per name, carried from one micro-batch to the next.

    The ticks of a very busy name are spread over tasks, as in the batch job.  ``form`` gives flushed
    buffers other columns, for instance :func:`tallyfeed.operators.count_windows.with_totals`.
    """
    def step(lines: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        flushed, buffers = count_windows.flush_cycles_on(ingest.parse_tick_lines(lines), earlier, size)
        return form(flushed), buffers

    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    return [sinks.start_carried_sink(feed, table, _sub(checkpoint, "buffers"), ["name"], _sub(checkpoint, "stream"), step, trigger)]


def count_windows_changelog(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            window: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]],
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Firings of a count window per name, each once, with what the window holds carried between micro-batches.

    ``window`` is :func:`tallyfeed.operators.count_windows.count_trigger_sum_on` or ``count_evictor_sum_on``.
    """
    def step(lines: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        return window(ingest.parse_tick_lines(lines), earlier)

    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    return [sinks.start_carried_sink(feed, table, _sub(checkpoint, "open"), ["name"], _sub(checkpoint, "stream"), step, trigger)]


def tick_hour_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert the ticks per name and event hour; late ticks amend hours that are out already.

    Copies of a tick count once however far apart they land, so the state holds every distinct
    tick of the feed: on a large feed, choose Spark's RocksDB state store.
    """
    ticks = ingest.parse_tick_lines(landed_stream(spark, landing, schemas.TICK_LINES))
    return [sinks.start_upsert_sink(tick_hours.tick_hour_totals(ticks), table, checkpoint, trigger,
                                    ["name", "hour"], snapshot_every)]


def tick_surges(spark: SparkSession, landing: str, table: str, checkpoint: str, hours: int = 24, factor: int = 3,
                trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert the hours in which a name surges, and withdraw those that late ticks disprove.

    The hourly totals behind them lie in ``<checkpoint>/totals``.  An hour that changed bears on
    itself and on the ``hours`` after it; all of these are judged anew.
    """
    totals = _sub(checkpoint, "totals")

    def judge(changed: DataFrame, batch_id: int) -> DataFrame:
        names = changed.select("name").distinct()
        known = sinks.read_latest(spark, totals, ["name", "hour"], upto=batch_id).join(names, "name", "left_semi")
        touched = changed.select("name", F.explode(F.sequence(F.col("hour"), F.col("hour") + hours)).alias("hour")).distinct()
        return touched.join(tick_hours.tick_surges(known, hours, factor), ["name", "hour"], "left")

    ticks = ingest.parse_tick_lines(landed_stream(spark, landing, schemas.TICK_LINES))
    return [sinks.start_upsert_sink(tick_hours.tick_hour_totals(ticks), totals, _sub(checkpoint, "stream"), trigger,
                                    ["name", "hour"], snapshot_every, also=(table, judge))]


def read_tick_surges(spark: SparkSession, table: str) -> DataFrame:
    """Current surges; a withdrawn one has no ticks in its latest row."""
    return sinks.read_latest(spark, table, ["name", "hour"]).filter(F.col("ticks").isNotNull())


# --- trips --------------------------------------------------------------------------

def fleet_status(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert the state of each cab that sent records."""
    trips = landed_stream(spark, landing, schemas.TRIP_RECORDS)
    return [sinks.start_merging_sink(trips, table, checkpoint, fleet.cab_states, fleet.merge_cab_states, trigger, snapshot_every)]


def read_fleet_status(spark: SparkSession, table: str) -> DataFrame:
    """The current state of every cab."""
    return fleet.fleet_rows(sinks.read_merged(spark, table, fleet.merge_cab_states))


def _running_changelog(feed: DataFrame, job: RunningJob, table: str, checkpoint: str, trigger: dict | None,
                       publish: Callable | None = None) -> StreamingQuery:
    """A running job whose totals lie beside its checkpoint."""
    return sinks.start_running_changelog(feed, job, table, _sub(checkpoint, "totals"), _sub(checkpoint, "stream"),
                                         trigger, publish)


def running_count_changelog(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish the running ongoing-trip count per destination as a changelog table."""
    trips = landed_stream(spark, landing, schemas.TRIP_RECORDS)
    return [_running_changelog(trips, running.RUNNING_COUNT, table, checkpoint, trigger)]


def leader_changelog(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish the leading destination each time the leading count rises."""
    def publish(counts: DataFrame, earlier: DataFrame | None) -> DataFrame:
        highest = earlier.agg(F.max("trips")).first()[0] if earlier is not None else None
        return running.leaders(counts, highest or 0)

    trips = landed_stream(spark, landing, schemas.TRIP_RECORDS)
    return [_running_changelog(trips, running.RUNNING_COUNT, table, checkpoint, trigger, publish)]


def read_running_count_changelog(spark: SparkSession, table: str) -> DataFrame:
    """The published updates: ``batch_id, seq, dest_loc, trips``."""
    return sinks.read_changelog(spark, table).select("batch_id", "seq", "dest_loc", "trips")


def destination_trip_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                            trigger: dict | None = None,
                            snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert the ongoing trips per destination as trips arrive."""
    trips = ingest.ongoing_trips(landed_stream(spark, landing, schemas.TRIP_RECORDS))
    counts = trips.groupBy("dest_loc").agg(F.count(F.lit(1)).alias("trips"))
    return [sinks.start_upsert_sink(counts, table, checkpoint, trigger, ["dest_loc"], snapshot_every)]


def pax_totals(spark: SparkSession, landing: str, table: str, checkpoint: str, key: str,
               trigger: dict | None = None,
               snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert trips, passengers and average passengers per ``key`` as trips arrive."""
    trips = ingest.ongoing_trips(landed_stream(spark, landing, schemas.TRIP_RECORDS))
    totals = (trips.filter(F.col("pax").isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.sum(F.col("pax").cast("long")).alias("total_pax"))
              .withColumn("avg_pax", F.col("total_pax") / F.col("trips")))
    return [sinks.start_upsert_sink(totals, table, checkpoint, trigger, [key], snapshot_every)]


def running_pax_changelog(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          key: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish running trips and average passengers per ``key`` as a changelog table.

    Trips are filtered to ongoing ones before passenger counts are typed;
    trips without a count are skipped.
    """
    trips = landed_stream(spark, landing, schemas.TRIP_RECORDS)
    return [_running_changelog(trips, running.pax_job(key), table, checkpoint, trigger)]


# --- purchases and employees ------------------------------------------------------------

#: Running measures of purchases per month.
PURCHASE_MEASURES = {
    "min": running.RUNNING_MIN,
    "min_keep_first": running.RUNNING_MIN_KEEP_FIRST,
    "min_by": running.RUNNING_MIN_BY,
    "avg": running.RUNNING_MONTH_AVG,
}


def running_purchases_changelog(spark: SparkSession, landing: str, table: str, checkpoint: str,
                                measure: str = "min", quarantine: str | None = None,
                                trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish one of ``PURCHASE_MEASURES`` over valid purchases as a changelog table.

    Records without a quantity go to ``quarantine`` when given.
    """
    feed = landed_stream(spark, landing, schemas.PURCHASE_RECORDS)
    queries = [_running_changelog(feed, PURCHASE_MEASURES[measure], table, _sub(checkpoint, "updates"), trigger)]
    if quarantine:
        queries.append(sinks.start_file_sink(ingest.purchase_rejects(feed), quarantine,
                                             _sub(checkpoint, "rejects"), trigger=trigger))
    return queries


def month_purchase_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          quarantine: str | None = None, trigger: dict | None = None,
                          snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert count, quantity total and average per month; null quantities set aside."""
    feed = landed_stream(spark, landing, schemas.PURCHASE_RECORDS)
    queries = [sinks.start_upsert_sink(running.month_purchase_totals(feed), table,
                                       _sub(checkpoint, "totals"), trigger, ["month"],
                                       snapshot_every)]
    if quarantine:
        queries.append(sinks.start_file_sink(ingest.purchase_rejects(feed), quarantine,
                                             _sub(checkpoint, "rejects"), trigger=trigger))
    return queries


def department_exclusion_totals(spark: SparkSession, landing: str, exclusions: DataFrame,
                                table: str, checkpoint: str, trigger: dict | None = None,
                                snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Upsert kept, excluded and total feed rows per department as rows arrive.

    The exclusion list is a static table joined to the stream (broadcast when
    its size is bounded), applied from each entry's effective position.
    """
    staff = landed_stream(spark, landing, schemas.STAFF_RECORDS)
    totals = exclusion.department_exclusion_totals(staff, exclusions)
    return [sinks.start_upsert_sink(totals, table, checkpoint, trigger, ["department"],
                                    snapshot_every)]


def broadcast_exclude_count_changelog(spark: SparkSession, landing: str, exclusions: DataFrame,
                                      table: str, checkpoint: str,
                                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Publish, for each kept feed row, its department's kept and total rows so far.

    The exclusion list, reduced to each id's earliest effective position, is
    shared with every task (broadcast when its size is bounded) and applied
    from that position on.
    """
    staff = landed_stream(spark, landing, schemas.STAFF_RECORDS)
    return [_running_changelog(staff, exclusion.count_job(lambda: exclusions), table, checkpoint, trigger)]


def growing_exclusion_count(spark: SparkSession, landing: str, exclusions_path: str, table: str,
                            checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """The same for a feed and an exclusion list that both grow.

    Every micro-batch reads the list at ``exclusions_path`` again, so entries
    landed since the last batch apply.  An entry applies from its effective
    position; rows before it stay kept.
    """
    def listed() -> DataFrame:
        return spark.read.schema(schemas.STAFF_EXCLUSIONS).parquet(exclusions_path)

    staff = landed_stream(spark, landing, schemas.STAFF_RECORDS)
    return [_running_changelog(staff, exclusion.count_job(listed), table, checkpoint, trigger)]


# --- integers and messages ----------------------------------------------------------------

def parity_split_files(spark: SparkSession, landing: str, root: str, quarantine: str,
                       checkpoint: str, part_bytes: int = sinks.PART_BYTES,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Route integers to ``even``/``odd`` text under one root; nulls set aside.

    Values are written as decimal text, one per line, under
    ``root/route=even`` and ``root/route=odd``, rolling parts at ``part_bytes``.
    """
    feed = landed_stream(spark, landing, schemas.NUMBER_FEED)
    routed = numbers.parity_split(feed)
    return [
        sinks.start_rolling_text_sink(routed, root, _sub(checkpoint, "routes"),
                                      F.col("value").cast("string"), order="seq", route="route",
                                      part_bytes=part_bytes, trigger=trigger),
        sinks.start_file_sink(feed.filter(F.col("value").isNull()), quarantine,
                              _sub(checkpoint, "nulls"), trigger=trigger),
    ]


def read_parity_files(spark: SparkSession, root: str) -> DataFrame:
    """``route, value`` read back from the routed text folders."""
    return sinks.read_lines(spark, root).select(
        F.col("route").cast("string").alias("route"), F.col("value").cast("int").alias("value"))


def typed_messages(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                   trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> list[StreamingQuery]:
    """Write typed messages, withdraw them when their delete notice lands, and set other values aside."""
    feed = landed_stream(spark, landing, schemas.MESSAGE_FEED)
    return [
        sinks.start_merging_sink(feed, table, _sub(checkpoint, "messages"), messages.message_records,
                                 messages.merge_messages, trigger, snapshot_every),
        sinks.start_file_sink(messages.message_rejects(feed), quarantine, _sub(checkpoint, "rejects"), trigger=trigger),
    ]


def read_typed_messages(spark: SparkSession, table: str) -> DataFrame:
    """Messages that no delete notice has withdrawn so far."""
    return messages.current_messages(sinks.read_merged(spark, table, messages.merge_messages))


def rolling_file_sink(spark: SparkSession, landing: str, folder: str, checkpoint: str,
                      part_bytes: int = sinks.PART_BYTES,
                      trigger: dict | None = None) -> list[StreamingQuery]:
    """Write each landed message as one UTF-8 line, rolling part files by size."""
    feed = landed_stream(spark, landing, schemas.MESSAGE_FEED)
    return [sinks.start_rolling_text_sink(feed, folder, checkpoint, F.col("value"), order="offset",
                                          part_bytes=part_bytes, trigger=trigger)]


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger and surface failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
