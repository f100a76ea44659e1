"""Tumbling, sliding and session windows as streams, with the exact per-record lateness rule.

Spark's own watermark moves once per micro-batch.  This job applies the same
rule as :mod:`tallyfeed.operators.time_windows` instead: a row is late when
its window ended at or before the largest event time of all rows that arrived
before it, minus the delay.  Each micro-batch, in ``foreachBatch``:

1. the batch's rows get their watermark from a chunked running maximum,
   started from the largest time of all earlier batches;
2. kept rows are aggregated per ``(name, window)`` and merged into the open
   windows carried over from the previous batch;
3. windows whose end the new largest time (minus the delay) has passed can
   gain no more rows, since any later row for them is late; they are written
   once to the output, and the rest are carried forward.

Every output of batch ``N`` (closed windows, open windows, largest time) goes
to its own ``batch_id=N`` folder with overwrite and depends only on batch
``N - 1``'s folders, so a retried or restarted batch writes the same thing
again.  :func:`flush_open_windows` emits what is still open at end of input.

Sessions (:func:`exact_session_stream`) carry their open sessions as spans
and merge them with the batch's kept ticks.  A session whose last time ``L``
has ``L + 2 * gap <= largest time - delay`` is final: a later tick is kept only
if its time is above ``largest time - delay - gap``, more than ``gap`` after
``L``, so it can neither extend the session nor bridge it to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyfeed import schemas
from tallyfeed.functions.text import millis_to_timestamp
from tallyfeed.operators import ingest, time_windows
from tallyfeed.operators.scan import running
from tallyfeed.session import work_files
from tallyfeed.streaming import sinks
from tallyfeed.streaming.sources import landed_stream

OPEN_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("_ws", T.LongType()),
    T.StructField("_first", T.StructType([T.StructField("offset", T.LongType()),
                                          T.StructField("time", T.LongType())])),
    T.StructField("total", T.LongType())])
SEEN_SCHEMA = T.StructType([T.StructField("seen", T.LongType())])


def _folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def _window_starts(time: Column, size_ms: int, slide_ms: int | None) -> Column:
    return time_windows.sliding_starts(time, size_ms, slide_ms or size_ms)


def _less(time: int, delay_ms: int) -> int:
    return max(time - delay_ms, -2**63)


def _last_batch(spark: SparkSession, path: str) -> int:
    """The newest batch folder under ``path``, from the folder names alone."""
    names = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    number = F.regexp_extract("path", r"batch_id=(-?\d+)/[^/]*$", 1)
    return names.agg(F.max(number.cast("long"))).first()[0]


def _result(windows: DataFrame, size_ms: int) -> DataFrame:
    return windows.select(
        "name", millis_to_timestamp(F.col("_ws")).alias("window_start"),
        millis_to_timestamp(time_windows.plus(F.col("_ws"), size_ms)).alias("window_end"),
        F.col("_first.time").alias("first_time"), "total")


def exact_window_stream(spark: SparkSession, landing: str, output: str, state: str,
                        checkpoint: str, size_ms: int = 3000, slide_ms: int | None = None,
                        delay_ms: int = 0, value: str = "qty",
                        trigger: dict | None = None) -> StreamingQuery:
    """Sum ``value`` per name and window over the landed feed, emitting each window once.

    ``state`` holds the open windows (``state/open``) and the largest time
    seen (``state/seen``) per batch.
    """
    open_path, seen_path = f"{state.rstrip('/')}/open", f"{state.rstrip('/')}/seen"
    spark.createDataFrame([], OPEN_SCHEMA).write.mode("ignore").parquet(_folder(open_path, -1))
    spark.createDataFrame([], SEEN_SCHEMA).write.mode("ignore").parquet(_folder(seen_path, -1))

    old = sinks.OldBatches()

    def each(batch: DataFrame, batch_id: int) -> None:
        with work_files():
            carry_on(batch, batch_id)
        # A retry of this batch needs the state of the one before, and nothing older.
        old.add(spark, open_path, batch_id)
        old.add(spark, seen_path, batch_id)
        old.remove_before(batch_id - 1)

    def carry_on(batch: DataFrame, batch_id: int) -> None:
        ticks = ingest.parse_tick_lines(batch).persist()
        try:
            seen_before = spark.read.schema(SEEN_SCHEMA).parquet(
                _folder(seen_path, batch_id - 1)).agg(F.max("seen")).first()[0]
            scanned = running(ticks, "offset", {"_prior": ("max", F.col("time"))}, exclusive=True, stored=False)
            prior = F.greatest(F.col("_prior"), F.lit(seen_before).cast("long"))
            marked = scanned.withColumn("_wm", time_windows.minus(prior, delay_ms))
            exploded = marked.withColumn("_ws", F.explode(_window_starts(F.col("time"), size_ms, slide_ms)))
            kept = exploded.filter(F.col("_ws").isNotNull() & time_windows.still_open(
                time_windows.plus(F.col("_ws"), size_ms), F.col("_wm")))
            fresh = kept.groupBy("name", "_ws").agg(
                F.min(F.struct("offset", "time")).alias("_first"),
                F.sum(F.col(value).cast("long")).alias("total"))
            carried = spark.read.schema(OPEN_SCHEMA).parquet(_folder(open_path, batch_id - 1))
            merged = (fresh.unionByName(carried).groupBy("name", "_ws")
                      .agg(F.min("_first").alias("_first"), F.sum("total").alias("total"))).persist()
            known = [v for v in (seen_before, ticks.agg(F.max("time")).first()[0]) if v is not None]
            seen_now = max(known) if known else None
            if seen_now is None:
                closed_rule = F.lit(False)
            else:
                closed_rule = F.coalesce(
                    time_windows.plus(F.col("_ws"), size_ms) <= F.lit(_less(seen_now, delay_ms)), F.lit(False))
            sinks.write_batch_folder(_result(merged.filter(closed_rule), size_ms), output, batch_id)
            merged.filter(~closed_rule).write.mode("overwrite").parquet(_folder(open_path, batch_id))
            spark.createDataFrame([(seen_now,)], SEEN_SCHEMA).write.mode("overwrite").parquet(
                _folder(seen_path, batch_id))
            merged.unpersist()
        finally:
            ticks.unpersist()

    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return writer.trigger(**(trigger or sinks.EVERY_SECOND)).start()


SPAN_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("last", T.LongType()),
    T.StructField("_first", T.StructType([T.StructField("offset", T.LongType()),
                                          T.StructField("time", T.LongType())])),
    T.StructField("total", T.LongType()), T.StructField("cnt", T.LongType())])


def exact_session_stream(spark: SparkSession, landing: str, output: str, state: str,
                         checkpoint: str, gap_ms: int = 1000, delay_ms: int = 0,
                         trigger: dict | None = None) -> StreamingQuery:
    """Sessions per name (sum of row_num, count), each emitted once when it can no longer change."""
    open_path, seen_path = f"{state.rstrip('/')}/open", f"{state.rstrip('/')}/seen"
    spark.createDataFrame([], SPAN_SCHEMA).write.mode("ignore").parquet(_folder(open_path, -1))
    spark.createDataFrame([], SEEN_SCHEMA).write.mode("ignore").parquet(_folder(seen_path, -1))

    old = sinks.OldBatches()

    def each(batch: DataFrame, batch_id: int) -> None:
        with work_files():
            carry_on(batch, batch_id)
        # A retry of this batch needs the state of the one before, and nothing older.
        old.add(spark, open_path, batch_id)
        old.add(spark, seen_path, batch_id)
        old.remove_before(batch_id - 1)

    def carry_on(batch: DataFrame, batch_id: int) -> None:
        ticks = ingest.parse_tick_lines(batch).persist()
        try:
            seen_before = spark.read.schema(SEEN_SCHEMA).parquet(
                _folder(seen_path, batch_id - 1)).agg(F.max("seen")).first()[0]
            scanned = running(ticks, "offset", {"_prior": ("max", F.col("time"))}, exclusive=True, stored=False)
            wm = time_windows.minus(F.greatest(F.col("_prior"), F.lit(seen_before).cast("long")), delay_ms)
            kept = scanned.filter(time_windows.still_open(time_windows.plus(F.col("time"), gap_ms), wm))
            carried = spark.read.schema(SPAN_SCHEMA).parquet(_folder(open_path, batch_id - 1))
            spans = time_windows.tick_spans(kept, gap_ms).unionByName(carried)
            merged = time_windows.merge_sessions(spans, gap_ms).persist()
            known = [v for v in (seen_before, ticks.agg(F.max("time")).first()[0]) if v is not None]
            if known:
                closed_rule = F.coalesce(
                    time_windows.plus(F.col("last"), 2 * gap_ms) <= F.lit(_less(max(known), delay_ms)), F.lit(False))
            else:
                closed_rule = F.lit(False)
            sinks.write_batch_folder(time_windows.session_rows(merged.filter(closed_rule), gap_ms),
                                     output, batch_id)
            merged.filter(~closed_rule).write.mode("overwrite").parquet(_folder(open_path, batch_id))
            spark.createDataFrame([(max(known) if known else None,)], SEEN_SCHEMA).write.mode(
                "overwrite").parquet(_folder(seen_path, batch_id))
            merged.unpersist()
        finally:
            ticks.unpersist()

    feed = landed_stream(spark, landing, schemas.TICK_LINES)
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return writer.trigger(**(trigger or sinks.EVERY_SECOND)).start()


def flush_open_sessions(spark: SparkSession, output: str, state: str, gap_ms: int = 1000) -> None:
    """At end of input, emit the sessions still open after the last batch."""
    open_path = f"{state.rstrip('/')}/open"
    remaining = spark.read.schema(SPAN_SCHEMA).parquet(_folder(open_path, _last_batch(spark, open_path)))
    time_windows.session_rows(remaining, gap_ms).write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/batch_id=final")


def flush_open_windows(spark: SparkSession, output: str, state: str, size_ms: int = 3000) -> None:
    """At end of input, emit the windows still open after the last batch."""
    open_path = f"{state.rstrip('/')}/open"
    remaining = spark.read.schema(OPEN_SCHEMA).parquet(_folder(open_path, _last_batch(spark, open_path)))
    remaining.transform(lambda d: _result(d, size_ms)).write.mode("overwrite").parquet(
        f"{output.rstrip('/')}/batch_id=final")


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """All emitted windows: ``name, window_start, window_end, first_time, total``."""
    return spark.read.parquet(output).drop("batch_id")
