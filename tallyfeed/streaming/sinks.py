"""Streaming sinks with exactly-once output.

* :func:`start_file_sink` uses Spark's file sink, whose commit log makes
  every micro-batch visible exactly once, across restarts too.
* :func:`start_running_changelog` and :func:`start_upsert_sink` write each
  micro-batch into its own ``batch_id=N`` folder with overwrite, so a retried
  batch replaces its own output instead of adding to it.
* :func:`start_merging_sink` writes one partial row per key and micro-batch;
  readers merge them, so the stream itself keeps no state.
* :func:`start_rolling_text_sink` writes UTF-8 lines into part files that
  roll at a byte size, also in a folder for each micro-batch.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress

import pandas as pd
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfeed.operators.running_job import RunningJob, run_on
from tallyfeed.session import located, remove_folders, work_files

# Default trigger: a checkpointed micro-batch every second.
EVERY_SECOND = {"processingTime": "1 second"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or EVERY_SECOND))


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict | None = None, partition_by: Sequence[str] = (),
                    options: dict | None = None) -> StreamingQuery:
    """Append a stream to files under ``path`` with exactly-once commits."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start()


def write_batch_folder(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


SNAPSHOTS = "_snapshots"
# Tables of changes write a full snapshot every this many micro-batches, so reading
# the current table never scans more than that many batch folders of changes.
SNAPSHOT_EVERY = 100


class OldBatches:
    """Batch folders that this process wrote to working tables, to be removed once replaced."""

    def __init__(self) -> None:
        self._written: list[tuple[int, tuple]] = []

    def add(self, spark: SparkSession, path: str, batch_id: int) -> None:
        self._written.append((batch_id, located(spark, f"{path.rstrip('/')}/batch_id={batch_id}")))

    def remove_before(self, batch_id: int) -> None:
        remove_folders([folder for n, folder in self._written if n < batch_id])
        self._written = [(n, folder) for n, folder in self._written if n >= batch_id]


def start_carried_sink(feed: DataFrame, table: str, totals: str, keys: Sequence[str], checkpoint: str,
                       step: Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]],
                       trigger: dict | None = None, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Write what ``step`` makes of each micro-batch, given the totals of all keys before it.

    ``step`` returns the batch's output and the new totals of its keys.  The totals of batch N go to
    ``totals/batch_id=N``, and later batches carry on from each key's latest ones, so a retried
    batch writes the same again.  Now and then all totals are written as a snapshot, and the
    folders that it replaces are removed.
    """
    changes, snapshots = OldBatches(), OldBatches()

    def each(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.persist()
        with work_files():
            try:
                earlier = None if batch_id == 0 else read_latest(spark, totals, keys, upto=batch_id - 1)
                output, now = step(rows, earlier)
                write_batch_folder(output, table, batch_id)
                write_batch_folder(now, totals, batch_id)
                changes.add(spark, totals, batch_id)
                if (batch_id + 1) % snapshot_every == 0:
                    folder = f"{totals.rstrip('/')}/{SNAPSHOTS}"
                    write_batch_folder(read_latest(spark, totals, keys, upto=batch_id), folder, batch_id)
                    snapshots.add(spark, folder, batch_id)
                    # A retry of this batch still starts from the snapshot before.
                    changes.remove_before(batch_id - snapshot_every + 1)
                    snapshots.remove_before(batch_id - snapshot_every)
            finally:
                rows.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return _trigger(writer, trigger).start()


def start_running_changelog(feed: DataFrame, job: RunningJob, table: str, totals: str, checkpoint: str,
                            trigger: dict | None = None,
                            publish: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
                            snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Publish every update of a running job to a table of updates tagged with its batch.

    ``publish`` may turn a batch's updates and the totals before it into what is written.
    """
    def step(rows: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        updates, now = run_on(job, rows, earlier)
        return (publish(updates, earlier) if publish else updates), now

    return start_carried_sink(feed, table, totals, [job.key], checkpoint, step, trigger, snapshot_every)


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All updates of a changelog table, with ``batch_id`` as a bigint column."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("long"))


def start_upsert_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      keys: Sequence[str] = (), snapshot_every: int = 0,
                      also: tuple[str, Callable[[DataFrame, int], DataFrame]] | None = None) -> StreamingQuery:
    """Keep one current row per key: each batch writes the keys it updated.

    ``df`` is a streaming aggregation run in update mode, so every batch holds
    only the keys whose totals changed; :func:`read_latest` picks each key's
    row from its latest batch.  With ``keys`` and ``snapshot_every``, every
    that many batches the current table is also written to
    ``path/_snapshots/batch_id=N``, so readers start from the newest snapshot
    and read only later batch folders.  Nothing is deleted.

    ``also`` names a second upsert table with the same keys and a function that derives its
    changes from the batch's updates and number.
    """
    root = path.rstrip("/")
    if snapshot_every and keys:
        df.sparkSession.createDataFrame([], df.schema).write.mode("ignore").parquet(
            f"{root}/{SNAPSHOTS}/batch_id=-1")

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_folder(batch, root, batch_id)
        if also:
            # The stream's updates are read back, since its state may be advanced only once.
            updates = spark.read.schema(df.schema).parquet(f"{root}/batch_id={batch_id}")
            write_batch_folder(also[1](updates, batch_id), also[0], batch_id)
        if snapshot_every and keys and (batch_id + 1) % snapshot_every == 0:
            write_batch_folder(read_latest(spark, root, keys, upto=batch_id), f"{root}/{SNAPSHOTS}", batch_id)

    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(each))
    return _trigger(writer, trigger).start()


def _newest_snapshot(spark: SparkSession, root: str, upto: int | None) -> tuple[int, DataFrame] | None:
    try:
        snaps = read_changelog(spark, f"{root}/{SNAPSHOTS}")
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.filter(F.col("batch_id") <= upto)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return newest, snaps.filter(F.col("batch_id") == newest)


def _since_snapshot(spark: SparkSession, path: str, upto: int | None) -> DataFrame:
    """The newest snapshot, if there is one, and the changes of later batches."""
    root = path.rstrip("/")
    log = read_changelog(spark, root)
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    snapshot = _newest_snapshot(spark, root, upto)
    if snapshot is None:
        return log
    newest, rows = snapshot
    return log.filter(F.col("batch_id") > newest).unionByName(rows)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                upto: int | None = None) -> DataFrame:
    """The current table of an upsert sink: each key's row from its latest batch.

    Starts from the newest snapshot (when the sink writes them) and reads
    only batch folders after it; ``upto`` reads the table as of that batch.
    """
    log = _since_snapshot(spark, path, upto)
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def start_merging_sink(feed: DataFrame, path: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame],
                       merge: Callable[[DataFrame], DataFrame], trigger: dict | None = None,
                       snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Write what each micro-batch adds to the rows of its keys; :func:`read_merged` puts them together.

    ``reduce`` turns a batch into one partial row per key, and ``merge`` turns any partial rows
    into one per key, with the same columns.  Only keys that occur in a batch are written.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        with work_files():
            write_batch_folder(reduce(batch), path, batch_id)
            if (batch_id + 1) % snapshot_every == 0:
                merged = read_merged(batch.sparkSession, path, merge, upto=batch_id)
                write_batch_folder(merged, f"{path.rstrip('/')}/{SNAPSHOTS}", batch_id)

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return _trigger(writer, trigger).start()


def read_merged(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame],
                upto: int | None = None) -> DataFrame:
    """The current table of a merging sink."""
    return merge(_since_snapshot(spark, path, upto).drop("batch_id"))


# Part files roll once adding a line would take them past this many bytes.
PART_BYTES = 1024
# Tasks for each core that read the parts back, at most.
READERS_PER_CORE = 16


def _blocks(part_bytes: int, route: str | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Join consecutive lines of each route into blocks that fill a part file."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_lines: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}

        def rows(full: list[tuple[str, str]]) -> pd.DataFrame:
            out = pd.DataFrame({"value": [text for _, text in full]}, dtype=object)
            return out.assign(**{route: [r for r, _ in full]}) if route else out

        for frame in frames:
            full = []
            for r, line in zip(frame[route] if route else [""] * len(frame), frame["value"]):
                size = len(line.encode("utf-8")) + 1
                if r in open_lines and sizes[r] + size > part_bytes:
                    full.append((r, "\n".join(open_lines.pop(r))))
                open_lines.setdefault(r, []).append(line)
                sizes[r] = size + (sizes[r] if len(open_lines[r]) > 1 else 0)
            if full:
                yield rows(full)
        if open_lines:
            yield rows([(r, "\n".join(lines)) for r, lines in open_lines.items()])

    return run


def _part_files(writing: str, part_bytes: int, route: str | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Write each block to a part file below ``writing`` and return the folder that the task filled."""
    blocks = _blocks(part_bytes, route)

    def route_folder(value: str | None) -> str:
        # Named as Spark names partition folders.
        escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", value or "")
        return f"{route}={escaped or '__HIVE_DEFAULT_PARTITION__'}"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, n = TaskContext.get(), 0
        # Every attempt has its own folder, so what a failed one leaves is never taken.
        own = f"{writing}/{task.taskAttemptId()}"
        for frame in blocks(frames):
            for value, text in zip(frame[route] if route else [None] * len(frame), frame["value"]):
                place = f"{own}/{route_folder(value)}" if route else own
                os.makedirs(place, exist_ok=True)
                with open(f"{place}/part-{task.partitionId():05d}-{n:06d}.txt", "wb") as part:
                    part.write(text.encode("utf-8") + b"\n")
                n += 1
        if n:
            yield pd.DataFrame({"folder": [own]})

    return run


def _moved_to(target: str) -> Callable[[str], None]:
    """Move all part files of a folder to the same places below ``target``."""
    def run(source: str) -> None:
        for place, _, names in os.walk(source):
            into = os.path.normpath(os.path.join(target, os.path.relpath(place, source)))
            os.makedirs(into, exist_ok=True)
            for name in names:
                # Another attempt of this task may have moved it.
                with suppress(FileNotFoundError):
                    os.replace(f"{place}/{name}", f"{into}/{name}")

    return run


def write_rolled_text(batch: DataFrame, folder: str, batch_id: int, line: Column,
                      order: str | None = None, route: str | None = None,
                      part_bytes: int = PART_BYTES) -> None:
    """Write ``line`` of every row as UTF-8 text to ``folder/batch_id=N``, rolling parts by size.

    A part exceeds ``part_bytes`` only when it holds one line that is longer
    by itself.  With ``route`` the lines of a batch are split into
    ``<route>=<value>`` folders.  A null line is written as an empty one.
    Writing a batch again replaces all its parts, however many tasks each
    attempt had.
    """
    columns = [F.coalesce(line, F.lit("")).alias("value")] + ([F.col(route).cast("string").alias(route)] if route else [])
    staged = batch.select(*columns, *([F.col(order).alias("_order")] if order else []))
    if order:
        staged = staged.sortWithinPartitions("_order").drop("_order")
    target = f"{folder.rstrip('/')}/batch_id={batch_id}"
    files, path = located(batch.sparkSession, target)
    if files.getUri().getScheme() != "file":
        # A block is one record of Spark's text writer, which starts a new file after each.
        blocks = staged.mapInPandas(_blocks(part_bytes, route), staged.schema)
        _text_writer(blocks, route).option("maxRecordsPerFile", 1).text(target)
        return
    # On a mounted folder, Hadoop starts processes to set the permissions of each file, which takes far
    # longer than to write a small part.  So tasks write the parts, and Spark's writer only clears the batch's folder.
    local = files.makeQualified(path).toUri().getPath()
    writing = f"{os.path.dirname(local)}/_writing-{uuid.uuid4().hex}"
    os.makedirs(writing)
    try:
        written = [r.folder for r in staged.mapInPandas(_part_files(writing, part_bytes, route), "folder string").collect()]
        _text_writer(staged.sparkSession.createDataFrame([], staged.schema), route).text(target)
        if written:
            batch.sparkSession.sparkContext.parallelize(written, len(written)).foreach(_moved_to(local))
    finally:
        remove_folders([located(batch.sparkSession, f"file:{writing}")])


def _text_writer(rows: DataFrame, route: str | None) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("lineSep", "\n")
    return writer.partitionBy(route) if route else writer


def start_rolling_text_sink(df: DataFrame, folder: str, checkpoint: str, line: Column,
                            order: str | None = None, route: str | None = None,
                            part_bytes: int = PART_BYTES, trigger: dict | None = None) -> StreamingQuery:
    """Stream ``line`` into size-rolled UTF-8 part files under one folder."""
    def each(batch: DataFrame, batch_id: int) -> None:
        write_rolled_text(batch, folder, batch_id, line, order, route, part_bytes)

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return _trigger(writer, trigger).start()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the text part files under ``folder`` (route folders become columns)."""
    lines = spark.read.option("lineSep", "\n").text(folder).drop("batch_id")
    # Spark plans a task for some 30 parts, however small they are.
    return lines.coalesce(READERS_PER_CORE * spark.sparkContext.defaultParallelism)
