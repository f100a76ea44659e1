"""Streaming sources: replayable landing folders read in arrival order.

A feed lands as files in a folder; the file source takes them oldest first
(by modification time) and records what it has read in the checkpoint, so a
restarted query resumes after the last committed file and never reads one
twice.  A file counts however old its time stamp is: backfills may land late.

A micro-batch takes up to ``BATCH_BYTES`` of files, so a backlog drains in
large steps of bounded size.  The session settings ``tallyfeed.stream.maxBytes``
and ``tallyfeed.stream.maxFiles`` change the bound for every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES = 512 << 20
MAX_BYTES_CONF, MAX_FILES_CONF = "tallyfeed.stream.maxBytes", "tallyfeed.stream.maxFiles"


def _admission(spark: SparkSession, reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    files = files_per_batch or spark.conf.get(MAX_FILES_CONF, None)
    reader = reader.option("maxFileAge", "36500d")
    if files:
        return reader.option("maxFilesPerTrigger", int(files))
    return reader.option("maxBytesPerTrigger", int(spark.conf.get(MAX_BYTES_CONF, None) or BATCH_BYTES))


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A streaming frame over the files of ``folder``, read with ``schema``."""
    return _admission(spark, spark.readStream.schema(schema).format(fmt), files_per_batch).load(folder)


def text_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Lines of the text files landing in ``folder`` (column ``value``)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    return _admission(spark, reader, files_per_batch).load(folder)
