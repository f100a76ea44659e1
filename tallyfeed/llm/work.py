"""Helpers that the corpus operators share: saved tables and Arrow batch maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.llm import text_arrays as ta
from tallyfeed.session import written_once


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Cuts lineage so that later steps, and retries after a lost executor, start from
    files instead of repeating the work.
    """
    return written_once(df, label)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """Replace every Arrow batch by the columns that ``function`` returns for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                if batch.num_rows:
                    columns = function(batch)
                    yield pa.RecordBatch.from_arrays(columns, [f"c{i}" for i in range(len(columns))])

    names = [part.split()[0] for part in schema.split(", ")]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch.rename_columns(names) for batch in run(batches))

    return df.mapInArrow(named, schema)


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """A list column whose rows are the values between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def matrix_columns(rows: np.ndarray) -> list[pa.ListArray]:
    """The rows of a matrix as two list columns: the places that are not zero, and their values."""
    owner, place = np.nonzero(rows)
    bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
    return [list_array(place.astype(np.int32), bounds), list_array(rows[owner, place], bounds)]


def collected_matrix(rows: DataFrame, width: int) -> tuple[np.ndarray, list]:
    """A matrix from the ``places`` and ``shares`` of a bounded table, in the order of ``doc_id``, and the ``label`` of each row.

    Zeros are neither sent nor held twice, so that the driver needs little more than the matrix.
    """
    table = rows.select("doc_id", "label", "places", "shares").toArrow()
    order = pc.sort_indices(table["doc_id"])
    labels = table["label"].take(order).to_pylist()
    row = np.empty(len(order), np.int64)
    row[order.to_numpy()] = np.arange(len(order))
    matrix, first = np.zeros((len(order), width), np.float32), 0
    for batch in table.to_batches():
        own = np.repeat(row[first:first + len(batch)], pc.list_value_length(batch["places"]).to_numpy(zero_copy_only=False))
        matrix[own, batch["places"].flatten().to_numpy()] = batch["shares"].flatten().to_numpy()
        first += len(batch)
    # Give back what the sent rows took.
    table = batch = None
    pa.default_memory_pool().release_unused()
    return matrix, labels


def per_text(function: Callable[[ta.Texts], list], schema: str) -> Callable:
    """A column function from a text column to a struct with the fields of ``schema``.

    ``function`` gets slices of bounded size and returns one array of values for each
    field.  The values of a slice go back to Spark before the next slice is read, so that a task
    never holds those of a whole Arrow batch.  Only the texts go to Python; other columns of the
    table stay where they are.
    """
    fields = [part.split()[0] for part in schema.split(", ")]

    def values(texts: ta.Texts) -> pa.Array:
        with np.errstate(over="ignore"):
            columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(texts)]
        return pa.StructArray.from_arrays(columns, fields)

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield from map(values, ta.slices(column))

    return run


#: Neighbouring values of an array that make up a row while arrays are added up.
ROW_VALUES = 8


def total(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """The sum of the float64 arrays that ``function`` returns for each partition, or None without rows.

    The arrays have one length, whatever the number of rows.  They are sent as short rows and added up place by
    place, so that the work spreads over all tasks and none holds many arrays.  Rows of zeros are not sent.
    """
    names = [f"v{i}" for i in range(ROW_VALUES)]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = function(batches)
        if found is not None:
            values = np.zeros((-(-found.size // ROW_VALUES), ROW_VALUES))
            values.ravel()[:found.size] = found.ravel()
            sent = values.any(axis=1)
            # The end of the last row tells how long the array is.
            sent[-1] = True
            ends = np.minimum((np.flatnonzero(sent) + 1) * ROW_VALUES, found.size)
            yield pa.RecordBatch.from_arrays([pa.array(ends), *map(pa.array, values[sent].T)], ["upto", *names])

    parted = rows.mapInArrow(parts, ", ".join(["upto bigint", *(f"{name} double" for name in names)]))
    # A partition has each place once, so nothing can be added up before the shuffle.
    added = parted.repartition("upto").groupBy("upto").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    if not len(added):
        return None
    ends = added["upto"].to_numpy()
    sums = np.zeros((-(-ends.max() // ROW_VALUES), ROW_VALUES))
    for i, name in enumerate(names):
        sums[(ends - 1) // ROW_VALUES, i] = added[name].to_numpy()
    return sums.ravel()[:ends.max()]


def balanced_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each value of ``label``, those with the least hashes of ``doc_id``.

    A rarer value gives all its rows.  Rows without an id or a label are left out, and an id
    counts once.  The number of label values must be small.
    """
    rows = rows.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = F.lit(0.0)
    for value, n in rows.groupBy(label).count().collect():
        # Twice as many as wanted come near the least hashes, so few rows are left to rank.
        share = F.when(F.col(label) == value, F.lit(min(1.0, (2 * per_label + 100) / n))).otherwise(share)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 1)
    near = rows.withColumn("_place", place).filter(F.col("_place") <= share * float(1 << 63)).dropDuplicates(["doc_id"])
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_place", "doc_id"))
    return near.withColumn("_rank", rank).filter(F.col("_rank") <= per_label).drop("_place", "_rank")


def sampled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of a bounded sample with their ``text``; one row for each id."""
    texts = documents.select("doc_id", "text").filter("text is not null")
    return texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
