"""Equi-joins of the join job, with broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side we are willing to ship to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row: the length of its texts, and 16 for any other value."""
    return sum((F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(16)
                for f in df.schema), F.lit(0))


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                         max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably is small, in rows and in bytes.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are left to a
    shuffle join, where adaptive execution still splits skewed partitions.
    """
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    if rows <= max_rows and (size or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def join_pairs(places: DataFrame, persons: DataFrame) -> DataFrame:
    """Inner join on ``id`` keeping both whole records side by side."""
    left = broadcast_if_bounded(places.select(F.col("id").alias("left_id"),
                                              F.col("label").alias("left_label")))
    right = persons.select(F.col("id").alias("right_id"), F.col("label").alias("right_label"))
    return right.join(left, F.col("left_id") == F.col("right_id"), "inner").select(
        "left_id", "left_label", "right_id", "right_label")


# Places and persons paired on id.
JOIN_PAIRS_SQL = """
SELECT p.id AS left_id, p.label AS left_label, q.id AS right_id, q.label AS right_label
FROM place_names p JOIN person_places q ON p.id = q.id
"""


def join_project(places: DataFrame, persons: DataFrame) -> DataFrame:
    """Inner join on ``id`` flattened to ``(id, left_label, right_label)``."""
    return join_pairs(places, persons).select(
        F.col("left_id").alias("id"), "left_label", "right_label")


# Id with the place label and the person label.
JOIN_PROJECT_SQL = """
SELECT p.id, p.label AS left_label, q.label AS right_label
FROM place_names p JOIN person_places q ON p.id = q.id
"""
