"""Numbered versions of employee records, for looking up who held which role at any point of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.scan import running, scan_bounds

# What makes a version: a change in any of these opens the next one.
FIELDS = ["name", "role", "department", "department_id"]


def employee_history(staff: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """One row per employee and version, valid for ``from_seq <= seq < to_seq``.

    A chunked scan finds each record's previous one and thereby the changes, another counts them.
    A record that opens a version also ends the one before, so each version learns its end in
    the same aggregation that counts its records.
    """
    bounds = scan_bounds(staff, "seq")["seq"]
    record = F.struct("seq", *FIELDS)
    rows = running(staff.select("seq", "employee_id", *FIELDS), "seq", {"_before": ("max", record)},
                   keys=["employee_id"], exclusive=True, rows_per_chunk=rows_per_chunk, bounds=bounds)
    same = F.lit(True)
    for name in FIELDS:
        same &= F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    rows = rows.withColumn("_opens", F.col("_before").isNull() | ~same).drop("_before")
    rows = running(rows, "seq", {"version": ("sum", F.col("_opens").cast("long"))}, keys=["employee_id"],
                   rows_per_chunk=rows_per_chunk, bounds=bounds)
    own = F.struct("version", record.alias("record"), F.lit(None).cast("long").alias("end"))
    ended = F.struct((F.col("version") - 1).alias("version"), F.lit(None).cast(rows.select(record).schema[0].dataType).alias("record"),
                     F.col("seq").alias("end"))
    facts = rows.select("employee_id", F.explode(F.when(
        F.col("_opens") & (F.col("version") > 1), F.array(own, ended)).otherwise(F.array(own))).alias("_f"))
    versions = facts.groupBy("employee_id", F.col("_f.version").alias("version")).agg(
        F.min("_f.record").alias("_r"), F.max("_f.end").alias("to_seq"), F.count("_f.record").alias("records"))
    return versions.select("employee_id", "version", *[f"_r.{name}" for name in FIELDS],
                           F.col("_r.seq").alias("from_seq"), "to_seq", "records")


# Versions of each employee's record with the part of the feed in which they held.
EMPLOYEE_HISTORY_SQL = """
WITH marked AS (
    SELECT *, coalesce((name, role, department, department_id) IS DISTINCT FROM
                       lag((name, role, department, department_id)) OVER w, true) AS opens
    FROM staff_records WINDOW w AS (PARTITION BY employee_id ORDER BY seq)
),
numbered AS (
    SELECT *, CAST(count_if(opens) OVER (PARTITION BY employee_id ORDER BY seq) AS BIGINT) AS version FROM marked
),
versions AS (
    SELECT employee_id, version, arg_min(name, seq) AS name, arg_min(role, seq) AS role,
           arg_min(department, seq) AS department, arg_min(department_id, seq) AS department_id,
           min(seq) AS from_seq, count(*) AS records
    FROM numbered GROUP BY employee_id, version
)
SELECT employee_id, version, name, role, department, department_id, from_seq,
       lead(from_seq) OVER (PARTITION BY employee_id ORDER BY version) AS to_seq, records
FROM versions
"""
