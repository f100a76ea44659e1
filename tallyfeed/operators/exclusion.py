"""Exclusion of employee feed rows against a broadcast list.

The list only grows: an entry applies from its ``effective_seq`` onwards
(null means from the start) and never retroactively.  Excluded rows still
count toward their department's total.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.joins import broadcast_if_bounded
from tallyfeed.operators.running_job import RunningJob, run

# Stand-in for "from the start of the feed".
_FROM_START = -(2 ** 63)


def exclusion_starts(exclusions: DataFrame) -> DataFrame:
    """One row per excluded id with the earliest feed position it applies from."""
    return exclusions.groupBy("employee_id").agg(
        F.min(F.coalesce(F.col("effective_seq"), F.lit(_FROM_START))).alias("_excluded_from"))


def flag_excluded(staff: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Feed rows with an ``excluded`` flag; the reduced list is broadcast when bounded."""
    starts = broadcast_if_bounded(exclusion_starts(exclusions))
    flagged = staff.join(starts, "employee_id", "left")
    excluded: Column = F.coalesce(F.col("_excluded_from") <= F.col("seq"), F.lit(False))
    return flagged.withColumn("excluded", excluded).drop("_excluded_from")


FEED_COLUMNS = ["seq", "employee_id", "name", "role", "department", "department_id"]


def broadcast_exclude(staff: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Feed rows not excluded at their position, columns unchanged."""
    return flag_excluded(staff, exclusions).filter(~F.col("excluded")).select(*FEED_COLUMNS)


_EXCLUDED_SQL = """
WITH starts AS (
    SELECT employee_id, min(coalesce(effective_seq, -9223372036854775807)) AS from_seq
    FROM staff_exclusions GROUP BY employee_id
), flagged AS (
    SELECT s.*, coalesce(x.from_seq <= s.seq, false) AS excluded
    FROM staff_records s LEFT JOIN starts x ON s.employee_id = x.employee_id
)
"""

# Feed rows not excluded at their position.
BROADCAST_EXCLUDE_SQL = _EXCLUDED_SQL + """
SELECT seq, employee_id, name, role, department, department_id FROM flagged WHERE NOT excluded
"""


def count_job(exclusions: Callable[[], DataFrame]) -> RunningJob:
    """Kept and total rows so far per department, published for each kept row.

    ``exclusions`` gives the list; a stream asks for it again in each micro-batch.
    """
    return RunningJob(
        lambda staff: flag_excluded(staff, exclusions()), "department",
        ({"total": ("count", "1"), "kept": ("sum", "CAST(NOT excluded AS bigint)")},),
        ("seq", "employee_id", "department", "kept", "total"), where="NOT excluded")


def broadcast_exclude_count(staff: DataFrame, exclusions: DataFrame,
                            rows_per_chunk: int | None = None) -> DataFrame:
    """For each kept row, its department's kept and total rows so far (by ``seq``)."""
    return run(count_job(lambda: exclusions), staff, rows_per_chunk)


# Kept and total rows per department so far, for each kept row.
BROADCAST_EXCLUDE_COUNT_SQL = _EXCLUDED_SQL + """
, counted AS (
    SELECT seq, employee_id, department, excluded,
           sum(CASE WHEN excluded THEN 0 ELSE 1 END) OVER w AS kept,
           count(*) OVER w AS total
    FROM flagged
    WINDOW w AS (PARTITION BY department ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, employee_id, department, CAST(kept AS BIGINT) AS kept, total
FROM counted WHERE NOT excluded
"""


def department_exclusion_totals(staff: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Kept, excluded and total feed rows per department."""
    return (flag_excluded(staff, exclusions)
            .groupBy("department")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.col("excluded").cast("long")).alias("excluded"))
            .select("department", (F.col("total") - F.col("excluded")).alias("kept"),
                    "excluded", "total"))


# Kept, excluded and total rows per department.
DEPARTMENT_EXCLUSION_TOTALS_SQL = _EXCLUDED_SQL + """
SELECT department, count(*) - sum(CASE WHEN excluded THEN 1 ELSE 0 END) AS kept,
       CAST(sum(CASE WHEN excluded THEN 1 ELSE 0 END) AS BIGINT) AS excluded, count(*) AS total
FROM flagged GROUP BY department
"""
