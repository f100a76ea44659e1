"""Running jobs: what to aggregate per key, stated once for tables and for streams.

A job names its rows, its key and one or more scans in ``seq`` order.  Over a
table it is a chunked scan (:func:`run`).  A stream scans each micro-batch the
same way and carries on from the totals of its keys (:func:`run_on`), so a key
that fills a micro-batch is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.scan import Aggs, continued, key_totals, running, scan_bounds


@dataclass(frozen=True)
class RunningJob:
    """Running aggregates of ``rows`` per ``key``, as SQL expressions.

    Each of ``scans`` maps columns to an operation (sum, count, min or max) and
    its value, which may use the columns of earlier scans.  Rows that pass
    ``where`` are published with the columns ``output``.
    """

    rows: Callable[[DataFrame], DataFrame]
    key: str
    scans: tuple[Mapping[str, tuple[str, str]], ...]
    output: tuple[str, ...]
    where: str = "true"


def _aggs(scan: Mapping[str, tuple[str, str]]) -> Aggs:
    return {name: (op, F.expr(value)) for name, (op, value) in scan.items()}


def _scanned(job: RunningJob, feed: DataFrame, rows_per_chunk: int | None, earlier: DataFrame | None) -> DataFrame:
    rows = job.rows(feed)
    bounds = scan_bounds(rows, "seq")["seq"]
    for scan in map(_aggs, job.scans):
        rows = running(rows, "seq", scan, keys=[job.key], rows_per_chunk=rows_per_chunk, bounds=bounds)
        if earlier is not None:
            rows = continued(rows, scan, [job.key], earlier)
    return rows


def run(job: RunningJob, feed: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """The job over a whole table."""
    return _scanned(job, feed, rows_per_chunk, None).filter(job.where).selectExpr(*job.output)


def run_on(job: RunningJob, feed: DataFrame, earlier: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The job over rows that follow others: its output, and the new totals of their keys.

    ``earlier`` holds the totals after the rows before, or is None at the start.
    """
    scanned = _scanned(job, feed, None, earlier)
    aggs = {name: agg for scan in job.scans for name, agg in _aggs(scan).items()}
    return scanned.filter(job.where).selectExpr(*job.output), key_totals(scanned, aggs, [job.key], earlier)
