"""Run any job by name with an input and an output location.

    python -m tallyfeed.plans.cli JOB --input DIR --output DIR [--master URL]

``DIR`` for input holds the landed tables (``<table>.parquet``).  Single
result jobs write ``<output>/<JOB>`` as Parquet; the visit-log and cab jobs
write one folder per branch, the ingestion jobs a typed table beside a
quarantine folder, and the export job a text folder.
"""

from __future__ import annotations

import argparse
import inspect

from tallyfeed.plans import analyses, batch, ingestion
from tallyfeed.session import build_session, work_files

MULTI_OUTPUT = {
    "click_analysis": analyses.run_click_analysis,
    "cab_trip_analysis": analyses.run_cab_trip_analysis,
    "ingest_stream_events": ingestion.run_ingest_stream_events,
    "ingest_purchases": ingestion.run_ingest_purchases,
    "category_month_report": ingestion.run_category_month_report,
    "export_event_lines": ingestion.run_export_event_lines,
}


def single_output_jobs() -> dict:
    """Every ``(spark, root) -> DataFrame`` job of :mod:`tallyfeed.plans.batch`."""
    return {name: fn for name, fn in inspect.getmembers(batch, inspect.isfunction)
            if fn.__module__ == batch.__name__ and not name.startswith("_")}


def run(spark, job: str, input_root: str, output: str) -> None:
    """Run ``job`` and write its outputs; its intermediate tables are removed afterwards."""
    jobs = single_output_jobs()
    if job not in jobs and job not in MULTI_OUTPUT:
        raise SystemExit(f"unknown job {job!r}; known: {', '.join(sorted({*jobs, *MULTI_OUTPUT}))}")
    with work_files():
        if job in MULTI_OUTPUT:
            MULTI_OUTPUT[job](spark, input_root, output)
        else:
            jobs[job](spark, input_root).write.mode("overwrite").parquet(f"{output.rstrip('/')}/{job}")


def main(argv: list[str] | None = None) -> None:
    names = sorted({*single_output_jobs(), *MULTI_OUTPUT})
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0],
                                     epilog="jobs: " + ", ".join(names))
    parser.add_argument("job", help="name of the job to run")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tallyfeed-{args.job}", master=args.master)
    try:
        run(spark, args.job, args.input, args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
