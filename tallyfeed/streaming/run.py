"""Run a stream job by name over a landing folder.

    python -m tallyfeed.streaming.run JOB --landing DIR --output DIR --checkpoint DIR
        [--exclusions DIR] [--available-now] [--master URL]

Without ``--available-now`` the job checkpoints a micro-batch every second
and runs until stopped; with it, the job drains what has landed and exits.
Restarting on the same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import argparse

from tallyfeed.operators import count_windows
from tallyfeed.session import build_session
from tallyfeed.streaming import exact_windows, jobs


def _purchases(measure: str):
    return lambda spark, landing, output, checkpoint, trigger: jobs.running_purchases_changelog(
        spark, landing, f"{output}/updates", checkpoint, measure, f"{output}/quarantine", trigger)


def _pax(job, key: str):
    return lambda spark, landing, output, checkpoint, trigger: job(spark, landing, output, checkpoint, key, trigger)


def _flush(form):
    return lambda spark, landing, output, checkpoint, trigger: jobs.flush_cycles(
        spark, landing, output, checkpoint, trigger=trigger, form=form)


def _count_windows(window):
    return lambda spark, landing, output, checkpoint, trigger: jobs.count_windows_changelog(
        spark, landing, output, checkpoint, window, trigger)


def _windows(job, **options):
    return lambda spark, landing, output, checkpoint, trigger: [job(
        spark, landing, output, f"{checkpoint}/state", f"{checkpoint}/stream", trigger=trigger, **options)]


# Jobs by name; each takes (spark, landing, output, checkpoint, trigger).
JOBS = {
    "line_feed_ingest": jobs.line_feed_ingest,
    "json_feed_ingest": jobs.json_feed_ingest,
    "socket_token_pairs": jobs.socket_token_pairs,
    "tick_ingest": lambda spark, landing, output, checkpoint, trigger: jobs.tick_ingest(
        spark, landing, f"{output}/ticks", f"{output}/quarantine", checkpoint, trigger),
    "rolling_file_sink": lambda spark, landing, output, checkpoint, trigger: jobs.rolling_file_sink(
        spark, landing, output, checkpoint, trigger=trigger),
    "parity_split_files": lambda spark, landing, output, checkpoint, trigger: jobs.parity_split_files(
        spark, landing, f"{output}/routes", f"{output}/nulls", checkpoint, trigger=trigger),
    "typed_messages": lambda spark, landing, output, checkpoint, trigger: jobs.typed_messages(
        spark, landing, f"{output}/messages", f"{output}/quarantine", checkpoint, trigger),
    "tick_hour_totals": jobs.tick_hour_totals,
    "tick_surges": jobs.tick_surges,
    "fleet_status": jobs.fleet_status,
    "running_min": _purchases("min"),
    "running_min_keep_first": _purchases("min_keep_first"),
    "running_min_by": _purchases("min_by"),
    "running_month_avg": _purchases("avg"),
    "month_purchase_totals": lambda spark, landing, output, checkpoint, trigger: jobs.month_purchase_totals(
        spark, landing, f"{output}/totals", checkpoint, f"{output}/quarantine", trigger),
    "running_count_changelog": jobs.running_count_changelog,
    "running_top_destination": jobs.leader_changelog,
    "destination_trip_counts": jobs.destination_trip_counts,
    "avg_pax_by_pickup": _pax(jobs.running_pax_changelog, "pickup_loc"),
    "avg_pax_by_driver": _pax(jobs.running_pax_changelog, "driver_name"),
    "pickup_pax_totals": _pax(jobs.pax_totals, "pickup_loc"),
    "driver_pax_totals": _pax(jobs.pax_totals, "driver_name"),
    "stateful_cycles": lambda spark, landing, output, checkpoint, trigger: jobs.stateful_cycles(
        spark, landing, output, checkpoint, trigger=trigger),
    "flush_cycles": lambda spark, landing, output, checkpoint, trigger: jobs.flush_cycles(
        spark, landing, output, checkpoint, trigger=trigger),
    "value_state_flush": _flush(count_windows.with_totals),
    "list_state_flush": _flush(count_windows.with_list_text),
    "reducing_state_flush": _flush(count_windows.with_total_text),
    "count_trigger_sum": _count_windows(count_windows.count_trigger_sum_on),
    "count_evictor_sum": _count_windows(count_windows.count_evictor_sum_on),
    "tumbling_sum": _windows(exact_windows.exact_window_stream),
    "sliding_sum": _windows(exact_windows.exact_window_stream, slide_ms=1000, value="row_num"),
    "session_sum": _windows(exact_windows.exact_session_stream),
    "watermark_bounded_session": _windows(exact_windows.exact_session_stream, delay_ms=1000),
}

# Jobs that also take the folder of an exclusion list.
EXCLUSION_JOBS = {
    "broadcast_exclude_count": jobs.growing_exclusion_count,
    "department_exclusion_totals": lambda spark, landing, listed, output, checkpoint, trigger:
        jobs.department_exclusion_totals(spark, landing, spark.read.parquet(listed), output, checkpoint, trigger),
}


def start(spark, job: str, landing: str, output: str, checkpoint: str, trigger: dict | None,
          exclusions: str | None = None):
    """Start ``job`` and return its streaming queries."""
    if job in JOBS:
        return JOBS[job](spark, landing, output, checkpoint, trigger=trigger)
    if job in EXCLUSION_JOBS:
        if not exclusions:
            raise SystemExit(f"{job} needs --exclusions")
        return EXCLUSION_JOBS[job](spark, landing, exclusions, output, checkpoint, trigger=trigger)
    raise SystemExit(f"unknown stream job {job!r}; known: {', '.join(sorted([*JOBS, *EXCLUSION_JOBS]))}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0],
                                     epilog="jobs: " + ", ".join(sorted([*JOBS, *EXCLUSION_JOBS])))
    parser.add_argument("job", help="name of the stream job")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--exclusions", help="folder of the exclusion list, for jobs that apply one")
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"tallyfeed-{args.job}", master=args.master)
    trigger = {"availableNow": True} if args.available_now else None
    try:
        queries = start(spark, args.job, args.landing, args.output, args.checkpoint, trigger, args.exclusions)
        jobs.run_to_end(queries)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
