"""Named jobs write their outputs; sources build tables."""

import os
import tempfile

from tallyfeed.plans import cli
from tallyfeed.sources.sequence import from_values, inclusive_range


def test_ingestion_jobs_write_table_and_quarantine(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-jobs-")
    cli.run(spark, "ingest_stream_events", root, out)
    lines = spark.read.parquet(os.path.join(root, "tick_lines.parquet")).count()
    ticks = spark.read.parquet(f"{out}/ticks").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert ticks + bad == lines and bad > 0
    cli.run(spark, "export_event_lines", root, out)
    assert spark.read.text(f"{out}/lines").count() == ticks
    cli.run(spark, "ingest_purchases", root, out)
    cli.run(spark, "category_month_report", root, f"{out}/sales")
    dated = spark.read.parquet(f"{out}/sales/report").agg({"purchases": "sum"}).first()[0]
    assert dated + spark.read.parquet(f"{out}/sales/quarantine").count() == spark.read.parquet(f"{out}/purchases").count()
    cli.run(spark, "prefix_line_count", root, out)
    assert spark.read.parquet(f"{out}/prefix_line_count").columns == ["line", "cnt"]
    cli.run(spark, "click_analysis", root, out)
    assert spark.read.parquet(f"{out}/most_clicked_site").count() == 1


def test_sequence_sources(spark):
    assert [r.value for r in inclusive_range(spark, 0, 5).orderBy("value").collect()] == list(range(6))
    assert from_values(spark, [0]).count() == 1


def test_work_folders_live_under_the_checkpoint_root(spark):
    from tallyfeed.session import checkpoint_root, new_work_dir

    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first.startswith(root.rstrip("/")) and first != second


def test_text_file_stream_keeps_every_line(spark):
    from tallyfeed.session import new_work_dir
    from tallyfeed.streaming.jobs import run_to_end
    from tallyfeed.streaming.sinks import start_file_sink
    from tallyfeed.streaming.sources import text_file_stream

    work = new_work_dir(spark, "text-stream").replace("file:", "", 1)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    # Made-up text lines with blanks, repeats, tabs and trailing spaces.
    first = ["alpha", "", "beta  ", "alpha"]
    second = ["\tgamma", "", "délta"]
    for name, lines in (("a.txt", first), ("b.txt", second)):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    query = start_file_sink(text_file_stream(spark, landing), os.path.join(work, "out"),
                            os.path.join(work, "ckpt"), trigger={"availableNow": True})
    run_to_end([query])
    got = sorted(r.value for r in spark.read.parquet(os.path.join(work, "out")).collect())
    assert got == sorted(first + second)


def test_cab_analysis_branches_equal_their_jobs(spark, data_dir):
    from pyspark.sql import functions as F

    from tallyfeed.plans import analyses, batch

    root = os.path.join(data_dir, "sf0.01")
    cabs = analyses.cab_trip_analysis(spark, root).cache()
    pickup = cabs.filter(F.col("branch") == "pickup").select(
        "seq", F.col("key").alias("pickup_loc"), "trips", "avg_pax", "legacy_avg")
    leader = cabs.filter(F.col("branch") == "leader").select(
        "seq", F.col("key").alias("dest_loc"), "trips")
    for got, want in [(pickup, batch.avg_pax_by_pickup(spark, root)),
                      (leader, batch.running_top_destination(spark, root))]:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_runner_ingests_and_quarantines(spark, data_dir):
    import shutil

    from tallyfeed.session import new_work_dir
    from tallyfeed.streaming import run
    from tallyfeed.streaming.jobs import run_to_end

    work = new_work_dir(spark, "stream-runner").replace("file:", "", 1)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(data_dir, "sf0.001", "tick_lines.parquet"),
                os.path.join(landing, "part-0.parquet"))
    out = os.path.join(work, "out")
    run_to_end(run.start(spark, "tick_ingest", landing, out, os.path.join(work, "ckpt"),
                         {"availableNow": True}))
    total = spark.read.parquet(os.path.join(landing, "part-0.parquet")).count()
    ticks = spark.read.parquet(os.path.join(out, "ticks")).count()
    bad = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert ticks + bad == total and bad > 0
