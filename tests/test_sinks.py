"""Sinks: size-rolled text parts and upsert snapshots."""

import glob
import os

from pyspark.sql import functions as F

from tallyfeed.session import new_work_dir
from tallyfeed.streaming import sinks


def test_rolled_text_parts_round_trip(spark):
    # Made-up messages: multi-byte text, empty lines, one line longer than a part.
    lines = [f"message {i} " + "é" * (i % 40) for i in range(300)] + ["", "", "x" * 3000]
    df = spark.createDataFrame([(i, v, "even" if i % 2 == 0 else "odd") for i, v in enumerate(lines)],
                               "offset long, value string, route string").repartition(3)
    folder = new_work_dir(spark, "rolled")
    sinks.write_rolled_text(df, folder, 7, F.col("value"), order="offset", route="route")
    local = folder.replace("file:", "", 1)
    parts = glob.glob(os.path.join(local, "batch_id=7", "route=*", "part-*.txt"))
    assert parts
    for path in parts:
        data = open(path, "rb").read()
        assert len(data) <= 1024 or data.count(b"\n") == 1
    back = sinks.read_lines(spark, folder)
    assert sorted((r.route, r.value) for r in back.collect()) == sorted(
        ("even" if i % 2 == 0 else "odd", v) for i, v in enumerate(lines))
    # Writing the batch again with fewer tasks replaces its parts instead of adding to them.
    sinks.write_rolled_text(df.coalesce(1), folder, 7, F.col("value"), order="offset", route="route")
    assert sinks.read_lines(spark, folder).count() == len(lines)


def test_small_parts_are_plain_files(spark):
    df = spark.range(0, 3000, 1, 3).select(F.lpad(F.col("id").cast("string"), 400, "-").alias("value"), "id")
    folder = new_work_dir(spark, "small-parts")
    sinks.write_rolled_text(df, folder, 0, F.col("value"), order="id")
    local = folder.replace("file:", "", 1)
    names = os.listdir(os.path.join(local, "batch_id=0"))
    assert sum(name.endswith(".txt") for name in names) >= 1500
    # Hadoop adds a checksum to each file, and starts processes to set the permissions of both.
    assert sum(name.endswith(".crc") for name in names) <= 2
    assert os.listdir(local) == ["batch_id=0"]
    assert sinks.read_lines(spark, folder).distinct().count() == 3000


def test_routes_with_special_names_read_back(spark):
    rows = [("a/b=c%", "1"), ("ü: x", "2"), (None, "3")]
    folder = new_work_dir(spark, "routes")
    sinks.write_rolled_text(spark.createDataFrame(rows, "route string, value string"), folder, 0, F.col("value"), route="route")
    assert {(r.route, r.value) for r in sinks.read_lines(spark, folder).collect()} == set(rows)
