"""Values and files at the edge of what the jobs accept."""

import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.functions import text
from tallyfeed.operators import scan, time_windows
from tallyfeed.operators.count_windows import count_evictor_sum
from tallyfeed.operators.udf import group_reduce, keyed_reduce
from tallyfeed.session import new_work_dir
from tallyfeed.streaming.sinks import start_file_sink
from tallyfeed.streaming.sources import landed_stream


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("4",), ("+4",), ("4\r",), ("4\n",), (" 4",)], "v string")
    assert [r[0] for r in df.select(F.col("v").rlike(text.INTEGER_PATTERN)).collect()] == [True, True, False, False, False]


def test_evictor_keeps_more_than_a_firing_interval(spark):
    ticks = spark.createDataFrame([(i, "k", i, i) for i in range(1, 26)], "offset long, name string, time long, row_num int")
    got = {r.n: (r.cnt, r.total, r.first_time) for r in count_evictor_sum(ticks, every=10, keep=12).collect()}
    assert got == {10: (10, sum(range(1, 11)), 1), 20: (12, sum(range(9, 21)), 9)}


def test_user_reduce_keeps_large_longs_exact(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([(i, "k", big if i == 1 else 1) for i in range(1, 8)], "seq long, key string, v long")
    got = keyed_reduce(df, "key", "seq", ["v"], lambda a, b: {"v": a["v"] + b["v"]},
                       T.StructType([T.StructField("v", T.LongType())]), rows_per_chunk=2)
    assert [r.v for r in got.orderBy("seq").collect()] == [big + i for i in range(7)]


def test_files_with_old_time_stamps_arrive_after_a_restart(spark):
    work = new_work_dir(spark, "old-files").replace("file:", "", 1)
    os.makedirs(f"{work}/landing")
    schema = T.StructType([T.StructField("seq", T.LongType())])

    def land(name: str, value: int, stamp: int) -> None:
        pd.DataFrame({"seq": [value]}).to_parquet(f"{work}/landing/{name}")
        os.utime(f"{work}/landing/{name}", (stamp, stamp))

    def drain() -> None:
        start_file_sink(landed_stream(spark, f"{work}/landing", schema), f"{work}/out", f"{work}/ckpt",
                        trigger={"availableNow": True}).awaitTermination()

    land("new.parquet", 1, 1_700_000_000)
    drain()
    land("older.parquet", 2, 1_700_000_000 - 10 * 86_400)
    drain()
    assert sorted(r.seq for r in spark.read.parquet(f"{work}/out").collect()) == [1, 2]


def test_windows_take_every_bigint_time(spark):
    # Made-up ticks: one at each end of the bigint range around an ordinary one.
    ends = [(1, "a", -2**63, 1, 5), (2, "a", 10_000, 2, 5), (3, "a", 2**63 - 1, 3, 5)]
    ticks = spark.createDataFrame(ends, "offset long, name string, time long, row_num int, qty int")
    for job in (time_windows.tumbling_sum, time_windows.sliding_sum, time_windows.session_sum,
                time_windows.watermark_monotonic, time_windows.late_data_drop):
        for rows in (None, 1):
            job(ticks, rows_per_chunk=rows).collect()
    sums = {r.first_time: r.total for r in time_windows.tumbling_sum(ticks).collect()}
    assert sums[10_000] == 5 and sums[2**63 - 1] == 5
    sessions = {r.first_time: r.total for r in time_windows.session_sum(ticks, rows_per_chunk=1).collect()}
    assert sessions == {-2**63: 1, 10_000: 2, 2**63 - 1: 3}


def test_chunks_hold_like_numbers_of_rows_where_values_crowd(spark):
    rows = spark.range(20_000).select((F.when(F.col("id") < 19_000, F.col("id")).otherwise(F.col("id") * 10**9)).alias("v"))
    bounds = scan.scan_bounds(rows, "v")["v"]
    sizes = scan.with_chunk(rows, "chunk", "v", bounds, 200).groupBy("chunk").count().agg(F.max("count")).first()[0]
    assert sizes <= 400


def test_group_function_gets_whole_sorted_groups_with_exact_values(spark):
    big = 2**53 + 1
    rows = [(key, place, big + place if place else None) for key in [None, *map(str, range(400))] for place in (2, None, 1, 0)]
    frame = spark.createDataFrame(rows, "key string, place int, value long").repartition(3)

    def outline(group):
        return [{"key": group[0]["key"], "places": [r["place"] for r in group], "value": r["value"]}
                for r in group if r["value"] is not None]

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        # Batches end inside groups.
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        got = group_reduce(frame, ["key"], ["place"], outline, "key string, places array<int>, value long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == 802 and all(r.places == [0, 1, 2, None] for r in got)
    assert {(r.key, r.value) for r in got} == {(row[0], row[2]) for row in rows if row[2]}
