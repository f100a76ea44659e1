"""The chunked scans give the same answers as one window per key.

Tiny chunk sizes force every job through the multi-chunk path, where a hot
key is split over many tasks.
"""

import os

import pytest
from pyspark.sql import functions as F

from tallyfeed.operators import count_windows, exclusion, ingest, running, time_windows, visits
from tallyfeed.operators.scan import running as run_scan
from tallyfeed.operators.scan import running_sorted
from tallyfeed.sources.tables import read_table


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def ticks(spark, root):
    return ingest.parse_tick_lines(read_table(spark, root, "tick_lines")).cache()


def test_numeric_scan_matches_plain_window(ticks):
    aggs = {"n": ("count", F.lit(1)), "s": ("sum", F.col("row_num")),
            "m": ("min", F.struct("qty", "offset")), "w": ("max", F.col("time"))}
    for exclusive in (False, True):
        _same(run_scan(ticks, "offset", aggs, keys=["name"], exclusive=exclusive, rows_per_chunk=97),
              run_scan(ticks, "offset", aggs, keys=["name"], exclusive=exclusive))


def test_peer_scan_treats_ties_alike(ticks):
    aggs = {"w": ("max", F.col("time")), "n": ("count", F.lit(1))}
    for exclusive in (False, True):
        _same(run_scan(ticks, "time", aggs, keys=["name"], exclusive=exclusive, peers=True,
                       rows_per_chunk=53),
              run_scan(ticks, "time", aggs, keys=["name"], exclusive=exclusive, peers=True))


def test_sorted_scan_matches_plain_window(ticks):
    aggs = {"n": ("count", F.lit(1)), "s": ("sum", F.col("row_num"))}
    order = [("qty", True), ("id", False), ("offset", False)]
    _same(running_sorted(ticks, order, aggs, keys=["name"], chunks=11),
          running_sorted(ticks, order, aggs, keys=["name"], chunks=1))


@pytest.mark.parametrize("job", [
    time_windows.tumbling_sum, time_windows.sliding_sum, time_windows.session_sum,
    time_windows.late_data_drop, count_windows.count_trigger_sum, count_windows.count_evictor_sum,
    count_windows.value_state_flush])
def test_tick_jobs_chunked(ticks, job):
    _same(job(ticks, rows_per_chunk=301), job(ticks))


def test_running_jobs_chunked(spark, root):
    purchases = read_table(spark, root, "purchase_records")
    trips = read_table(spark, root, "trip_records")
    for job, df in [(running.running_month_avg, purchases), (running.running_min_by, purchases),
                    (running.running_min_keep_first, purchases),
                    (running.running_top_destination, trips), (running.avg_pax_by_driver, trips)]:
        _same(job(df, rows_per_chunk=37), job(df))
    staff = read_table(spark, root, "staff_records")
    excl = read_table(spark, root, "staff_exclusions")
    _same(exclusion.broadcast_exclude_count(staff, excl, rows_per_chunk=29),
          exclusion.broadcast_exclude_count(staff, excl))


def test_site_positions_chunked(spark, root):
    v = read_table(spark, root, "visit_records")
    _same(visits.sort_within_group(v, chunks=13, block=3), visits.sort_within_group(v, chunks=1))
    _same(visits.site_click_summary(v, chunks=7), visits.site_click_summary(v, chunks=1))


def test_extreme_order_values_keep_results(spark, ticks):
    # Made-up ticks with extreme but valid times and offsets, next to the real ones.
    extra = spark.createDataFrame(
        [(10 ** 15, "x1", "beldra", 1, -(10 ** 15), 7, None),
         (10 ** 15 + 1, "x2", "beldra", 2, 10 ** 15, 8, None)], ticks.schema)
    wide = ticks.unionByName(extra)
    _same(time_windows.session_sum(wide, rows_per_chunk=301), time_windows.session_sum(wide))
    _same(count_windows.count_trigger_sum(wide, rows_per_chunk=301),
          count_windows.count_trigger_sum(wide))


def test_null_keys_form_their_own_group(spark):
    rows = [(i, None if i % 4 == 0 else ("" if i % 4 == 1 else "k"), i % 7 - 3) for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    aggs = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "m": ("min", F.col("v"))}
    _same(run_scan(df, "seq", aggs, keys=["key"], rows_per_chunk=9),
          run_scan(df, "seq", aggs, keys=["key"]))
    nums = spark.createDataFrame([(i, None if i % 3 == 0 else 0, i) for i in range(90)],
                                 "seq long, key int, v long")
    _same(run_scan(nums, "seq", aggs, keys=["key"], rows_per_chunk=7),
          run_scan(nums, "seq", aggs, keys=["key"]))


def test_text_order_is_cut_by_whole_values(spark):
    # Made-up addresses that share a long beginning.
    rows = [(f"https://example.org/site/{i:05d}", i % 3) for i in range(20_000)]
    sites = spark.createDataFrame(rows, "website string, clicks long")
    ranks = running_sorted(sites, [("website", False)], {"rank": ("count", F.lit(1))}, chunks=16)
    assert [r.rank for r in ranks.orderBy("website").collect()] == list(range(1, 20_001))
    sizes = [r["count"] for r in spark.read.parquet(ranks.inputFiles()[0].rsplit("/", 1)[0])
             .groupBy("_scan_chunk").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * 20_000 / 16


def test_work_files_are_removed(spark, root, ticks):
    from tallyfeed.session import checkpoint_root, work_files

    folder = checkpoint_root(spark).replace("file:", "", 1)
    before = set(os.listdir(folder))
    with work_files():
        time_windows.session_sum(ticks, rows_per_chunk=301).collect()
        visits.sort_within_group(read_table(spark, root, "visit_records"), chunks=13).collect()
        assert set(os.listdir(folder)) - before
    assert set(os.listdir(folder)) == before
