"""Worked examples on small rows built here, including odd rows."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from tallyfeed.operators import count_windows, ingest, lines, numbers, running, time_windows, visits
from tallyfeed.schemas import PURCHASE_RECORDS, TEXT_LINES, TICK_LINES, TICKS, TRIP_RECORDS


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], TEXT_LINES)


def _stream(spark, n=22, key="k"):
    """One key, row_num = qty = i, time = 200 * (i - 1) ms."""
    rows = [(i, f"id{i}", key, i, 200 * (i - 1), i, None) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, TICKS).withColumn("ts", F.timestamp_millis("time"))


def test_split_fields_drops_trailing_empty_pieces(spark):
    got = {r.line_no: r.fields for r in
           lines.split_fields(_lines(spark, ["a,b,,", "a,,b", ",,", "", "plain", ",a", "a,,\r",
                                              "a, ,", "x\t,"])).collect()}
    assert got == {0: ["a", "b"], 1: ["a", "", "b"], 2: [], 3: [""], 4: ["plain"], 5: ["", "a"],
                   6: ["a", "", "\r"], 7: ["a", " "], 8: ["x\t"]}


def test_first_two_tokens_edge_cases(spark):
    df = _lines(spark, ["a b c", "a", "a ", " a", "a  b", "a\tb c", "", "a \r", "a\tb"])
    got = {r.line_no: (r.first, r.second) for r in lines.first_two_tokens(df).collect()}
    assert got == {0: ("a", "b"), 1: (None, None), 2: (None, None), 3: ("", "a"),
                   4: ("a", ""), 5: ("a\tb", "c"), 6: (None, None), 7: ("a", "\r"),
                   8: (None, None)}


def test_first_two_tokens_of_null_blank_and_repeated_lines(spark):
    df = spark.createDataFrame([(1, None), (2, "  "), (3, "a b  "), (3, "a b  "), (None, "c d")], TEXT_LINES)
    got = [tuple(r) for r in lines.first_two_tokens(df).collect()]
    assert got == [(1, None, None), (2, None, None), (3, "a", "b"), (3, "a", "b"), (None, "c", "d")]


def test_tick_parsing_and_rejects_partition_the_feed(spark):
    # Made-up feed lines covering the malformed shapes.
    values = ["u1 alpha 5 1000 1", "u2 beta -3 2000 2 ", "u3 gamma 7 3000", "u4 delta x 1 4",
              "", " u5 eps 1 2 3", "u6  eps 1 2 3", "u7\teps\t1\t2\t3", "u8 eps 1 2 3\r",
              "u9 zeta 2147483648 1 1", "u10 eta +4 -5 006", "u11 theta 1 2 3 4",
              "u12 iota 1 2 3  \r", "u13 kappa 0000000000042 -9223372036854775808 2147483647",
              "u14 lam 1 9223372036854775808 1", "u15 mu\u00e9 1 2 3   ", "u16 nu 1 2 3\n"]
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], TICK_LINES)
    ok = {r.offset: (r.id, r.name, r.qty, r.time, r.row_num)
          for r in ingest.parse_tick_lines(df).collect()}
    bad = {r.offset for r in ingest.reject_tick_lines(df).collect()}
    assert ok == {0: ("u1", "alpha", 5, 1000, 1), 1: ("u2", "beta", -3, 2000, 2),
                  10: ("u10", "eta", 4, -5, 6),
                  13: ("u13", "kappa", 42, -9223372036854775808, 2147483647),
                  15: ("u15", "mu\u00e9", 1, 2, 3)}
    assert bad == set(range(len(values))) - set(ok)


def test_export_round_trips_through_the_parser(spark):
    ticks = _stream(spark, 5).union(spark.createDataFrame(
        [(99, "x", "neg", -7, -1200, -1, None)], TICKS))
    rendered = lines.render_tick_lines(ticks)
    back = ingest.parse_tick_lines(rendered).drop("ts")
    assert sorted(back.collect()) == sorted(ticks.drop("ts").collect())


def test_windows_on_a_22_row_stream(spark):
    s = _stream(spark)
    tumbling = sorted((r.window_start.timestamp(), r.total) for r in
                      time_windows.tumbling_sum(s).collect())
    assert [t for _, t in tumbling] == [120, 133]
    sliding = [r.total for r in time_windows.sliding_sum(s).orderBy("window_start").collect()]
    assert sliding == [15, 55, 120, 195, 198, 133, 43]
    sessions = time_windows.session_sum(s).collect()
    assert [(r.total, r.cnt) for r in sessions] == [(253, 22)]


def test_count_windows_on_a_22_row_stream(spark):
    s = _stream(spark)
    trig = [(r.first_time, r.total, r.cnt) for r in
            count_windows.count_trigger_sum(s).orderBy("cnt").collect()]
    assert trig == [(0, 55, 10), (0, 210, 20)]
    evict = [(r.first_time, r.total, r.cnt) for r in
             count_windows.count_evictor_sum(s).orderBy("n").collect()]
    assert evict == [(800, 45, 6), (2800, 105, 6)]
    value = count_windows.value_state_flush(s).orderBy("cycle").collect()
    assert [r.row_nums for r in value] == [list(range(1, 11)), list(range(12, 22))]
    assert [r.legacy_total for r in value] == [50, 160]
    listed = count_windows.list_state_flush(s).orderBy("cycle").collect()
    assert [(r.last_row_num, r.row_nums) for r in listed] == [
        (10, "[1, 2, 3, 4, 5, 6, 7, 8, 9, 10]"), (21, "[12, 13, 14, 15, 16, 17, 18, 19, 20, 21]")]
    reduced = count_windows.reducing_state_flush(s).orderBy("cycle").collect()
    assert [(r.last_row_num, r.total) for r in reduced] == [(10, "55"), (21, "165")]


def test_sessions_merge_exactly_one_gap_apart(spark):
    rows = [(1, "a", "k", 1, 0, 1, None), (2, "b", "k", 1, 1000, 2, None),
            (3, "c", "k", 1, 2001, 3, None)]
    s = spark.createDataFrame(rows, TICKS)
    got = sorted((r.cnt, r.total) for r in time_windows.session_sum(s).collect())
    assert got == [(1, 3), (2, 3)]


def test_late_data_example(spark):
    times = [1000, 7000, 8000, 2000, 6500, 99000]
    rows = [(i, f"id{i}", "k", 1, t, i, None) for i, t in enumerate(times)]
    s = spark.createDataFrame(rows, TICKS)
    assert [r.time for r in time_windows.late_data_drop(s).collect()] == [2000]
    kept = sum(r.total for r in time_windows.tumbling_sum(s).collect())
    assert kept == len(times) - 1


def test_running_month_avg_legacy_series(spark):
    qtys = [12, 10, 38, 41, 39, 14, 41]
    rows = [(i, "01-06-2020", "June", "c", "p", q) for i, q in enumerate(qtys)]
    rows.append((100, "02-06-2020", "June", "c", "p", None))
    df = spark.createDataFrame(rows, PURCHASE_RECORDS)
    got = running.running_month_avg(df).orderBy("seq").collect()
    assert [r.legacy_avg for r in got] == [12, 17, 34, 70, 108, 142, 159]
    assert got[-1].avg_profit == 195 / 7
    first = running.running_min_keep_first(df).orderBy("seq").collect()[-1]
    assert (first.date, first.qty) == ("01-06-2020", 10)
    best = running.running_min_by(df).orderBy("seq").collect()[-1]
    assert (best.src_seq, best.qty) == (1, 10)


def test_leader_changes_only_on_a_strictly_higher_count(spark):
    dests = ["A", "B", "B", "A", "A", "B", "B"]
    rows = [(i, "c", "n", "t", "d", "yes", "p", d, "1") for i, d in enumerate(dests)]
    rows.append((50, "c", "n", "t", "d", "Yes", "p", "A", "1"))
    df = spark.createDataFrame(rows, TRIP_RECORDS)
    got = [(r.seq, r.dest_loc, r.trips) for r in
           running.running_top_destination(df).orderBy("trips").collect()]
    assert got == [(0, "A", 1), (2, "B", 2), (4, "A", 3), (6, "B", 4)]


def test_pax_legacy_average(spark):
    pax = ["3", "4", "'null'", "5", " 3"]
    rows = [(i, "c", "n", "t", "drv", "yes", "P", "D", p) for i, p in enumerate(pax)]
    got = running.avg_pax_by_driver(spark.createDataFrame(rows, TRIP_RECORDS)).orderBy("seq").collect()
    assert [(r.trips, r.legacy_avg) for r in got] == [(1, 3), (2, 5), (3, 6)]
    assert got[-1].avg_pax == 4.0


def test_parity_keeps_the_sign(spark):
    df = spark.createDataFrame([(1, -3), (2, 4), (3, None), (4, -2), (5, 2147483647)], "seq bigint, value int")
    got = {r.seq: r.route for r in numbers.parity_split(df).collect()}
    assert got == {1: "odd", 2: "even", 4: "even", 5: "odd"}


def test_bulk_iterate_with_checkpoints(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "seq bigint, value int")
    got = numbers.bulk_iterate(df, iterations=7, checkpoint_every=3).collect()
    assert sorted((r.seq, r.value, r.counter) for r in got) == [(1, None, 8), (2, 5, 8)]


def test_hit_ratio_ignores_null_points(spark):
    df = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.9, 0.9), (3, None, 0.1), (4, 1.5, 0.0)],
                               "point_id bigint, x double, y double")
    r = numbers.sample_hit_ratio(df).first()
    assert (r.samples, r.hits, r.estimate) == (3, 1, 4 / 3)
    empty = numbers.sample_hit_ratio(df.filter("x > 10")).first()
    assert (empty.samples, empty.estimate) == (0, None)


def test_approx_distinct_is_close_and_exact_when_small(spark):
    rows = [Row(user_id=str(u), website="big") for u in range(20000)]
    rows += [Row(user_id=str(u % 40), website="small") for u in range(500)]
    df = spark.createDataFrame(rows)
    got = {r.website: r for r in visits.approx_distinct_users_per_site(df).collect()}
    assert got["small"].users_estimate == 40.0 and got["small"].visits == 500
    assert abs(got["big"].users_estimate - 20000) <= 0.05 * 20000


def test_keyed_reduce_sequential_fold_keeps_order(spark):
    from pyspark.sql import types as T

    from tallyfeed.operators import udf

    rows = [(i, "k" if i % 3 else "j", v) for i, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6, 5, 3])]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    schema = T.StructType([T.StructField("v", T.LongType())])

    def fold(a, b):
        return {"v": a["v"] * 2 - b["v"]}

    got = {r.seq: r.v for r in udf.keyed_reduce(df, "key", "seq", ["v"], fold, schema,
                                               associative=False).collect()}
    expected, acc = {}, {}
    for seq, key, v in rows:
        acc[key] = v if key not in acc else acc[key] * 2 - v
        expected[seq] = acc[key]
    assert got == expected


def test_lossless_cycles_keep_every_tick(spark):
    s = _stream(spark)
    got = [r.row_nums for r in count_windows.flush_cycles(s, drop_trigger=False).orderBy("cycle").collect()]
    assert got == [list(range(1, 11)), list(range(11, 21))]


def test_parse_can_fail_on_a_bad_line(spark):
    import pytest

    # Made-up feed lines: one valid, one malformed.
    df = spark.createDataFrame([(1, None, "u1 a 1 2 3"), (2, None, "u2 b x 2 3")], TICK_LINES)
    assert ingest.parse_tick_lines(df.filter("offset = 1"), on_error="raise").count() == 1
    with pytest.raises(Exception, match="invalid tick line at offset 2"):
        ingest.parse_tick_lines(df, on_error="raise").collect()


def test_keyed_reduce_chunked_with_null_keys(spark):
    from pyspark.sql import types as T

    from tallyfeed.operators import udf

    rows = [(i, None if i % 3 == 0 else "k", i % 5 - 2) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, key string, v long")
    schema = T.StructType([T.StructField("v", T.LongType())])

    def add(a, b):
        return {"v": a["v"] + b["v"]}

    got = {r.seq: r.v for r in udf.keyed_reduce(df, "key", "seq", ["v"], add, schema,
                                               rows_per_chunk=7).collect()}
    expected, acc = {}, {}
    for seq, key, v in rows:
        acc[key] = acc.get(key, 0) + v
        expected[seq] = acc[key]
    assert got == expected
