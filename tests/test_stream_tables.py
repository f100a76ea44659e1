"""Stream jobs over small feeds made up for the tests: late and repeated rows, stops, and failures inside a batch."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyfeed.operators import count_windows, fleet, ingest, messages, tick_hours
from tallyfeed.session import new_work_dir
from tallyfeed.streaming import jobs, sinks

NOW = {"availableNow": True}
TICKS = "offset long, landed_at timestamp, value string"
MESSAGES = "offset long, received_at timestamp, value string"
TRIPS = ("seq long, id string, number string, cab_type string, driver_name string, is_ongoing string, "
         "pickup_loc string, dest_loc string, passenger_cnt string")


class Feed:
    """A landing folder, with places for a job's output and checkpoint beside it."""

    def __init__(self, spark, schema):
        self.spark, self.schema, self.n = spark, schema, 0
        self.work = new_work_dir(spark, "feed").replace("file:", "", 1)
        self.landing, self.out, self.ckpt = (os.path.join(self.work, name) for name in ("landing", "out", "ckpt"))
        os.makedirs(self.landing)

    def land(self, rows):
        """Write the rows as one file, newer than those before."""
        self.n += 1
        path = os.path.join(self.landing, f"{self.n:03d}.parquet")
        self.spark.createDataFrame(rows, self.schema).toPandas().to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + self.n, 1_700_000_000 + self.n))
        return path


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


VALID = [
    ('{"id": 1, "lang": "en", "tags": ["a", "b", "a"], "user": {"handle": "h", "followers": 3}}',
     {"id": 1, "lang": "en", "tags": ["a", "b", "a"], "handle": "h", "followers": 3}),
    (' \t\r\n{"id": -0}\n', {"id": 0}),
    ('{"id": 1, "id": 2, "text": "x", "text": 5}', {"id": 2}),
    ('{"id": 9223372036854775807, "created_ms": 9223372036854775808}', {"id": 2**63 - 1}),
    ('{"id": 3, "created_ms": 1.0, "lang": 5, "tags": ["a", 1], "user": "u"}', {"id": 3}),
    ('{"id": 4, "text": "\\u00e9\\n\\ud83d\\ude00", "tags": []}', {"id": 4, "text": "é\n😀", "tags": []}),
    ('{"id": 5, "text": "\\ud800"}', {"id": 5, "text": "�"}),
    ('{"id": 6, "n": 1' + "0" * 6000 + "}", {"id": 6}),
    ('{"id": 7, "delete": {"id": 8}}', {"id": 7}),
    ('{"id": "7", "delete": {"id": 8}}', {"deleted": 8}),
]
INVALID = [None, "", "{", '{"id": 1', '{"id": 1}}', '{"id": 1} x', '[{"id": 1}]', "5", '{"id": 1,}', "{'id': 1}", '{"id": 01}',
           '{"id": 1, "x": NaN}', '{"id": 1, "x": -Infinity}', '{"id": 1, "x": "\t"}', '﻿{"id": 1}', '{"id": 9223372036854775808}',
           '{"id": 1.0}', '{"id": true}', '{"delete": 5}', '{"delete": {"id": null}}', '{"id": 1}\x0c', "[" * 200_000]


def test_only_valid_json_gives_messages():
    for text, want in VALID:
        got = messages.parse_message(text)
        assert {k: v for k, v in got.items() if v is not None} == want, text
    assert not [text for text in INVALID if messages.parse_message(text)]


def test_delete_notices_work_in_either_order_and_across_restarts(spark):
    def text(number, words="x"):
        return json.dumps({"id": number, "text": words})

    feed = Feed(spark, MESSAGES)
    waves = [[text(1), text(2, "old"), '{"delete": {"id": 3}}', "broken"], [text(3), text(2, "new"), text(4)],
             ['{"delete": {"id": 1}}', text(5), "{"], ['{"delete": {"id": 5}}']]
    want = [{1: "x", 2: "old"}, {1: "x", 2: "new", 4: "x"}, {2: "new", 4: "x", 5: "x"}, {2: "new", 4: "x"}]
    offset = 0
    for wave, current in zip(waves, want):
        feed.land([(offset + i, None, value) for i, value in enumerate(wave)])
        offset += 10
        jobs.run_to_end(jobs.typed_messages(spark, feed.landing, feed.out, f"{feed.work}/bad", feed.ckpt, NOW, snapshot_every=3))
        assert {r.id: r.text for r in jobs.read_typed_messages(spark, feed.out).collect()} == current
    assert rows_of(spark.read.parquet(f"{feed.work}/bad")) == [(22, "{"), (3, "broken")]


def tick_lines(n, seed=3):
    rng = random.Random(seed)
    hour = tick_hours.MS_PER_HOUR
    return [f"t{i} {rng.choice(['a', 'a', 'A'])} {rng.randrange(-3, 9)} {rng.choice([-1, 0, 1, 2, 2, 2, 2, 5]) * hour + rng.randrange(hour)} {i}"
            for i in range(n)]


def test_hours_and_surges_count_every_tick_once(spark):
    lines, feed = tick_lines(120), Feed(spark, TICKS)
    # Hour 2 looks like a surge until the late ticks of hour 1 land.
    late = [f"late{i} a 1 {tick_hours.MS_PER_HOUR + i} {i}" for i in range(60)]
    waves, offset = [lines[:70], lines[30:] + ["no tick"], lines, late + lines[:5]], 0
    for wave in waves:
        feed.land([(offset + i, None, line) for i, line in enumerate(wave)])
        offset += 1000
        jobs.run_to_end(jobs.tick_surges(spark, feed.landing, feed.out, feed.ckpt, hours=3, factor=2, trigger=NOW, snapshot_every=2))
        landed = spark.read.schema(TICKS).parquet(feed.landing)
        totals = tick_hours.tick_hour_totals(ingest.parse_tick_lines(landed))
        assert rows_of(sinks.read_latest(spark, f"{feed.ckpt}/totals", ["name", "hour"])) == rows_of(totals)
        assert rows_of(jobs.read_tick_surges(spark, feed.out)) == rows_of(tick_hours.tick_surges(totals, 3, 2))
    # A plain count of the distinct lines.
    counted = {}
    for line in set(lines + late):
        _, name, qty, time, _ = line.split()
        counted.setdefault((name, int(time) // tick_hours.MS_PER_HOUR), []).append(int(qty))
    want = [(*key, len(q), sum(q), min(q), max(q)) for key, q in counted.items()]
    assert rows_of(totals) == sorted(want, key=str)
    surges = [(name, hour, len(q), peak) for (name, hour), q in counted.items()
              if (peak := max((len(counted.get((name, hour - back), [])) for back in (1, 2, 3)))) and len(q) >= 2 * peak]
    assert rows_of(tick_hours.tick_surges(totals, 3, 2)) == sorted(surges, key=str)


def trip_rows(n, seed=5):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["c1", "c1", "c2", "c3"]), "n", rng.choice("xy"), rng.choice("de"), rng.choice(["yes", "no", "no", "Yes"]),
             rng.choice("PQ"), rng.choice("PQR"), "1") for i in range(n)]
    return [r if r[1] != "c3" else (*r[:5], "no", *r[6:]) for r in rows]


def test_fleet_status_follows_the_feed(spark):
    rows, feed, cabs = trip_rows(90), Feed(spark, TRIPS), {}
    for start in range(0, 90, 15):
        feed.land(rows[start:start + 15])
        jobs.run_to_end(jobs.fleet_status(spark, feed.landing, feed.out, feed.ckpt, NOW, snapshot_every=4))
        for seq, cab, number, kind, driver, ongoing, _, dest, _ in rows[start:start + 15]:
            busy = ongoing == "yes"
            _, _, _, _, _, _, loc, idle, trips = cabs.get(cab, (None,) * 6 + (None, 0, 0))
            cabs[cab] = (cab, seq, number, kind, driver, busy, dest if busy else loc, 0 if busy else idle + 1, trips + busy)
        assert rows_of(jobs.read_fleet_status(spark, feed.out)) == sorted(cabs.values(), key=str)
    assert rows_of(fleet.fleet_status(spark.createDataFrame(rows, TRIPS))) == sorted(cabs.values(), key=str)


def test_location_flows_skip_repeated_records(spark):
    rows = trip_rows(200)
    rows += [(1000 + r[0], *r[1:]) for r in rows[-3:]]
    rows = sorted(rows)
    flows, last = {}, {}
    for row in rows:
        if row[5] == "yes":
            flows.setdefault((row[6], row[7]), [0, 0])[0] += 1
            before = last.get(row[1])
            if before and before != row[1:]:
                flows.setdefault((before[6], row[6]), [0, 0])[1] += 1
            last[row[1]] = row[1:]
    for rows_per_chunk in (None, 9):
        got = fleet.location_flows(spark.createDataFrame(rows, TRIPS), rows_per_chunk)
        assert rows_of(got) == sorted(((*k, *v) for k, v in flows.items()), key=str)


def test_a_file_that_breaks_a_batch_is_read_once_after_the_restart(spark):
    feed = Feed(spark, TICKS)
    lines = tick_lines(60)
    feed.land([(i, None, line) for i, line in enumerate(lines[:30])])
    broken = feed.land([(i, None, line) for i, line in enumerate(lines[30:], 30)])
    whole = open(broken, "rb").read()
    with open(broken, "wb") as file:
        file.write(whole[:len(whole) // 2])

    def start():
        return jobs.tick_ingest(spark, feed.landing, feed.out, f"{feed.work}/bad", feed.ckpt, NOW)

    with pytest.raises(Exception):
        jobs.run_to_end(start())
    for query in spark.streams.active:
        query.stop()
    with open(broken, "wb") as file:
        file.write(whole)
    jobs.run_to_end(start())
    assert sorted(r.offset for r in spark.read.parquet(feed.out).collect()) == list(range(60))


def test_changelog_survives_a_failure_between_its_two_writes(spark, monkeypatch):
    rows, feed = trip_rows(80), Feed(spark, TRIPS)
    write, calls = sinks.write_batch_folder, []

    def failing(batch, path, batch_id):
        calls.append(path)
        if len(calls) == 4:
            raise RuntimeError("stopped between updates and totals")
        write(batch, path, batch_id)

    spark.conf.set("tallyfeed.stream.maxFiles", "1")
    try:
        for start in range(0, 80, 10):
            feed.land(rows[start:start + 10])
        monkeypatch.setattr(sinks, "write_batch_folder", failing)
        with pytest.raises(Exception):
            jobs.run_to_end(jobs.running_count_changelog(spark, feed.landing, feed.out, feed.ckpt, NOW))
        monkeypatch.setattr(sinks, "write_batch_folder", write)
        monkeypatch.setattr(sinks.start_running_changelog, "__defaults__", (None, None, 2))
        jobs.run_to_end(jobs.running_count_changelog(spark, feed.landing, feed.out, feed.ckpt, NOW))
    finally:
        spark.conf.unset("tallyfeed.stream.maxFiles")
    counts, want = {}, []
    for row in rows:
        if row[5] == "yes":
            counts[row[7]] = counts.get(row[7], 0) + 1
            want.append((row[0], row[7], counts[row[7]]))
    got = jobs.read_running_count_changelog(spark, feed.out)
    # Batches without an ongoing trip publish nothing.
    assert got.select("batch_id").distinct().count() > 3
    assert rows_of(got.drop("batch_id")) == sorted(want, key=str)
    # Replaced totals are gone; the newest snapshots and the changes since stay.
    left = {name for name in os.listdir(f"{feed.ckpt}/totals") if name.startswith("batch_id=")}
    assert "batch_id=7" in left and len(left) < 8


def test_buffers_carry_over_batches(spark):
    lines, feed, size = tick_lines(150), Feed(spark, TICKS), 3
    for start in range(0, 150, 30):
        feed.land([(i, None, line) for i, line in enumerate(lines[start:start + 30], start)])
        jobs.run_to_end(jobs.flush_cycles(spark, feed.landing, feed.out, feed.ckpt, size, NOW))
    names, want = {}, []
    for i, line in enumerate(lines):
        names.setdefault(line.split()[1], []).append(i)
    for name, numbers in names.items():
        want += [(name, c // (size + 1) + 1, numbers[c:c + size]) for c in range(0, len(numbers) - size, size + 1)]
    assert rows_of(sinks.read_changelog(spark, feed.out).drop("batch_id")) == sorted(want, key=str)


@pytest.mark.parametrize("split", [1, 3, 9])
def test_count_windows_go_on_where_earlier_ticks_ended(spark, split):
    rows = [(i, "ab"[i % 7 == 0], 1000 + i * 37 % 11, i * i % 13) for i in range(90)]
    ticks = spark.createDataFrame(rows, "offset long, name string, time long, row_num int")
    for whole, onward in ((count_windows.count_trigger_sum, count_windows.count_trigger_sum_on),
                          (count_windows.count_evictor_sum, count_windows.count_evictor_sum_on)):
        want = whole(ticks)
        got, held = [], None
        for start in range(0, 90, 90 // split):
            fired, held = onward(ticks.filter(F.col("offset").between(start, start + 90 // split - 1)), held)
            got += fired.select(want.columns).collect()
            held = spark.createDataFrame(held.collect(), held.schema)
            if split == 9 and start == 0:
                assert {r.name for r in held.collect()} == {"a", "b"}
        assert sorted(got) == sorted(want.collect()) and got
