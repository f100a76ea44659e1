"""Property tests: Spark jobs against plain row-by-row models on generated input."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyfeed.operators import count_windows, running, time_windows
from tallyfeed.schemas import PURCHASE_RECORDS, TICKS

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated ticks: few names (so keys repeat), small time range (so ties and
# out-of-order arrivals are common), negative quantities allowed.
tick_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 50), st.integers(0, 9000),
              st.integers(-3, 30)),
    min_size=0, max_size=60)


def _ticks(spark, rows):
    data = [(i * 10, f"id{i}", name, qty, time, rn, None)
            for i, (name, qty, time, rn) in enumerate(rows)]
    return spark.createDataFrame(data, TICKS)


def _model_watermark(rows, delay):
    seen, out = None, []
    for _, _, time, _ in rows:
        out.append(None if seen is None else seen - delay)
        seen = time if seen is None else max(seen, time)
    return out


@SETTINGS
@given(rows=tick_rows, chunk=st.sampled_from([None, 3, 7]))
def test_tumbling_matches_row_model(spark, rows, chunk):
    wms = _model_watermark(rows, 0)
    expected = defaultdict(lambda: [None, 0])
    for (name, qty, time, _), wm in zip(rows, wms):
        start = time - time % 3000
        if wm is None or start + 3000 > wm:
            slot = expected[(name, start)]
            if slot[0] is None:
                slot[0] = time
            slot[1] += qty
    got = {(r.name, round(r.window_start.timestamp() * 1000)): [r.first_time, r.total]
           for r in time_windows.tumbling_sum(_ticks(spark, rows), rows_per_chunk=chunk).collect()}
    assert got == dict(expected)


@SETTINGS
@given(rows=tick_rows, chunk=st.sampled_from([None, 4]))
def test_sessions_match_row_model(spark, rows, chunk):
    wms = _model_watermark(rows, 0)
    kept = defaultdict(list)
    for i, ((name, _, time, rn), wm) in enumerate(zip(rows, wms)):
        if wm is None or time + 1000 > wm:
            kept[name].append((time, i, rn))
    expected = set()
    for name, items in kept.items():
        items.sort()
        session = []
        for item in items:
            if session and item[0] - session[-1][0] > 1000:
                expected.add(_close(name, session))
                session = []
            session.append(item)
        if session:
            expected.add(_close(name, session))
    got = {(r.name, round(r.session_start.timestamp() * 1000), round(r.session_end.timestamp() * 1000),
            r.first_time, r.total, r.cnt)
           for r in time_windows.session_sum(_ticks(spark, rows), rows_per_chunk=chunk).collect()}
    assert got == expected


def _close(name, session):
    first = min(session, key=lambda x: x[1])
    return (name, session[0][0], session[-1][0] + 1000, first[0],
            sum(x[2] for x in session), len(session))


@SETTINGS
@given(rows=tick_rows, chunk=st.sampled_from([None, 5]))
def test_flush_cycles_match_row_model(spark, rows, chunk):
    buffers, cycles, expected = defaultdict(list), defaultdict(int), set()
    for name, _, _, rn in rows:
        if len(buffers[name]) < 10:
            buffers[name].append(rn)
        else:
            cycles[name] += 1
            expected.add((name, cycles[name], tuple(buffers[name])))
            buffers[name] = []
    got = {(r.name, r.cycle, tuple(r.row_nums))
           for r in count_windows.flush_cycles(_ticks(spark, rows), rows_per_chunk=chunk).collect()}
    assert got == expected


purchase_rows = st.lists(
    st.tuples(st.sampled_from(["May", "may", "June"]), st.one_of(st.none(), st.integers(-20, 60))),
    min_size=0, max_size=50)


@SETTINGS
@given(rows=purchase_rows, chunk=st.sampled_from([None, 4]))
def test_running_month_avg_matches_row_model(spark, rows, chunk):
    data = [(i, "01-01-2026", m, "c", "p", q) for i, (m, q) in enumerate(rows)]
    df = spark.createDataFrame(data, PURCHASE_RECORDS)
    state = defaultdict(lambda: [0, 0, None])
    expected = {}
    for i, (month, qty) in enumerate(rows):
        if qty is None:
            continue
        s = state[month]
        s[0] += 1
        legacy = s[1] + int(qty / s[0])
        s[1] += qty
        s[2] = qty if s[2] is None else min(s[2], qty)
        expected[i] = (month, s[0], s[1], legacy, s[2])
    avg = {r.seq: (r.month, r.num_products, r.total_price, r.legacy_avg)
           for r in running.running_month_avg(df, rows_per_chunk=chunk).collect()}
    mins = {r.seq: r.min_qty for r in running.running_min(df, rows_per_chunk=chunk).collect()}
    assert avg == {k: v[:4] for k, v in expected.items()}
    assert mins == {k: v[4] for k, v in expected.items()}


def _java_split(text, delimiter):
    """Plain model of the JVM split: trailing empty pieces dropped, '' gives ['']."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@SETTINGS
@given(values=st.lists(st.text(alphabet=" ,a\tb\r.|é", max_size=12), max_size=25),
       delimiter=st.sampled_from([",", " ", "|", ".", ", "]))
def test_jvm_split_matches_model(spark, values, delimiter):
    from pyspark.sql import functions as F

    from tallyfeed.functions.text import jvm_split
    from tallyfeed.schemas import TEXT_LINES

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], TEXT_LINES)
    got = {r.line_no: r.f for r in df.select("line_no", jvm_split(F.col("value"), delimiter).alias("f")).collect()}
    assert got == {i: _java_split(v, delimiter) for i, v in enumerate(values)}
