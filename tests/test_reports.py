"""Reports and histories against plain row-by-row models, with small chunks and blocks too.

All rows are made up for the tests.
"""

import random
from datetime import date

import pytest

from tallyfeed.operators import engagement, lateness, sales, site_links, staff_history

VISITS = "user_id string, website string, user_country string, network_name string, time_spent_seconds int"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def visit_log(spark, n=900, sites=40):
    rng = random.Random(4)
    log = [(f"u{min(rng.randrange(30), rng.randrange(30))}", f"s{int(sites * rng.random() ** 2):02d}",
            rng.choice(["NL", "nl", "é", None]), rng.choice([None, None, "a", "b"]), rng.choice([None, -1, 0, 3, 3, 900, 2**31 - 1]))
           for _ in range(n)]
    # One user who visited every site, and a site that nobody else visited.
    log += [("everywhere", f"s{i:02d}", None, None, None) for i in range(sites)] + [("alone", "lonely", None, None, -5)]
    return log, spark.createDataFrame(log, VISITS)


def similarities(log):
    users = {}
    for user, site, *_ in log:
        users.setdefault(site, set()).add(user)
    return users, {(a, b): (len(users[a] & users[b]), len(users[a] | users[b])) for a in users for b in users if a != b}


@pytest.mark.parametrize("per_block", [1000, 7])
def test_related_sites_equal_brute_force(spark, per_block):
    log, visits = visit_log(spark)
    users, shared = similarities(log)
    want = []
    for site in users:
        others = sorted((o for o in users if o != site and shared[site, o][0]),
                        key=lambda o: (-shared[site, o][0] / shared[site, o][1], o))
        want += [(site, i + 1, o, shared[site, o][0], shared[site, o][0] / shared[site, o][1]) for i, o in enumerate(others[:5])]
    assert rows_of(site_links.related_sites(visits, per_block=per_block)) == sorted(want, key=str)


@pytest.mark.parametrize("sizes", [{}, {"visits_per_task": 60, "links_per_task": 40}])
def test_site_suggestions_equal_brute_force(spark, sizes):
    log, visits = visit_log(spark, 150)
    users, shared = similarities(log)
    want = []
    for user in {row[0] for row in log}:
        seen = {site for site in users if user in users[site]}
        score = {o: sum(10**9 * shared[s, o][0] // shared[s, o][1] for s in seen) for o in set(users) - seen}
        best = sorted((o for o in score if score[o]), key=lambda o: (-score[o], o))[:5]
        want += [(user, i + 1, o, score[o]) for i, o in enumerate(best)]
    assert rows_of(site_links.site_suggestions(visits, per_block=6, **sizes)) == sorted(want, key=str)


def test_scores_of_unvisited_sites_are_not_shuffled(spark):
    # 300 visitors of one site each, which all share visitors with 60 others.
    rows = [(f"u{i}", f"s{i % 60:02}") for i in range(300)] + [(f"all{i}", f"s{j:02}") for i in range(2) for j in range(60)]
    best = site_links.site_suggestions(spark.createDataFrame(rows, "user_id string, website string"), k=2)
    assert best.count() == 600
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan and "FlatMapCoGroupsInArrow" in plan


@pytest.mark.parametrize("rows_per_chunk", [None, 3])
def test_site_engagement_equals_sorted_lists(spark, rows_per_chunk):
    log, visits = visit_log(spark)
    want = []
    for site in {row[1] for row in log}:
        own = [row for row in log if row[1] == site]
        times = sorted(row[4] for row in own if row[4] is not None and row[4] >= 0)

        def top(column):
            values = [row[column] for row in own if row[column] is not None]
            return max(((values.count(v), [-ord(c) for c in v], v) for v in set(values)), default=(0, [], None))

        def at(percent):
            return times[-(-len(times) * percent // 100) - 1] if times else None

        want.append((site, len(times), sum(times) / len(times) if times else None, at(50), at(95), top(2)[2], top(2)[0], top(3)[2]))
    assert rows_of(engagement.site_engagement(visits, rows_per_chunk)) == sorted(want, key=str)


@pytest.mark.parametrize("rows_per_chunk", [None, 11])
def test_employee_history_equals_a_walk_through_the_feed(spark, rows_per_chunk):
    rng = random.Random(6)
    feed = [(3 * i, rng.choice(["e1", "e1", "e2", "E2", "e3", ""]), rng.choice(["Ann", None]), rng.choice(["dev", "ops"]), "d", "D1")
            for i in range(300)]
    versions = {}
    for seq, employee, *fields in feed:
        own = versions.setdefault(employee, [])
        if own and own[-1][2:6] == fields:
            own[-1][8] += 1
        else:
            if own:
                own[-1][7] = seq
            own.append([employee, len(own) + 1, *fields, seq, None, 1])
    staff = spark.createDataFrame(
        feed, "seq long, employee_id string, name string, role string, department string, department_id string")
    got = staff_history.employee_history(staff, rows_per_chunk)
    assert rows_of(got) == sorted((tuple(v) for own in versions.values() for v in own), key=str)


@pytest.mark.parametrize("rows_per_chunk", [None, 7])
def test_late_losses_are_exact_at_extreme_times(spark, rows_per_chunk):
    rng = random.Random(8)
    top, delays = 2**63 - 1, (0, 1, 2999, 3000, 10**6, 2**63 - 1)
    times = [rng.choice([rng.randrange(20_000), -rng.randrange(9_000), 10**6]) for _ in range(120)]
    times += [-top - 1, 5, top - 2, 7, top, -top - 1, -top]
    ticks = spark.createDataFrame([(i, rng.choice("ab"), t) for i, t in enumerate(times)], "offset long, name string, time long")
    names = [r.name for r in ticks.orderBy("offset").collect()]
    want = []
    for delay in delays:
        windows, seen = {}, None
        for name, time in zip(names, times):
            lost = seen is not None and (time // 3000 + 1) * 3000 <= seen - delay
            windows.setdefault((name, time // 3000), []).append(lost)
            seen = time if seen is None else max(seen, time)
        lost = sum(map(sum, windows.values()))
        want.append((delay, lost, len(times) - lost, lost / len(times), sum(any(w) and not all(w) for w in windows.values()),
                     sum(all(w) for w in windows.values())))
    assert rows_of(lateness.late_loss_by_delay(ticks, 3000, delays, rows_per_chunk)) == sorted(want, key=str)
    none = lateness.late_loss_by_delay(ticks.limit(0), 3000, (0,)).collect()
    assert list(map(tuple, none)) == [(0, 0, 0, None, 0, 0)]


PURCHASES = "seq long, date string, month string, cat string, product string, qty int"


def test_category_months_use_real_dates_and_the_month_before(spark):
    rows = [("31-12-2025", "a", "x", 5), ("01-12-2025", "a", "y", 5), ("01-01-2026", "a", "y", -3), ("31-01-2026", "b", "z", 3),
            ("28-02-2026", "b", "z", 0), ("01-04-2026", "b", "z", 1), ("29-02-2028", "a", "x", 1), ("01-01-0001", "a", "x", 1)]
    unreal = ["29-02-2026", "31-04-2026", "1-1-2026", "01/01/2026", "01-01-0000", " 01-01-2026", "01-01-2026\n", "٠1-01-2026", "", "00-01-2026"]
    rows += [(d, "a", "x", 100) for d in unreal] + [("01-01-2026", "a", "x", None)]
    purchases = spark.createDataFrame([(i, d, "May", c, p, q) for i, (d, c, p, q) in enumerate(rows)], PURCHASES)
    assert rows_of(sales.category_month_report(purchases)) == sorted([
        (date(2025, 12, 1), "a", 2, 10, 1.0, None, "x"), (date(2026, 1, 1), "a", 1, -3, None, 10, "y"),
        (date(2026, 1, 1), "b", 1, 3, None, None, "z"), (date(2026, 2, 1), "b", 1, 0, None, 3, "z"),
        (date(2026, 4, 1), "b", 1, 1, 1.0, None, "z"), (date(2028, 2, 1), "a", 1, 1, 1.0, None, "x"),
        (date(1, 1, 1), "a", 1, 1, 1.0, None, "x")], key=str)
    assert {r.date for r in sales.undated_purchases(purchases).collect()} == set(unreal)
