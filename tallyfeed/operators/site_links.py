"""Which websites belong together, by the visitors they share, and what to suggest to a visitor.

The number of users that two websites share comes from joining each user's websites with
themselves.  A user of very many websites would make one task emit all of their pairs, so
websites are dealt into blocks, and each pair of blocks is joined on its own.  No pair
is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.operators.joins import broadcast_if_bounded
from tallyfeed.session import written_once

# Websites of one user in a block: a task pairs at most about this many with as many others.
SITES_PER_BLOCK = 1000
# Visits, and links between websites, that a task compares at most, about.
VISITS_PER_TASK = 250_000
LINKS_PER_TASK = 1_000_000
# Scores, and links being summed up, that a task holds at a time.
SCORES_HELD = 2_000_000


def _visited(visits: DataFrame) -> DataFrame:
    """Each website that each user visited, once."""
    return written_once(visits.select("user_id", "website").distinct(), "visited-sites")


def shared_users(visited: DataFrame, per_block: int = SITES_PER_BLOCK) -> DataFrame:
    """Pairs ``website < related`` with ``shared_users``, and ``all_users`` of either one."""
    many = visited.groupBy("user_id").count().filter(F.col("count") > per_block)
    blocks = many.select("user_id", F.ceil(F.col("count") / per_block).cast("int").alias("_blocks"))
    dealt = visited.join(broadcast_if_bounded(blocks), "user_id", "left").select(
        "user_id", "website", F.coalesce("_blocks", F.lit(1)).alias("_blocks"))
    own = F.pmod(F.xxhash64("website"), F.col("_blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = dealt.select("user_id", "website", own.alias("_row"), every.alias("_column"))
    right = dealt.select("user_id", F.col("website").alias("related"), every.alias("_row"), own.alias("_column"))
    pairs = (left.join(right, ["user_id", "_row", "_column"]).filter(F.col("website") < F.col("related"))
             .groupBy("website", "related").agg(F.count(F.lit(1)).alias("shared_users")))
    sizes = broadcast_if_bounded(visited.groupBy("website").agg(F.count(F.lit(1)).alias("_users")))
    return (pairs.join(sizes, "website")
            .join(sizes.select(F.col("website").alias("related"), F.col("_users").alias("_others")), "related")
            .select("website", "related", "shared_users",
                    (F.col("_users") + F.col("_others") - F.col("shared_users")).alias("all_users")))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair once from the view of each of its websites."""
    views = F.array(F.struct("website", "related"),
                    F.struct(F.col("related").alias("website"), F.col("website").alias("related")))
    others = [c for c in pairs.columns if c not in ("website", "related")]
    return pairs.select(F.explode(views).alias("_p"), *others).select("_p.*", *others)


def _first(rows: DataFrame, key: str, by: str, name: str, k: int) -> DataFrame:
    """The first ``k`` rows of each key by ``by`` descending, ties by name; ranked before they are shuffled."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(by), name))
    return rows.withColumn("rank", place.cast("long")).filter(F.col("rank") <= k)


def related_sites(visits: DataFrame, k: int = 5, per_block: int = SITES_PER_BLOCK) -> DataFrame:
    """For each website, the ``k`` others whose visitors overlap most with its own.

    Similarity is the share of users of either website that visited both.  Repeated visits change
    nothing; a website without shared users gives no row.
    """
    linked = _both_ways(shared_users(_visited(visits), per_block)).withColumn(
        "similarity", F.col("shared_users") / F.col("all_users"))
    return _first(linked, "website", "similarity", "related", k).select(
        "website", "rank", "related", "shared_users", "similarity")


_LINKS_SQL = """
WITH visited AS (SELECT DISTINCT website, user_id FROM visit_records),
sizes AS (SELECT website, count(*) AS users FROM visited GROUP BY website),
shared AS (
    SELECT a.website, b.website AS related, count(*) AS shared_users
    FROM visited a JOIN visited b ON a.user_id = b.user_id AND a.website <> b.website
    GROUP BY a.website, b.website
),
links AS (
    SELECT shared.*, x.users + y.users - shared_users AS all_users
    FROM shared JOIN sizes x ON x.website = shared.website JOIN sizes y ON y.website = related
)
"""

# The five websites that share most of their visitors with each website.
RELATED_SITES_SQL = _LINKS_SQL + """
SELECT website, row_number() OVER (PARTITION BY website ORDER BY shared_users / all_users DESC, related) AS rank,
       related, shared_users, shared_users / all_users AS similarity
FROM links QUALIFY rank <= 5
"""

# Weights are whole numbers, so that sums are the same in any order.
WEIGHT_UNIT = 1_000_000_000


def closest_sites(visited: pa.Table, links: pa.Table, k: int) -> pa.Table:
    """The ``k`` unvisited websites with the highest sums of weights for each user of ``visited``."""
    sites = pc.unique(links["related"])
    sites = sites.take(pc.sort_indices(sites))
    number = lambda names: pc.fill_null(pc.index_in(names, value_set=sites), -1).to_numpy()
    known = pc.unique(links["website"])
    start = pc.index_in(links["website"], value_set=known).to_numpy()
    order = np.argsort(start, kind="stable")
    related, weight = number(links["related"])[order], links["weight"].to_numpy()[order]
    sizes = np.append(np.bincount(start, minlength=len(known)), 0)
    firsts = np.cumsum(sizes) - sizes

    names = pc.unique(visited["user_id"])
    users = pc.index_in(visited["user_id"], value_set=names).to_numpy()
    order = np.argsort(users, kind="stable")
    users, own = users[order], number(visited["website"])[order]
    # A website without links here has the last number, and no links.
    site = pc.fill_null(pc.index_in(visited["website"], value_set=known), len(known)).to_numpy()[order]
    found = []
    some = max(1, SCORES_HELD // max(len(sites), 1))
    for low in range(0, len(names), some):
        scores = np.zeros((min(some, len(names) - low), len(sites)), np.int64)
        left, right = np.searchsorted(users, [low, low + some])
        step = max(1, SCORES_HELD // max(int(sizes.max()), 1))
        for at in range(left, right, step):
            part = slice(at, min(at + step, right))
            count = sizes[site[part]]
            link = np.arange(count.sum()) + np.repeat(firsts[site[part]] - np.cumsum(count) + count, count)
            np.add.at(scores.reshape(-1), np.repeat((users[part] - low) * len(sites), count) + related[link], weight[link])
        seen = np.flatnonzero(own[left:right] >= 0) + left
        scores[users[seen] - low, own[seen]] = 0
        # Websites are numbered by name, so a stable order breaks ties by name.
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        value = np.take_along_axis(scores, best, axis=1)
        row, place = np.nonzero(value > 0)
        found.append((row + low, best[row, place], value[row, place]))
    user, site, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
    return pa.table({"user_id": names.take(pa.array(user)), "website": sites.take(pa.array(site)), "score": score})


def site_suggestions(visits: DataFrame, k: int = 5, per_block: int = SITES_PER_BLOCK,
                     visits_per_task: int = VISITS_PER_TASK, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """For each visitor, the ``k`` unvisited websites closest to those they have visited.

    A website's score is the sum of its similarities, in billionths, to the visited ones.  There are
    about as many scores as users times websites, so they are never shuffled: users and suggested
    websites are dealt into groups, each pair of groups is scored in one task, and only its best leave.
    """
    visited = _visited(visits)
    pairs = shared_users(visited, per_block).selectExpr(
        "website", "related", f"({WEIGHT_UNIT} * shared_users) div all_users AS weight")
    links = written_once(_both_ways(pairs.filter("weight > 0")), "site-links")
    rows, columns = (max(1, math.ceil(table.count() / most)) for table, most in
                     ((visited, visits_per_task), (links, links_per_task)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    left = visited.select("user_id", "website", dealt("user_id", rows).alias("_row"), every(columns).alias("_column"))
    right = links.select("website", "related", "weight", every(rows).alias("_row"), dealt("related", columns).alias("_column"))
    best = (left.groupBy("_row", "_column").cogroup(right.groupBy("_row", "_column"))
            .applyInArrow(lambda users, near: closest_sites(users, near, k), "user_id string, website string, score bigint"))
    return _first(best, "user_id", "score", "website", k).select("user_id", "rank", "website", "score")


# The five websites each user has not visited that are closest to those they have.
SITE_SUGGESTIONS_SQL = _LINKS_SQL + f"""
, scored AS (
    SELECT v.user_id, l.related AS website, CAST(sum({WEIGHT_UNIT} * shared_users // all_users) AS BIGINT) AS score
    FROM visited v JOIN links l ON l.website = v.website
    GROUP BY v.user_id, l.related
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, website) AS rank, website, score
FROM scored ANTI JOIN visited USING (user_id, website)
WHERE score > 0 QUALIFY rank <= 5
"""
