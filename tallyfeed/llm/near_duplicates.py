"""Near-duplicate grouping: SuperMinHash, banding, verification and union-find.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least the threshold.  Linked texts, directly or through others,
form a group.

1. Every text gets a SuperMinHash signature.  Each shingle ranks all slots by a
   random permutation of its own; its rank and a random fraction are its value in a
   slot, and the least value of a slot wins.  A text is finished as soon as all slots
   are filled, because later ranks cannot win, so long texts need two or three steps.
2. Equal shingle sets become one node.  Nodes that agree on all rows of a band are
   candidates.  In a band bucket of few nodes all pairs are compared; in a larger one
   every node is first compared with a fixed number of pivots, which joins most copies.
3. Candidate pairs are confirmed on their full shingle sets.
4. Confirmed links are merged by union-find inside each partition, and the forests
   of all partitions by rounds of star contraction, which are ordinary joins.
5. Large buckets that still hold several groups are searched for links between them:
   the nodes outside a bucket's main group are compared with all its nodes, in blocks of
   bounded size.  Two sets that are alike enough share one of their rarest shingles, so only
   nodes that do are compared in full.  No link is left out, and only links leave a block.

Bands get shorter with the threshold, so that a pair at the threshold shares one with
probability 0.9999 or more: 32 bands of 8 rows at 0.85, and 42 bands of 6 rows at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import free_name, list_array, map_batches, saved
from tallyfeed.operators.joins import broadcast_if_bounded

WORDS_PER_SHINGLE = 5
#: Values of a signature, and the most of them in a band.
SLOTS, MOST_ROWS = 256, 8
#: The largest share of pairs at the threshold that may have no band in common.
MISSED = 1e-4
#: Buckets of at most this many nodes compare all pairs.
SMALL_BUCKET = 12
#: Pivots of a larger bucket: its first document and some nodes picked by hash.
HASHED_PIVOTS = 3
#: Shingles in a block of a larger bucket, and what every node counts besides its own.
BLOCK_SHINGLES, NODE_SHINGLES = 1 << 20, 1 << 10
#: Pairs that one copy of a set serves; the set of a node with more pairs, a pivot, is copied.
PAIRS_PER_COPY = 1000

_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.uint64(2**64 - 1)


def superminhash(elements: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """Signatures of sets: one row of ``slots`` values for each run between bounds.

    ``elements`` are distinct 64-bit hashes.  An empty set keeps the empty value in
    every slot.  ``slots`` is at most 256.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * slots, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for step in range(slots):
        if not len(elements):
            break
        draw = ta.mix(elements + np.uint64(step * _STEP % 2**64))
        pick = step + ((draw & np.uint64(0xFFFFFF)) * np.uint64(slots - step) >> np.uint64(24)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            every = np.arange(len(elements))
            slot = order[every, pick].astype(np.int64)
            order[every, pick] = order[:, step]
        value = np.uint64(step << 40) | (draw >> np.uint64(24))
        np.minimum.at(signature, owner * slots + slot, value)
        going = (signature.reshape(sets, slots) == _EMPTY).any(axis=1)[owner]
        if order is None:
            elements, owner, pick = elements[going], owner[going], pick[going]
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        elif not going.all():
            elements, owner, order = elements[going], owner[going], order[going]
    return signature.reshape(sets, slots)


def shingle_sets(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, with their bounds.

    A text of fewer words than a shingle gives its whole sequence as one.
    """
    found = ta.words(texts.lower())
    first, last, bounds = ta.windows(found, WORDS_PER_SHINGLE, short=True)
    return ta.distinct_by_row(ta.span_hashes(found.hashes(), first, last), bounds)


def set_keys(elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 16-byte key of each set; null for an empty one."""
    sizes = np.diff(bounds)
    keys = np.zeros((len(sizes), 2), np.uint64)
    for half, salt in enumerate((1, 2)):
        sums = np.zeros(len(elements) + 1, np.uint64)
        np.cumsum(ta.mix(elements ^ np.uint64(salt)), out=sums[1:])
        keys[:, half] = ta.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(sizes), [None, pa.py_buffer(keys.tobytes())])
    return pa.compute.if_else(pa.array(sizes > 0), fixed.cast(pa.binary()), pa.scalar(None, pa.binary()))


def banding(percent: int) -> tuple[int, int]:
    """The number of bands and the rows of each for a threshold."""
    for rows in range(MOST_ROWS, 0, -1):
        bands = SLOTS // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return bands, rows
    raise ValueError(f"{SLOTS} slots cannot find pairs at a similarity of {percent} percent")


def _sketch(batch: pa.RecordBatch, count: int, rows: int) -> list:
    keys, sizes, bands = [], [], []
    for texts in ta.slices(batch["text"]):
        elements, bounds = shingle_sets(texts)
        keys.append(set_keys(elements, bounds))
        sizes.append(np.diff(bounds))
        grouped = superminhash(elements, bounds, count * rows).reshape(-1, rows)
        whole = np.arange(len(grouped)) * rows
        bands.append(ta.span_hashes(ta.mix(grouped.ravel()), whole, whole + rows))
    flat = np.concatenate(bands).view(np.int64)
    return [batch["doc_id"], batch["row_key"], pa.array(np.concatenate(sizes)),
            pa.chunked_array(keys).combine_chunks(), list_array(flat, np.arange(batch.num_rows + 1) * count)]


def _sets(batch: pa.RecordBatch) -> list:
    keys, flat, bounds = [], [], [np.zeros(1, np.int64)]
    for texts in ta.slices(batch["text"]):
        elements, ends = shingle_sets(texts)
        keys.append(set_keys(elements, ends))
        flat.append(elements)
        bounds.append(bounds[-1][-1] + ends[1:])
    return [pa.chunked_array(keys).combine_chunks(),
            list_array(np.concatenate(flat).view(np.int64), np.concatenate(bounds))]


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Members of all band buckets of two nodes or more, with the bucket's size and pivots."""
    members = nodes.select(
        F.posexplode("bands").alias("band", "bucket"),
        F.struct("first_row", "node", "size").alias("member"))
    pivots = [F.min_by("member", F.xxhash64("member.node", F.lit(i))).alias(f"p{i}") for i in range(HASHED_PIVOTS)]
    buckets = (members.groupBy("band", "bucket")
               .agg(F.count("*").alias("n"), F.min("member").alias("p"), *pivots)
               .filter("n > 1")
               .select("band", "bucket", "n", F.array("p", *[f"p{i}" for i in range(HASHED_PIVOTS)]).alias("pivots")))
    return members.join(buckets, ["band", "bucket"])


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (a, b) of nodes to compare first, if their sizes allow a link."""
    # Few members: keep them together and compare each with the later ones.
    small = (shared.filter(F.col("n") <= SMALL_BUCKET).groupBy("band", "bucket")
             .agg(F.collect_list("member").alias("others"))
             .select(F.explode("others").alias("member"), "others"))
    large = shared.filter(F.col("n") > SMALL_BUCKET).select("member", F.col("pivots").alias("others"))
    pairs = small.unionByName(large).select("member", F.explode("others").alias("other"))
    return (pairs
            .filter("member.node != other.node")
            .filter(100 * F.least("member.size", "other.size") >= percent * F.greatest("member.size", "other.size"))
            .select(F.greatest("member.node", "other.node").alias("a"), F.least("member.node", "other.node").alias("b"))
            .distinct())


def _sets_of(keyed: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the wanted nodes, as (node, elements)."""
    rows = (wanted.distinct().join(nodes.select("node", F.col("first_row.row_key").alias("row_key")), "node")
            .select("row_key").distinct())
    texts = keyed.select("row_key", "text").join(rows, "row_key", "left_semi")
    return saved(map_batches(texts, _sets, "node binary, elements array<bigint>"), "sets").dropDuplicates(["node"])


def _joined_sets(rows: DataFrame, pairs: DataFrame, sets: DataFrame, side: str, name: str) -> DataFrame:
    """``rows`` of pairs with the set of one side; pairs of a busy node are spread over copies of its set."""
    busy = broadcast_if_bounded(
        pairs.groupBy(side).count().filter(F.col("count") > PAIRS_PER_COPY)
        .select(side, F.ceil(F.col("count") / PAIRS_PER_COPY).alias("copies")))
    other = "b" if side == "a" else "a"
    dealt = rows.join(busy, side, "left").withColumn(
        "copy", F.coalesce(F.pmod(F.xxhash64(other), "copies"), F.lit(0))).drop("copies")
    copied = sets.select(F.col("node").alias(side), F.col("elements").alias(name)).join(busy, side, "left").select(
        side, name, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("copies", F.lit(1)) - 1)).alias("copy"))
    return dealt.join(copied, [side, "copy"]).drop("copy")


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    both = _joined_sets(_joined_sets(pairs, pairs, sets, "a", "x"), pairs, sets, "b", "y")
    common = F.size(F.array_intersect("x", "y"))
    return (both.select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), common.alias("common"))
            .filter(100 * F.col("common") >= percent * (F.col("n") + F.col("m") - F.col("common")))
            .select("a", "b"))


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def links_between(elements: np.ndarray, sizes: np.ndarray, roots: np.ndarray, chosen: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Links from the chosen sets to sets of other groups, one for each set and group.

    ``elements`` holds all sets one after another.  With elements in order of rarity, a link of sets
    of n elements needs a common one among the first n - ceil(n * percent / 100) + 1 of each.
    """
    values, ids, uses = np.unique(elements, return_inverse=True, return_counts=True)
    rarity = np.empty(len(values), np.int64)
    rarity[np.argsort(uses, kind="stable")] = np.arange(len(values))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    ids = rarity[ids]
    ids = ids[np.lexsort((ids, rows))]
    starts = np.cumsum(sizes) - sizes
    rare = np.where(sizes > 0, sizes + -sizes * percent // 100 + 1, 0)
    heads = _spans(starts, rare)
    heads = heads[np.argsort(ids[heads], kind="stable")]
    head_ids, head_rows = ids[heads], rows[heads]
    own, found = np.zeros(len(values), bool), []
    for row in np.flatnonzero(chosen):
        mine = ids[starts[row]:starts[row] + sizes[row]]
        left = np.searchsorted(head_ids, mine[:rare[row]])
        near = np.unique(head_rows[_spans(left, np.searchsorted(head_ids, mine[:rare[row]], "right") - left)])
        near = near[roots[near] != roots[row]]
        own[mine] = True
        common = ta.per_row(own[ids[_spans(starts[near], sizes[near])]], np.concatenate([[0], np.cumsum(sizes[near])]))
        own[mine] = False
        hits = near[100 * common >= percent * (sizes[near] + sizes[row] - common)]
        # One link joins two groups.
        found += [(row, hit) for hit in hits[np.unique(roots[hits], return_index=True)[1]]]
    return found


def _links_between_groups(sets: DataFrame, large: DataFrame, linked: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of a large bucket that are in different groups so far.

    The nodes outside the main group of their bucket, its rest, are compared with all nodes
    of the bucket.  Both parts are cut into blocks, and each block of the rest meets every
    other block once.
    """
    weight = F.col("size") + NODE_SHINGLES
    members = (large.select("band", "bucket", "member.node", "member.size").join(linked, "node", "left")
               .select("band", "bucket", "node", weight.alias("weight"), F.coalesce("root", "node").alias("root")))
    open_buckets = (members.groupBy("band", "bucket", "root").agg(F.sum("weight").alias("weight"))
                    .groupBy("band", "bucket")
                    .agg(F.max(F.struct("weight", "root")).alias("main"), F.sum("weight").alias("total"), F.count("*").alias("roots"))
                    .filter("roots > 1")
                    .select("band", "bucket", F.col("main.root").alias("main"),
                            F.ceil((F.col("total") - F.col("main.weight")) / BLOCK_SHINGLES).alias("rest_blocks"),
                            F.ceil(F.col("main.weight") / BLOCK_SHINGLES).alias("main_blocks")))
    in_rest = F.col("root") != F.col("main")
    spot = F.xxhash64("node", F.lit("block"))
    placed = (members.join(open_buckets, ["band", "bucket"])
              .withColumn("in_rest", in_rest)
              .withColumn("block", F.when(in_rest, F.pmod(spot, "rest_blocks"))
                          .otherwise(F.col("rest_blocks") + F.pmod(spot, "main_blocks")))
              .withColumn("other", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.col("rest_blocks") - 1 + F.when(in_rest, F.col("main_blocks")).otherwise(0))))
              .filter("block != other")
              .select("band", "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "node", "root", "in_rest"))

    def compare(block: pa.Table) -> pa.Table:
        elements = block["elements"].combine_chunks()
        sizes = np.asarray(pa.compute.list_value_length(elements)).astype(np.int64)
        roots = np.unique(np.array(block["root"].to_pylist(), object), return_inverse=True)[1]
        found = links_between(elements.flatten().to_numpy(), sizes, roots, block["in_rest"].to_numpy(), percent)
        first, second = np.array(found, np.int64).reshape(-1, 2).T
        nodes = block["node"].combine_chunks()
        return pa.table({"a": nodes.take(pa.array(first)), "b": nodes.take(pa.array(second))})

    return (placed.join(sets, "node").groupBy("band", "bucket", "i", "j")
            .applyInArrow(compare, "a binary, b binary"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the links of one partition; returns each node with the least of its group."""
    parent: dict[bytes, bytes] = {}

    def root(node: bytes) -> bytes:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [node for node in parent if root(node) != node]
    if nodes:
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array([root(x) for x in nodes], pa.binary())],
                                         ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the least node of its connected component, as (node, root).

    ``links`` holds pairs (a, b) of binary keys.  Union-find merges what meets in one
    partition.  Then each round points all neighbours of a node to the least one, until
    every node points to a root.
    """
    edges = saved(links.mapInArrow(_union_find, "a binary, b binary"), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                          F.count_distinct("a")).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Larger neighbours of a node point to its least neighbour ...
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # ... and smaller ones, with the node itself, likewise.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a")
        edges = (down.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        edges = saved(edges, "links")


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents.

    Takes ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``row_key`` (a hash of both columns), ``n_shingles``, ``component_id`` (the least
    doc_id of the group) and ``group_key``, which tells groups apart even where ids
    repeat.  Null, empty and blank texts have no shingles, are linked with nothing and
    have a null group_key.  Equal texts, repeated rows included, share a group.  Null ids
    count only if a group has no other.  Further columns are ignored.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    bands, rows = banding(percent)
    sketches = saved(map_batches(
        keyed, lambda batch: _sketch(batch, bands, rows),
        "doc_id bigint, row_key bigint, n_shingles bigint, node binary, bands array<bigint>"), "sketches")
    filled = sketches.filter("node is not null")
    nodes = saved(filled.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first_row"),
        F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "nodes")
    shared = saved(_shared_buckets(nodes), "buckets")
    large = shared.filter(F.col("n") > SMALL_BUCKET)
    pairs = saved(_candidates(shared, percent), "pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(large.select("member.node"))
    sets = _sets_of(keyed, nodes, compared)
    linked = components(_confirmed(sets, pairs, percent))
    further = saved(_links_between_groups(sets, large, linked, percent), "further-links")
    if not further.isEmpty():
        linked = components(linked.toDF("a", "b").union(further))
    grouped = nodes.select("node", "first_row").join(linked, "node", "left").select(
        "node", "first_row", F.coalesce("root", "node").alias("group_key"))
    # Only nodes with links can have another's id.
    firsts = (linked.select("root").distinct().withColumnRenamed("root", "group_key")
              .join(grouped, "group_key").groupBy("group_key").agg(F.min("first_row").alias("group_row")))
    labels = grouped.join(firsts, "group_key", "left").select(
        "node", "group_key", F.coalesce("group_row", "first_row")["doc_id"].alias("component_id"))
    columns = ["doc_id", "row_key", "n_shingles", "component_id", "group_key"]
    empty = sketches.filter("node is null").select(
        "doc_id", "row_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(None).cast("binary").alias("group_key"))
    return filled.join(labels, "node").select(columns).unionByName(empty)


def without_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one document of each near-duplicate group, and every text without words.

    The row with the least doc_id stays.  All columns are kept; repeated rows count as
    copies.
    """
    groups = near_duplicate_groups(documents, percent)
    stays = groups.filter("group_key is not null").groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("row"))
    key = free_name(documents, "_row_key")
    stays = stays.select(F.col("row.row_key").alias(key))
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    blank = F.coalesce(F.length(F.regexp_replace("text", "[ \\t\\n\\x0B\\f\\r]+", "")), F.lit(0)) == 0
    kept = keyed.filter(~blank).join(stays, key, "left_semi").dropDuplicates([key])
    return kept.unionByName(keyed.filter(blank)).drop(key)
