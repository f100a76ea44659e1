"""URL filtering with a sorted array of rule digests.

A rule allows or blocks a host with its subdomains, from a path prefix on.  The 64-bit
xxhash digests of all rules lie sorted in one file that every task maps into memory, so a
list of many millions of rules costs no heap and is shared between the tasks of a machine.
A URL is looked up under each of its host suffixes and each path length in use, by binary
search over a whole batch, and a hit counts only if the stored rule is the same string.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A rule: what it does, its host and its path prefix.
Rule = tuple[str, str, str]


def write_index(rules: Iterable[Rule], path: str) -> None:
    """Write rules as an Arrow file sorted by digest.

    Of two rules for the same host and path, the last counts.
    """
    latest = {host.lower() + path_prefix: verdict for verdict, host, path_prefix in rules}
    hosts = {host.lower() + path_prefix: len(host) for _, host, path_prefix in rules}
    names = sorted(latest, key=xxhash.xxh64_intdigest)
    table = pa.table({
        "digest": pa.array([xxhash.xxh64_intdigest(x) for x in names], pa.uint64()),
        "rule": pa.array(names, pa.string()),
        "host_length": pa.array([hosts[x] for x in names], pa.int32()),
        "verdict": pa.array([latest[x] for x in names], pa.string())}).combine_chunks()
    with pa.OSFile(path, "wb") as sink, pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=max(len(names), 1))


class RuleIndex:
    """A memory-mapped rule file."""

    def __init__(self, path: str) -> None:
        self.table = pa.ipc.open_file(pa.memory_map(path)).read_all()
        column = self.table["digest"]
        self.digests = column.chunk(0).to_numpy() if column.num_chunks else np.zeros(0, np.uint64)
        # The path lengths of each host's rules, found by the digest of the host.
        rules = self.table.select(["rule", "host_length"]).to_pydict()
        lengths: dict[str, set[int]] = {}
        for rule, host_length in zip(rules["rule"], rules["host_length"]):
            lengths.setdefault(rule[:host_length], set()).add(len(rule) - host_length)
        self.hosts = sorted(lengths, key=xxhash.xxh64_intdigest)
        self.host_digests = np.array([xxhash.xxh64_intdigest(x) for x in self.hosts], np.uint64)
        self.path_lengths = [sorted(lengths[host], reverse=True) for host in self.hosts]

    def longest(self, hosts: list[str], paths: list[str]) -> list[int]:
        """The row of the longest rule that fits each URL, or -1."""
        found = [-1] * len(hosts)
        domains = [(i, host[at:]) for i, host in enumerate(hosts) for at in _domain_starts(host)]
        owners, names, sizes = [], [], []
        for k, place in _matches([domain for _, domain in domains], self.host_digests):
            i, domain = domains[k]
            if self.hosts[place] == domain:
                for n in self.path_lengths[place]:
                    if n <= len(paths[i]):
                        owners.append(i)
                        names.append(domain + paths[i][:n])
                        sizes.append(len(domain))
        best = [-1] * len(hosts)
        for k, row in _matches(names, self.digests):
            # The stored string and host rule out equal digests of other rules.
            if (len(names[k]) > best[owners[k]] and self.table["rule"][row].as_py() == names[k]
                    and self.table["host_length"][row].as_py() == sizes[k]):
                best[owners[k]], found[owners[k]] = len(names[k]), row
        return found


def _domain_starts(host: str) -> list[int]:
    """Where a host and each of its parent domains begin; none for an empty host."""
    return [0, *[i + 1 for i, character in enumerate(host) if character == "."]] if host else []


def _matches(names: list[str], digests: np.ndarray) -> list[tuple[int, int]]:
    """Numbers of the names whose digest is in the sorted array, each with its place there."""
    if not names or not len(digests):
        return []
    own = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    place = np.minimum(np.searchsorted(digests, own), len(digests) - 1)
    return [(k, int(place[k])) for k in np.flatnonzero(digests[place] == own).tolist()]


@lru_cache(maxsize=4)
def _opened(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def share_index(spark: SparkSession, rules: Iterable[Rule]) -> str:
    """Hand an index of ``rules`` to all executors, later ones too; returns its name.

    The file is kept until this process ends.
    """
    folder = tempfile.mkdtemp(prefix="url-rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"rules-{uuid.uuid4().hex}.arrow"
    write_index(list(rules), os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))
    return name


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; without one, ``rule`` is null and the verdict is
    ``default``.  Null URLs and those without ``://`` have an empty host and path, which no rule
    fits.
    """
    name = share_index(pages.sparkSession, rules)

    @F.arrow_udf("rule string, verdict string")
    def look_up(host: pa.Array, path: pa.Array) -> pa.Array:
        index = _opened(name)
        rows = index.longest(host.to_pylist(), path.to_pylist())
        columns = [[None if row < 0 else index.table[column][row].as_py() for row in rows] for column in ("rule", "verdict")]
        return pa.StructArray.from_arrays([pa.array(x, pa.string()) for x in columns], ["rule", "verdict"])

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    found = parts.withColumn("found", look_up("host", "path"))
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
