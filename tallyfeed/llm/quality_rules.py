"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for every document.  The ledger keeps what was measured and
one bit for each failed rule; policies, which are named sets of rules, then decide from the
bits alone, and ablations are counts over them.  Changing a policy never reads a text again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.llm import text_arrays as ta
from tallyfeed.llm.work import per_text

WORDS_PER_WINDOW = 5

SYMBOLS = ta.byte_table("#*$%&|<>")
_NEWLINE = ta.byte_table("\n")
_UPPER = ta.byte_table(range(65, 91))
_LETTER = ta.byte_table([*range(65, 91), *range(97, 123)])
#: ASCII letters, and every character beyond ASCII.
_WORDLIKE = _LETTER | ta.byte_table(range(128, 256))

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, n_letterless bigint, n_letters bigint, n_upper bigint")


def _again(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values that occur more than once in their row: all of them, and all but the first."""
    order = np.argsort(values ^ ta.mix(rows.astype(np.uint64)), kind="stable")
    values, rows = values[order], rows[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (values[1:] == values[:-1]) & (rows[1:] == rows[:-1])
    every, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = same[:-1]
    every[order] = same[:-1] | same[1:]
    return every, later


def measure(texts: ta.Texts) -> list:
    """The fields of ``MEASURES`` for each text."""
    data = texts.data
    found = ta.words(texts)
    first, last, bounds = ta.windows(found, WORDS_PER_WINDOW, short=False)
    repeated, _ = _again(ta.span_hashes(found.hashes(), first, last), np.repeat(np.arange(len(texts)), np.diff(bounds)))
    edges = np.zeros(len(found) + 1, np.int64)
    np.add.at(edges, first[repeated], 1)
    np.add.at(edges, last[repeated], -1)

    lines = ta.words(texts, _NEWLINE)
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~ta.WHITE_SPACE[data], out=filled[1:])
    holds_word = filled[lines.ends] > filled[lines.starts]
    _, later = _again(lines.hashes()[holds_word], lines.rows()[holds_word])
    line_bounds = np.concatenate([[0], np.cumsum(holds_word)])[lines.bounds]

    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_WORDLIKE[data], out=letters[1:])
    return [found.counts(), texts.count(~ta.WHITE_SPACE[data] & ((data & 0xC0) != 0x80)), texts.count(SYMBOLS[data]),
            np.diff(line_bounds), ta.per_row(later, line_bounds), ta.per_row(np.cumsum(edges)[:-1] > 0, found.bounds),
            ta.per_row(letters[found.ends] == letters[found.starts], found.bounds),
            texts.count(_LETTER[data]), texts.count(_UPPER[data])]


#: Rules by name, in the order of their bits; each says when a document fails.  New rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_lines >= 4 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "letterless_words": "2 * n_letterless > n_words",
    "upper_case": "n_letters >= 20 AND 2 * n_upper > n_letters",
}

#: The rules of each policy.  A published policy never changes; a new one gets a new name.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_windows"),
    "prose-1": tuple(RULES),
}


def rule_bits(policy: str) -> int:
    """The bits of all rules of a policy."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def ledger(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the fields of ``MEASURES`` and ``failures``.

    ``failures`` has bit i set if rule i fails.  A null text counts as empty: it measures
    zero everywhere and fails ``few_words``.
    """
    measured = documents.select("doc_id", per_text(measure, MEASURES)("text").alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits).cast("bigint"))


def passes(policy: str, failures: str = "failures") -> Column:
    """True where no rule of the policy has failed."""
    return F.col(failures).bitwiseAND(F.lit(rule_bits(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does, from a ledger.

    Columns: ``rule``, ``n_failed``, ``n_only`` (documents that this rule alone rejects) and
    ``n_kept_without`` (documents kept if the rule is dropped).  An empty ledger gives no rows.
    """
    mask = rule_bits(policy)
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("bigint").alias("bit"))
                      for name in POLICIES[policy]])
    rows = patterns.select("failed", "count", F.explode(rules).alias("r")).select("failed", "count", "r.*")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    failed = F.col("failed")
    return rows.groupBy("rule").agg(
        total(failed.bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        total(failed == F.col("bit")).alias("n_only"),
        total((failed == 0) | (failed == F.col("bit"))).alias("n_kept_without"))


def judged(documents: DataFrame, policy: str = "prose-1") -> DataFrame:
    """The ledger with ``base_failed`` (a rule of base-1 failed) and ``kept`` under ``policy``."""
    return (ledger(documents).withColumn("base_failed", ~passes("base-1"))
            .withColumn("kept", passes("base-1") & passes(policy)))
