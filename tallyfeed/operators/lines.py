"""Jobs over lines of text: scans, prefix filters, line counts and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.functions.text import first_two, jvm_split
from tallyfeed.operators.ingest import VALID_TICKS_SQL

# Every line of the text file.
TEXT_SCAN_SQL = "SELECT line_no, value FROM text_lines"


def first_n(lines: DataFrame, n: int = 10, order: str = "line_no") -> DataFrame:
    """The ``n`` lines with the smallest ``order`` value (a top-k, not a sample)."""
    return lines.orderBy(order).limit(n)


# First ten lines of the file.
FIRST_N_SQL = "SELECT line_no, value FROM text_lines ORDER BY line_no LIMIT 10"


def prefix_filter(lines: DataFrame, prefix: str = "n") -> DataFrame:
    """Lines whose value starts with ``prefix``, compared exactly (no trimming)."""
    return lines.filter(F.col("value").startswith(prefix))


# Lines starting with 'n', case-sensitive.
PREFIX_FILTER_SQL = "SELECT line_no, value FROM text_lines WHERE starts_with(value, 'n')"


def prefix_line_count(lines: DataFrame, prefix: str = "n") -> DataFrame:
    """Occurrences of each distinct whole line that starts with ``prefix``.

    Lines are never split into words.  The count is a two-phase aggregate,
    so a very frequent line is combined map-side before the shuffle.
    """
    return (prefix_filter(lines, prefix)
            .groupBy(F.col("value").alias("line"))
            .agg(F.count(F.lit(1)).alias("cnt")))


# Count of each distinct line starting with 'n'.
PREFIX_LINE_COUNT_SQL = """
SELECT value AS line, count(*) AS cnt FROM text_lines
WHERE starts_with(value, 'n') GROUP BY value
"""


def split_fields(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Each line split on ``delimiter``; trailing empty pieces dropped."""
    return lines.select("line_no", jvm_split(F.col("value"), delimiter).alias("fields"))


def _trailing_empty_trimmed(list_sql: str) -> str:
    return (f"CASE WHEN value = '' THEN [''] ELSE "
            f"list_slice({list_sql}, 1, len({list_sql}) - "
            f"coalesce(list_position(list_transform(list_reverse({list_sql}), lambda x: x <> ''), true) - 1,"
            f" len({list_sql}))) END")


# Comma split of each line without trailing empty pieces.
SPLIT_FIELDS_SQL = f"""
SELECT line_no, {_trailing_empty_trimmed("string_split(value, ',')")} AS fields FROM text_lines
"""


def first_two_tokens(lines: DataFrame, key: str = "line_no") -> DataFrame:
    """First two single-space pieces of each line, both null when fewer than two.

    The pieces are a column of their own, so that a line is split once for both.
    """
    first, second = first_two(F.col("_pieces"))
    return lines.select(key, jvm_split(F.col("value"), " ").alias("_pieces")).select(
        key, first.alias("first"), second.alias("second"))


# First two space-separated pieces of each line.
FIRST_TWO_TOKENS_SQL = f"""
WITH p AS (
    SELECT line_no, {_trailing_empty_trimmed("string_split(value, ' ')")} AS f FROM text_lines
)
SELECT line_no, CASE WHEN len(f) >= 2 THEN f[1] END AS first,
       CASE WHEN len(f) >= 2 THEN f[2] END AS second
FROM p
"""


def render_tick_lines(ticks: DataFrame) -> DataFrame:
    """Typed ticks rendered back into the feed's ``id name qty time row_num`` line."""
    return ticks.select(
        "offset",
        F.concat_ws(" ", "id", "name", F.col("qty").cast("string"),
                    F.col("time").cast("string"), F.col("row_num").cast("string")).alias("value"))


# Valid ticks written back as feed lines.
RENDER_TICK_LINES_SQL = f"""
WITH v AS ({VALID_TICKS_SQL})
SELECT "offset", concat_ws(' ', id, name, CAST(qty AS VARCHAR), CAST(time AS VARCHAR),
                           CAST(row_num AS VARCHAR)) AS value
FROM v
"""


# Words are parted by white space and commas; any other character belongs to them.
WORD_BREAKS = "[ \\t\\r\\n,]+"


def word_counts(lines: DataFrame) -> DataFrame:
    """How often each word occurs, and in how many lines; words are compared exactly.

    Each line gives its words once as they stand and once without repeats, so one aggregation
    counts both, combined before the shuffle.
    """
    words = F.filter(F.split("value", WORD_BREAKS, -1), lambda w: w != "")
    marked = F.concat(F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(1).alias("n"), F.lit(0).alias("row"))),
                      F.transform(F.array_distinct(words), lambda w: F.struct(w.alias("word"), F.lit(0).alias("n"), F.lit(1).alias("row"))))
    return lines.select(F.explode(marked).alias("_w")).groupBy("_w.word").agg(
        F.sum("_w.n").alias("cnt"), F.sum("_w.row").alias("lines"))


# Occurrences of each word and the lines that hold it.
WORD_COUNTS_SQL = """
SELECT word, count(*) AS cnt, count(DISTINCT line_no) AS lines
FROM (SELECT line_no, unnest(regexp_split_to_array(value, '[ \\t\\r\\n,]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""
