"""Integer feed routing, bounded iteration and the hit-ratio estimate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfeed.session import checkpoint_root


def parity_split(numbers: DataFrame) -> DataFrame:
    """Non-null values with ``route`` ``even`` or ``odd``; ``%`` keeps the sign, so -3 is odd."""
    return numbers.filter(F.col("value").isNotNull()).select(
        "seq", "value",
        F.when(F.col("value") % 2 == 0, F.lit("even")).otherwise(F.lit("odd")).alias("route"))


# Route of each non-null integer.
PARITY_SPLIT_SQL = """
SELECT seq, value, CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM number_feed WHERE value IS NOT NULL
"""


def add_one_step(df: DataFrame) -> DataFrame:
    """The iteration step: every counter goes up by one, nothing else changes."""
    return df.withColumn("counter", F.col("counter") + 1)


def bulk_iterate(numbers: DataFrame, iterations: int = 9,
                 step: Callable[[DataFrame], DataFrame] = add_one_step,
                 checkpoint_every: int = 25) -> DataFrame:
    """Apply ``step`` to the whole table ``iterations`` times, starting at counter 1.

    Lineage is cut with a reliable checkpoint every ``checkpoint_every``
    steps, in the session's checkpoint folder, so long loops keep a
    short plan and survive the loss of an executor.
    """
    if checkpoint_every and iterations > checkpoint_every:
        checkpoint_root(numbers.sparkSession)
    current = numbers.select("seq", "value", F.lit(1).alias("counter"))
    for i in range(1, iterations + 1):
        current = current.transform(step)
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            current = current.checkpoint(eager=True)
    return current


# Each row with its counter after nine steps.
BULK_ITERATE_SQL = "SELECT seq, value, 10 AS counter FROM number_feed"


def sample_hit_ratio(points: DataFrame, scale: float = 4.0) -> DataFrame:
    """Share of points with ``x*x + y*y < 1``, scaled: the Monte Carlo estimate of pi."""
    both = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = both.agg(F.count(F.lit(1)).alias("samples"),
                   F.count_if(F.col("x") * F.col("x") + F.col("y") * F.col("y") < 1).alias("hits"))
    return agg.select(
        "samples", "hits",
        F.when(F.col("samples") > 0,
               F.lit(float(scale)) * F.col("hits") / F.col("samples")).alias("estimate"))


# Points, hits inside the unit circle and the scaled estimate.
SAMPLE_HIT_RATIO_SQL = """
SELECT count(*) AS samples, count(*) FILTER (WHERE x * x + y * y < 1) AS hits,
       CASE WHEN count(*) > 0 THEN 4.0 * count(*) FILTER (WHERE x * x + y * y < 1) / count(*) END
           AS estimate
FROM dart_points WHERE x IS NOT NULL AND y IS NOT NULL
"""
