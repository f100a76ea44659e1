"""Jobs that write their result and a quarantine folder side by side."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyfeed.operators import ingest, lines, sales
from tallyfeed.sources.tables import read_table


def run_ingest_stream_events(spark: SparkSession, input_root: str, output: str) -> None:
    """Typed ticks to ``output/ticks``; invalid lines with their offset to ``output/quarantine``."""
    feed = read_table(spark, input_root, "tick_lines")
    ingest.parse_tick_lines(feed).write.mode("overwrite").parquet(f"{output}/ticks")
    ingest.reject_tick_lines(feed).write.mode("overwrite").parquet(f"{output}/quarantine")


def run_ingest_purchases(spark: SparkSession, input_root: str, output: str) -> None:
    """Valid purchases to ``output/purchases``; records without a quantity to ``output/quarantine``."""
    feed = read_table(spark, input_root, "purchase_records")
    ingest.valid_purchases(feed).write.mode("overwrite").parquet(f"{output}/purchases")
    ingest.purchase_rejects(feed).write.mode("overwrite").parquet(f"{output}/quarantine")


def run_category_month_report(spark: SparkSession, input_root: str, output: str) -> None:
    """The sales report to ``output/report``; valid purchases without a real date to ``output/quarantine``."""
    feed = read_table(spark, input_root, "purchase_records")
    sales.category_month_report(feed).write.mode("overwrite").parquet(f"{output}/report")
    sales.undated_purchases(feed).write.mode("overwrite").parquet(f"{output}/quarantine")


def run_export_event_lines(spark: SparkSession, input_root: str, output: str) -> None:
    """Valid ticks written back as feed lines to the text folder ``output/lines``.

    Lines are range-partitioned and sorted by offset, so part files hold
    consecutive stretches of the feed in arrival order.
    """
    ticks = ingest.parse_tick_lines(read_table(spark, input_root, "tick_lines"))
    rendered = lines.render_tick_lines(ticks)
    (rendered.repartitionByRange("offset").sortWithinPartitions("offset")
     .select(F.col("value")).write.mode("overwrite").text(f"{output}/lines"))
