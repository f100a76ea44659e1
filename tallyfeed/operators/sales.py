"""Quantity per calendar month and category, with its share of the month and its best product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.operators.ingest import VALID_PURCHASES_SQL, valid_purchases
from tallyfeed.session import written_once


def purchase_date(text: Column) -> Column:
    """The date that ``dd-MM-yyyy`` text names; null unless it is a real one from year 1 on."""
    day, month, year = (F.substring(text, start, n) for start, n in ((1, 2), (4, 2), (7, 4)))
    written = text.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z") & (year != "0000")
    return F.when(written, F.concat_ws("-", year, month, day).try_cast("date"))


def undated_purchases(purchases: DataFrame) -> DataFrame:
    """Valid purchases without a real date, which the report leaves out."""
    return valid_purchases(purchases).filter(purchase_date(F.col("date")).isNull())


def category_month_report(purchases: DataFrame) -> DataFrame:
    """Purchases and quantity per calendar month and category.

    The month comes from the date, so the same month of two years stays apart.  Products are summed
    first, and everything else is derived from that much smaller table.
    """
    month = F.trunc(purchase_date(F.col("date")), "MM").cast("date").alias("month_start")
    products = (valid_purchases(purchases).select(month, "cat", "product", F.col("qty").cast("long").alias("qty"))
                .filter(F.col("month_start").isNotNull())
                .groupBy("month_start", "cat", "product").agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty")))
    groups = written_once(products.groupBy("month_start", "cat").agg(
        F.sum("n").alias("purchases"), F.sum("qty").alias("total_qty"),
        F.min(F.struct((-F.col("qty")).alias("q"), "product")).getField("product").alias("top_product")), "category-months")
    months = groups.groupBy("month_start").agg(F.sum("total_qty").alias("_month"))
    before = groups.select(F.add_months("month_start", 1).alias("month_start"), "cat", F.col("total_qty").alias("prev_qty"))
    return groups.join(months, "month_start").join(before, ["month_start", "cat"], "left").select(
        "month_start", "cat", "purchases", "total_qty",
        F.when(F.col("_month") != 0, F.col("total_qty") / F.col("_month")).alias("month_share"), "prev_qty", "top_product")


# Quantity per calendar month and category.
CATEGORY_MONTH_REPORT_SQL = f"""
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND date[7:10] <> '0000'
                   THEN TRY_CAST(date[7:10] || '-' || date[4:5] || '-' || date[1:2] AS DATE) END AS day
    FROM ({VALID_PURCHASES_SQL})
),
products AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, cat, product, count(*) AS n, sum(qty) AS qty
    FROM dated WHERE day IS NOT NULL GROUP BY ALL
),
groups AS (
    SELECT month_start, cat, CAST(sum(n) AS BIGINT) AS purchases, CAST(sum(qty) AS BIGINT) AS total_qty,
           first(product ORDER BY qty DESC, product) AS top_product
    FROM products GROUP BY month_start, cat
)
SELECT g.month_start, g.cat, g.purchases, g.total_qty,
       g.total_qty / nullif(sum(g.total_qty) OVER (PARTITION BY g.month_start), 0) AS month_share,
       p.total_qty AS prev_qty, g.top_product
FROM groups g LEFT JOIN groups p ON p.cat = g.cat AND p.month_start + INTERVAL 1 MONTH = g.month_start
"""
