"""The sales fact at line grain: one row per order line, unfit lines set aside.

The published wide fact repeats a line for every review of its order.  Here
each order contributes its latest review only, so sums over lines need no
correction.  Lines that are no sale keep their row and say why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import is_delivered
from salesmart.plans import star
from salesmart.session import new_scratch_path
from salesmart.sources.tables import Marketplace


def latest_scores(order_reviews: DataFrame) -> DataFrame:
    """The score of each order's latest review; the greatest review id wins a tie."""
    newest = F.struct("review_answer_timestamp", "review_id")
    return order_reviews.groupBy("order_id").agg(F.max_by("review_score", newest).alias("review_score"))


def line_grain_fact_from(t: Marketplace) -> DataFrame:
    """Every order line once, with the reason why it is no sale, or null.

    Rows that share an order id, or an order id and line number, are copies.
    All three tables meet on the order id, so they are shuffled once each.
    """
    orders = t.order_headers.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date", F.lit(True).alias("known")).dropDuplicates(["order_id"])
    lines = t.order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", F.col("price").alias("item_price"),
        F.col("freight_value").alias("item_freight")).dropDuplicates(["order_id", "order_item_id"])
    reason = F.when(F.col("known").isNull(), "order missing") \
        .when(~F.coalesce(is_delivered(), F.lit(False)), "not delivered") \
        .when(F.coalesce(F.col("item_price") <= 0, F.lit(True)), "price not positive")
    return lines.join(orders, "order_id", "left").join(latest_scores(t.order_reviews), "order_id", "left").select(
        "order_id", "order_item_id", "customer_id", "product_id", "seller_id", star.order_date().alias("order_date"),
        "item_price", "item_freight", "review_score", star.days_to_deliver().alias("days_to_deliver"),
        star.days_vs_estimated().alias("days_vs_estimated"), reason.alias("reason"))


def write_line_grain_fact(rows: DataFrame, location: str) -> DataFrame:
    """Write valid lines to ``fit=true`` and the others to ``fit=false`` below ``location``; return all.

    One pass writes both tables, and each folder can be read on its own.
    """
    rows.withColumn("fit", F.col("reason").isNull()).write.partitionBy("fit").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location).select(*rows.columns)


def build_line_grain_fact(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Sales fact of one row per order line, with unfit lines in a table of their own."""
    return write_line_grain_fact(line_grain_fact_from(Marketplace(spark, folder)), location or new_scratch_path(spark, "line-grain"))


# Reference SQL (DuckDB dialect) over the raw tables; the test suite compares the two.

BUILD_LINE_GRAIN_FACT_SQL = """
WITH o AS (SELECT DISTINCT *, strip_accents(lower(rtrim(order_status, ' '))) AS state FROM order_headers),
ranked AS (SELECT order_id, review_score, row_number() OVER (
             PARTITION BY order_id ORDER BY review_answer_timestamp DESC, review_id DESC) AS place FROM order_reviews)
SELECT i.order_id, order_item_id, customer_id, product_id, seller_id, CAST(order_purchase_timestamp AS DATE) AS order_date,
       price AS item_price, freight_value AS item_freight, review_score,
       CAST(trunc(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400) AS BIGINT) AS days_to_deliver,
       CAST(trunc(epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400) AS BIGINT) AS days_vs_estimated,
       CASE WHEN o.order_id IS NULL THEN 'order missing' WHEN state <> 'delivered' THEN 'not delivered'
            WHEN coalesce(price, 0) <= 0 THEN 'price not positive' END AS reason
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN o ON o.order_id = i.order_id
LEFT JOIN ranked r ON r.order_id = i.order_id AND r.place = 1
"""
