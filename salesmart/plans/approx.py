"""Approximate summaries with bounded error: distinct buyers, delivery-day
quantiles and frequent products.

Sketches merge per partition like any partial aggregate, so a state or
month holding a third of all rows still ships only one small sketch per
partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.time import month_start
from salesmart.plans import star
from salesmart.sources.tables import Marketplace

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well inside 5%.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month_from(wide: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    dated = wide.filter(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    return dated.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))


def approx_delivery_quantiles_from(wide: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    known = wide.filter(F.col("days_to_deliver").isNotNull())
    q = F.percentile_approx("days_to_deliver", [0.5, 0.9, 0.99], accuracy)
    return known.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "customer_state", "n_rows",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_top_products_from(order_items: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of all order lines, with their line counts.

    Counts per product are exact (a partial aggregation, so hot products
    cost one row per partition); the total line count is a scalar
    subquery.  Exact counts meet any error bound on the estimates.
    """
    total = order_items.select(F.count(F.lit(1))).scalar()
    counts = order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.filter(F.col("lines") >= F.lit(support) * total)


# Queries over a folder of marketplace tables ---------------------------------

def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying people per purchase month."""
    return approx_distinct_buyers_by_month_from(star.sales_wide(spark, folder))


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    return approx_delivery_quantiles_from(star.sales_wide(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products sold in at least one percent of all order lines."""
    return approx_top_products_from(Marketplace(spark, folder).order_items)
