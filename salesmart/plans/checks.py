"""Data checks after loading and after building the star schema.

Load checks look at the raw orders and lines: the status mix, suspicious
line amounts and delivered orders lacking dates.  Star checks look at the
built model: fact size and time span, the biggest categories, key
uniqueness of the dimensions and the order date span.  Each check is also
available on its own, and the two reports gather them in long form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import LOOSE_COLLATION, is_delivered
from salesmart.operators.audits import (
    flag_count, flag_counts, key_audit, long_form, loose_value_counts, row_count, value_range,
)
from salesmart.operators.topk import top_k
from salesmart.plans import star
from salesmart.plans.star import DIM_PRODUCT_SQL, FACT_SALES_SQL, SALES_WIDE_SQL
from salesmart.sources.tables import Marketplace


# Load checks -----------------------------------------------------------------

def _status_groups(order_headers: DataFrame, collation: str) -> DataFrame:
    """Per loose status group: label, rows, and the delivered-date audit flags."""
    return loose_value_counts(
        order_headers, "order_status", collation=collation,
        extra={
            "purchase_missing": flag_count(F.col("order_purchase_timestamp").isNull()),
            "delivered_missing": flag_count(F.col("order_delivered_customer_date").isNull()),
        },
    )


def order_status_counts_from(order_headers: DataFrame, collation: str = LOOSE_COLLATION) -> DataFrame:
    groups = loose_value_counts(order_headers, "order_status", collation=collation)
    return groups.select("order_status", "n").orderBy(F.desc("n"), F.asc("order_status"))


def item_amount_audit_from(order_items: DataFrame) -> DataFrame:
    return flag_counts(order_items, {
        "price_missing": F.col("price").isNull(),
        "price_nonpositive": F.col("price") <= 0,
        "freight_missing": F.col("freight_value").isNull(),
        "freight_negative": F.col("freight_value") < 0,
    })


def delivered_date_audit_from(order_headers: DataFrame, collation: str = LOOSE_COLLATION) -> DataFrame:
    return flag_counts(order_headers.filter(is_delivered("order_status", collation)), {
        "purchase_missing": F.col("order_purchase_timestamp").isNull(),
        "delivered_missing": F.col("order_delivered_customer_date").isNull(),
    })


def run_load_checks_from(t: Marketplace, collation: str = LOOSE_COLLATION) -> DataFrame:
    """All load checks in long form: (check_name, metric, value).

    The status mix and the delivered-date audit come from one grouped
    pass over the orders: the audit is the delivered group's flags.
    """
    groups = _status_groups(t.order_headers, collation)
    status = groups.select(F.lit("order_status_counts").alias("check_name"),
                           F.col("order_status").alias("metric"), F.col("n").alias("value"))
    delivered = groups.filter(F.col("_group_key") == F.lit("delivered")).agg(
        F.sum("purchase_missing").alias("purchase_missing"),
        F.sum("delivered_missing").alias("delivered_missing"),
    )
    amounts = item_amount_audit_from(t.order_items)
    return (
        status
        .unionByName(long_form(amounts, "item_amount_audit",
                               ["price_missing", "price_nonpositive", "freight_missing", "freight_negative"]))
        .unionByName(long_form(delivered, "delivered_date_audit", ["purchase_missing", "delivered_missing"]))
    )


# Star checks -----------------------------------------------------------------

def top_categories_by_rows_from(wide: DataFrame, k: int = 15) -> DataFrame:
    counts = wide.groupBy("category_en").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, F.desc("n"), F.asc("category_en"))


def run_star_checks_from(t: Marketplace, collation: str = LOOSE_COLLATION) -> DataFrame:
    """All star checks in long form with values as text, built from raw tables."""
    return star_checks_report(
        star.sales_wide_from(t, collation),
        star.dim_customer_from(t.customers),
        star.dim_product_from(t.products, t.category_translation, collation),
        star.dim_seller_from(t.sellers),
    )


def star_checks_report(wide: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                       dim_seller: DataFrame) -> DataFrame:
    """All star checks over built star tables, in long form with values as text.

    Fact size, purchase span and order date span come from one aggregate
    over the wide fact (the narrow fact has the same rows by construction),
    whose single row is then unfolded into one row per metric.
    """
    rows = F.count(F.lit(1)).cast("string")
    purchased = F.col("order_purchase_timestamp")
    metrics = [
        ("sales_wide_count", "n_rows", rows),
        ("purchase_time_range", "min_dt", F.date_format(F.min(purchased), "yyyy-MM-dd HH:mm:ss")),
        ("purchase_time_range", "max_dt", F.date_format(F.max(purchased), "yyyy-MM-dd HH:mm:ss")),
        ("fact_sales_count", "fact_rows", rows),
        ("order_date_range", "min_dt", F.date_format(F.min(purchased.cast("date")), "yyyy-MM-dd")),
        ("order_date_range", "max_dt", F.date_format(F.max(purchased.cast("date")), "yyyy-MM-dd")),
    ]
    totals = wide.agg(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(metric).alias("metric"), value.alias("value"))
        for check, metric, value in metrics
    ]).alias("found")).select(F.inline("found"))

    categories = top_categories_by_rows_from(wide).select(
        F.lit("top_categories_by_rows").alias("check_name"), F.col("category_en").alias("metric"),
        F.col("n").cast("string").alias("value"))
    audits = [
        long_form(key_audit(dim_customer, "customer_id"), "customer_key_audit", ["n", "n_distinct"], "string"),
        long_form(key_audit(dim_product, "product_id"), "product_key_audit", ["n", "n_distinct"], "string"),
        long_form(key_audit(dim_seller, "seller_id"), "seller_key_audit", ["n", "n_distinct"], "string"),
    ]
    return reduce(DataFrame.unionByName, [totals, categories, *audits])


# Queries over a folder of marketplace tables ---------------------------------

def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status (loosely matched), largest first."""
    return order_status_counts_from(Marketplace(spark, folder).order_headers)


def item_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and non-positive prices, missing and negative freight."""
    return item_amount_audit_from(Marketplace(spark, folder).order_items)


def delivered_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders lacking a purchase time or a delivery time."""
    return delivered_date_audit_from(Marketplace(spark, folder).order_headers)


def sales_wide_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the wide sales fact."""
    return row_count(star.sales_wide(spark, folder), "n_rows")


def purchase_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase time in the wide sales fact."""
    return value_range(star.sales_wide(spark, folder), "order_purchase_timestamp")


def top_categories_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen English categories with the most fact rows."""
    return top_categories_by_rows_from(star.sales_wide(spark, folder))


def fact_sales_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in the narrow sales fact."""
    return row_count(star.fact_sales(spark, folder), "fact_rows")


def customer_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct customer ids in the customer dimension."""
    return key_audit(star.dim_customer(spark, folder), "customer_id")


def product_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct product ids in the product dimension."""
    return key_audit(star.dim_product(spark, folder), "product_id")


def seller_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct seller ids in the seller dimension."""
    return key_audit(star.dim_seller(spark, folder), "seller_id")


def order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date in the narrow sales fact."""
    return value_range(star.fact_sales(spark, folder), "order_date")


def run_load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The load checks as one report."""
    return run_load_checks_from(Marketplace(spark, folder))


def run_star_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The star schema checks as one report."""
    return run_star_checks_from(Marketplace(spark, folder))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result
# independently of the Spark plan; the test suite compares the two.


ORDER_STATUS_COUNTS_SQL = """
SELECT max(order_status) AS order_status, count(*) AS n
FROM order_headers
GROUP BY strip_accents(lower(rtrim(order_status, ' ')))
ORDER BY n DESC, order_status
"""

ITEM_AMOUNT_AUDIT_SQL = """
SELECT CAST(sum(CAST(price IS NULL AS INTEGER)) AS BIGINT) AS price_missing,
       CAST(sum(CAST(price <= 0 AS INTEGER)) AS BIGINT) AS price_nonpositive,
       CAST(sum(CAST(freight_value IS NULL AS INTEGER)) AS BIGINT) AS freight_missing,
       CAST(sum(CAST(freight_value < 0 AS INTEGER)) AS BIGINT) AS freight_negative
FROM order_items
"""

DELIVERED_DATE_AUDIT_SQL = """
SELECT CAST(sum(CAST(order_purchase_timestamp IS NULL AS INTEGER)) AS BIGINT) AS purchase_missing,
       CAST(sum(CAST(order_delivered_customer_date IS NULL AS INTEGER)) AS BIGINT) AS delivered_missing
FROM order_headers
WHERE strip_accents(lower(rtrim(order_status, ' '))) = 'delivered'
"""

SALES_WIDE_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({SALES_WIDE_SQL}) w"

PURCHASE_TIME_RANGE_SQL = f"""
SELECT min(order_purchase_timestamp) AS min_dt, max(order_purchase_timestamp) AS max_dt FROM ({SALES_WIDE_SQL}) w
"""

TOP_CATEGORIES_BY_ROWS_SQL = f"""
SELECT category_en, count(*) AS n FROM ({SALES_WIDE_SQL}) w
GROUP BY category_en ORDER BY n DESC, category_en LIMIT 15
"""

FACT_SALES_COUNT_SQL = f"SELECT count(*) AS fact_rows FROM ({FACT_SALES_SQL}) f"

CUSTOMER_KEY_AUDIT_SQL = "SELECT count(*) AS n, count(DISTINCT customer_id) AS n_distinct FROM customers"

PRODUCT_KEY_AUDIT_SQL = f"SELECT count(*) AS n, count(DISTINCT product_id) AS n_distinct FROM ({DIM_PRODUCT_SQL}) d"

SELLER_KEY_AUDIT_SQL = "SELECT count(*) AS n, count(DISTINCT seller_id) AS n_distinct FROM sellers"

ORDER_DATE_RANGE_SQL = f"SELECT min(order_date) AS min_dt, max(order_date) AS max_dt FROM ({FACT_SALES_SQL}) f"

RUN_LOAD_CHECKS_SQL = f"""
SELECT 'order_status_counts' AS check_name, order_status AS metric, n AS value FROM ({ORDER_STATUS_COUNTS_SQL}) s
UNION ALL
SELECT 'item_amount_audit', m, v FROM ({ITEM_AMOUNT_AUDIT_SQL}) a,
  (VALUES ('price_missing'), ('price_nonpositive'), ('freight_missing'), ('freight_negative')) k(m),
  LATERAL (SELECT CASE m WHEN 'price_missing' THEN a.price_missing WHEN 'price_nonpositive' THEN a.price_nonpositive
                         WHEN 'freight_missing' THEN a.freight_missing ELSE a.freight_negative END AS v)
UNION ALL
SELECT 'delivered_date_audit', m, v FROM ({DELIVERED_DATE_AUDIT_SQL}) d,
  (VALUES ('purchase_missing'), ('delivered_missing')) k(m),
  LATERAL (SELECT CASE m WHEN 'purchase_missing' THEN d.purchase_missing ELSE d.delivered_missing END AS v)
"""

RUN_STAR_CHECKS_SQL = f"""
WITH w AS ({SALES_WIDE_SQL}),
t AS (SELECT count(*) AS n_rows, min(order_purchase_timestamp) AS lo, max(order_purchase_timestamp) AS hi FROM w)
SELECT 'sales_wide_count' AS check_name, 'n_rows' AS metric, CAST(n_rows AS VARCHAR) AS value FROM t
UNION ALL SELECT 'purchase_time_range', 'min_dt', strftime(lo, '%Y-%m-%d %H:%M:%S') FROM t
UNION ALL SELECT 'purchase_time_range', 'max_dt', strftime(hi, '%Y-%m-%d %H:%M:%S') FROM t
UNION ALL SELECT 'top_categories_by_rows', category_en, CAST(n AS VARCHAR)
  FROM (SELECT category_en, count(*) AS n FROM w GROUP BY category_en ORDER BY n DESC, category_en LIMIT 15) c
UNION ALL SELECT 'fact_sales_count', 'fact_rows', CAST(n_rows AS VARCHAR) FROM t
UNION ALL SELECT 'customer_key_audit', 'n', CAST(count(*) AS VARCHAR) FROM customers
UNION ALL SELECT 'customer_key_audit', 'n_distinct', CAST(count(DISTINCT customer_id) AS VARCHAR) FROM customers
UNION ALL SELECT 'product_key_audit', 'n', CAST(count(*) AS VARCHAR) FROM ({DIM_PRODUCT_SQL}) p
UNION ALL SELECT 'product_key_audit', 'n_distinct', CAST(count(DISTINCT product_id) AS VARCHAR) FROM ({DIM_PRODUCT_SQL}) p
UNION ALL SELECT 'seller_key_audit', 'n', CAST(count(*) AS VARCHAR) FROM sellers
UNION ALL SELECT 'seller_key_audit', 'n_distinct', CAST(count(DISTINCT seller_id) AS VARCHAR) FROM sellers
UNION ALL SELECT 'order_date_range', 'min_dt', strftime(CAST(lo AS DATE), '%Y-%m-%d') FROM t
UNION ALL SELECT 'order_date_range', 'max_dt', strftime(CAST(hi AS DATE), '%Y-%m-%d') FROM t
"""
