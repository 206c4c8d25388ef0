"""A stored summary of the sales fact that answers any choice of states, months and categories exactly.

Revenue adds up over any slice.  Orders don't: one with lines in two categories
counts in both, but once in their sum.  An order has one state, one month and a
set of categories, so the summary counts orders by set.  A choice of categories
then takes the sets that hold any of them, and each order still counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.time import month_start
from salesmart.plans.star import SALES_WIDE_SQL, sales_wide
from salesmart.session import new_scratch_path
from salesmart.sources.warehouse import Warehouse

REVENUE, ORDERS = "sales_cube_revenue", "sales_cube_orders"


def cube_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """Revenue by state, month and category, and orders by state, month and set of categories."""
    lines = wide.select("order_id", "customer_state", month_start("order_purchase_timestamp").alias("month"), "category_en", "item_price")
    by_order = lines.groupBy("order_id", "customer_state", "month").agg(F.sort_array(F.collect_set("category_en")).alias("categories"))
    return {REVENUE: lines.groupBy("customer_state", "month", "category_en").agg(F.sum("item_price").alias("revenue")),
            ORDERS: by_order.groupBy("customer_state", "month", "categories").agg(F.count("*").alias("n_orders"))}


def one_of(column: str, values: list | None) -> Column:
    """Whether a column has one of the values; None stands for null among them, and no list for no restriction."""
    if values is None:
        return F.lit(True)
    return reduce(lambda found, v: found | F.col(column).eqNullSafe(F.lit(v)), values, F.lit(False))


def slice_of(tables: dict[str, DataFrame], states: list | None = None, months: list | None = None, categories: list[str] | None = None) -> DataFrame:
    """Revenue and distinct orders of a choice of states, months and categories, from the summary alone."""
    place = one_of("customer_state", states) & one_of("month", months)
    held = F.lit(True) if categories is None else F.arrays_overlap("categories", F.array(*[F.lit(c) for c in categories]).cast("array<string>"))
    revenue = tables[REVENUE].where(place & one_of("category_en", categories)).agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    orders = tables[ORDERS].where(place & held).agg(F.coalesce(F.sum("n_orders"), F.lit(0)).alias("order_count"))
    return revenue.join(orders, F.lit(True))


def all_levels(tables: dict[str, DataFrame]) -> DataFrame:
    """Revenue and orders at every level: each of state, month and category either one value or unrestricted."""
    money, orders = tables[REVENUE], tables[ORDERS]
    none = F.lit(None)
    rows = [money.select("customer_state", "month", "category_en", F.lit(False).alias("all_categories"), "revenue", none.cast("long").alias("n")),
            money.select("customer_state", "month", none.cast("string").alias("category_en"), F.lit(True).alias("all_categories"), "revenue", none.cast("long").alias("n")),
            orders.select("customer_state", "month", F.explode("categories").alias("category_en"), F.lit(False).alias("all_categories"),
                          none.cast("decimal(22,2)").alias("revenue"), F.col("n_orders").alias("n")),
            orders.select("customer_state", "month", none.cast("string").alias("category_en"), F.lit(True).alias("all_categories"),
                          none.cast("decimal(22,2)").alias("revenue"), F.col("n_orders").alias("n"))]
    category = ["category_en", "all_categories"]
    levels = [["customer_state", "month", *category], ["customer_state", *category], ["month", *category], category]
    return reduce(DataFrame.unionByName, rows).groupingSets([[F.col(c) for c in level] for level in levels], "customer_state", "month", *category) \
        .agg(F.grouping("customer_state").alias("_s"), F.grouping("month").alias("_m"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
             F.sum("n").alias("order_count")) \
        .select("customer_state", "month", "category_en", (F.col("_s") == 1).alias("all_states"), (F.col("_m") == 1).alias("all_months"), "all_categories",
                "revenue", "order_count")


def build_sales_cube(spark: SparkSession, folder: str, location: str | None = None, namespace: str = "salesmart") -> DataFrame:
    """Store the summary of the sales fact and return all its levels."""
    warehouse = Warehouse(spark, location or new_scratch_path(spark, "cube"), namespace)
    for name, rows in cube_tables(sales_wide(spark, folder)).items():
        warehouse.replace(name, rows)
    return all_levels({name: warehouse.table(name) for name in (REVENUE, ORDERS)})


# Reference SQL (DuckDB dialect) over the raw tables.

BUILD_SALES_CUBE_SQL = f"""
WITH w AS (SELECT customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, category_en, item_price, order_id
           FROM ({SALES_WIDE_SQL}) s)
SELECT customer_state, month, category_en, grouping(customer_state) = 1 AS all_states, grouping(month) = 1 AS all_months,
       grouping(category_en) = 1 AS all_categories, CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue, count(DISTINCT order_id) AS order_count
FROM w GROUP BY CUBE (customer_state, month, category_en) HAVING count(*) > 0
"""
