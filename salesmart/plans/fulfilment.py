"""Fulfilment and service: order stages, approval lag, carrier hand-off,
lateness by state and route, seller-to-buyer distance and review timing.

Queries on raw tables count exact repeated rows once, as a deduplicated
extract would; queries on the sales fact read it as published.  The raw
tables guarantee that rows sharing their key (order id; order id and line
number; order id and review id) are exact copies, so copies are dropped on
the key after projecting only the needed columns: long review texts never
cross a shuffle just to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.functions.text import is_delivered, loose_equals
from salesmart.functions.time import calendar_date, month_start, seconds_between
from salesmart.plans import star
from salesmart.plans.sales_analysis import seller_states
from salesmart.sources.tables import Marketplace
from salesmart.plans.star import DIM_GEO_SQL, DIM_PRODUCT_SQL, SALES_WIDE_SQL

EARTH_RADIUS_KM = 6371.0

STAGES = [
    ("purchased", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("handed_to_carrier", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
]


def order_stage_funnel_from(order_headers: DataFrame) -> DataFrame:
    """Distinct orders that reached each stage, and their share of purchased orders.

    Rows reduce to one per order with a flag per stage, and the flags add up.
    """
    orders = order_headers.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(*[
        F.max(F.col(c).isNotNull()).alias(stage) for stage, c in STAGES])
    counts = orders.agg(*[F.count_if(F.col(stage)).alias(stage) for stage, _ in STAGES])
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("n_orders")) for stage, _ in STAGES])
    return counts.select(F.explode(stages).alias("s"), F.col("purchased").alias("_base")).select(
        "s.stage", "s.n_orders",
        F.when(F.col("_base") > 0, F.col("s.n_orders").cast("double") / F.col("_base")).alias("share"),
    )


def approval_lag_by_month_from(order_headers: DataFrame) -> DataFrame:
    rows = (
        order_headers.select("order_id", "order_purchase_timestamp", "order_approved_at")
        .dropDuplicates(["order_id"])
        .filter(F.col("order_purchase_timestamp").isNotNull() & F.col("order_approved_at").isNotNull())
    )
    lag = seconds_between("order_purchase_timestamp", "order_approved_at")
    return rows.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        (F.sum(lag).cast("double") / F.count(lag) / F.lit(3600.0)).alias("mean_hours"),
        (F.max(lag).cast("double") / F.lit(3600.0)).alias("max_hours"),
    )


def carrier_handoff_breach_from(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    lines = (order_items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date")
             .dropDuplicates(["order_id", "order_item_id"]))
    orders = order_headers.select("order_id", "order_delivered_carrier_date").dropDuplicates(["order_id"])
    known = (
        lines.join(orders, "order_id")
        .filter(F.col("shipping_limit_date").isNotNull() & F.col("order_delivered_carrier_date").isNotNull())
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return known.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines_known"),
        F.count_if(late).alias("lines_late"),
    ).withColumn("late_share", F.col("lines_late").cast("double") / F.col("lines_known"))


def late_delivery_by_state_from(wide: DataFrame) -> DataFrame:
    d = F.col("days_vs_estimated")
    return wide.groupBy("customer_state").agg(
        F.count(d).alias("rows_known"),
        F.count_if(d > 0).alias("rows_late"),
        M.exact_mean(F.when(d > 0, d)).alias("average_days_late"),
    ).select(
        "customer_state", "rows_known", "rows_late",
        F.try_divide(F.col("rows_late").cast("double"), F.col("rows_known")).alias("late_share"),
        "average_days_late",
    )


def delivery_route_flows_from(wide: DataFrame, sellers: DataFrame) -> DataFrame:
    routed = wide.join(seller_states(sellers), "seller_id", "left")
    return routed.groupBy("seller_state", "customer_state").agg(
        M.order_count().alias("order_count"),
        M.revenue().alias("revenue"),
        M.average_days_to_deliver().alias("average_days_to_deliver"),
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km, inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def seller_customer_distance_from(wide: DataFrame, sellers: DataFrame, geolocation_raw: DataFrame) -> DataFrame:
    """Mean seller-to-buyer distance per seller over its fact rows.

    Points are zip-prefix centroids: one row per prefix, a table bounded
    by the number of prefixes, which adaptive execution broadcasts once
    its size is known.  Fact rows are first counted per seller and buyer
    prefix, so a hot seller brings one row per prefix to the joins.
    """
    geo = star.dim_geo_from(geolocation_raw).select(
        "zip_code_prefix", F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"))
    seller_zip = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("seller_zip"))
    seller_pt = geo.select(F.col("zip_code_prefix").alias("seller_zip"),
                           F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    buyer_pt = geo.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                          F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    rows = (
        wide.groupBy("seller_id", "customer_zip_code_prefix").agg(F.count(F.lit(1)).alias("n"))
        .join(seller_zip, "seller_id")
        .join(seller_pt, "seller_zip")
        .join(buyer_pt, "customer_zip_code_prefix")
        .filter(F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull()
                & F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull())
    )
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return rows.groupBy("seller_id").agg(
        F.sum("n").alias("rows_measured"),
        (F.sum(dist * F.col("n")) / F.sum("n")).alias("mean_distance_km"),
    )


def freight_by_distance_band_from(wide: DataFrame, sellers: DataFrame, geolocation_raw: DataFrame,
                                  band_km: int = 250) -> DataFrame:
    """Freight of sold lines by distance from seller to buyer, each line once.

    Lines add up per seller and buyer prefix before they meet the points of
    the prefixes.  Lines with an unknown point form the null band.
    """
    geo = star.dim_geo_from(geolocation_raw).select(
        "zip_code_prefix", F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"))
    seller_zip = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("seller_zip"))
    routes = (
        wide.select("order_id", "order_item_id", "seller_id", "customer_zip_code_prefix", "item_freight")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("seller_id", "customer_zip_code_prefix")
        .agg(F.count(F.lit(1)).alias("n"), F.count("item_freight").alias("n_freight"), F.sum("item_freight").alias("freight"))
        .join(seller_zip, "seller_id", "left")
        .join(geo.toDF("seller_zip", "s_lat", "s_lng"), "seller_zip", "left")
        .join(geo.toDF("customer_zip_code_prefix", "c_lat", "c_lng"), "customer_zip_code_prefix", "left")
    )
    distance = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    total = F.sum("freight")
    return routes.groupBy((F.floor(distance / band_km) * band_km).cast("int").alias("band_from_km")).agg(
        F.sum("n").alias("n_lines"), total.cast("decimal(22,2)").alias("total_freight"),
        F.try_divide(total.cast("double"), F.sum("n_freight")).alias("mean_freight"))


def is_abandoned(status: str = "order_status") -> Column:
    """Whether an order was canceled or could not be supplied; false for a null status."""
    return F.coalesce(loose_equals(status, "canceled") | loose_equals(status, "unavailable"), F.lit(False))


def category_return_risk_from(t: Marketplace) -> DataFrame:
    """Per English category, approved orders and how many of them failed afterwards.

    An order counts once in every category among its lines, and orders
    without lines form the null category.
    """
    approved = t.order_headers.filter(F.col("order_approved_at").isNotNull()) \
        .groupBy("order_id").agg(F.max(is_abandoned()).alias("failed"))
    names = star.dim_product_from(t.products, t.category_translation).select("product_id", "category_en")
    lines = t.order_items.select("order_id", "product_id").join(names, "product_id", "left") \
        .select("order_id", star.category_fallback("category_en").alias("category_en")).distinct()
    return approved.join(lines, "order_id", "left").groupBy("category_en").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if("failed").alias("n_failed"),
    ).withColumn("failed_share", F.col("n_failed").cast("double") / F.col("n_orders"))


def open_orders_by_day_from(order_headers: DataFrame) -> DataFrame:
    """Orders purchased, delivered and on their way on each calendar day.

    Each order adds one to the backlog on its purchase day and takes it off
    on its delivery day.  The changes are summed per day first, so the
    running total reads one row per calendar day.
    """
    bought, arrived = calendar_date("order_purchase_timestamp"), calendar_date("order_delivered_customer_date")
    lost = is_delivered() & F.col("order_delivered_customer_date").isNull()
    orders = (
        order_headers.select("order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
        .dropDuplicates(["order_id"])
        .filter(F.col("order_purchase_timestamp").isNotNull() & ~is_abandoned() & ~F.coalesce(lost, F.lit(False)))
        .select(bought.alias("bought"), arrived.alias("arrived"))
    )
    waits = F.coalesce(F.col("arrived") > F.col("bought"), F.lit(True)).cast("int")
    changes = orders.select(F.inline(F.array(
        F.struct(F.col("bought").alias("day"), F.lit(1).alias("purchased"), F.lit(0).alias("delivered"), waits.alias("change")),
        F.struct(F.col("arrived").alias("day"), F.lit(0).alias("purchased"), F.lit(1).alias("delivered"), (-waits).alias("change")),
    ))).filter(F.col("day").isNotNull()).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("purchased", "delivered", "change")])
    calendar = changes.agg(F.min("day").alias("lo"), F.max("day").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    return calendar.join(changes, "day", "left").select(
        "day", F.coalesce("purchased", F.lit(0)).alias("n_purchased"), F.coalesce("delivered", F.lit(0)).alias("n_delivered"),
        F.coalesce(F.sum("change").over(Window.orderBy("day")), F.lit(0)).alias("n_open"))


def delivery_promise_by_route_from(t: Marketplace, recent_days: int = 180, percent: int = 95) -> DataFrame:
    """The delivery days each route kept for most past sales, and how recent sales fare against them.

    A sale is an order's part from one seller.  Sales are counted per route
    and number of days first, so the running count reads one row per day
    count, however busy the route.
    """
    orders, items = star.valid_sales_filter(t.order_headers, t.order_items)
    orders = star.join_customers(orders, t.customers).select(
        "order_id", "customer_state", "order_purchase_timestamp", star.days_to_deliver().alias("days")).filter(F.col("days").isNotNull())
    sales = star.join_items_orders(items.select("order_id", "seller_id"), orders).dropDuplicates(["order_id", "seller_id"])
    latest = sales.select(F.max("order_purchase_timestamp")).scalar()
    past = F.col("order_purchase_timestamp") < latest - F.expr(f"interval {recent_days} days")
    route = ["seller_state", "customer_state"]
    counts = sales.withColumn("past", past).join(seller_states(t.sellers), "seller_id", "left") \
        .groupBy(*route, "days").agg(F.count_if("past").alias("past"), F.count_if(~F.col("past")).alias("recent"))
    within = F.sum("past").over(Window.partitionBy(*route).orderBy("days"))
    all_past = F.sum("past").over(Window.partitionBy(*route))
    kept = counts.withColumn("enough", (all_past > 0) & (100 * within >= percent * all_past)) \
        .withColumn("promise", F.min(F.when(F.col("enough"), F.col("days"))).over(Window.partitionBy(*route)))
    return kept.groupBy(*route).agg(
        F.sum("past").alias("n_past"), F.max("promise").alias("promise_days"), F.sum("recent").alias("n_recent"),
        F.sum(F.when(F.col("days") <= F.col("promise"), F.col("recent")).when(F.col("promise").isNotNull(), 0)).alias("kept"),
    ).select(*route, "n_past", "promise_days", "n_recent", F.try_divide(F.col("kept").cast("double"), F.col("n_recent")).alias("kept_share"))


def delay_bucket(days_vs_estimated: Column) -> Column:
    return (F.when(days_vs_estimated < 0, "early")
            .when(days_vs_estimated == 0, "on_time")
            .when(days_vs_estimated <= 7, "late_1_7")
            .otherwise("late_8_plus"))


def review_score_by_delay_from(wide: DataFrame) -> DataFrame:
    known = wide.filter(F.col("review_score").isNotNull() & F.col("days_vs_estimated").isNotNull())
    return known.groupBy(delay_bucket(F.col("days_vs_estimated")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        M.average_review_score().alias("average_review_score"),
        M.share_of_known(F.col("review_score") <= 2).alias("share_low"),
    )


def review_response_time_from(order_reviews: DataFrame) -> DataFrame:
    rows = (order_reviews.select("order_id", "review_id", "review_creation_date", "review_answer_timestamp")
            .dropDuplicates(["order_id", "review_id"]))
    lag = seconds_between("review_creation_date", "review_answer_timestamp")
    return rows.groupBy(month_start("review_creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        (F.sum(lag).cast("double") / F.count(lag) / F.lit(3600.0)).alias("mean_hours"),
        M.share_of_known(lag < 86400).alias("share_within_day"),
    )


def delivery_estimate_accuracy_by_route_from(wide: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and buyer state: how far deliveries land from their estimate."""
    d = F.col("days_vs_estimated")
    routed = wide.filter(d.isNotNull()).join(seller_states(sellers), "seller_id", "left")
    return routed.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("rows_known"),
        M.exact_mean(d).alias("mean_days_vs_estimated"),
        F.stddev_samp(d).alias("stddev_days_vs_estimated"),
        M.share_of_known(d > 0).alias("late_share"),
    )


def seller_lead_time_by_category_from(wide: DataFrame) -> DataFrame:
    """Per English category: hours from payment approval to carrier hand-off.

    Over fact rows with both times known; negative lags (hand-off recorded
    before approval) are kept.
    """
    known = wide.filter(F.col("order_approved_at").isNotNull() & F.col("order_delivered_carrier_date").isNotNull())
    lag = seconds_between("order_approved_at", "order_delivered_carrier_date")
    return known.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        (F.sum(lag).cast("double") / F.count(lag) / F.lit(3600.0)).alias("mean_hours"),
        (F.max(lag).cast("double") / F.lit(3600.0)).alias("max_hours"),
        M.share_of_known(lag > 48 * 3600).alias("share_over_two_days"),
    )


# Queries over a folder of marketplace tables ---------------------------------

def order_stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders reached each fulfilment stage."""
    return order_stage_funnel_from(Marketplace(spark, folder).order_headers)


def approval_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month, how long payment approval took."""
    return approval_lag_by_month_from(Marketplace(spark, folder).order_headers)


def carrier_handoff_breach(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, how often the carrier got the order after the shipping limit."""
    t = Marketplace(spark, folder)
    return carrier_handoff_breach_from(t.order_items, t.order_headers)


def late_delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer state, the share of fact rows delivered after the estimate."""
    return late_delivery_by_state_from(star.sales_wide(spark, folder))


def delivery_route_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales flows from seller state to buyer state with delivery time."""
    t = Marketplace(spark, folder)
    return delivery_route_flows_from(star.sales_wide_from(t), t.sellers)


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the mean great-circle distance to its buyers."""
    t = Marketplace(spark, folder)
    return seller_customer_distance_from(star.sales_wide_from(t), t.sellers, t.geolocation_raw)


def review_score_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score by how early or late delivery was."""
    return review_score_by_delay_from(star.sales_wide(spark, folder))


def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of survey creation, how fast buyers answered."""
    return review_response_time_from(Marketplace(spark, folder).order_reviews)



def delivery_estimate_accuracy_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of delivery against the estimate per seller state and buyer state."""
    t = Marketplace(spark, folder)
    return delivery_estimate_accuracy_by_route_from(star.sales_wide_from(t), t.sellers)

def seller_lead_time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from approval to carrier hand-off per English category."""
    return seller_lead_time_by_category_from(star.sales_wide(spark, folder))


def freight_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Freight per sold line by distance from seller to buyer."""
    t = Marketplace(spark, folder)
    return freight_by_distance_band_from(star.sales_wide_from(t), t.sellers, t.geolocation_raw)


def category_return_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Share of approved orders that failed afterwards, per English category."""
    return category_return_risk_from(Marketplace(spark, folder))


def open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders purchased, delivered and still on their way per calendar day."""
    return open_orders_by_day_from(Marketplace(spark, folder).order_headers)


def delivery_promise_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery days that each route kept for 95% of past sales, tested on recent ones."""
    return delivery_promise_by_route_from(Marketplace(spark, folder))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result
# independently of the Spark plan; the test suite compares the two.

_W = f"({SALES_WIDE_SQL}) w"

ORDER_STAGE_FUNNEL_SQL = """
WITH c AS (
  SELECT count(DISTINCT order_id) FILTER (WHERE order_purchase_timestamp IS NOT NULL) AS purchased,
         count(DISTINCT order_id) FILTER (WHERE order_approved_at IS NOT NULL) AS approved,
         count(DISTINCT order_id) FILTER (WHERE order_delivered_carrier_date IS NOT NULL) AS handed_to_carrier,
         count(DISTINCT order_id) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS delivered
  FROM order_headers
)
SELECT stage, n_orders, CASE WHEN purchased > 0 THEN CAST(n_orders AS DOUBLE) / purchased END AS share
FROM c, LATERAL (VALUES ('purchased', purchased), ('approved', approved),
                        ('handed_to_carrier', handed_to_carrier), ('delivered', delivered)) v(stage, n_orders)
"""

APPROVAL_LAG_BY_MONTH_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_headers
           WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS n_orders,
       sum(epoch(order_approved_at) - epoch(order_purchase_timestamp)) / count(*) / 3600.0 AS mean_hours,
       max(epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600.0 AS max_hours
FROM d GROUP BY 1
"""

CARRIER_HANDOFF_BREACH_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM order_headers),
k AS (SELECT i.seller_id, o.order_delivered_carrier_date > i.shipping_limit_date AS late
      FROM i JOIN o USING (order_id)
      WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*) AS lines_known, count(*) FILTER (WHERE late) AS lines_late,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM k GROUP BY seller_id
"""

LATE_DELIVERY_BY_STATE_SQL = f"""
SELECT customer_state, count(days_vs_estimated) AS rows_known,
       count(*) FILTER (WHERE days_vs_estimated > 0) AS rows_late,
       CAST(count(*) FILTER (WHERE days_vs_estimated > 0) AS DOUBLE) / nullif(count(days_vs_estimated), 0)
         AS late_share,
       CAST(sum(days_vs_estimated) FILTER (WHERE days_vs_estimated > 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE days_vs_estimated > 0), 0) AS average_days_late
FROM {_W} GROUP BY customer_state
"""

DELIVERY_ROUTE_FLOWS_SQL = f"""
WITH s AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY seller_id)
SELECT s.seller_state, w.customer_state, count(DISTINCT w.order_id) AS order_count,
       CAST(sum(w.item_price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(w.days_to_deliver) AS DOUBLE) / nullif(count(w.days_to_deliver), 0) AS average_days_to_deliver
FROM {_W} LEFT JOIN s USING (seller_id) GROUP BY 1, 2
"""

SELLER_CUSTOMER_DISTANCE_SQL = f"""
WITH g AS (SELECT zip_code_prefix AS zip, CAST(lat AS DOUBLE) AS lat, CAST(lng AS DOUBLE) AS lng
           FROM ({DIM_GEO_SQL}) d),
s AS (SELECT seller_id, min(seller_zip_code_prefix) AS zip FROM sellers GROUP BY seller_id),
r AS (SELECT w.seller_id, gs.lat AS la1, gs.lng AS lo1, gc.lat AS la2, gc.lng AS lo2
      FROM {_W} JOIN s USING (seller_id) JOIN g gs ON gs.zip = s.zip JOIN g gc ON gc.zip = w.customer_zip_code_prefix
      WHERE gs.lat IS NOT NULL AND gs.lng IS NOT NULL AND gc.lat IS NOT NULL AND gc.lng IS NOT NULL)
SELECT seller_id, count(*) AS rows_measured,
       avg(2 * 6371.0 * asin(sqrt(pow(sin(radians(la2 - la1) / 2), 2)
           + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2)))) AS mean_distance_km
FROM r GROUP BY seller_id
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
SELECT CASE WHEN days_vs_estimated < 0 THEN 'early' WHEN days_vs_estimated = 0 THEN 'on_time'
            WHEN days_vs_estimated <= 7 THEN 'late_1_7' ELSE 'late_8_plus' END AS bucket,
       count(*) AS fact_rows, CAST(sum(review_score) AS DOUBLE) / count(*) AS average_review_score,
       CAST(count(*) FILTER (WHERE review_score <= 2) AS DOUBLE) / count(*) AS share_low
FROM {_W} WHERE review_score IS NOT NULL AND days_vs_estimated IS NOT NULL GROUP BY 1
"""

REVIEW_RESPONSE_TIME_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_reviews)
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month, count(*) AS n_reviews,
       sum(epoch(review_answer_timestamp) - epoch(review_creation_date)) / count(*) / 3600.0 AS mean_hours,
       CAST(count(*) FILTER (WHERE epoch(review_answer_timestamp) - epoch(review_creation_date) < 86400) AS DOUBLE)
         / count(*) AS share_within_day
FROM d GROUP BY 1
"""

DELIVERY_ESTIMATE_ACCURACY_BY_ROUTE_SQL = f"""
WITH s AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY seller_id)
SELECT s.seller_state, w.customer_state, count(*) AS rows_known,
       CAST(sum(w.days_vs_estimated) AS DOUBLE) / count(*) AS mean_days_vs_estimated,
       stddev_samp(w.days_vs_estimated) AS stddev_days_vs_estimated,
       CAST(count(*) FILTER (WHERE w.days_vs_estimated > 0) AS DOUBLE) / count(*) AS late_share
FROM {_W} LEFT JOIN s USING (seller_id) WHERE w.days_vs_estimated IS NOT NULL GROUP BY 1, 2
"""

SELLER_LEAD_TIME_BY_CATEGORY_SQL = f"""
WITH k AS (SELECT category_en, epoch(order_delivered_carrier_date) - epoch(order_approved_at) AS lag
           FROM {_W} WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL)
SELECT category_en, count(*) AS fact_rows, sum(lag) / count(*) / 3600.0 AS mean_hours,
       max(lag) / 3600.0 AS max_hours,
       CAST(count(*) FILTER (WHERE lag > 172800) AS DOUBLE) / count(*) AS share_over_two_days
FROM k GROUP BY category_en
"""

FREIGHT_BY_DISTANCE_BAND_SQL = f"""
WITH line AS (SELECT DISTINCT order_id, order_item_id, seller_id, customer_zip_code_prefix, item_freight FROM {_W}),
geo AS ({DIM_GEO_SQL}),
home AS (SELECT seller_id, min(seller_zip_code_prefix) AS zip FROM sellers GROUP BY 1),
far AS (
  SELECT item_freight, CASE WHEN a.lat + a.lng + b.lat + b.lng IS NOT NULL THEN
         6371.0 * acos(least(1.0, sin(radians(a.lat)) * sin(radians(b.lat))
                                  + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng)))) END AS km
  FROM line LEFT JOIN home USING (seller_id) LEFT JOIN geo a ON a.zip_code_prefix = home.zip
  LEFT JOIN geo b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS band_from_km, count(*) AS n_lines,
       CAST(sum(item_freight) AS DECIMAL(22,2)) AS total_freight,
       CAST(sum(item_freight) AS DOUBLE) / nullif(count(item_freight), 0) AS mean_freight
FROM far GROUP BY 1
"""

_STATUS = "strip_accents(lower(rtrim(order_status, ' ')))"

CATEGORY_RETURN_RISK_SQL = f"""
WITH approved AS (
  SELECT DISTINCT order_id, coalesce({_STATUS} IN ('canceled', 'unavailable'), false) AS failed
  FROM order_headers WHERE order_approved_at IS NOT NULL
), kinds AS (
  SELECT DISTINCT order_id, coalesce(category_en, 'Unknown') AS category_en
  FROM order_items LEFT JOIN ({DIM_PRODUCT_SQL}) p USING (product_id)
)
SELECT category_en, count(*) AS n_orders, count(*) FILTER (WHERE failed) AS n_failed,
       CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS failed_share
FROM approved LEFT JOIN kinds USING (order_id) GROUP BY 1
"""

OPEN_ORDERS_BY_DAY_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_customer_date AS DATE) AS arrived
  FROM order_headers
  WHERE order_purchase_timestamp IS NOT NULL AND coalesce({_STATUS}, '') NOT IN ('canceled', 'unavailable')
    AND (coalesce({_STATUS}, '') <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
), days AS (
  SELECT CAST(unnest(generate_series(least(min(bought), min(arrived)), greatest(max(bought), max(arrived)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM o
)
SELECT day, count(*) FILTER (WHERE bought = day) AS n_purchased, count(*) FILTER (WHERE arrived = day) AS n_delivered,
       count(*) FILTER (WHERE bought <= day AND (arrived IS NULL OR arrived > day)) AS n_open
FROM days CROSS JOIN o GROUP BY day
"""

DELIVERY_PROMISE_BY_ROUTE_SQL = f"""
WITH home AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY 1),
sale AS (SELECT DISTINCT order_id, seller_id, customer_state, order_purchase_timestamp AS bought, days_to_deliver AS days
         FROM {_W} WHERE days_to_deliver IS NOT NULL),
aged AS (SELECT seller_state, customer_state, days,
                bought < (SELECT max(bought) FROM sale) - INTERVAL 180 DAY AS past FROM sale LEFT JOIN home USING (seller_id)),
route AS (SELECT seller_state, customer_state, count(*) FILTER (WHERE past) AS n_past,
                 quantile_disc(days, 0.95) FILTER (WHERE past) AS promise_days, count(*) FILTER (WHERE NOT past) AS n_recent
          FROM aged GROUP BY 1, 2)
SELECT r.*, (SELECT CAST(count(*) AS DOUBLE) FROM aged a
             WHERE NOT past AND days <= promise_days AND a.seller_state IS NOT DISTINCT FROM r.seller_state
               AND a.customer_state IS NOT DISTINCT FROM r.customer_state)
            / CASE WHEN promise_days IS NOT NULL THEN nullif(n_recent, 0) END AS kept_share
FROM route r
"""
