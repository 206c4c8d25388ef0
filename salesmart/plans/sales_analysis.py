"""Sales analysis over the wide sales fact: sellers, products, categories,
revenue over time, cohorts, RFM, repeat purchases and baskets.

All of these read the fact as published, reviews multiplying rows.
Aggregations are grouped first, so hot sellers and products are
pre-aggregated per partition; windows only run over aggregated rows whose
count is bounded by a calendar (months), a category list, or a per-state
top-k that Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import measures as M
from salesmart.functions.time import month_start, months_between_starts, seconds_between, whole_days
from salesmart.operators.ranking import buckets_for, cut_points, tile_of, tile_starts, value_ranks
from salesmart.operators.topk import top_k
from salesmart.plans import star
from salesmart.session import checkpoint_dir
from salesmart.sources.tables import Marketplace
from salesmart.plans.star import SALES_WIDE_SQL


def seller_states(sellers: DataFrame) -> DataFrame:
    """One state per seller id: the least non-null state of its rows."""
    return sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))


def seller_scorecard_from(wide: DataFrame) -> DataFrame:
    return wide.groupBy("seller_id").agg(
        M.revenue().alias("revenue"),
        M.order_count().alias("order_count"),
        F.count(F.lit(1)).alias("fact_rows"),
        M.on_time_rate().alias("on_time_rate"),
        M.average_days_to_deliver().alias("average_days_to_deliver"),
        M.average_review_score().alias("average_review_score"),
    )


def seller_rank_within_state_from(wide: DataFrame, sellers: DataFrame, k: int = 5) -> DataFrame:
    """Sellers ranked by revenue inside their state; ties share a rank.

    The ``rank <= k`` filter over a ranking window is planned as a
    per-partition group limit before the shuffle, so a big state sends at
    most ``k`` (plus ties) rows per partition to its window task.
    """
    revenue = wide.groupBy("seller_id").agg(M.revenue().alias("revenue"))
    ranked = revenue.join(seller_states(sellers), "seller_id", "left").withColumn(
        "rank", F.rank().over(Window.partitionBy("seller_state").orderBy(F.desc("revenue"))))
    return ranked.filter(F.col("rank") <= k).select(
        "seller_state", "seller_id", "revenue", F.col("rank").cast("int").alias("rank"))


def top_products_by_revenue_from(wide: DataFrame, k: int = 20) -> DataFrame:
    by_product = wide.groupBy("product_id").agg(M.revenue().alias("revenue"),
                                                F.count(F.lit(1)).alias("fact_rows"))
    return top_k(by_product, k, F.desc("revenue"), F.asc("product_id"))


def category_revenue_pareto_from(wide: DataFrame) -> DataFrame:
    """Revenue share and cumulative share per English category, largest first.

    The window runs over one row per category, a fixed list of a few
    dozen names, after the fact has been aggregated.
    """
    by_category = wide.groupBy("category_en").agg(M.revenue().alias("revenue"))
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.desc("revenue"), F.asc("category_en"))
    shares = by_category.select(
        "category_en", "revenue",
        (F.col("revenue").cast("double") / F.sum("revenue").over(everything).cast("double")).alias("share"),
        F.row_number().over(ordered).cast("int").alias("position"),
    )
    return shares.withColumn(
        "cumulative_share",
        F.sum("share").over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)),
    )


def monthly_revenue(wide: DataFrame) -> DataFrame:
    dated = wide.filter(F.col("order_purchase_timestamp").isNotNull())
    return dated.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        M.revenue().alias("revenue"))


def revenue_month_over_month_from(wide: DataFrame) -> DataFrame:
    """Each month's revenue against the calendar month just before it."""
    months = monthly_revenue(wide)
    previous = months.select(F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_revenue"))
    joined = months.join(previous, "month", "left")
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double"),
    )
    return joined.select("month", "revenue", "previous_revenue", growth.alias("growth"))


def running_revenue_by_year_from(wide: DataFrame) -> DataFrame:
    """Monthly revenue with the year-to-date total (a window of at most 12 months per year)."""
    months = monthly_revenue(wide)
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("month", "revenue", F.sum("revenue").over(ytd).cast("decimal(22,2)").alias("year_to_date"))


def buyer_months(wide: DataFrame) -> DataFrame:
    """Distinct (person, month of purchase) pairs with the person's first month.

    The window partitions by person over distinct pairs, so a partition
    holds at most one row per calendar month of that person.  The pairs
    are made distinct by a partial aggregation before the first shuffle,
    so even a person with a large share of all rows sends at most one row
    per month from each partition; shuffling by person first would send
    all of that person's rows to one task.
    """
    pairs = (
        wide.filter(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    return pairs.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_unique_id")))


def cohort_retention_matrix_from(wide: DataFrame) -> DataFrame:
    active = (
        buyer_months(wide)
        .groupBy(F.col("first_month").alias("cohort_month"),
                 months_between_starts("month", "first_month").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    sizes = active.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_size")).alias("retention"),
    )


def person_activity(wide: DataFrame) -> DataFrame:
    """Recency, frequency and spend per person, checkpointed.

    One aggregation over dated fact rows, grouped by person with the rows
    of unknown people kept as one group, so the fact's last purchase time
    comes from the same pass.  The result is checkpointed to the shared
    checkpoint folder because rankings and joins reread it.
    """
    dated = wide.filter(F.col("order_purchase_timestamp").isNotNull())
    checkpoint_dir(wide.sparkSession)
    per_person = dated.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("_last"),
        M.order_count().alias("frequency"),
        M.revenue().alias("monetary"),
    ).checkpoint(eager=True)
    last_time = per_person.select(F.max("_last")).scalar()
    return per_person.filter(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id", whole_days("_last", last_time).alias("recency_days"), "frequency", "monetary")


def customer_rfm_from(wide: DataFrame) -> DataFrame:
    """Recency, frequency and spend per person with 1-5 scores.

    Scores place each person among all N people: with r the rank (ties
    share the lowest), score = 1 + floor(5 (r - 1) / N).  Recency ranks
    descending, so the most recent buyers score 5.  Ranks come from the
    distributed ``value_ranks`` operator, never from a whole-table window,
    and people are scored by comparing with the first value of each score.
    """
    people = person_activity(wide)
    buckets = buckets_for(people.count())
    cuts = cut_points(people, ["frequency", "monetary", "recency_days"], buckets)

    def score(column: str, ascending: bool) -> F.Column:
        ranks = value_ranks(people, column, ascending, buckets, cuts[column])
        return tile_of(column, tile_starts(ranks, column, ascending), ascending)

    return people.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         score("recency_days", False).alias("r_score"), score("frequency", True).alias("f_score"),
                         score("monetary", True).alias("m_score"))


def repeat_purchase_gap_from(wide: DataFrame) -> DataFrame:
    orders = (
        wide.filter(F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .select("customer_unique_id", "order_id", "order_purchase_timestamp")
    )
    per_person = orders.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    ).filter(F.col("n_orders") >= 2)
    gap = (seconds_between("first_purchase", "last_purchase").cast("double") / F.lit(86400.0)
           / (F.col("n_orders") - 1))
    return per_person.select("customer_unique_id", "n_orders", "first_purchase", "last_purchase",
                             gap.alias("mean_gap_days"))


def basket_size_distribution_from(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders per number of distinct lines; orders without lines have size 0."""
    orders = order_headers.select("order_id").distinct()
    sizes = order_items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("basket_size"))
    return (
        orders.join(sizes, "order_id", "left")
        .groupBy(F.coalesce("basket_size", F.lit(0)).cast("int").alias("basket_size"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def category_pair_baskets_from(wide: DataFrame, k: int = 20) -> DataFrame:
    """Pairs of English categories bought in the same order, most frequent first.

    Each order is reduced to its distinct categories before pairing, so an
    order yields at most C(c, 2) pairs for its c categories, bounded by the
    fixed category list whatever the basket size.
    """
    sets = wide.select("order_id", "category_en").distinct()
    a, b = sets.alias("a"), sets.alias("b")
    pairs = a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                   & (F.col("a.category_en") < F.col("b.category_en")))
    counts = pairs.groupBy(F.col("a.category_en").alias("category_a"),
                           F.col("b.category_en").alias("category_b")).agg(
        F.count(F.lit(1)).alias("n_orders"))
    return top_k(counts, k, F.desc("n_orders"), F.asc("category_a"), F.asc("category_b"))


def freight_share_by_category_from(wide: DataFrame) -> DataFrame:
    """Per English category and purchase month: revenue, freight and freight's share of both."""
    dated = wide.filter(F.col("order_purchase_timestamp").isNotNull())
    revenue, freight = F.sum("item_price"), F.sum("item_freight")
    return dated.groupBy("category_en", month_start("order_purchase_timestamp").alias("month")).agg(
        revenue.alias("revenue"),
        freight.alias("freight"),
        F.try_divide(freight.cast("double"), (revenue + freight).cast("double")).alias("freight_share"),
    )


def seller_activity_cohorts_from(wide: DataFrame) -> DataFrame:
    """Sellers grouped by month of first sale, and how many still sell in each later month.

    As for buyers, the window runs over distinct (seller, month) pairs, at
    most one row per calendar month of a seller.
    """
    pairs = (
        wide.filter(F.col("order_purchase_timestamp").isNotNull())
        .select("seller_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
        .withColumn("first_month", F.min("month").over(Window.partitionBy("seller_id")))
    )
    active = pairs.groupBy(
        F.col("first_month").alias("cohort_month"),
        months_between_starts("month", "first_month").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_sellers"))
    sizes = active.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_sellers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_sellers",
        (F.col("active_sellers").cast("double") / F.col("cohort_size")).alias("share_active"))


# Upper bounds of the order value bands, in reais; the last band is open.
VALUE_BANDS = [(50, "under_50"), (100, "50_to_100"), (200, "100_to_200"), (500, "200_to_500")]
TOP_BAND = "500_plus"


def basket_value_bands_from(wide: DataFrame) -> DataFrame:
    """Orders by total value band, with their revenue share and review score.

    Each line is counted once per order here (the review fan-out of the
    fact is folded back), so an order's value is the sum of its lines'
    prices.
    """
    lines = wide.groupBy("order_id", "order_item_id").agg(
        F.max("item_price").alias("price"), F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"))
    orders = lines.groupBy("order_id").agg(
        F.sum("price").alias("value"), F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    band = F.lit(TOP_BAND)
    for bound, name in reversed(VALUE_BANDS):
        band = F.when(F.col("value") < bound, F.lit(name)).otherwise(band)
    banded = orders.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("value").cast("decimal(22,2)").alias("revenue"),
        F.try_divide(F.sum("_s").cast("double"), F.sum("_n")).alias("average_review_score"),
    )
    # One row per band, five at most: a whole-table window is cheap here.
    total = F.sum("revenue").over(Window.partitionBy())
    return banded.select("band", "n_orders", "revenue",
                         F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("revenue_share"),
                         "average_review_score")


def seller_review_trend_from(wide: DataFrame) -> DataFrame:
    """Per seller and purchase month: mean review score and its change since
    the seller's previous month with sales.

    Months are first aggregated per seller, so the window partitioned by
    seller holds at most one row per calendar month.
    """
    dated = wide.filter(F.col("order_purchase_timestamp").isNotNull())
    monthly = dated.groupBy("seller_id", month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        M.average_review_score().alias("average_review_score"),
    )
    before = Window.partitionBy("seller_id").orderBy("month")
    return monthly.select(
        "seller_id", "month", "fact_rows", "average_review_score",
        F.lag("month").over(before).alias("previous_month"),
        F.lag("average_review_score").over(before).alias("previous_average_review_score"),
    ).withColumn("change", F.col("average_review_score") - F.col("previous_average_review_score"))


# Queries over a folder of marketplace tables ---------------------------------

def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: revenue, orders, lines, on-time rate, delivery days, review score."""
    return seller_scorecard_from(star.sales_wide(spark, folder))


def seller_rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue sellers within each seller state."""
    t = Marketplace(spark, folder)
    return seller_rank_within_state_from(star.sales_wide_from(t), t.sellers)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products with the highest revenue."""
    return top_products_by_revenue_from(star.sales_wide(spark, folder))


def category_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share and cumulative share per English category."""
    return category_revenue_pareto_from(star.sales_wide(spark, folder))


def revenue_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the previous month's revenue and the growth rate."""
    return revenue_month_over_month_from(star.sales_wide(spark, folder))


def running_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with the year-to-date running total."""
    return running_revenue_by_year_from(star.sales_wide(spark, folder))


def cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly buyer cohorts and their share buying again in later months."""
    return cohort_retention_matrix_from(star.sales_wide(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend per person with 1-5 scores."""
    return customer_rfm_from(star.sales_wide(spark, folder))


def repeat_purchase_gap(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase and mean gap for people with several orders."""
    return repeat_purchase_gap_from(star.sales_wide(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many orders have each number of lines."""
    t = Marketplace(spark, folder)
    return basket_size_distribution_from(t.order_headers, t.order_items)


def category_pair_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty category pairs bought together in the most orders."""
    return category_pair_baskets_from(star.sales_wide(spark, folder))


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Freight against revenue per English category and month."""
    return freight_share_by_category_from(star.sales_wide(spark, folder))


def seller_activity_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Seller cohorts by month of first sale and their later activity."""
    return seller_activity_cohorts_from(star.sales_wide(spark, folder))

def basket_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by value band with revenue share and review score."""
    return basket_value_bands_from(star.sales_wide(spark, folder))

def seller_review_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly review score per seller and its change since the previous month with sales."""
    return seller_review_trend_from(star.sales_wide(spark, folder))

# Reference SQL (DuckDB dialect) over the raw tables, stating each result
# independently of the Spark plan; the test suite compares the two.

_W = f"({SALES_WIDE_SQL}) w"

SELLER_SCORECARD_SQL = f"""
SELECT seller_id, CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue, count(DISTINCT order_id) AS order_count,
       count(*) AS fact_rows,
       CAST(sum(CAST(days_vs_estimated <= 0 AS INTEGER)) AS DOUBLE) / nullif(count(days_vs_estimated), 0) AS on_time_rate,
       CAST(sum(days_to_deliver) AS DOUBLE) / nullif(count(days_to_deliver), 0) AS average_days_to_deliver,
       CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS average_review_score
FROM {_W} GROUP BY seller_id
"""

SELLER_RANK_WITHIN_STATE_SQL = f"""
WITH r AS (SELECT seller_id, CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue FROM {_W} GROUP BY seller_id),
s AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY seller_id),
k AS (SELECT s.seller_state, r.seller_id, r.revenue,
             CAST(rank() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC) AS INTEGER) AS rank
      FROM r LEFT JOIN s USING (seller_id))
SELECT * FROM k WHERE rank <= 5
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product_id, CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue, count(*) AS fact_rows FROM {_W}
GROUP BY product_id ORDER BY revenue DESC, product_id LIMIT 20
"""

CATEGORY_REVENUE_PARETO_SQL = f"""
WITH c AS (SELECT category_en, CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue FROM {_W} GROUP BY category_en),
s AS (SELECT category_en, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share,
             CAST(row_number() OVER (ORDER BY revenue DESC, category_en) AS INTEGER) AS position FROM c)
SELECT category_en, revenue, share, position,
       sum(share) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
"""

_MONTHLY = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue
FROM {_W} WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

REVENUE_MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT m.month, m.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

RUNNING_REVENUE_BY_YEAR_SQL = f"""
WITH m AS ({_MONTHLY})
SELECT month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(22,2)) AS year_to_date
FROM m
"""

_BUYER_MONTHS = f"""
WITH pm AS (
  SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM {_W} WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), f AS (SELECT person, min(month) AS cohort_month FROM pm GROUP BY person)
"""

COHORT_RETENTION_MATRIX_SQL = _BUYER_MONTHS + """
, a AS (
  SELECT f.cohort_month,
         CAST((year(pm.month) - year(f.cohort_month)) * 12 + month(pm.month) - month(f.cohort_month) AS INTEGER)
           AS months_since,
         count(*) AS active_customers
  FROM pm JOIN f USING (person) GROUP BY 1, 2
), z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, a.months_since, z.cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN z USING (cohort_month)
"""

CUSTOMER_RFM_SQL = f"""
WITH w AS ({SALES_WIDE_SQL}),
p AS (
  SELECT customer_unique_id,
         CAST(date_sub('day', max(order_purchase_timestamp), (SELECT max(order_purchase_timestamp) FROM w)) AS BIGINT)
           AS recency_days,
         count(DISTINCT order_id) AS frequency, CAST(sum(item_price) AS DECIMAL(22,2)) AS monetary
  FROM w WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
  GROUP BY customer_unique_id
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM p
"""

REPEAT_PURCHASE_GAP_SQL = f"""
SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       (epoch(max(order_purchase_timestamp)) - epoch(min(order_purchase_timestamp))) / 86400.0
         / (count(DISTINCT order_id) - 1) AS mean_gap_days
FROM {_W} WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY customer_unique_id HAVING count(DISTINCT order_id) >= 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM order_headers),
s AS (SELECT order_id, count(DISTINCT order_item_id) AS k FROM order_items GROUP BY order_id)
SELECT CAST(coalesce(s.k, 0) AS INTEGER) AS basket_size, count(*) AS n_orders
FROM o LEFT JOIN s USING (order_id) GROUP BY 1
"""

CATEGORY_PAIR_BASKETS_SQL = f"""
WITH c AS (SELECT DISTINCT order_id, category_en FROM {_W})
SELECT a.category_en AS category_a, b.category_en AS category_b, count(*) AS n_orders
FROM c a JOIN c b ON a.order_id = b.order_id AND a.category_en < b.category_en
GROUP BY 1, 2 ORDER BY n_orders DESC, category_a, category_b LIMIT 20
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
SELECT category_en, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       CAST(sum(item_price) AS DECIMAL(22,2)) AS revenue, CAST(sum(item_freight) AS DECIMAL(22,2)) AS freight,
       CAST(sum(item_freight) AS DOUBLE) / nullif(CAST(sum(item_price) + sum(item_freight) AS DOUBLE), 0)
         AS freight_share
FROM {_W} WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""

SELLER_ACTIVITY_COHORTS_SQL = f"""
WITH pm AS (SELECT DISTINCT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
            FROM {_W} WHERE order_purchase_timestamp IS NOT NULL),
f AS (SELECT seller_id, min(month) AS cohort_month FROM pm GROUP BY seller_id),
a AS (SELECT f.cohort_month,
             CAST((year(pm.month) - year(f.cohort_month)) * 12 + month(pm.month) - month(f.cohort_month) AS INTEGER)
               AS months_since, count(*) AS active_sellers
      FROM pm JOIN f USING (seller_id) GROUP BY 1, 2),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, a.months_since, z.cohort_size, a.active_sellers,
       CAST(a.active_sellers AS DOUBLE) / z.cohort_size AS share_active
FROM a JOIN z USING (cohort_month)
"""

BASKET_VALUE_BANDS_SQL = f"""
WITH l AS (SELECT order_id, order_item_id, max(item_price) AS price, sum(review_score) AS s,
                  count(review_score) AS n FROM {_W} GROUP BY 1, 2),
o AS (SELECT order_id, sum(price) AS value, sum(s) AS s, sum(n) AS n FROM l GROUP BY 1),
b AS (SELECT CASE WHEN value < 50 THEN 'under_50' WHEN value < 100 THEN '50_to_100'
                  WHEN value < 200 THEN '100_to_200' WHEN value < 500 THEN '200_to_500' ELSE '500_plus' END AS band,
             count(*) AS n_orders, CAST(sum(value) AS DECIMAL(22,2)) AS revenue,
             CAST(sum(s) AS DOUBLE) / nullif(sum(n), 0) AS average_review_score
      FROM o GROUP BY 1)
SELECT band, n_orders, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share,
       average_review_score
FROM b
"""

SELLER_REVIEW_TREND_SQL = f"""
WITH m AS (
  SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS fact_rows,
         CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS average_review_score
  FROM {_W} WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT seller_id, month, fact_rows, average_review_score,
       lag(month) OVER (PARTITION BY seller_id ORDER BY month) AS previous_month,
       lag(average_review_score) OVER (PARTITION BY seller_id ORDER BY month) AS previous_average_review_score,
       average_review_score - lag(average_review_score) OVER (PARTITION BY seller_id ORDER BY month) AS change
FROM m
"""
