"""Models over the sales fact: buyer segments, review score and late
delivery predictors, a category revenue forecast and product
recommendations.

Features are built with DataFrame aggregations and the fitted models are Spark
ML estimators, so fitting is distributed like the rest of the pipeline.
Train and test rows are split by a hash of the order or person id, which
makes the split deterministic and stable when rows are added.  Model
choices and features are this library's own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.time import hours_between, month_start, months_between_starts
from salesmart.operators.topk import top_k
from salesmart.plans import star
from salesmart.plans.sales_analysis import person_activity, seller_states
from salesmart.session import checkpoint_dir
from salesmart.sources.tables import Marketplace

SEED = 7
TEST_SHARE = 0.2

# Result schema, used as it is when there is nothing to fit.
SEGMENTS_SCHEMA = ("customer_unique_id string, segment int, recency_days bigint, frequency bigint, "
                   "monetary decimal(22,2), scaled_features array<double>")


def _materialised(features: DataFrame) -> DataFrame:
    """Write a feature table to the shared checkpoint folder once.

    Fitting scans its input several times (index fitting, estimator
    passes, scoring); reading the checkpoint avoids rerunning the fact's
    joins for each scan.
    """
    checkpoint_dir(features.sparkSession)
    return features.checkpoint(eager=True)


def split_of(key: str, test_share: float = TEST_SHARE) -> F.Column:
    """'test' for about ``test_share`` of keys, chosen by hash; else 'train'."""
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(1000))
    return F.when(bucket < int(test_share * 1000), "test").otherwise("train")


# Buyer segments --------------------------------------------------------------

def buyer_features(wide: DataFrame) -> DataFrame:
    """Recency (days before the fact's last purchase), orders and spend per person."""
    return person_activity(wide)


def customer_segments_from(wide: DataFrame, k: int = 4) -> DataFrame:
    """KMeans segments of people on scaled recency, log orders and log spend."""
    people = buyer_features(wide).withColumns({
        "_recency": F.col("recency_days").cast("double"),
        "_orders": F.log1p(F.col("frequency").cast("double")),
        "_spend": F.log1p(F.col("monetary").cast("double")),
    })
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_recency", "_orders", "_spend"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
    ])
    if people.isEmpty():
        return people.sparkSession.createDataFrame([], SEGMENTS_SCHEMA)
    model = pipeline.fit(people)
    scored = model.transform(people)
    return scored.select(
        "customer_unique_id", F.col("segment").cast("int").alias("segment"),
        "recency_days", "frequency", "monetary", vector_to_array("features").alias("scaled_features"))


# Review score model -----------------------------------------------------------

def order_features(wide: DataFrame) -> DataFrame:
    """One row per order: delivery timing, basket, freight and main category, with its score."""
    return wide.groupBy("order_id").agg(
        F.max("days_vs_estimated").alias("days_vs_estimated"),
        F.max("days_to_deliver").alias("days_to_deliver"),
        F.count_distinct("order_item_id").alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("item_freight").cast("double").alias("freight"),
        F.sum("item_price").cast("double").alias("price"),
        F.min("category_en").alias("category_en"),
        F.avg("review_score").alias("review_score"),
    )


def review_score_model_from(wide: DataFrame) -> DataFrame:
    """Regularised linear model of an order's review score; scores every order.

    Orders with a score are split into ``train`` and ``test`` by a hash of
    the order id; orders still without a score are the ``new`` orders the
    model is meant for.  Among delivered orders the score depends only
    weakly on these features, so a ridge penalty keeps the model from
    fitting noise.
    """
    orders = order_features(wide).filter(
        F.col("days_vs_estimated").isNotNull() & F.col("days_to_deliver").isNotNull()
    ).withColumns({
        "split": F.when(F.col("review_score").isNull(), F.lit("new")).otherwise(split_of("order_id")),
        "freight_share": F.try_divide(F.col("freight"), F.col("price") + F.col("freight")),
        "n_lines_d": F.col("n_lines").cast("double"),
        "late_d": F.col("days_vs_estimated").cast("double"),
        "late_pos": F.greatest(F.col("days_vs_estimated"), F.lit(0)).cast("double"),
        "span_d": F.col("days_to_deliver").cast("double"),
    }).fillna({"freight": 0.0, "freight_share": 0.0})
    orders = _materialised(orders)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category_en", outputCol="_category", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_category"], outputCols=["_category_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["late_d", "late_pos", "span_d", "n_lines_d", "freight", "freight_share",
                                   "_category_vec"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="review_score", predictionCol="predicted_score",
                         regParam=0.3, elasticNetParam=0.0),
    ])
    columns = ["order_id", "split", "days_vs_estimated", "n_lines", "freight", "category_en", "review_score"]
    train = orders.filter(F.col("split") == "train")
    if train.isEmpty():
        return orders.select(*columns, F.lit(None).cast("double").alias("predicted_score"))
    model = pipeline.fit(train)
    return model.transform(orders).select(*columns, "predicted_score")


# Late delivery model ----------------------------------------------------------

def late_order_features(wide: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order with lateness known: route, seller, basket and purchase time."""
    routed = wide.join(seller_states(sellers), "seller_id", "left")
    return routed.filter(F.col("days_vs_estimated").isNotNull()).groupBy("order_id").agg(
        (F.max("days_vs_estimated") > 0).cast("double").alias("late"),
        F.min("seller_id").alias("seller_id"),
        F.min("seller_state").alias("seller_state"),
        F.min("customer_state").alias("customer_state"),
        F.count_distinct("order_item_id").cast("double").alias("n_lines"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.sum("item_freight").cast("double").alias("freight"),
        F.min("order_purchase_timestamp").alias("purchased"),
        F.min("order_estimated_delivery_date").alias("estimated"),
    ).withColumns({
        "route": F.concat_ws(">", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?"))),
        "lead_days": hours_between("purchased", "estimated") / F.lit(24.0),
        "purchase_month": F.month("purchased").cast("double"),
        "purchase_weekday": F.weekday("purchased").cast("double"),
        "purchase_hour": F.hour("purchased").cast("double"),
        "split": split_of("order_id"),
    }).filter(F.col("purchased").isNotNull() & F.col("estimated").isNotNull()).fillna({"freight": 0.0})


def late_delivery_model_from(wide: DataFrame, sellers: DataFrame) -> DataFrame:
    """Logistic regression for the chance an order arrives after its estimate.

    The seller enters through its late rate on training orders (smoothed
    towards the overall rate), so the feature is one number however many
    sellers there are.  Returns every order with its split and probability.
    """
    orders = _materialised(late_order_features(wide, sellers))
    train = orders.filter(F.col("split") == "train")
    if train.isEmpty():
        return orders.select("order_id", "split", "route", "seller_id", "lead_days", "late",
                             F.lit(None).cast("double").alias("probability_late"))
    prior = train.agg(F.avg("late")).scalar()
    seller_rate = train.groupBy("seller_id").agg(F.sum("late").alias("_late"), F.count(F.lit(1)).alias("_n"))
    seller_rate = seller_rate.select(
        "seller_id", ((F.col("_late") + F.lit(10.0) * prior) / (F.col("_n") + F.lit(10.0))).alias("seller_late_rate"))
    featured = orders.join(seller_rate, "seller_id", "left").withColumn(
        "seller_late_rate", F.coalesce(F.col("seller_late_rate"), prior))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="route", outputCol="_route", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_route"], outputCols=["_route_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["seller_late_rate", "n_lines", "n_sellers", "freight", "lead_days",
                                   "purchase_month", "purchase_weekday", "purchase_hour", "_route_vec"],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(featured.filter(F.col("split") == "train"))
    return model.transform(featured).select(
        "order_id", "split", "route", "seller_id", "lead_days", "late",
        vector_to_array("probability")[1].alias("probability_late"))


# Revenue forecast ---------------------------------------------------------------

def monthly_revenue_forecast_from(wide: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend of monthly revenue per English category.

    Each category's history runs from its first month with sales to the
    last month of the fact, months without sales counting as zero.  The
    fit is closed-form from five sums per category, so it is one
    aggregation however long the history; the next ``horizon`` months are
    projected from it.
    """
    dated = wide.filter(F.col("order_purchase_timestamp").isNotNull())
    monthly = dated.groupBy("category_en", month_start("order_purchase_timestamp").alias("month")).agg(
        F.sum("item_price").cast("double").alias("revenue"))
    last_month = dated.select(F.max(month_start("order_purchase_timestamp"))).scalar()
    spans = monthly.groupBy("category_en").agg(F.min("month").alias("first_month"))
    grid = spans.select("category_en", "first_month", F.explode(
        F.sequence("first_month", last_month, F.expr("interval 1 month"))).alias("month"))
    history = grid.join(monthly, ["category_en", "month"], "left").select(
        "category_en", "first_month", "month",
        months_between_starts("month", "first_month").cast("double").alias("x"),
        F.coalesce("revenue", F.lit(0.0)).alias("y"))
    sums = history.groupBy("category_en", "first_month").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    denominator = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denominator) \
        .otherwise(F.lit(0.0))
    fitted = sums.select("category_en", "first_month", F.col("n").cast("int").alias("history_months"),
                         slope.alias("slope"), "n", "sx", "sy")
    fitted = fitted.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month = F.add_months(last_month, F.col("step"))
    x = months_between_starts(month, F.col("first_month")).cast("double")
    return ahead.select(
        "category_en", month.alias("month"), "step", "history_months",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).alias("forecast_revenue"),
        "slope",
    )


# Recommendations -----------------------------------------------------------------

def bought_together(lines: DataFrame, sold: DataFrame) -> DataFrame:
    """For each product and other product, ``together``: the share of the product's orders that hold the other one too.

    Pairs are counted within single orders, whose number of products is small.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products")).filter(F.size("products") > 1)
    pairs = baskets.select("products", F.explode("products").alias("product_id")) \
        .select("product_id", F.explode("products").alias("other")) \
        .filter(F.col("product_id") != F.col("other")) \
        .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(sold, "product_id").select("product_id", "other", (F.col("n") / F.col("orders")).alias("together"))


def product_recommendations_from(wide: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` products per person that the person has not bought yet.

    A product scores the sum of ``together`` over the person's products, plus
    its share of all orders.  So bestsellers fill the places that no product
    bought together takes.  People who bought the same products get the same
    recommendations, so each distinct set of products is scored once: a
    product that a third of all people bought is one set for most of them.
    A set of n products needs no more than the k + n best sellers, which every
    task knows.  Rows without a person or product are left out.
    """
    known = F.col("customer_unique_id").isNotNull() & F.col("product_id").isNotNull()
    lines = _materialised(wide.filter(known).select("customer_unique_id", "order_id", "product_id").distinct())
    sold = lines.groupBy("product_id").agg(F.count_distinct("order_id").alias("orders"))
    popularity = sold.select("product_id", (F.col("orders") / lines.select(F.count_distinct("order_id")).scalar()).alias("share"))

    products = F.sort_array(F.collect_set("product_id"))
    people = _materialised(lines.groupBy("customer_unique_id").agg(products.alias("products"))
                           .withColumn("owned_set", F.unhex(F.sha2(F.to_json("products"), 256))))
    sets = people.groupBy("owned_set").agg(F.first("products").alias("products"))
    others = bought_together(lines, sold).join(popularity.withColumnRenamed("product_id", "other"), "other")
    near = sets.select("owned_set", "products", F.explode("products").alias("product_id")).join(others, "product_id") \
        .filter(~F.array_contains("products", F.col("other"))).select("owned_set", "other", "together", "share") \
        .repartition("owned_set").groupBy("owned_set", "other").agg((F.sum("together") + F.max("share")).alias("score"))
    place = F.row_number().over(Window.partitionBy("owned_set").orderBy(F.desc("score"), "other"))
    # Lists hold the negative score first, so that their natural order is from best to worst.
    entry = lambda score, product: F.struct((-score).alias("below"), product.alias("product_id"))
    near = near.withColumn("place", place).filter(F.col("place") <= k) \
        .groupBy("owned_set").agg(F.collect_list(entry(F.col("score"), F.col("other"))).alias("near"))

    most = people.agg(F.max(F.size("products"))).first()[0] or 0
    # At most k + (one person's products) rows, so a single list is small.
    bestsellers = top_k(popularity, k + most, F.desc("share"), F.asc("product_id")) \
        .agg(F.array_sort(F.collect_list(entry(F.col("share"), F.col("product_id")))).alias("bestsellers"))
    taken = F.concat("products", F.coalesce("near.product_id", F.array().cast("array<string>")))
    popular = F.filter(F.slice("bestsellers", F.lit(1), F.size("products") + k), lambda b: ~F.array_contains("taken", b["product_id"]))
    best = sets.join(near, "owned_set", "left").withColumn("taken", taken).crossJoin(F.broadcast(bestsellers)) \
        .select("owned_set", F.slice(F.array_sort(F.concat(F.coalesce("near", F.slice("bestsellers", 1, 0)), popular)), 1, k).alias("best"))
    return people.select("customer_unique_id", "owned_set").join(best, "owned_set") \
        .select("customer_unique_id", F.posexplode("best").alias("at", "b")) \
        .select("customer_unique_id", "b.product_id", (F.col("at") + 1).alias("rank"), (-F.col("b.below")).alias("score"))


# Queries over a folder of marketplace tables ---------------------------------

def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """People clustered into spending and loyalty segments."""
    return customer_segments_from(star.sales_wide(spark, folder))


def review_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Review score predictions for every order, trained on the train split."""
    return review_score_model_from(star.sales_wide(spark, folder))


def late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of late arrival for every order, trained on the train split."""
    t = Marketplace(spark, folder)
    return late_delivery_model_from(star.sales_wide_from(t), t.sellers)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next three months of revenue per English category."""
    return monthly_revenue_forecast_from(star.sales_wide(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten recommended products per person."""
    return product_recommendations_from(star.sales_wide(spark, folder))
