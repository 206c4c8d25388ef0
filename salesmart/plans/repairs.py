"""Fill gaps in lookup data: misspelled category names, and zip prefixes without a point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.text import UNKNOWN_CATEGORY, name_form
from salesmart.plans.star import DIM_GEO_SQL, dim_geo_from
from salesmart.sources.tables import Marketplace

EXACT, REPAIRED, NONE = "exact", "repaired", "none"


def one_letter_keys(form: str) -> F.Column:
    """The form itself and every form with one letter less.

    Two forms that differ by one inserted, removed or replaced letter share one of these.
    """
    at = F.sequence(F.lit(0), F.length(form))
    return F.array_distinct(F.transform(at, lambda i: F.concat(F.substring(F.col(form), F.lit(1), i - 1), F.substring(F.col(form), i + 1, F.length(form)))))


def repair_category_names_from(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """The English category of each product, also where its Portuguese name is one letter off.

    Names are compared without case, accents and trailing spaces.  ``match`` is
    'exact' (the least English name if there are several), 'repaired' if all
    names one letter away mean the same, else 'none' with category 'Unknown'.
    Each spelling is looked up once, through keys that similar names share, so
    no name is compared with all others.
    """
    english = category_translation.where("product_category_name_english is not null").select(
        name_form("product_category_name", True).alias("known"), F.col("product_category_name_english").alias("english")).where("known is not null").distinct()
    spellings = products.select(F.col("product_category_name").alias("spelling")).where("spelling is not null").distinct() \
        .withColumn("form", name_form("spelling", True))
    exact = english.groupBy(F.col("known").alias("form")).agg(F.min("english").alias("exact"))
    forms = spellings.select("form").distinct().join(exact, "form", "left_anti")
    near = forms.withColumn("key", F.explode(one_letter_keys("form"))) \
        .join(english.withColumn("key", F.explode(one_letter_keys("known"))), "key") \
        .where(F.levenshtein("form", "known") == 1) \
        .groupBy("form").agg(F.min("english").alias("near"), F.max("english").alias("other")).where("near = other")
    found = spellings.join(exact, "form", "left").join(near, "form", "left").select("spelling", "exact", "near")
    return products.select("product_id", F.col("product_category_name").alias("category_pt")) \
        .join(found, F.col("category_pt") == F.col("spelling"), "left") \
        .select("product_id", "category_pt",
                F.when(F.col("exact").isNotNull(), EXACT).when(F.col("near").isNotNull(), REPAIRED).otherwise(NONE).alias("match"),
                F.coalesce("exact", "near", F.lit(UNKNOWN_CATEGORY)).alias("category_en"))


def complete_zip_points_from(customers: DataFrame, sellers: DataFrame, geolocation_raw: DataFrame) -> DataFrame:
    """A point for every zip prefix of buyers and sellers; unknown prefixes take that of the nearest known number.

    Neighbouring prefixes are neighbouring areas.  Of two equally near ones the
    lesser counts.  Prefixes have five digits at most, so their ordered list is
    short enough for one task, however many rows the tables have.
    """
    known = dim_geo_from(geolocation_raw).where("zip_code_prefix is not null and lat is not null and lng is not null") \
        .select("zip_code_prefix", F.struct("zip_code_prefix", "lat", "lng").alias("point"))
    wanted = customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")) \
        .union(sellers.select("seller_zip_code_prefix")).where("zip_code_prefix is not null").distinct().withColumn("wanted", F.lit(True))
    order = Window.orderBy("zip_code_prefix")
    below = F.last("point", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("point", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    placed = wanted.join(known, "zip_code_prefix", "full").select("zip_code_prefix", "wanted", "point", below.alias("below"), above.alias("above"))
    nearer = F.col("above.zip_code_prefix") - F.col("zip_code_prefix") < F.col("zip_code_prefix") - F.col("below.zip_code_prefix")
    source = F.when(F.col("below").isNull() | nearer, F.col("above")).otherwise(F.col("below"))
    return placed.where("wanted").withColumn("source", source).select(
        "zip_code_prefix", "source.lat", "source.lng", F.col("point").isNull().alias("estimated"), F.col("source.zip_code_prefix").alias("source_prefix"))


def complete_zip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Known or estimated points of all zip prefixes of buyers and sellers."""
    t = Marketplace(spark, folder)
    return complete_zip_points_from(t.customers, t.sellers, t.geolocation_raw)


# Reference SQL (DuckDB dialect) over the raw tables.

COMPLETE_ZIP_POINTS_SQL = f"""
WITH known AS (SELECT * FROM ({DIM_GEO_SQL}) g WHERE zip_code_prefix IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL),
wanted AS (SELECT customer_zip_code_prefix AS z FROM customers UNION SELECT seller_zip_code_prefix FROM sellers),
pairs AS (SELECT z, zip_code_prefix, lat, lng, row_number() OVER (PARTITION BY z ORDER BY abs(z - zip_code_prefix), zip_code_prefix) AS place
          FROM wanted LEFT JOIN known ON true WHERE z IS NOT NULL)
SELECT z AS zip_code_prefix, lat, lng, zip_code_prefix IS DISTINCT FROM z AS estimated, zip_code_prefix AS source_prefix FROM pairs WHERE place = 1
"""
