"""Data quality audits of the raw extracts: review fan-out, orphan keys,
repeated rows, conflicting sellers, city spelling variants, geolocation
outliers, and the loader's review text cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import clean_comment, name_form
from salesmart.sources.tables import Marketplace

# The country's bounding box in degrees, inclusive.
LAT_MIN, LAT_MAX = -34.0, 5.5
LNG_MIN, LNG_MAX = -74.0, -34.0

# Foreign keys audited for orphans: (child table, column, parent table).
RELATIONS = [
    ("order_items", "order_id", "order_headers"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("order_headers", "customer_id", "customers"),
    ("order_reviews", "order_id", "order_headers"),
    ("order_payments", "order_id", "order_headers"),
]

RAW_TABLES = ["order_headers", "order_items", "order_payments", "order_reviews", "customers",
              "sellers", "products", "category_translation", "geolocation_raw"]


def clean_review_text_from(order_reviews: DataFrame) -> DataFrame:
    """Reviews with comment blanks as null and each CR and LF as one space."""
    return order_reviews.select(
        "review_id", "order_id", "review_score",
        clean_comment("review_comment_title").alias("review_comment_title"),
        clean_comment("review_comment_message").alias("review_comment_message"),
        "review_creation_date", "review_answer_timestamp",
    )


def review_fanout_audit_from(order_reviews: DataFrame) -> DataFrame:
    return (
        order_reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("review_rows"), F.count_distinct("review_id").alias("distinct_reviews"))
        .filter(F.col("review_rows") > 1)
    )


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, relation: str) -> DataFrame:
    """Child rows against child rows whose key matches no parent key."""
    keys = parent.select(column).distinct().withColumn("_found", F.lit(True))
    return child.select(column).join(keys, column, "left").agg(
        F.lit(relation).alias("relation"),
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("_found").isNull()).alias("orphan_rows"),
    )


def orphan_key_audit_from(t: Marketplace) -> DataFrame:
    out = None
    for child, column, parent in RELATIONS:
        part = orphan_rows(t.table(child), column, t.table(parent), f"{child}.{column}->{parent}")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows, and first-column values in several distinct rows.

    One pass: rows are grouped by all columns with their multiplicity
    (nulls equal to nulls), then by the first column.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(first).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.count_if(F.col("_distinct") > 1).alias("repeated_keys"),
    )


def duplicate_row_audit_from(t: Marketplace, tables: list[str] | None = None) -> DataFrame:
    out = None
    for name in tables or RAW_TABLES:
        part = duplicate_rows(t.table(name), name)
        out = part if out is None else out.unionByName(part)
    return out


def seller_conflict_audit_from(sellers: DataFrame) -> DataFrame:
    return (
        sellers.distinct().groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("seller_state").alias("n_states"),
            F.count_distinct("seller_zip_code_prefix").alias("n_zips"),
        ).filter(F.col("n_rows") > 1)
    )


def city_spellings(t: Marketplace) -> DataFrame:
    """(state, exact city spelling, rows) over buyers, sellers and located points."""
    sources = [
        t.customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")),
        t.sellers.select(F.col("seller_state").alias("state"), F.col("seller_city").alias("city")),
        t.geolocation_raw.select(F.col("geolocation_state").alias("state"), F.col("geolocation_city").alias("city")),
    ]
    rows = sources[0].unionByName(sources[1]).unionByName(sources[2]).filter(F.col("city").isNotNull())
    return rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"))


def city_name_variants_from(t: Marketplace) -> DataFrame:
    """Spelling groups of city names per state with a canonical spelling.

    Rows are first reduced to distinct (state, spelling) counts, so the
    Unicode normalisation runs once per spelling, not once per row.
    """
    spellings = city_spellings(t).withColumn("form", name_form("city"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("city").alias("city")))
    return (
        spellings.groupBy("state", "form").agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").alias("n_rows"),
            best.getField("city").alias("canonical"),
        ).filter(F.col("n_spellings") > 1)
    )


def geolocation_outliers_from(geolocation_raw: DataFrame) -> DataFrame:
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = geolocation_raw.filter(
        F.col("geolocation_zip_code_prefix").isNotNull() & lat.isNotNull() & lng.isNotNull())
    inside = lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)
    in_lat, in_lng = F.when(inside, lat), F.when(inside, lng)
    return points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(~inside).alias("n_outside"),
        F.try_divide(F.sum(in_lat).cast("double"), F.count(in_lat)).alias("lat_inside"),
        F.try_divide(F.sum(in_lng).cast("double"), F.count(in_lng)).alias("lng_inside"),
    )


# Queries over a folder of marketplace tables ---------------------------------

def clean_review_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review comments normalised as the loader does."""
    return clean_review_text_from(Marketplace(spark, folder).order_reviews)


def review_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with several reviews, which multiply sales fact rows."""
    return review_fanout_audit_from(Marketplace(spark, folder).order_reviews)


def orphan_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose reference finds no parent row, per relation."""
    return orphan_key_audit_from(Marketplace(spark, folder))


def duplicate_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and repeated first-column values per raw table."""
    return duplicate_row_audit_from(Marketplace(spark, folder))


def seller_conflict_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers listed with more than one address."""
    return seller_conflict_audit_from(Marketplace(spark, folder).sellers)


def city_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Differently spelled city names grouped, with one spelling chosen."""
    return city_name_variants_from(Marketplace(spark, folder))


def geolocation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per zip prefix, points outside the country's box and the inside centroid."""
    return geolocation_outliers_from(Marketplace(spark, folder).geolocation_raw)



# Reference SQL (DuckDB dialect) over the raw tables, stating each result
# independently of the Spark plan; the test suite compares the two.

CLEAN_REVIEW_TEXT_SQL = """
SELECT review_id, order_id, review_score,
       translate(nullif(review_comment_title, ''), chr(13) || chr(10), '  ') AS review_comment_title,
       translate(nullif(review_comment_message, ''), chr(13) || chr(10), '  ') AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
"""

REVIEW_FANOUT_AUDIT_SQL = """
SELECT order_id, count(*) AS review_rows, count(DISTINCT review_id) AS distinct_reviews
FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

ORPHAN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}.{column}->{parent}' AS relation, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows "
    f"FROM {child} c LEFT JOIN (SELECT DISTINCT {column} AS k FROM {parent}) p ON c.{column} = p.k"
    for child, column, parent in RELATIONS
)

_FIRST_COLUMNS = {
    "order_headers": "order_id", "order_items": "order_id", "order_payments": "order_id",
    "order_reviews": "review_id", "customers": "customer_id", "sellers": "seller_id", "products": "product_id",
    "category_translation": "product_category_name", "geolocation_raw": "geolocation_zip_code_prefix",
}

DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, "
    f"CAST(coalesce(sum(r), 0) AS BIGINT) AS n_distinct_rows, count(*) FILTER (WHERE r > 1) AS repeated_keys "
    f"FROM (SELECT {k}, count(*) AS r FROM (SELECT DISTINCT * FROM {t}) d GROUP BY {k}) g"
    for t, k in _FIRST_COLUMNS.items()
)

SELLER_CONFLICT_AUDIT_SQL = """
SELECT seller_id, count(*) AS n_rows, count(DISTINCT seller_state) AS n_states,
       count(DISTINCT seller_zip_code_prefix) AS n_zips
FROM (SELECT DISTINCT * FROM sellers) s GROUP BY seller_id HAVING count(*) > 1
"""

CITY_NAME_VARIANTS_SQL = """
WITH r AS (
  SELECT customer_state AS state, customer_city AS city FROM customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation_raw
), s AS (
  SELECT state, city, count(*) AS n,
         regexp_replace(regexp_replace(lower(strip_accents(city)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS form
  FROM r WHERE city IS NOT NULL GROUP BY state, city
)
SELECT state, form, count(*) AS n_spellings, CAST(sum(n) AS BIGINT) AS n_rows,
       arg_min(city, (-n, city)) AS canonical
FROM s GROUP BY state, form HAVING count(*) > 1
"""

GEOLOCATION_OUTLIERS_SQL = """
WITH p AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
         geolocation_lat BETWEEN -34 AND 5.5 AND geolocation_lng BETWEEN -74 AND -34 AS inside
  FROM geolocation_raw
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
)
SELECT zip_code_prefix, count(*) AS n_points, count(*) FILTER (WHERE NOT inside) AS n_outside,
       CAST(sum(lat) FILTER (WHERE inside) AS DOUBLE) / nullif(count(*) FILTER (WHERE inside), 0) AS lat_inside,
       CAST(sum(lng) FILTER (WHERE inside) AS DOUBLE) / nullif(count(*) FILTER (WHERE inside), 0) AS lng_inside
FROM p GROUP BY zip_code_prefix
"""
