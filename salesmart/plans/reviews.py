"""What buyers write in their reviews, next to the scores they give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.text import name_form
from salesmart.sources.tables import Marketplace


def review_word_scores_from(order_reviews: DataFrame) -> DataFrame:
    """Each word of titles and messages with the scores of the reviews that use it.

    Case and accents don't matter, and only letters make words.  A word counts
    once per review.  Counts add up before the shuffle by word, so a word that
    most reviews use costs one row per task.
    """
    reviews = order_reviews.filter(F.col("review_score").isNotNull()) \
        .select("order_id", "review_id", "review_score",
                F.concat_ws("\n", "review_comment_title", "review_comment_message").alias("text")) \
        .dropDuplicates(["order_id", "review_id"]).filter(F.col("text") != "")
    words = F.array_distinct(F.regexp_extract_all(name_form("text"), F.lit(r"\p{L}+"), 0))
    score = F.col("review_score")
    return reviews.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        (F.sum(score).cast("double") / F.count(score)).alias("mean_score"),
        (F.count_if(score.isin(1, 2)).cast("double") / F.count(score)).alias("low_share"))


def review_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Words of review comments with the number, mean score and low share of their reviews."""
    return review_word_scores_from(Marketplace(spark, folder).order_reviews)


# Reference SQL (DuckDB dialect) over the raw tables; the test suite compares the two.

REVIEW_WORD_SCORES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM order_reviews WHERE review_score IS NOT NULL),
w AS (
  SELECT review_score, unnest(list_distinct(regexp_extract_all(
    lower(strip_accents(concat_ws(' | ', review_comment_title, review_comment_message))), '\p{L}+'))) AS word FROM r
)
SELECT word, count(*) AS n_reviews, avg(review_score) AS mean_score,
       CAST(count(*) FILTER (WHERE review_score IN (1, 2)) AS DOUBLE) / count(*) AS low_share
FROM w GROUP BY word
"""
