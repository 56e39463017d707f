"""Restaurant reviews: de-duplication, leaderboards, label shares, rating
relationships and a sentiment model.

Scraped reviews may arrive twice; repeats are identical, so every model first
keeps one row per review id. Restaurant sizes are skewed (one chain is
everywhere), so per-restaurant and per-city figures are plain aggregations,
which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import char_length, ratio
from larder.operators.ranking import top_k
from larder.sources import Tables

SENTIMENTS = ("positive", "negative", "neutral")


def unique_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id (repeated scrapes are identical rows)."""
    return reviews.dropDuplicates(["review_id"])


def rated(reviews: DataFrame) -> DataFrame:
    return unique_reviews(reviews).where(F.col("rating").between(1, 5))


def restaurant_leaderboard(reviews: DataFrame, min_reviews: int = 10, k: int = 20) -> DataFrame:
    """Top k restaurants by mean rating, then volume, among those with enough ratings."""
    per = (rated(reviews).groupBy("restaurant_id")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
                F.min("restaurant_name").alias("restaurant_name"))
           .where(F.col("n_reviews") >= min_reviews))
    best = top_k(per, [F.col("avg_rating").desc(), F.col("n_reviews").desc(),
                       F.col("restaurant_id").asc()], k)
    return best.select("rank", "restaurant_id", "restaurant_name", "avg_rating", "n_reviews")


def sentiment_distribution(reviews: DataFrame) -> DataFrame:
    """Count and share of each sentiment label per city among labelled reviews.

    The share window runs over aggregated (city, label) rows, at most three
    per city.
    """
    counts = (unique_reviews(reviews).where(F.col("sentiment").isNotNull())
              .groupBy("city", "sentiment").agg(F.count(F.lit(1)).alias("n_reviews")))
    city_total = F.sum("n_reviews").over(Window.partitionBy("city"))
    return counts.select("city", "sentiment", "n_reviews",
                         ratio(F.col("n_reviews"), city_total).alias("share"))


def outcome_rate_by_group(reviews: DataFrame, group: str = "city", poor_at_most: int = 2) -> DataFrame:
    """Share of poor ratings per group against the overall share."""
    kept = rated(reviews).withColumn("poor", F.col("rating") <= poor_at_most)
    per = kept.groupBy(group).agg(F.count(F.lit(1)).alias("n_reviews"),
                                  F.count_if("poor").alias("n_poor"))
    overall = kept.agg(ratio(F.count_if("poor"), F.count(F.lit(1)))).scalar()
    return (per.select(group, "n_reviews", "n_poor",
                       ratio("n_poor", "n_reviews").alias("poor_rate"),
                       overall.alias("overall_rate"))
            .withColumn("rate_diff", F.col("poor_rate") - F.col("overall_rate")))


def measure_correlation(reviews: DataFrame, group: str = "city") -> DataFrame:
    """Per group: count, Pearson correlation and least-squares slope of rating on text length."""
    kept = (rated(reviews).where(F.col("review_text").isNotNull())
            .select(group, char_length("review_text").cast("double").alias("x"),
                    F.col("rating").cast("double").alias("y")))
    per = kept.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                  F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
                                  F.covar_samp("x", "y").alias("cxy"))
    usable = (F.col("n") >= 2) & (F.col("vx") > 0)
    return per.select(
        group, "n",
        F.when(usable & (F.col("vy") > 0),
               F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("pearson_r"),
        F.when(usable, F.col("cxy") / F.col("vx")).alias("slope"))


def restaurant_leaderboard_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return restaurant_leaderboard(Tables(spark, base)["restaurant_reviews"])


def sentiment_distribution_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return sentiment_distribution(Tables(spark, base)["restaurant_reviews"])


def outcome_rate_by_group_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return outcome_rate_by_group(Tables(spark, base)["restaurant_reviews"])


def measure_correlation_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return measure_correlation(Tables(spark, base)["restaurant_reviews"])


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

_UNIQUE_SQL = "(SELECT DISTINCT ON (review_id) * FROM restaurant_reviews)"
_RATED_SQL = f"(SELECT * FROM {_UNIQUE_SQL} WHERE rating BETWEEN 1 AND 5)"

RESTAURANT_LEADERBOARD_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_reviews DESC, restaurant_id)
              AS INTEGER) AS rank, restaurant_id, restaurant_name, avg_rating, n_reviews
  FROM (SELECT restaurant_id, min(restaurant_name) AS restaurant_name, avg(rating) AS avg_rating,
               count(*) AS n_reviews FROM {_RATED_SQL} GROUP BY restaurant_id
        HAVING count(*) >= 10))
WHERE rank <= 20
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT city, sentiment, count(*) AS n_reviews,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM {_UNIQUE_SQL} WHERE sentiment IS NOT NULL GROUP BY city, sentiment
"""

OUTCOME_RATE_BY_GROUP_SQL = f"""
WITH k AS {_RATED_SQL},
o AS (SELECT CAST(count(*) FILTER (WHERE rating <= 2) AS DOUBLE) / count(*) AS overall_rate FROM k)
SELECT city, count(*) AS n_reviews, count(*) FILTER (WHERE rating <= 2) AS n_poor,
       CAST(count(*) FILTER (WHERE rating <= 2) AS DOUBLE) / count(*) AS poor_rate,
       any_value(o.overall_rate) AS overall_rate,
       CAST(count(*) FILTER (WHERE rating <= 2) AS DOUBLE) / count(*) - any_value(o.overall_rate)
         AS rate_diff
FROM k, o GROUP BY city
"""

MEASURE_CORRELATION_SQL = f"""
WITH k AS (SELECT city, CAST(length(review_text) AS DOUBLE) AS x, CAST(rating AS DOUBLE) AS y
           FROM {_RATED_SQL} WHERE review_text IS NOT NULL),
g AS (SELECT city, count(*) AS n, var_samp(x) AS vx, var_samp(y) AS vy, covar_samp(x, y) AS cxy
      FROM k GROUP BY city)
SELECT city, n,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS pearson_r,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope
FROM g
"""


def build_review_insights(spark: SparkSession, reviews: DataFrame, root: str) -> DataFrame:
    """Write de-duplicated reviews, then the leaderboard and label shares built from them.

    Returns (table_name, row_count) for the three written tables.
    """
    from larder.operators.quality import union_all
    from larder.sources.storage import write_table

    write_table(unique_reviews(reviews), f"{root}/clean_reviews")
    clean = spark.read.parquet(f"{root}/clean_reviews")
    write_table(restaurant_leaderboard(clean), f"{root}/restaurant_leaderboard",
                sort_by=("rank",))
    write_table(sentiment_distribution(clean), f"{root}/sentiment_distribution",
                sort_by=("city", "sentiment"))
    names = ("clean_reviews", "restaurant_leaderboard", "sentiment_distribution")
    return union_all(spark.read.parquet(f"{root}/{n}").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(n).alias("table_name"), "row_count") for n in names)


def review_insights_build_from_tables(spark: SparkSession, base: str) -> DataFrame:
    from larder.session import new_run_folder

    return build_review_insights(spark, Tables(spark, base)["restaurant_reviews"],
                                 new_run_folder(spark, "reviews"))


REVIEW_INSIGHTS_BUILD_SQL = f"""
SELECT 'clean_reviews' AS table_name, count(*) AS row_count FROM {_UNIQUE_SQL}
UNION ALL SELECT 'restaurant_leaderboard', count(*) FROM ({RESTAURANT_LEADERBOARD_SQL})
UNION ALL SELECT 'sentiment_distribution', count(*) FROM ({SENTIMENT_DISTRIBUTION_SQL})
"""
