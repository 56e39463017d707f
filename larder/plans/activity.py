"""Visits of users to the shop, and how many customers are active over any range of days.

Distinct customers can't be added up over days. Each day therefore stores a
HyperLogLog sketch of its customers beside its exact number of orders. Sketches
of any days merge into the sketch of all their customers, so a new day is added
without reading the log of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import utc_date
from larder.operators.staging import stage, temporary_stages
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.storage import path_exists, write_partitions

PAUSE_MINUTES = 30
# Ranges of days, each ending with the reported one.
RANGES = (1, 7, 28)
# Registers of a sketch as a power of two: the error is about 1.04 / sqrt(2 ** SKETCH_BITS), here 1.6%.
SKETCH_BITS = 12


def user_sessions(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: a user's events of which each comes less than ``pause_minutes`` after the one before.

    Visits are first found inside each user's days, then those that go on over
    midnight are joined. The second step sees one row per visit and day, so a
    user with a large share of all events is spread over as many tasks as days.
    """
    pause = pause_minutes * 60_000_000
    moment = F.from_utc_timestamp(F.col("ts").cast("timestamp"), F.current_timezone()) if dict(events.dtypes)["ts"] == "timestamp_ntz" else F.col("ts")
    rows = events.where("ts is not null and user_id is not null").select(
        "user_id", F.unix_micros(moment).alias("at"), utc_date(moment).alias("day"), (F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought"))

    def visits(parts: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        """``parts`` with ``visit``, the number of the visit that they belong to, counted per ``keys``."""
        order = Window.partitionBy(*keys).orderBy(first, last)
        starts = F.coalesce(F.col(first) - F.lag(last).over(order) >= pause, F.lit(True)).cast("int")
        return parts.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    in_day = visits(rows, ["user_id", "day"], "at", "at").groupBy("user_id", "day", "visit").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n_events"), F.count_if("bought").alias("n_purchases"))
    whole = visits(in_day.drop("visit"), ["user_id"], "first", "last").groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("n_events").alias("n_events"), F.sum("n_purchases").alias("n_purchases"))
    return whole.drop("visit")


def summarise_days(checkouts: DataFrame) -> DataFrame:
    """Per UTC date: its distinct orders and a sketch of its customers, guests left out."""
    return checkouts.groupBy(utc_date("ordered_at").alias("activity_date")).agg(
        F.count_distinct("order_id").alias("orders"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("customers"))


def add_days(checkouts: DataFrame, path: str) -> None:
    """Store the summaries of the whole days in ``checkouts``, in place of those that the same days had.

    Summaries are stored by month. Only those of the months concerned are read
    and written again, never the log behind them.
    """
    spark = checkouts.sparkSession
    with temporary_stages():
        added = stage(summarise_days(checkouts).where("activity_date is not null").withColumn("month", F.trunc("activity_date", "month")), "days")
        if path_exists(spark, path):
            stored = spark.read.schema(added.schema).parquet(path).join(added.select("month").distinct(), "month", "left_semi")
            added = stage(stored.join(added, "activity_date", "left_anti").unionByName(added), "months")
        write_partitions(added.repartition("month"), path, "month")


def active_customers(days: DataFrame) -> DataFrame:
    """Orders and customers of each date, and customers of the ranges that end with it, from stored summaries."""
    bounds = days.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    calendar = bounds.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    ahead = days.select("orders", "customers", F.explode(F.sequence(F.lit(0), F.lit(max(RANGES) - 1))).alias("age"), "activity_date").withColumn(
        "activity_date", F.date_add("activity_date", F.col("age")))
    sums = ahead.groupBy("activity_date").agg(
        F.sum(F.when(F.col("age") == 0, F.col("orders"))).alias("orders"),
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).alias(f"active_{n}d") for n in RANGES))
    return calendar.join(sums, "activity_date", "left").fillna(0)


def rolling_active_customers_from_tables(spark: SparkSession, base: str) -> DataFrame:
    path = f"{new_run_folder(spark, 'activity')}/days"
    add_days(Tables(spark, base)["checkouts"], path)
    return active_customers(spark.read.parquet(path))


def user_sessions_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return user_sessions(Tables(spark, base)["events"])


USER_SESSIONS_SQL = """
WITH e AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM events
           WHERE ts IS NOT NULL AND user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS n_purchases
FROM v GROUP BY user_id, visit
"""
