"""Market prices: latest price points, daily bars, trends and load reports.

A poll returns the latest few points of a coin's grid, so one point arrives
in several loads and later loads may revise it. The *points* of a series are
the latest version of each (coin, currency, timestamp), picked by
``latest_per_key`` with partial aggregation; everything else is built from
points. Dates and months are UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import utc_date, utc_month, utc_timestamp
from larder.operators.latest import latest_per_key
from larder.operators.quality import check_freshness
from larder.sources import Tables

SERIES = ("coin_id", "vs_currency")
POINT_KEY = ("coin_id", "vs_currency", "price_ts")
PRICE_COLUMNS = ("coin_id", "vs_currency", "price_ts", "price", "market_cap", "total_volume",
                 "load_id", "loaded_at")


def latest_points(prices: DataFrame) -> DataFrame:
    """One row per point from its latest load (greatest loaded_at, then load_id)."""
    return latest_per_key(prices, POINT_KEY, ("loaded_at", "load_id"),
                          ["price", "market_cap", "total_volume", "load_id", "loaded_at"])


def priced_points(prices: DataFrame) -> DataFrame:
    """Latest points that carry a price."""
    return latest_points(prices).where(F.col("price").isNotNull())


def ohlc_bars(points: DataFrame) -> DataFrame:
    """Daily open, high, low and close per series from priced points."""
    return (points.withColumn("bar_date", utc_date("price_ts"))
            .groupBy(*SERIES, "bar_date")
            .agg(F.min_by("price", "price_ts").alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", "price_ts").alias("close"),
                 F.count(F.lit(1)).alias("n_points")))


def moving_average(bars: DataFrame, n: int = 7) -> DataFrame:
    """Mean close of each bar and the up to n-1 bars before it in the series.

    The window partitions by series over daily bars, so a partition holds one
    row per day of one series, however many points fed it.
    """
    w = Window.partitionBy(*SERIES).orderBy("bar_date").rowsBetween(1 - n, 0)
    return bars.select(*SERIES, "bar_date", "close",
                       F.avg("close").over(w).alias(f"sma_{n}"),
                       F.count(F.lit(1)).over(w).cast("int").alias("n_bars"))


def price_gaps(prices: DataFrame) -> DataFrame:
    """Runs of UTC hours in which a series has no price point although it has earlier and later ones.

    Points are reduced to distinct hours first, so the window over a series
    holds a row per hour, however many points and repeated loads there are.
    """
    hour = F.floor(F.unix_seconds("price_ts") / 3600)
    hours = prices.where(F.col("price_ts").isNotNull()).select(*SERIES, hour.alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy(*SERIES).orderBy("hour"))
    return (hours.withColumn("next", following).where(F.col("next") > F.col("hour") + 1)
            .select(*SERIES, F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("gap_start"),
                    F.timestamp_seconds((F.col("next") - 1) * 3600).alias("gap_end"),
                    (F.col("next") - F.col("hour") - 1).alias("missing_hours")))


def price_series_gaps_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Hours of every coin series that no poll has covered yet."""
    return price_gaps(Tables(spark, base)["coin_prices"])


def period_trend(points: DataFrame) -> DataFrame:
    """Monthly mean price per series and its change from the previous observed month."""
    monthly = (points.withColumn("month", utc_month("price_ts"))
               .groupBy(*SERIES, "month").agg(F.avg("price").alias("mean_price")))
    w = Window.partitionBy(*SERIES).orderBy("month")
    prev = F.lag("mean_price").over(w)
    return (monthly.withColumn("prev_mean", prev)
            .select(*SERIES, "month", "mean_price", "prev_mean",
                    (F.col("mean_price") - F.col("prev_mean")).alias("change"),
                    F.try_divide(F.col("mean_price") - F.col("prev_mean"),
                                 F.col("prev_mean")).alias("pct_change")))


def late_load_report(prices: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Per load: rows, rows later than the limit, and the worst such delay."""
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros("price_ts")) / 1_000_000)
    late = delay > F.lit(limit_seconds)
    return (prices.groupBy("load_id")
            .agg(F.min("coin_id").alias("coin_id"), F.min("vs_currency").alias("vs_currency"),
                 F.min("loaded_at").alias("loaded_at"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(late).alias("n_late"),
                 F.max(F.when(late, delay)).cast("bigint").alias("max_delay_seconds")))


def series_freshness(prices: DataFrame, as_of: str = "2025-01-01 00:00:00",
                     max_age_hours: int = 48) -> DataFrame:
    """Age of the newest point of each series against a limit."""
    return check_freshness(prices, SERIES, "price_ts", utc_timestamp(as_of), max_age_hours * 3600)


def ohlc_bars_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return ohlc_bars(priced_points(Tables(spark, base)["coin_prices"]))


def moving_average_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return moving_average(ohlc_bars_from_tables(spark, base))


def period_trend_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return period_trend(priced_points(Tables(spark, base)["coin_prices"]))


def late_load_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return late_load_report(Tables(spark, base)["coin_prices"])


def check_freshness_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return series_freshness(Tables(spark, base)["coin_prices"])


# --------------------------------------------------------------------------
# DuckDB statements (session zone UTC)
# --------------------------------------------------------------------------

POINTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY coin_id, vs_currency, price_ts
                               ORDER BY loaded_at DESC, load_id DESC) AS rn
  FROM coin_prices) WHERE rn = 1 AND price IS NOT NULL
"""

OHLC_BARS_SQL = f"""
SELECT coin_id, vs_currency, CAST(price_ts AS DATE) AS bar_date,
       arg_min(price, price_ts) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, price_ts) AS close, count(*) AS n_points
FROM ({POINTS_SQL}) GROUP BY ALL
"""

MOVING_AVERAGE_SQL = f"""
SELECT coin_id, vs_currency, bar_date, close,
       avg(close) OVER w AS sma_7, CAST(count(*) OVER w AS INTEGER) AS n_bars
FROM ({OHLC_BARS_SQL})
WINDOW w AS (PARTITION BY coin_id, vs_currency ORDER BY bar_date
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

PERIOD_TREND_SQL = f"""
WITH m AS (SELECT coin_id, vs_currency, CAST(date_trunc('month', price_ts) AS DATE) AS month,
                  avg(price) AS mean_price FROM ({POINTS_SQL}) GROUP BY ALL),
l AS (SELECT *, lag(mean_price) OVER (PARTITION BY coin_id, vs_currency ORDER BY month)
                  AS prev_mean FROM m)
SELECT coin_id, vs_currency, month, mean_price, prev_mean, mean_price - prev_mean AS change,
       (mean_price - prev_mean) / nullif(prev_mean, 0) AS pct_change
FROM l
"""

LATE_LOAD_REPORT_SQL = """
WITH d AS (SELECT *, CAST(floor((epoch_us(loaded_at) - epoch_us(price_ts)) / 1000000) AS BIGINT)
                       AS delay FROM coin_prices)
SELECT load_id, min(coin_id) AS coin_id, min(vs_currency) AS vs_currency,
       min(loaded_at) AS loaded_at, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 7200) AS n_late,
       max(delay) FILTER (WHERE delay > 7200) AS max_delay_seconds
FROM d GROUP BY load_id
"""

CHECK_FRESHNESS_SQL = """
SELECT coin_id, vs_currency, max(price_ts) AS newest_ts,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(price_ts)))
                  / 1000000) AS BIGINT) AS age_seconds,
       floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(max(price_ts))) / 1000000)
         <= 48 * 3600 AS is_fresh
FROM coin_prices GROUP BY coin_id, vs_currency
"""

PRICE_SERIES_GAPS_SQL = """
WITH h AS (SELECT DISTINCT coin_id, vs_currency, date_trunc('hour', price_ts) AS hour FROM coin_prices
           WHERE price_ts IS NOT NULL),
n AS (SELECT *, lead(hour) OVER (PARTITION BY coin_id, vs_currency ORDER BY hour) AS next FROM h)
SELECT coin_id, vs_currency, hour + INTERVAL 1 HOUR AS gap_start, next - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour, next) - 1 AS missing_hours
FROM n WHERE date_diff('hour', hour, next) > 1
"""
