"""Incremental price jobs on Structured Streaming.

Landed poll files are read as a file stream with a fixed schema. Progress
lives in a checkpoint folder, so a stopped job resumes at the first file it
had not committed, and each file is processed once.

``apply_price_batch`` keeps a date-partitioned table of price points and a
date-partitioned table of daily bars up to date. For every micro-batch it

1. appends the batch to the raw table under a folder named by the batch id
   (a retried batch rewrites the same folder, so rows land exactly once);
2. merges the batch with the stored points of the dates it touches, keeping
   the latest version of each point, and stages the result;
3. replaces only those date partitions of the points table, then recomputes
   and replaces the bars of the same dates.

A late load touches old dates, so no row is ever dropped as late, and every
step is a latest-wins merge, so replaying a batch after a failure changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import utc_date
from larder.operators.staging import stage, temporary_stages
from larder.plans.prices import PRICE_COLUMNS, latest_points, ohlc_bars
from larder.sources.storage import path_exists

PRICE_SCHEMA = ("coin_id string, vs_currency string, price_ts timestamp, price double, "
                "market_cap double, total_volume double, load_id string, loaded_at timestamp")
POINT_SCHEMA = ("coin_id string, vs_currency string, price_ts timestamp, price double, "
                "market_cap double, total_volume double, load_id string, loaded_at timestamp, "
                "price_date date")
BAR_SCHEMA = ("coin_id string, vs_currency string, open double, high double, low double, "
              "close double, n_points bigint, bar_date date")


class PriceTables:
    """Folder layout of the price job under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw = f"{self.root}/raw/coin_prices"
        self.points = f"{self.root}/clean/price_points"
        self.bars = f"{self.root}/mart/ohlc_bars"


def price_file_stream(spark: SparkSession, landing_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PRICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _dynamic_overwrite(df: DataFrame, path: str, partition_col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def apply_price_batch(batch: DataFrame, batch_id: int, tables: PriceTables) -> None:
    """Land one micro-batch and refresh the points and bars of the dates it touches."""
    spark = batch.sparkSession
    batch.select(*PRICE_COLUMNS).write.mode("overwrite").parquet(f"{tables.raw}/batch={batch_id}")
    landed = spark.read.parquet(f"{tables.raw}/batch={batch_id}")
    incoming = landed.withColumn("price_date", utc_date("price_ts"))
    dates = incoming.select("price_date").distinct()
    if path_exists(spark, tables.points):
        stored = (spark.read.schema(POINT_SCHEMA).parquet(tables.points)
                  .join(dates, "price_date", "left_semi"))
        rows = stored.select(*PRICE_COLUMNS).unionByName(landed.select(*PRICE_COLUMNS))
    else:
        rows = landed.select(*PRICE_COLUMNS)
    merged = latest_points(rows).withColumn("price_date", utc_date("price_ts"))
    with temporary_stages():
        staged = stage(merged, "points")
        _dynamic_overwrite(staged, tables.points, "price_date")
        bars = ohlc_bars(staged.where(F.col("price").isNotNull()))
        # A date whose prices were all withdrawn gets a row without points, which replaces its old bars.
        empty = staged.groupBy(F.col("price_date").alias("bar_date")).agg(
            F.count("price").alias("n_points")).where(F.col("n_points") == 0)
        _dynamic_overwrite(bars.unionByName(empty, allowMissingColumns=True), tables.bars, "bar_date")


def run_price_refresh(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> PriceTables:
    """Process every landed file not yet committed, then stop (``availableNow``)."""
    tables = PriceTables(root)
    query = (price_file_stream(spark, landing_dir, max_files_per_trigger)
             .writeStream
             .foreachBatch(lambda df, batch_id: apply_price_batch(df, batch_id, tables))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return tables


def read_points(spark: SparkSession, tables: PriceTables) -> DataFrame:
    """The refreshed price table: one row per point from its latest load."""
    return (spark.read.schema(POINT_SCHEMA).parquet(tables.points)
            .select("coin_id", "vs_currency", "price_ts", "price", "market_cap", "total_volume",
                    "loaded_at"))


def read_bars(spark: SparkSession, tables: PriceTables) -> DataFrame:
    """The daily bars of every series; dates without any price have none."""
    return (spark.read.schema(BAR_SCHEMA).parquet(tables.bars).where(F.col("n_points") > 0)
            .select("coin_id", "vs_currency", "bar_date", "open", "high", "low", "close",
                    "n_points"))


# --------------------------------------------------------------------------
# Landing and de-duplication streams
# --------------------------------------------------------------------------

def run_price_landing(spark: SparkSession, landing_dir: str, raw_path: str,
                      checkpoint_dir: str) -> None:
    """Append each landed file's rows unchanged to the raw table, exactly once.

    The Parquet sink records committed files in its own log, so a restarted
    stream neither loses nor repeats a file.
    """
    query = (price_file_stream(spark, landing_dir).writeStream
             .format("parquet").option("path", raw_path)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def run_price_dedup(spark: SparkSession, landing_dir: str, out_path: str, checkpoint_dir: str,
                    delay: str = "6 hours") -> None:
    """Drop rows repeated by a load written twice, keeping state bounded.

    Files land in load-time order and a repeat carries the same load time, so
    a watermark on ``loaded_at`` lets the de-duplication state of a load be
    dropped once ``delay`` has passed, without ever dropping a first arrival.
    """
    keys = ["coin_id", "vs_currency", "price_ts", "load_id"]
    deduped = (price_file_stream(spark, landing_dir)
               .withWatermark("loaded_at", delay)
               .dropDuplicatesWithinWatermark(keys))
    query = (deduped.writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_stream_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRICE_SCHEMA).parquet(path)
