"""Incremental cleaning of landed grocery order files.

Order extracts land as all-text CSV files in a folder over time. The stream
reads them with an explicit all-string schema, applies the clean-layer rules
(row by row, no state) and appends to the clean orders table. The Parquet
sink and the checkpoint together commit each file once, so stopping and
restarting between or during runs never loses or repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.grocery_clean import clean_orders
from larder.sources.landing import csv_text_reader, restore_empty_strings

ORDER_COLUMNS = ("order_id", "user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order")
CLEAN_ORDER_SCHEMA = ("order_id int, user_id int, eval_set string, order_number int, "
                      "order_dow_name string, order_dow int, order_hour_of_day int, "
                      "days_since_prior_order double")


def order_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    raw = csv_text_reader(spark.readStream, ORDER_COLUMNS).csv(landing_dir)
    return restore_empty_strings(raw, ORDER_COLUMNS)


def run_orders_stream(spark: SparkSession, landing_dir: str, clean_path: str,
                      checkpoint_dir: str) -> None:
    """Clean every landed file not yet committed and append it, then stop."""
    query = (clean_orders(order_file_stream(spark, landing_dir)).writeStream
             .format("parquet").option("path", clean_path)
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean_orders(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_ORDER_SCHEMA).parquet(clean_path)
