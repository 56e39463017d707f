"""Matching orders with the shop's checkout log while both arrive.

Each side is a stream of files whose rows carry the time of their arrival. An
order is matched as soon as both sides have it. One that is still alone when
``PATIENCE`` has passed is reported as missing its counterpart. Both streams
have a watermark, so nothing is remembered for longer than that: repeated rows
are dropped and waiting rows kept only until their time is over.

A row without an order id matches nothing and isn't reported. It may be sent to
move a stream's clock on while no orders arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATIENCE = "48 hours"
ARRIVED_ORDER = "order_id bigint, arrived_at timestamp"
ARRIVED_CHECKOUT = "order_id bigint, ordered_at timestamp, arrived_at timestamp"
MATCHED = "order_id bigint, status string, ordered_at timestamp"


def match_orders(orders: DataFrame, checkouts: DataFrame, patience: str = PATIENCE) -> DataFrame:
    """Each order id of either stream once: order_id, status ('matched', 'no checkout', 'no order') and ordered_at."""
    left = orders.select(F.col("order_id").alias("ordered"), F.col("arrived_at").alias("order_arrived")).withWatermark(
        "order_arrived", patience).dropDuplicatesWithinWatermark(["ordered"])
    right = checkouts.select(F.col("order_id").alias("paid"), "ordered_at", F.col("arrived_at").alias("checkout_arrived")).withWatermark(
        "checkout_arrived", patience).dropDuplicatesWithinWatermark(["paid"])
    near = F.expr(f"ordered = paid AND checkout_arrived >= order_arrived - interval {patience} AND checkout_arrived <= order_arrived + interval {patience}")
    status = F.when(F.col("ordered").isNull(), "no order").when(F.col("paid").isNull(), "no checkout").otherwise("matched")
    return left.join(right, near, "full").select(F.coalesce("ordered", "paid").alias("order_id"), status.alias("status"), "ordered_at").where(
        F.col("order_id").isNotNull())


def run_order_matching(spark: SparkSession, orders_dir: str, checkouts_dir: str, out_path: str, checkpoint_dir: str) -> None:
    """Match what has arrived since the last run and append the results, then stop."""
    streams = [spark.readStream.schema(schema).parquet(folder) for schema, folder in ((ARRIVED_ORDER, orders_dir), (ARRIVED_CHECKOUT, checkouts_dir))]
    query = (match_orders(*streams).writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint_dir)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def read_matches(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(MATCHED).parquet(out_path)
