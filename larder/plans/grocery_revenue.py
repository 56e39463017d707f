"""Grocery sales at the catalogue price in force when they were ordered, and revenue per month and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import utc_month
from larder.operators.intervals import join_valid_version
from larder.operators.staging import stage
from larder.plans.catalog import PRODUCT_HISTORY_SCD2_SQL, product_history
from larder.plans.grocery_clean import CLEAN_ORDER_PRODUCTS_PRIOR_SQL, CLEAN_ORDER_PRODUCTS_TRAIN_SQL, clean_order_lines
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.storage import write_table


def fact_priced_sales(lines: DataFrame, checkouts: DataFrame, history: DataFrame) -> DataFrame:
    """One row per product of an order, with its time and the department, price and start of the version then valid."""
    placed = checkouts.select("order_id", "ordered_at").distinct()
    # One row per order is shuffled, once: the join finds it in place if both ids have one type. A set leaves out NULL, a struct keeps it.
    line_id, placed_id = (df.schema["order_id"].dataType for df in (lines, placed))
    orders = lines.groupBy(F.col("order_id").cast(placed_id).alias("order_id")).agg(F.collect_set(F.struct("product_id")).alias("products"))
    sales = stage(orders.join(placed, "order_id", "left").select(F.col("order_id").cast(line_id), F.inline("products"), "ordered_at"), "sales")
    return join_valid_version(sales, history.withColumn("version_from", F.col("valid_from")), "product_id", "ordered_at",
                              ("department_id", "unit_price", "version_from"))


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Sales, priced sales and exact revenue per UTC month and department, NULL being a group of its own."""
    return sales.groupBy(utc_month("ordered_at").alias("month"), "department_id").agg(
        F.count(F.lit(1)).alias("sales"), F.count("unit_price").alias("priced_sales"),
        F.sum("unit_price").cast("decimal(20,2)").alias("revenue"))


def build_grocery_revenue(spark: SparkSession, lines: DataFrame, checkouts: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Write the sales fact below ``root`` and report on it as written."""
    write_table(fact_priced_sales(lines, checkouts, stage(product_history(changes), "history")), f"{root}/fact_priced_sales")
    return revenue_by_month(spark.read.parquet(f"{root}/fact_priced_sales"))


def grocery_revenue_build_from_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    lines = [clean_order_lines(t[name], name) for name in ("order_products_prior", "order_products_train")]
    return build_grocery_revenue(spark, lines[0].unionByName(lines[1]), t["checkouts"], t["product_changes"], new_run_folder(spark, "revenue"))


REVENUE_BY_MONTH_SQL = f"""
WITH sales AS (SELECT order_id, product_id FROM ({CLEAN_ORDER_PRODUCTS_PRIOR_SQL})
               UNION SELECT order_id, product_id FROM ({CLEAN_ORDER_PRODUCTS_TRAIN_SQL})),
history AS ({PRODUCT_HISTORY_SCD2_SQL})
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, h.department_id, count(*) AS sales, count(unit_price) AS priced_sales,
       CAST(sum(unit_price) AS DECIMAL(20, 2)) AS revenue
FROM sales s LEFT JOIN (SELECT DISTINCT order_id, ordered_at FROM checkouts) c ON s.order_id = c.order_id
LEFT JOIN history h ON h.product_id = s.product_id AND valid_from <= ordered_at AND (valid_to IS NULL OR ordered_at < valid_to)
GROUP BY ALL
"""
