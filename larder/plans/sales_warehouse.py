"""The sales warehouse: a star of invoice lines, and which genres sell best in each country.

Customers, employees (suppliers), items (parts) and dates are written as
dimensions, then the invoice lines as a fact. Every key of the fact is tested
against its dimension. Keys without a match don't stop the job: such lines stay
in the report under no country or no genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.quality import ColumnTest, run_suite
from larder.plans.catalog import dim_date
from larder.plans.sales import FACT_SALES_SQL, fact_sales
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.layers import Layer
from larder.sources.storage import append_table, new_version, table_path

SOURCES = ("lineitem", "orders", "customer", "supplier", "part", "nation")
# Dimension, its key, and the key of the fact that refers to it.
KEYS = (("dim_customer", "customer_key"), ("dim_employee", "employee_key"), ("dim_item", "item_key"), ("dim_date", "date_key"))
KEY_TESTS = tuple(
    test for dimension, key in KEYS for test in (
        ColumnTest(dimension, key, "not_null", severity="warn"), ColumnTest(dimension, key, "unique", severity="warn"),
        ColumnTest("fact_sales", key, "not_null", severity="warn"),
        ColumnTest("fact_sales", key, "relationships", to_table=dimension, to_column=key, severity="warn")))


def sales_dimensions(source: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dimensions from the operational tables; a person's country is the name of their nation."""
    countries = source["nation"].select(F.col("n_nationkey").alias("nation"), F.col("n_name").alias("country"))
    customers = source["customer"].select(F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("customer_name"),
                                          F.col("c_mktsegment").alias("segment"), F.col("c_nationkey").alias("nation"))
    employees = source["supplier"].select(F.col("s_suppkey").alias("employee_key"), F.col("s_name").alias("employee_name"),
                                          F.col("s_nationkey").alias("nation"))
    return {
        "dim_customer": customers.join(countries, "nation", "left").drop("nation"),
        "dim_employee": employees.join(countries, "nation", "left").drop("nation"),
        "dim_item": source["part"].select(F.col("p_partkey").alias("item_key"), F.col("p_name").alias("item_name"),
                                          F.col("p_brand").alias("brand"), F.col("p_type").alias("genre")),
        "dim_date": dim_date(source["orders"].withColumn("o_orderdate", F.col("o_orderdate").cast("timestamp")), "o_orderdate"),
    }


def genres_by_country(fact: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Lines, revenue and rank of each genre in each country; no country and no genre are groups of their own.

    Lines are summed per customer country before the items are joined, so a
    best-selling item costs one row per country.
    """
    placed = fact.join(customers.select("customer_key", "country"), "customer_key", "left").groupBy("country", "item_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_amount").alias("amount"))
    sums = placed.join(items.select("item_key", "genre"), "item_key", "left").groupBy("country", "genre").agg(
        F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("revenue"))
    best = Window.partitionBy("country").orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("genre"))
    return sums.withColumn("genre_rank", F.row_number().over(best))


def build_sales_warehouse(spark: SparkSession, source: dict[str, DataFrame], root: str) -> DataFrame:
    """Write dimensions, fact, key tests and report below ``root``; returns the report."""
    layer, version = Layer(spark, root, "sales"), new_version()
    star = {name: layer.write(df, name, version) for name, df in sales_dimensions(source).items()}
    star["fact_sales"] = layer.write(fact_sales(source["lineitem"], source["orders"]), "fact_sales", version)
    append_table(run_suite(star, KEY_TESTS).withColumn("version", F.lit(version)), table_path(root, "tests", "sales"))
    report = layer.write(genres_by_country(star["fact_sales"], star["dim_customer"], star["dim_item"]), "genres_by_country", version)
    layer.publish(version)
    return report


def sales_warehouse_build_from_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return build_sales_warehouse(spark, {n: t[n] for n in SOURCES}, new_run_folder(spark, "sales-warehouse"))


GENRES_BY_COUNTRY_SQL = f"""
SELECT country, genre, lines, revenue,
       CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST, genre NULLS LAST) AS INTEGER) AS genre_rank
FROM (SELECT n_name AS country, p_type AS genre, count(*) AS lines, CAST(sum(line_amount) AS DECIMAL(28, 2)) AS revenue
      FROM ({FACT_SALES_SQL}) LEFT JOIN customer ON customer_key = c_custkey
      LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN part ON item_key = p_partkey
      GROUP BY ALL)
"""
