"""Clean layer of the grocery warehouse.

Raw grocery tables hold text as the loader landed it. The clean models type
it: ids of the small lists and order lines are contracted integers (strict
casts, so malformed text stops the job), while the orders extract is known to
be dirty and is parsed leniently. All models here are narrow transformations
(no shuffle) except the three ``distinct`` / grouping models at the end.

Each model has a DuckDB statement beside it, written independently from the
same definition, which the tests use to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import (
    is_blank,
    lenient_decimal,
    lenient_int,
    strict_int,
    trim_lower,
    trim_spaces,
    weekday_name,
)
from larder.sources import Tables

EVAL_SETS = ("prior", "train", "test")
# Gap text meaning "no previous order" (compared trimmed and lower-cased).
GAP_SENTINELS = ("nan", "null", "")


# --------------------------------------------------------------------------
# Models over DataFrames
# --------------------------------------------------------------------------

def clean_aisles(raw: DataFrame) -> DataFrame:
    """Typed aisle list; rows missing an id or a name are dropped, names kept as landed."""
    return (raw.where(F.col("aisle_id").isNotNull() & F.col("aisle").isNotNull())
            .select(strict_int("aisle_id", "aisles.aisle_id").alias("aisle_id"),
                    F.col("aisle")))


def clean_departments(raw: DataFrame) -> DataFrame:
    """Typed department list with names trimmed and lower-cased."""
    return (raw.where(F.col("department_id").isNotNull() & F.col("department").isNotNull())
            .select(strict_int("department_id", "departments.department_id").alias("department_id"),
                    trim_lower("department").alias("department")))


def clean_products(raw: DataFrame) -> DataFrame:
    """Typed products with a non-blank name, trimmed and lower-cased; ids may dangle."""
    return (raw.where(F.col("product_id").isNotNull() & ~is_blank("product_name"))
            .select(strict_int("product_id", "products.product_id").alias("product_id"),
                    trim_lower("product_name").alias("product_name"),
                    strict_int("aisle_id", "products.aisle_id").alias("aisle_id"),
                    strict_int("department_id", "products.department_id").alias("department_id")))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Leniently parsed orders with a known set; out-of-range values and repeats stay.

    Text is parsed once in a first projection; the weekday name and the gap
    rules then read the typed columns, so no value is parsed twice.
    """
    gap_text = trim_spaces("days_since_prior_order")
    typed = raw.select(
        lenient_int("order_id").alias("order_id"),
        lenient_int("user_id").alias("user_id"),
        trim_lower("eval_set").alias("eval_set"),
        lenient_int("order_number").alias("order_number"),
        lenient_int("order_dow").alias("order_dow"),
        lenient_int("order_hour_of_day").alias("order_hour_of_day"),
        F.lower(gap_text).isin(*GAP_SENTINELS).alias("_gap_sentinel"),
        lenient_decimal("days_since_prior_order").alias("_gap"),
    )
    gap = (F.when(F.col("_gap_sentinel") | (F.col("_gap") == 0), F.lit(None).cast("double"))
           .otherwise(F.col("_gap")))
    return (typed.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("eval_set").isin(*EVAL_SETS))
            .select("order_id", "user_id", "eval_set", "order_number",
                    weekday_name("order_dow").alias("order_dow_name"), "order_dow",
                    "order_hour_of_day", gap.alias("days_since_prior_order")))


def clean_order_lines(raw: DataFrame, table: str = "order_products") -> DataFrame:
    """Typed order lines with both ids present; out-of-domain flags and positions stay."""
    return (raw.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select(*[strict_int(c, f"{table}.{c}").alias(c)
                      for c in ("order_id", "product_id", "add_to_cart_order", "reordered")]))


def aisle_department_map(products: DataFrame) -> DataFrame:
    """Distinct (aisle, department) pairs of clean products, NULL counting as a value."""
    return products.select("aisle_id", "department_id").distinct()


def order_details(orders: DataFrame) -> DataFrame:
    """Clean orders narrowed to the columns the marts use; no deduplication."""
    return orders.select("order_id", "user_id", "eval_set", "order_dow",
                         "order_hour_of_day", "days_since_prior_order")


def order_sequence(orders: DataFrame) -> DataFrame:
    """Each user's orders with their sequence number, once each."""
    return orders.select("user_id", "order_id", "order_number").distinct()


def product_details(products: DataFrame) -> DataFrame:
    """Products without the department, which depends on the aisle."""
    return products.select("product_id", "product_name", "aisle_id")


def aisle_department_conflicts(products: DataFrame) -> DataFrame:
    """Aisles whose products name more than one department (a broken dependency)."""
    return (products.groupBy("aisle_id")
            .agg(F.count_distinct("department_id").alias("dept_count"))
            .where(F.col("dept_count") > 1))


# --------------------------------------------------------------------------
# The same models read from a folder of raw tables
# --------------------------------------------------------------------------

class CleanLayer:
    """The clean models over the raw grocery tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.raw = Tables(spark, base)

    def aisles(self) -> DataFrame:
        return clean_aisles(self.raw["aisles"])

    def departments(self) -> DataFrame:
        return clean_departments(self.raw["departments"])

    def products(self) -> DataFrame:
        return clean_products(self.raw["products"])

    def orders(self) -> DataFrame:
        return clean_orders(self.raw["grocery_orders"])

    def prior_lines(self) -> DataFrame:
        return clean_order_lines(self.raw["order_products_prior"], "order_products_prior")

    def train_lines(self) -> DataFrame:
        return clean_order_lines(self.raw["order_products_train"], "order_products_train")

    def lines(self) -> DataFrame:
        """Prior plus train lines, all rows kept."""
        return self.prior_lines().unionByName(self.train_lines())

    def order_details(self) -> DataFrame:
        return order_details(self.orders())


def clean_aisles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).aisles()


def clean_departments_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).departments()


def clean_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).products()


def clean_orders_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).orders()


def clean_order_products_prior_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).prior_lines()


def clean_order_products_train_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).train_lines()


def aisle_department_map_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return aisle_department_map(CleanLayer(spark, base).products())


def order_details_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return CleanLayer(spark, base).order_details()


def order_sequence_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return order_sequence(CleanLayer(spark, base).orders())


def product_details_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return product_details(CleanLayer(spark, base).products())


def aisle_department_conflicts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return aisle_department_conflicts(CleanLayer(spark, base).products())


# --------------------------------------------------------------------------
# DuckDB statements over the raw tables, registered as views by name
# --------------------------------------------------------------------------

def _sql_trim(c: str) -> str:
    return f"trim({c}, ' ')"


def _sql_lenient_int(c: str) -> str:
    t = _sql_trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def _sql_strict_int(c: str) -> str:
    return f"CAST({_sql_trim(c)} AS INTEGER)"


CLEAN_AISLES_SQL = f"""
SELECT {_sql_strict_int('aisle_id')} AS aisle_id, aisle
FROM aisles WHERE aisle_id IS NOT NULL AND aisle IS NOT NULL
"""

CLEAN_DEPARTMENTS_SQL = f"""
SELECT {_sql_strict_int('department_id')} AS department_id, lower({_sql_trim('department')}) AS department
FROM departments WHERE department_id IS NOT NULL AND department IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT {_sql_strict_int('product_id')} AS product_id,
       lower({_sql_trim('product_name')}) AS product_name,
       {_sql_strict_int('aisle_id')} AS aisle_id,
       {_sql_strict_int('department_id')} AS department_id
FROM products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND {_sql_trim('product_name')} <> ''
"""

_GAP_TEXT = _sql_trim("days_since_prior_order")
_GAP_VALUE = (f"(CASE WHEN regexp_full_match({_GAP_TEXT}, '[+-]?[0-9]+(\\.[0-9]+)?') "
              f"THEN TRY_CAST({_GAP_TEXT} AS DOUBLE) END)")

CLEAN_ORDERS_SQL = f"""
SELECT * FROM (
  SELECT {_sql_lenient_int('order_id')} AS order_id,
         {_sql_lenient_int('user_id')} AS user_id,
         lower({_sql_trim('eval_set')}) AS eval_set,
         {_sql_lenient_int('order_number')} AS order_number,
         CASE {_sql_lenient_int('order_dow')}
           WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
           WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
           WHEN 6 THEN 'Saturday' END AS order_dow_name,
         {_sql_lenient_int('order_dow')} AS order_dow,
         {_sql_lenient_int('order_hour_of_day')} AS order_hour_of_day,
         CASE WHEN lower({_GAP_TEXT}) IN ('nan', 'null', '') THEN NULL
              WHEN {_GAP_VALUE} = 0 THEN NULL
              ELSE {_GAP_VALUE} END AS days_since_prior_order
  FROM grocery_orders
) WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND eval_set IN ('prior', 'train', 'test')
"""

_LINES_SQL = """
SELECT {oid} AS order_id, {pid} AS product_id, {pos} AS add_to_cart_order, {flag} AS reordered
FROM {table} WHERE order_id IS NOT NULL AND product_id IS NOT NULL
"""

CLEAN_ORDER_PRODUCTS_PRIOR_SQL = _LINES_SQL.format(
    oid=_sql_strict_int("order_id"), pid=_sql_strict_int("product_id"),
    pos=_sql_strict_int("add_to_cart_order"), flag=_sql_strict_int("reordered"),
    table="order_products_prior")

CLEAN_ORDER_PRODUCTS_TRAIN_SQL = _LINES_SQL.format(
    oid=_sql_strict_int("order_id"), pid=_sql_strict_int("product_id"),
    pos=_sql_strict_int("add_to_cart_order"), flag=_sql_strict_int("reordered"),
    table="order_products_train")

AISLE_DEPARTMENT_MAP_SQL = f"""
SELECT DISTINCT aisle_id, department_id FROM ({CLEAN_PRODUCTS_SQL})
"""

ORDER_DETAILS_SQL = f"""
SELECT order_id, user_id, eval_set, order_dow, order_hour_of_day, days_since_prior_order
FROM ({CLEAN_ORDERS_SQL})
"""

ORDER_SEQUENCE_SQL = f"""
SELECT DISTINCT user_id, order_id, order_number FROM ({CLEAN_ORDERS_SQL})
"""

PRODUCT_DETAILS_SQL = f"""
SELECT product_id, product_name, aisle_id FROM ({CLEAN_PRODUCTS_SQL})
"""

AISLE_DEPARTMENT_CONFLICTS_SQL = f"""
SELECT aisle_id, count(DISTINCT department_id) AS dept_count
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY aisle_id HAVING count(DISTINCT department_id) > 1
"""
