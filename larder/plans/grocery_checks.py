"""Declared tests and threshold checks of the grocery warehouse.

Each check returns the violating rows or values (empty means pass) or a small
verdict table. The declared-test suite evaluates every column test of the
clean and mart layers and gates publication on the error-severity ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lenient_int, trim_spaces
from larder.functions.parsing import DECIMAL_SHAPE
from larder.operators import quality as q
from larder.operators.dependencies import minimal_dependencies
from larder.operators.quality import ColumnTest, ThresholdRule
from larder.operators.staging import stage
from larder.plans import grocery_clean as gc
from larder.plans.grocery_clean import CleanLayer
from larder.plans.grocery_marts import MART_CTES_SQL, Marts
from larder.sources import Tables

# --------------------------------------------------------------------------
# Single checks over the warehouse
# --------------------------------------------------------------------------


def column_dependencies(tables: dict[str, DataFrame]) -> DataFrame:
    """The minimal rules "these columns determine that one" of each table, tolerating 1% dirty rows."""
    return q.union_all(minimal_dependencies(df).select(F.lit(name).alias("table_name"), "determinant", "dependent", "violations")
                       for name, df in tables.items())


def column_dependencies_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """How the clean products and orders could be normalised."""
    clean = CleanLayer(spark, base)
    return column_dependencies({"clean_products": clean.products(), "clean_orders": clean.orders()})


def check_not_null_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Line-fact rows whose product key is NULL (unknown products)."""
    return q.check_not_null(Marts(spark, base).fact_order_products(), "product_id")


def check_unique_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Product ids repeated in the product dimension."""
    return q.check_unique(Marts(spark, base).dim_products(), "product_id")


def check_accepted_values_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Reorder flags of the line fact other than 0 and 1."""
    return q.check_accepted_values(Marts(spark, base).fact_order_products(), "reordered", (0, 1))


def check_relationships_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Line product ids with no product-dimension row."""
    m = Marts(spark, base)
    return q.check_relationships(m.clean.lines(), "product_id", m.dim_products(), "product_id")


def check_accepted_range_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Clean orders whose hour of day lies outside 0..23."""
    return q.check_accepted_range(CleanLayer(spark, base).orders(), "order_hour_of_day", 0, 23)


def check_row_count_from_tables(spark: SparkSession, base: str,
                                tolerance: float = 0.01) -> DataFrame:
    """Share of order rows lost between raw and clean, against a tolerance."""
    raw = Tables(spark, base)["grocery_orders"]
    return q.check_row_count(raw, gc.clean_orders(raw), tolerance)


# Expected text shapes of the raw order columns (full match, untrimmed).
ORDER_TEXT_RULES = (
    ThresholdRule("order_id", r"^[0-9]+\z"),
    ThresholdRule("user_id", r"^[0-9]+\z"),
    ThresholdRule("eval_set", r"^(prior|train|test)\z"),
    ThresholdRule("order_number", r"^[0-9]+\z"),
    ThresholdRule("order_dow", r"^[0-6]\z"),
    ThresholdRule("order_hour_of_day", r"^([01][0-9]|2[0-3])\z"),
    ThresholdRule("days_since_prior_order", r"^([0-9]+\.[0-9]+|nan)\z"),
)


def check_thresholds_from_tables(spark: SparkSession, base: str,
                                 threshold: float = 0.01) -> DataFrame:
    """Null and pattern-mismatch shares of the raw order columns."""
    return q.check_thresholds(Tables(spark, base)["grocery_orders"], ORDER_TEXT_RULES, threshold)


# Contracted types of the raw grocery columns.
CONTRACTED_TYPES = {
    "departments": {"department_id": "int", "department": "string"},
    "aisles": {"aisle_id": "int", "aisle": "string"},
    "products": {"product_id": "int", "product_name": "string", "aisle_id": "int",
                 "department_id": "int"},
    "grocery_orders": {"order_id": "int", "user_id": "int", "eval_set": "string",
                       "order_number": "int", "order_dow": "int", "order_hour_of_day": "int",
                       "days_since_prior_order": "double"},
    "order_products_prior": {"order_id": "int", "product_id": "int", "add_to_cart_order": "int",
                             "reordered": "int"},
    "order_products_train": {"order_id": "int", "product_id": "int", "add_to_cart_order": "int",
                             "reordered": "int"},
}


def cast_failures(df: DataFrame, table: str, types: dict[str, str]) -> DataFrame:
    """Per column, non-NULL values that do not parse as the contracted type."""
    aggs, entries = [], []
    for i, (column, kind) in enumerate(types.items()):
        c = F.col(column)
        if kind == "int":
            bad = c.isNotNull() & lenient_int(c).isNull()
        elif kind == "double":
            bad = c.isNotNull() & ~trim_spaces(c).rlike(DECIMAL_SHAPE)
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"f{i}"))
        entries.append(F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                F.lit(kind).alias("target_type"),
                                F.col(f"f{i}").cast("bigint").alias("failures")))
    return df.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def check_cast_validity_from_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return q.union_all(cast_failures(t[name], name, types)
                       for name, types in CONTRACTED_TYPES.items())


# --------------------------------------------------------------------------
# The declared test suite
# --------------------------------------------------------------------------

_HOURS = tuple(range(24))
_WEEKDAYS = tuple(range(7))
_DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
_SEGMENTS = ("high frequency", "medium frequency", "regular", "low frequency")
_TIERS = ("very loyal", "loyal", "moderate", "exploratory")

# Column tests of the clean layer. Repeated landed rows and out-of-range
# weekdays and hours are kept by design, so those tests only warn.
CLEAN_TESTS = (
    ColumnTest("clean_orders", "order_id", "not_null"),
    ColumnTest("clean_orders", "order_id", "unique", severity="warn"),
    ColumnTest("clean_orders", "user_id", "not_null"),
    ColumnTest("clean_orders", "eval_set", "accepted_values", ("prior", "train", "test")),
    ColumnTest("clean_orders", "order_dow", "accepted_values", _WEEKDAYS, severity="warn"),
    ColumnTest("clean_orders", "order_dow_name", "accepted_values", _DAY_NAMES),
    ColumnTest("clean_orders", "order_hour_of_day", "accepted_values", _HOURS, severity="warn"),
    ColumnTest("clean_products", "product_id", "not_null"),
    ColumnTest("clean_products", "product_id", "unique", severity="warn"),
    ColumnTest("clean_aisles", "aisle_id", "not_null"),
    ColumnTest("clean_aisles", "aisle_id", "unique", severity="warn"),
    ColumnTest("clean_departments", "department_id", "not_null"),
    ColumnTest("clean_departments", "department_id", "unique", severity="warn"),
    ColumnTest("clean_order_products_prior", "order_id", "not_null"),
    ColumnTest("clean_order_products_prior", "product_id", "not_null"),
    ColumnTest("clean_order_products_train", "order_id", "not_null"),
)

# Column tests of the marts. Keys read from a dimension are NULL for unknown
# members, and dimensions inherit repeated source keys, so those tests warn.
MART_TESTS = (
    ColumnTest("fact_orders", "order_id", "not_null"),
    ColumnTest("fact_orders", "order_id", "unique", severity="warn"),
    ColumnTest("fact_orders", "user_id", "not_null", severity="warn"),
    ColumnTest("fact_orders", "user_id", "relationships", to_table="dim_users", to_column="user_id"),
    ColumnTest("fact_orders", "time_id", "not_null", severity="warn"),
    ColumnTest("fact_orders", "time_id", "relationships", to_table="dim_time", to_column="time_id"),
    ColumnTest("fact_order_products", "order_id", "not_null"),
    ColumnTest("fact_order_products", "order_id", "relationships", to_table="fact_orders",
               to_column="order_id", severity="warn"),
    ColumnTest("fact_order_products", "product_id", "not_null", severity="warn"),
    ColumnTest("fact_order_products", "product_id", "relationships", to_table="dim_products",
               to_column="product_id"),
    ColumnTest("dim_users", "user_id", "not_null"),
    ColumnTest("dim_users", "user_id", "unique"),
    ColumnTest("dim_users", "customer_segment", "not_null"),
    ColumnTest("dim_users", "customer_segment", "accepted_values", _SEGMENTS),
    ColumnTest("dim_users", "loyalty_tier", "not_null"),
    ColumnTest("dim_users", "loyalty_tier", "accepted_values", _TIERS),
    ColumnTest("dim_products", "product_id", "not_null"),
    ColumnTest("dim_products", "product_id", "unique", severity="warn"),
    ColumnTest("dim_products", "aisle_id", "not_null", severity="warn"),
    ColumnTest("dim_products", "aisle_id", "relationships", to_table="dim_aisles",
               to_column="aisle_id", severity="warn"),
    ColumnTest("dim_products", "department_id", "not_null", severity="warn"),
    ColumnTest("dim_products", "department_id", "relationships", to_table="dim_departments",
               to_column="department_id", severity="warn"),
    ColumnTest("dim_aisles", "aisle_id", "not_null"),
    ColumnTest("dim_aisles", "aisle_id", "unique", severity="warn"),
    ColumnTest("dim_departments", "department_id", "not_null"),
    ColumnTest("dim_departments", "department_id", "unique", severity="warn"),
    ColumnTest("dim_time", "time_id", "not_null"),
    ColumnTest("dim_time", "time_id", "unique"),
    ColumnTest("dim_time", "order_hour_of_day", "not_null", severity="warn"),
    ColumnTest("dim_time", "order_dow", "not_null"),
)


def clean_frames(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = CleanLayer(spark, base)
    return {"clean_orders": c.orders(), "clean_products": c.products(),
            "clean_aisles": c.aisles(), "clean_departments": c.departments(),
            "clean_order_products_prior": c.prior_lines(),
            "clean_order_products_train": c.train_lines()}


def grocery_test_suite_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every declared column test of the clean and mart layers with its verdict."""
    from larder.plans.grocery_audit import mart_frames

    # Several tests read each mart, so the marts are computed once and stored.
    marts = {name: stage(df) for name, df in mart_frames(spark, base).items()}
    return q.run_suite(clean_frames(spark, base), CLEAN_TESTS).unionByName(q.run_suite(marts, MART_TESTS))


def grocery_clean_test_results_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The declared tests of the clean layer with failures and severity, for a dashboard."""
    results = q.run_suite(clean_frames(spark, base), CLEAN_TESTS)
    return results.select("table_name", "column_name", "test", "failures", "severity")


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = f"WITH {MART_CTES_SQL} SELECT * FROM fact_order_products WHERE product_id IS NULL"
CHECK_UNIQUE_SQL = (f"WITH {MART_CTES_SQL} SELECT product_id AS unique_field, count(*) AS n_records "
                    "FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id "
                    "HAVING count(*) > 1")
CHECK_ACCEPTED_VALUES_SQL = (f"WITH {MART_CTES_SQL} SELECT reordered AS value_field, "
                             "count(*) AS n_records FROM fact_order_products "
                             "WHERE reordered NOT IN (0, 1) GROUP BY reordered")
CHECK_RELATIONSHIPS_SQL = (f"WITH {MART_CTES_SQL} SELECT l.product_id AS from_field FROM "
                           "(SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines) l "
                           "WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM "
                           "dim_products d WHERE d.product_id = l.product_id)")
CHECK_ACCEPTED_RANGE_SQL = (f"SELECT * FROM ({gc.CLEAN_ORDERS_SQL}) "
                            "WHERE order_hour_of_day < 0 OR order_hour_of_day > 23")
CHECK_ROW_COUNT_SQL = f"""
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS difference,
       CAST(r.n - c.n AS DOUBLE) / nullif(r.n, 0) AS diff_ratio,
       CASE WHEN r.n = 0 OR abs(CAST(r.n - c.n AS DOUBLE) / r.n) <= 0.01 THEN 'PASS'
            ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n FROM grocery_orders) r,
     (SELECT count(*) AS n FROM ({gc.CLEAN_ORDERS_SQL})) c
"""


def _threshold_sql() -> str:
    parts = []
    for r in ORDER_TEXT_RULES:
        c = r.column
        present = f"({c} IS NOT NULL AND {c} <> '')"
        null_ratio = f"CAST(count(*) FILTER (WHERE NOT {present}) AS DOUBLE) / nullif(count(*), 0)"
        mismatch = (f"CAST(count(*) FILTER (WHERE {present} AND NOT regexp_matches({c}, "
                    f"'{r.pattern}')) AS DOUBLE) / nullif(count(*) FILTER (WHERE {present}), 0)")
        for rule, expr in (("null_ratio", null_ratio), ("pattern_mismatch", mismatch)):
            parts.append(f"SELECT '{c}' AS column_name, '{rule}' AS rule, {expr} AS observed "
                         "FROM grocery_orders")
    body = " UNION ALL ".join(parts)
    return (f"SELECT column_name, rule, observed, 0.01 AS threshold, CASE WHEN observed IS NULL "
            f"OR observed <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status FROM ({body})")


CHECK_THRESHOLDS_SQL = _threshold_sql()


def _cast_validity_sql() -> str:
    parts = []
    for table, types in CONTRACTED_TYPES.items():
        for column, kind in types.items():
            t = f"trim({column}, ' ')"
            if kind == "int":
                ok = (f"(regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS INTEGER) "
                      "IS NOT NULL)")
            elif kind == "double":
                ok = f"regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?')"
            else:
                ok = "TRUE"
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"'{kind}' AS target_type, CAST(count(*) FILTER (WHERE {column} IS NOT "
                         f"NULL AND NOT {ok}) AS BIGINT) AS failures FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_CAST_VALIDITY_SQL = _cast_validity_sql()
