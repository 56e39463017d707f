"""Quality reports over the raw and mart layers of the grocery warehouse.

The raw audit measures the landed text before any cleaning: volumes, keys,
domains, orphans and completeness. Keys are parsed leniently (integer text or
NULL), and "blank" means NULL or empty after trimming spaces. Each table's
row metrics come from one aggregation; orphan counts and repeated-key counts
are groupings of their own.

The mart report measures the published star: NULL keys, distinct keys and the
reorder flag domain, each with a PASS / FAIL verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import byte_length, is_blank, lenient_bigint, trim_spaces
from larder.operators.quality import (
    Metric,
    metric_rows,
    orphan_count,
    scalar_metric,
    union_all,
)
from larder.plans import grocery_clean as gc
from larder.plans.grocery_marts import MART_CTES_SQL, Marts
from larder.sources import Tables

RAW_TABLES = ("aisles", "products", "grocery_orders", "departments",
              "order_products_prior", "order_products_train")


def _parsed(c: str):
    return lenient_bigint(c)


def _count_if(cond):
    return F.count_if(cond)


def _pct(cond):
    return F.try_divide(F.count_if(cond).cast("double") * 100.0,
                        F.count(F.lit(1)).cast("double"))


# --------------------------------------------------------------------------
# Raw audit, table by table
# --------------------------------------------------------------------------

def aisles_metrics(aisles: DataFrame, full: bool = True) -> DataFrame:
    metrics = [
        Metric("aisles_volume_check", F.count(F.lit(1)), False, "Rows landed in aisles"),
        Metric("aisle_id_uniqueness", F.count_distinct(_parsed("aisle_id")), True,
               "Distinct parsed aisle ids"),
        Metric("aisle_name_missing", _count_if(is_blank("aisle")), True,
               "Aisle names that are NULL or blank"),
        Metric("aisle_row_duplicates",
               F.count(F.lit(1)) - F.count_distinct(F.struct("aisle_id", "aisle")), True,
               "Rows beyond the distinct (id, name) tuples"),
    ]
    if full:
        metrics.append(Metric("aisle_blank_string_names",
                              _count_if(F.col("aisle").isNotNull() & (trim_spaces("aisle") == "")),
                              False, "Non-NULL aisle names that trim to empty"))
    return metric_rows("aisles", aisles, metrics)


def departments_metrics(departments: DataFrame, full: bool = True) -> DataFrame:
    metrics = [
        Metric("departments_volume_check", F.count(F.lit(1)), False, "Rows landed in departments"),
        Metric("department_id_uniqueness", F.count_distinct(_parsed("department_id")), True,
               "Distinct parsed department ids"),
    ]
    if full:
        metrics += [
            Metric("department_name_missing", _count_if(is_blank("department")), True,
                   "Department names that are NULL or blank"),
            Metric("department_row_duplicates",
                   F.count(F.lit(1)) - F.count_distinct(F.struct("department_id", "department")),
                   True, "Rows beyond the distinct (id, name) tuples"),
            Metric("department_blank_string_names",
                   _count_if(F.col("department").isNotNull()
                             & (trim_spaces("department") == "")),
                   False, "Non-NULL department names that trim to empty"),
        ]
    return metric_rows("departments", departments, metrics)


def _products_row_metrics(products: DataFrame, full: bool) -> DataFrame:
    incomplete = (is_blank("product_name") | F.col("aisle_id").isNull()
                  | F.col("department_id").isNull())
    metrics = [
        Metric("products_volume_check", F.count(F.lit(1)), False, "Rows landed in products"),
        Metric("product_id_uniqueness", F.count_distinct(_parsed("product_id")), True,
               "Distinct parsed product ids"),
        Metric("critical_field_completeness", _count_if(incomplete), True,
               "Rows with a blank name or a NULL aisle or department id"),
    ]
    if full:
        metrics += [
            Metric("product_id_duplicates",
                   F.count("product_id") - F.count_distinct("product_id"), True,
                   "Non-NULL product ids beyond the distinct ids, compared as text"),
            Metric("product_name_length_excess",
                   _count_if(byte_length("product_name") > 512), True,
                   "Names longer than 512 UTF-8 bytes"),
            Metric("null_percentage_product_name", _pct(is_blank("product_name")), True,
                   "Blank names as a percentage of rows"),
        ]
    return metric_rows("products", products, metrics)


def products_metrics(products: DataFrame, aisles: DataFrame, departments: DataFrame,
                     full: bool = True) -> DataFrame:
    parts = [_products_row_metrics(products, full)]
    if full:
        parts += [
            scalar_metric("products",
                          orphan_count(products, _parsed("aisle_id"), aisles, _parsed("aisle_id")),
                          Metric("missing_aisle_reference", F.lit(0), True,
                                 "Products whose aisle id is NULL or names no aisle")),
            scalar_metric("products",
                          orphan_count(products, _parsed("department_id"), departments,
                                       _parsed("department_id")),
                          Metric("missing_department_reference", F.lit(0), True,
                                 "Products whose department id is NULL or names no department")),
            scalar_metric("products",
                          products.groupBy("product_name")
                          .agg(F.count_distinct("product_id").alias("ids"))
                          .agg(F.count_if(F.col("ids") > 1).cast("double").alias("m0")),
                          Metric("duplicate_product_names_multi_ids", F.lit(0), False,
                                 "Names carried by more than one product id")),
        ]
    return union_all(parts)


def orders_metrics(orders: DataFrame, full: bool = True) -> DataFrame:
    dow, hour = _parsed("order_dow"), _parsed("order_hour_of_day")
    metrics = [
        Metric("orders_volume_check", F.count(F.lit(1)), False, "Rows landed in grocery_orders"),
        Metric("order_id_uniqueness", F.count_distinct(_parsed("order_id")), True,
               "Distinct parsed order ids"),
    ]
    if full:
        metrics += [
            Metric("order_number_threshold_check", F.max(_parsed("order_number")), True,
                   "Largest parsed order number"),
            Metric("dow_value_range", _count_if((dow < 0) | (dow > 6)), True,
                   "Parsed weekdays outside 0..6"),
            Metric("hour_value_range", _count_if((hour < 0) | (hour > 23)), True,
                   "Parsed hours outside 0..23"),
            Metric("days_since_prior_nulls", _count_if(F.col("days_since_prior_order").isNull()),
                   True, "Gaps that are NULL (sentinel text is not counted)"),
            Metric("user_id_reference_check", _count_if(is_blank("user_id")), True,
                   "Orders with a blank user id"),
            Metric("null_percentage_order_dow", _pct(is_blank("order_dow")), True,
                   "Blank weekdays as a percentage of rows"),
        ]
    parts = [metric_rows("grocery_orders", orders, metrics)]
    if full:
        repeated_pairs = (orders.groupBy("user_id", "order_id").count()
                          .agg(F.count_if(F.col("count") > 1).cast("double").alias("m0")))
        parts.append(scalar_metric("grocery_orders", repeated_pairs,
                                   Metric("duplicate_order_per_user", F.lit(0), True,
                                          "(user, order) text pairs seen more than once")))
    return union_all(parts)


def order_lines_metrics(lines: DataFrame, table: str, orders: DataFrame,
                        products: DataFrame, full: bool = True) -> DataFrame:
    metrics = [Metric(f"{table}_volume_check", F.count(F.lit(1)), False, f"Rows landed in {table}")]
    if full:
        flag = F.col("reordered")
        metrics += [
            Metric("reordered_domain_check", _count_if(flag.isNotNull() & ~flag.isin("0", "1")),
                   True, "Reorder flags other than the text 0 or 1"),
            Metric("add_to_cart_min_check", F.min(_parsed("add_to_cart_order")), True,
                   "Smallest parsed cart position"),
            Metric("null_pct_reordered", _pct(flag.isNull()), True,
                   "NULL reorder flags as a percentage of rows"),
        ]
    parts = [metric_rows(table, lines, metrics)]
    if full:
        parts += [
            scalar_metric(table, orphan_count(lines, _parsed("order_id"), orders,
                                              _parsed("order_id")),
                          Metric("order_fk_validity", F.lit(0), True,
                                 "Lines whose order id is NULL or names no order")),
            scalar_metric(table, orphan_count(lines, _parsed("product_id"), products,
                                              _parsed("product_id")),
                          Metric("product_fk_validity", F.lit(0), True,
                                 "Lines whose product id is NULL or names no product")),
        ]
    return union_all(parts)


# --------------------------------------------------------------------------
# Reports over a folder of raw tables
# --------------------------------------------------------------------------

def grocery_raw_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """All forty raw metrics over the six landed grocery tables."""
    return union_all([
        aisles_metrics(raw["aisles"]),
        products_metrics(raw["products"], raw["aisles"], raw["departments"]),
        orders_metrics(raw["grocery_orders"]),
        departments_metrics(raw["departments"]),
        order_lines_metrics(raw["order_products_prior"], "order_products_prior",
                            raw["grocery_orders"], raw["products"]),
        order_lines_metrics(raw["order_products_train"], "order_products_train",
                            raw["grocery_orders"], raw["products"]),
    ])


def dq_raw_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """The thirteen volume and key metrics of the raw audit."""
    return union_all([
        aisles_metrics(raw["aisles"], full=False),
        products_metrics(raw["products"], raw["aisles"], raw["departments"], full=False),
        orders_metrics(raw["grocery_orders"], full=False),
        departments_metrics(raw["departments"], full=False),
        order_lines_metrics(raw["order_products_prior"], "order_products_prior",
                            raw["grocery_orders"], raw["products"], full=False),
        order_lines_metrics(raw["order_products_train"], "order_products_train",
                            raw["grocery_orders"], raw["products"], full=False),
    ])


def raw_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {name: t[name] for name in RAW_TABLES}


def grocery_raw_audit_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return grocery_raw_audit(raw_tables(spark, base))


def dq_raw_profile_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return dq_raw_profile(raw_tables(spark, base))


def audit_raw_orders_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return orders_metrics(Tables(spark, base)["grocery_orders"])


def audit_raw_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return products_metrics(t["products"], t["aisles"], t["departments"])


def audit_raw_order_lines_from_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return union_all([
        order_lines_metrics(t[name], name, t["grocery_orders"], t["products"])
        for name in ("order_products_prior", "order_products_train")])


# --------------------------------------------------------------------------
# Mart report
# --------------------------------------------------------------------------

# Per mart: columns checked for NULLs, columns whose distinct count is reported.
MART_CHECKS = (
    ("dim_users", ("user_id",), ("user_id",)),
    ("dim_products", ("product_id", "aisle_id", "department_id"), ("product_id",)),
    ("dim_aisles", ("aisle_id",), ("aisle_id",)),
    ("dim_departments", ("department_id",), ("department_id",)),
    ("dim_time", ("time_id", "order_hour_of_day", "order_dow"), ("time_id",)),
    ("fact_orders", ("order_id", "user_id", "time_id"), ("order_id",)),
    ("fact_order_products", ("order_id", "product_id"), ()),
)


def _mart_table_report(table: str, df: DataFrame, not_null, unique,
                       domain_check: bool) -> DataFrame:
    aggs, entries = [], []

    def add(check, value, kind, non_null=None):
        i = len(aggs)
        aggs.append(value.cast("double").alias(f"v{i}"))
        nn = None
        if non_null is not None:
            aggs.append(non_null.cast("double").alias(f"n{i}"))
            nn = F.col(f"n{i}")
        entries.append((check, f"v{i}", kind, nn))

    for c in not_null:
        add(f"{c}_not_null", F.count_if(F.col(c).isNull()), "not_null")
    for c in unique:
        add(f"{c}_unique", F.count_distinct(c), "unique", F.count(c))
    if domain_check:
        r = F.col("reordered")
        add("reordered_domain_check", F.count_if(r.isNotNull() & ~r.isin(0, 1)), "domain")
    wide = df.agg(*aggs)
    rows = []
    for check, col, kind, nn in entries:
        v = F.col(col)
        if kind == "unique":
            status = F.when(v > 0, "PASS").otherwise("FAIL")
            strict = F.when((v > 0) & (v == nn), "PASS").otherwise("FAIL")
            desc = f"Distinct non-NULL values of {check[:-7]}"
        else:
            status = F.when(v == 0, "PASS").otherwise("FAIL")
            strict = status
            desc = (f"NULL values of {check[:-9]}" if kind == "not_null"
                    else "Rows whose reordered flag is not 0 or 1")
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                             F.lit(1).cast("int").alias("is_critical"),
                             v.alias("metric_value"), F.lit(desc).alias("description"),
                             status.alias("status"), strict.alias("strict_status")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def dq_mart_report(marts: dict[str, DataFrame]) -> DataFrame:
    """Twenty-one metrics over the seven marts, each with PASS / FAIL verdicts.

    ``status`` passes a distinct count above zero; ``strict_status`` also
    requires it to equal the non-NULL count, so repeated keys fail.
    """
    return union_all([
        _mart_table_report(table, marts[table], nn, uq, table == "fact_order_products")
        for table, nn, uq in MART_CHECKS])


def mart_frames(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    m = Marts(spark, base)
    return {"dim_users": m.dim_users(), "dim_products": m.dim_products(),
            "dim_aisles": m.dim_aisles(), "dim_departments": m.dim_departments(),
            "dim_time": m.dim_time(), "fact_orders": m.fact_orders(),
            "fact_order_products": m.fact_order_products()}


def dq_mart_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return dq_mart_report(mart_frames(spark, base))


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

def _sql_parsed(c: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _sql_row(table: str, check: str, critical: int, value: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, {critical} AS is_critical, "
            f"CAST(({value}) AS DOUBLE) AS metric_value FROM {source}")


def _sql_orphans(child: str, fk: str, parent: str, pk: str) -> str:
    return (f"(SELECT count(*) FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p "
            f"WHERE {_sql_parsed('p.' + pk)} = {_sql_parsed('c.' + fk)}))")


AUDIT_RAW_ORDERS_SQL = " UNION ALL ".join([
    _sql_row("grocery_orders", "orders_volume_check", 0, "count(*)", "grocery_orders"),
    _sql_row("grocery_orders", "order_id_uniqueness", 1,
             f"count(DISTINCT {_sql_parsed('order_id')})", "grocery_orders"),
    _sql_row("grocery_orders", "order_number_threshold_check", 1,
             f"max({_sql_parsed('order_number')})", "grocery_orders"),
    _sql_row("grocery_orders", "dow_value_range", 1,
             f"count(*) FILTER (WHERE {_sql_parsed('order_dow')} NOT BETWEEN 0 AND 6)",
             "grocery_orders"),
    _sql_row("grocery_orders", "hour_value_range", 1,
             f"count(*) FILTER (WHERE {_sql_parsed('order_hour_of_day')} NOT BETWEEN 0 AND 23)",
             "grocery_orders"),
    _sql_row("grocery_orders", "days_since_prior_nulls", 1,
             "count(*) FILTER (WHERE days_since_prior_order IS NULL)", "grocery_orders"),
    _sql_row("grocery_orders", "user_id_reference_check", 1,
             f"count(*) FILTER (WHERE {_sql_blank('user_id')})", "grocery_orders"),
    _sql_row("grocery_orders", "null_percentage_order_dow", 1,
             f"count(*) FILTER (WHERE {_sql_blank('order_dow')}) * 100.0 / nullif(count(*), 0)",
             "grocery_orders"),
    _sql_row("grocery_orders", "duplicate_order_per_user", 1, "count(*)",
             "(SELECT user_id, order_id FROM grocery_orders GROUP BY ALL HAVING count(*) > 1)"),
])

AUDIT_RAW_PRODUCTS_SQL = " UNION ALL ".join([
    _sql_row("products", "products_volume_check", 0, "count(*)", "products"),
    _sql_row("products", "product_id_uniqueness", 1,
             f"count(DISTINCT {_sql_parsed('product_id')})", "products"),
    _sql_row("products", "critical_field_completeness", 1,
             f"count(*) FILTER (WHERE {_sql_blank('product_name')} OR aisle_id IS NULL "
             "OR department_id IS NULL)", "products"),
    _sql_row("products", "product_id_duplicates", 1,
             "count(product_id) - count(DISTINCT product_id)", "products"),
    _sql_row("products", "product_name_length_excess", 1,
             "count(*) FILTER (WHERE strlen(product_name) > 512)", "products"),
    _sql_row("products", "missing_aisle_reference", 1,
             _sql_orphans("products", "aisle_id", "aisles", "aisle_id"), "(SELECT 1)"),
    _sql_row("products", "missing_department_reference", 1,
             _sql_orphans("products", "department_id", "departments", "department_id"),
             "(SELECT 1)"),
    _sql_row("products", "null_percentage_product_name", 1,
             f"count(*) FILTER (WHERE {_sql_blank('product_name')}) * 100.0 / nullif(count(*), 0)",
             "products"),
    _sql_row("products", "duplicate_product_names_multi_ids", 0, "count(*)",
             "(SELECT product_name FROM products GROUP BY product_name "
             "HAVING count(DISTINCT product_id) > 1)"),
])


def _lines_sql(table: str) -> str:
    return " UNION ALL ".join([
        _sql_row(table, f"{table}_volume_check", 0, "count(*)", table),
        _sql_row(table, "order_fk_validity", 1,
                 _sql_orphans(table, "order_id", "grocery_orders", "order_id"), "(SELECT 1)"),
        _sql_row(table, "product_fk_validity", 1,
                 _sql_orphans(table, "product_id", "products", "product_id"), "(SELECT 1)"),
        _sql_row(table, "reordered_domain_check", 1,
                 "count(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN ('0', '1'))",
                 table),
        _sql_row(table, "add_to_cart_min_check", 1, f"min({_sql_parsed('add_to_cart_order')})",
                 table),
        _sql_row(table, "null_pct_reordered", 1,
                 "count(*) FILTER (WHERE reordered IS NULL) * 100.0 / nullif(count(*), 0)", table),
    ])


AUDIT_RAW_ORDER_LINES_SQL = (_lines_sql("order_products_prior") + " UNION ALL "
                             + _lines_sql("order_products_train"))

DQ_RAW_PROFILE_SQL = " UNION ALL ".join([
    _sql_row("aisles", "aisles_volume_check", 0, "count(*)", "aisles"),
    _sql_row("aisles", "aisle_id_uniqueness", 1, f"count(DISTINCT {_sql_parsed('aisle_id')})",
             "aisles"),
    _sql_row("aisles", "aisle_name_missing", 1, f"count(*) FILTER (WHERE {_sql_blank('aisle')})",
             "aisles"),
    _sql_row("aisles", "aisle_row_duplicates", 1,
             "count(*) - count(DISTINCT struct_pack(aisle_id, aisle))", "aisles"),
    _sql_row("products", "products_volume_check", 0, "count(*)", "products"),
    _sql_row("products", "product_id_uniqueness", 1,
             f"count(DISTINCT {_sql_parsed('product_id')})", "products"),
    _sql_row("products", "critical_field_completeness", 1,
             f"count(*) FILTER (WHERE {_sql_blank('product_name')} OR aisle_id IS NULL "
             "OR department_id IS NULL)", "products"),
    _sql_row("grocery_orders", "orders_volume_check", 0, "count(*)", "grocery_orders"),
    _sql_row("grocery_orders", "order_id_uniqueness", 1,
             f"count(DISTINCT {_sql_parsed('order_id')})", "grocery_orders"),
    _sql_row("departments", "departments_volume_check", 0, "count(*)", "departments"),
    _sql_row("departments", "department_id_uniqueness", 1,
             f"count(DISTINCT {_sql_parsed('department_id')})", "departments"),
    _sql_row("order_products_prior", "order_products_prior_volume_check", 0, "count(*)",
             "order_products_prior"),
    _sql_row("order_products_train", "order_products_train_volume_check", 0, "count(*)",
             "order_products_train"),
])


def _mart_sql_rows() -> str:
    rows = []
    for table, not_null, unique in MART_CHECKS:
        for c in not_null:
            rows.append(f"SELECT '{table}' AS table_name, '{c}_not_null' AS check_name, "
                        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) AS metric_value, "
                        f"CAST(count(*) AS DOUBLE) AS non_null, 'not_null' AS kind FROM {table}")
        for c in unique:
            rows.append(f"SELECT '{table}', '{c}_unique', CAST(count(DISTINCT {c}) AS DOUBLE), "
                        f"CAST(count({c}) AS DOUBLE), 'unique' FROM {table}")
    rows.append("SELECT 'fact_order_products', 'reordered_domain_check', "
                "CAST(count(*) FILTER (WHERE reordered NOT IN (0, 1)) AS DOUBLE), 0, 'domain' "
                "FROM fact_order_products")
    return " UNION ALL ".join(rows)


DQ_MART_REPORT_SQL = f"""
WITH {MART_CTES_SQL}
SELECT table_name, check_name, 1 AS is_critical, metric_value,
       CASE WHEN kind = 'unique' THEN (CASE WHEN metric_value > 0 THEN 'PASS' ELSE 'FAIL' END)
            ELSE (CASE WHEN metric_value = 0 THEN 'PASS' ELSE 'FAIL' END) END AS status,
       CASE WHEN kind = 'unique'
              THEN (CASE WHEN metric_value > 0 AND metric_value = non_null THEN 'PASS' ELSE 'FAIL' END)
            ELSE (CASE WHEN metric_value = 0 THEN 'PASS' ELSE 'FAIL' END) END AS strict_status
FROM ({_mart_sql_rows()})
"""
