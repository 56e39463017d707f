"""End-to-end grocery warehouse build: clean layer, declared tests, marts, report.

Order of work, with each layer written before the next reads it:

1. the ten clean models are written as a new version, which becomes current
   once all are there, and their declared tests run;
2. the dimensions are built from the *written* clean tables into a new version
   folder and tested;
3. the facts are built from the written dimensions and tested;
4. the mart quality report is written, and one pointer makes the new version
   of all marts current.

A failing error-severity test stops the build at that point, and readers keep
the version that was published last. Marts are stored sorted on their first
column (range-partitioned, then sorted within partitions), so readers can skip
row groups.

Reading back written layers cuts the lineage: later steps never recompute the
clean layer, and a lost executor only costs the stage it was running.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import ColumnTest, require_passing, run_suite, union_all
from larder.plans import grocery_clean as gc
from larder.plans import grocery_marts as gm
from larder.plans.grocery_audit import dq_mart_report
from larder.plans.grocery_checks import CLEAN_TESTS, MART_TESTS
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.layers import Layer
from larder.sources.storage import append_table, new_version, table_path

RAW_NAMES = ("departments", "aisles", "products", "grocery_orders", "order_products_prior",
             "order_products_train")
CLEAN_NAMES = ("clean_aisles", "clean_departments", "clean_products", "clean_orders",
               "clean_order_products_prior", "clean_order_products_train",
               "aisle_department_map", "order_details", "order_sequence", "product_details")
MART_NAMES = ("dim_aisles", "dim_departments", "dim_products", "dim_time", "dim_users",
              "fact_orders", "fact_order_products")


def _clean_models(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    products = gc.clean_products(raw["products"])
    orders = gc.clean_orders(raw["grocery_orders"])
    return {
        "clean_aisles": gc.clean_aisles(raw["aisles"]),
        "clean_departments": gc.clean_departments(raw["departments"]),
        "clean_products": products,
        "clean_orders": orders,
        "clean_order_products_prior": gc.clean_order_lines(raw["order_products_prior"],
                                                           "order_products_prior"),
        "clean_order_products_train": gc.clean_order_lines(raw["order_products_train"],
                                                           "order_products_train"),
        "aisle_department_map": gc.aisle_department_map(products),
        "order_details": gc.order_details(orders),
        "order_sequence": gc.order_sequence(orders),
        "product_details": gc.product_details(products),
    }


def _dimensions(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    details = clean["order_details"]
    aisles_dim = gm.dim_aisles(clean["clean_aisles"], clean["aisle_department_map"])
    return {
        "dim_aisles": aisles_dim,
        "dim_departments": gm.dim_departments(clean["clean_departments"]),
        "dim_products": gm.dim_products(clean["product_details"], aisles_dim),
        "dim_time": gm.dim_time(details),
        "dim_users": gm.dim_users(details, clean["clean_order_products_prior"]),
    }


def _facts(clean: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    details, users = clean["order_details"], dims["dim_users"].select("user_id")
    lines = clean["clean_order_products_prior"].unionByName(clean["clean_order_products_train"])
    return {
        "fact_orders": gm.fact_orders(details, clean["order_sequence"], users, dims["dim_time"]),
        "fact_order_products": gm.sorted_fact_order_products(lines, dims["dim_products"], details, users,
                                                             dims["dim_time"]),
    }


def stopping_only_on(tests: Sequence[ColumnTest], stops: Collection[tuple[str, str, str]]) -> list[ColumnTest]:
    """``tests`` where only failures of (table, column, kind) in ``stops`` keep marts from being published."""
    return [replace(t, severity="error" if (t.table, t.column, t.kind) in stops else "warn") for t in tests]


def _test(spark: SparkSession, tables: dict[str, DataFrame], tests: Sequence[ColumnTest], root: str,
          layer: str, version: str) -> None:
    """Store the results of ``tests`` under the build's version, then stop the build if one failed."""
    results = run_suite(tables, tests)
    path = table_path(root, "tests", layer)
    append_table(results.withColumn("version", F.lit(version)), path)
    require_passing(spark.read.parquet(path).where(F.col("version") == version))


def build_grocery_warehouse(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                            clean_tests: Sequence[ColumnTest] = CLEAN_TESTS,
                            mart_tests: Sequence[ColumnTest] = MART_TESTS,
                            database: str | None = None) -> DataFrame:
    """Run the whole build into ``root``; returns (layer, table_name, row_count).

    With ``database``, its views show the published marts to other sessions.
    """
    version = new_version()
    cleaned, published = Layer(spark, root, "clean"), Layer(spark, root, "mart")
    clean = {name: cleaned.write(df, name, version) for name, df in _clean_models(raw).items()}
    cleaned.publish(version)
    _test(spark, clean, clean_tests, root, "clean_layer", version)

    marts: dict[str, DataFrame] = {}
    for build in (lambda: _dimensions(clean), lambda: _facts(clean, marts)):
        built = build()
        for name, df in built.items():
            # The line fact comes sorted; sorting it here would shuffle all lines again.
            sort_by = () if name == "fact_order_products" else (df.columns[0],)
            marts[name] = published.write(df, name, version, sort_by=sort_by)
        _test(spark, marts, [t for t in mart_tests if t.table in built], root, "mart_layer", version)
    published.write(dq_mart_report(marts), "dq_mart_report", version, sort_by=("table_name",))
    published.publish(version)
    if database:
        published.create_views(database, (*MART_NAMES, "dq_mart_report"))
    tables = [("clean", n, df) for n, df in clean.items()] + [("mart", n, df) for n, df in marts.items()]
    tables.append(("mart", "dq_mart_report", published_mart(spark, root, "dq_mart_report")))
    return union_all(
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, name, df in tables)


def published_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart as the last successful build under ``root`` published it."""
    return Layer(spark, root, "mart").read(name)


def grocery_warehouse_build_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Build the warehouse from the landed raw tables of ``base`` into a new run folder."""
    t = Tables(spark, base)
    raw = {n: t[n] for n in RAW_NAMES}
    return build_grocery_warehouse(spark, raw, new_run_folder(spark, "grocery-warehouse"))
