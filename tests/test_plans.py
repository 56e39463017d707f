"""Plan-shape and invariant tests: no Python in data paths, narrow cleaning,
results independent of partitioning, facts that keep their line count."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from larder.functions import is_finite
from larder.plans import grocery_audit as ga
from larder.plans import grocery_clean as gc
from larder.plans import grocery_insights as gi
from larder.plans import grocery_marts as gm
from larder.plans import vehicle_warehouse as vw
from larder.sources import Tables
from tests.oracle import assert_matches, spark_rows


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("build", [
    gc.clean_aisles_from_tables, gc.clean_departments_from_tables, gc.clean_products_from_tables,
    gc.clean_orders_from_tables, gc.clean_order_products_prior_from_tables,
    gc.clean_order_products_train_from_tables, gc.order_details_from_tables,
    gc.product_details_from_tables])
def test_clean_models_do_not_shuffle(spark, odd, build):
    assert "Exchange" not in _plan(build(spark, odd))


@pytest.mark.parametrize("build", [
    gm.dim_users_from_tables, gm.fact_order_products_from_tables, ga.grocery_raw_audit_from_tables,
    ga.dq_mart_report_from_tables, gi.product_affinity_from_tables])
def test_no_python_in_grocery_plans(spark, odd, build):
    plan = _plan(build(spark, odd))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_clean_layer_reads_only_needed_columns(spark, odd):
    plan = _plan(gc.clean_aisles_from_tables(spark, odd).select("aisle_id"))
    assert "ReadSchema: struct<aisle_id:string,aisle:string>" in plan
    plan = _plan(gm.dim_users_from_tables(spark, odd))
    assert "add_to_cart_order" not in plan


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    details = gc.order_details(gc.clean_orders(t["grocery_orders"]))
    lines = gc.clean_order_lines(t["order_products_prior"])
    once = spark_rows(gm.dim_users(details, lines))
    again = spark_rows(gm.dim_users(details.repartition(7, "order_id"), lines.repartition(3)))
    assert once == again


def test_line_fact_keeps_line_count_when_dimension_keys_are_unique(spark, odd):
    m = gm.Marts(spark, odd)
    products = m.dim_products().dropDuplicates(["product_id"])
    details = m.details().dropDuplicates(["order_id"])
    fact = gm.fact_order_products(m.lines(), products, details,
                                  gm.users_with_prior_orders(details), gm.dim_time(details))
    assert fact.count() == m.lines().count()


def test_title_case_customer_labels(spark, odd):
    labels = {(r.customer_segment, r.loyalty_tier)
              for r in gm.dim_users_title_case_from_tables(spark, odd).collect()}
    assert all(s in gm.SEGMENT_LABELS_TITLE and t in gm.TIER_LABELS_TITLE for s, t in labels)


def test_vehicle_suite_matches_duckdb(spark, odd):
    assert_matches(vw.vehicle_test_suite_from_tables(spark, odd), odd, vw.VEHICLE_TEST_SUITE_SQL)


def test_finite_filter(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (-float("inf"),)],
                               "x double")
    assert [r.x for r in df.where(is_finite("x")).collect()] == [1.0]
