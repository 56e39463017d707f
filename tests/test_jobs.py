import os

import pytest

from larder.operators.quality import ColumnTest, DeclaredTestsFailed
from larder.plans import grocery_warehouse as gw
from larder.plans import standardize as st
from larder.plans.grocery_marts import Marts
from larder.session import new_run_folder
from larder.sources import Tables


def test_warehouse_build_writes_every_table_with_model_row_counts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = Tables(spark, base)
    root = new_run_folder(spark, "wh-test")
    got = {(r.layer, r.table_name): r.row_count
           for r in gw.build_grocery_warehouse(spark, {n: t[n] for n in gw.RAW_NAMES}, root).collect()}
    assert len(got) == 18
    m = Marts(spark, base)
    assert got[("mart", "dim_users")] == m.dim_users().count()
    assert got[("mart", "fact_order_products")] == m.fact_order_products().count()
    assert got[("clean", "clean_orders")] == m.clean.orders().count()
    assert got[("mart", "dq_mart_report")] == 21
    tests = spark.read.parquet(f"{root}/tests/mart_layer")
    assert tests.where("status = 'fail'").count() == 0
    # marts are stored range-partitioned and sorted on their first column
    from pyspark.sql import functions as F

    rows = (gw.published_mart(spark, root, "fact_order_products")
            .select(F.input_file_name().alias("f"), "order_id").collect())
    by_file = {}
    for r in rows:
        by_file.setdefault(r.f, []).append(r.order_id)
    ranges = []
    for ids in by_file.values():
        keys = [(i is None, i or 0) for i in ids]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_failing_dimension_test_keeps_the_published_marts(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    raw = {n: t[n] for n in gw.RAW_NAMES}
    root = new_run_folder(spark, "gate-test")
    gw.build_grocery_warehouse(spark, raw, root, database="gate_test")
    before = gw.published_mart(spark, root, "fact_orders").count()
    # A test that no build passes: user ids must be among the made-up values.
    strict = (*gw.MART_TESTS, ColumnTest("dim_users", "user_id", "accepted_values", (-1,)))
    fewer = dict(raw, grocery_orders=raw["grocery_orders"].where("eval_set = 'prior'"))
    with pytest.raises(DeclaredTestsFailed):
        gw.build_grocery_warehouse(spark, fewer, root, mart_tests=strict, database="gate_test")
    assert gw.published_mart(spark, root, "fact_orders").count() == before
    assert spark.newSession().table("gate_test.fact_orders").count() == before


def test_standardize_names_types_and_defaults(spark):
    # made-up rows with awkward headers for the test
    df = spark.createDataFrame([(" 18.456 ", "yes", "2024-02-30", None),
                                ("x", "N", "2024-02-03", " Usa ")],
                               "`Miles Per Gallon` string, `isActive` string, `Sold On` string, "
                               "origin string")
    spec = (st.ColumnSpec("Miles Per Gallon", "decimal(6,2)"),
            st.ColumnSpec("isActive", "boolean"),
            st.ColumnSpec("Sold On", "date:yyyy-MM-dd"),
            st.ColumnSpec("origin", "lower", default="unknown"))
    out = st.standardize(df, spec)
    assert out.columns == ["miles_per_gallon", "is_active", "sold_on", "origin"]
    rows = out.collect()
    assert float(rows[0].miles_per_gallon) == 18.46 and rows[1].miles_per_gallon is None
    assert rows[0].is_active is True and rows[1].is_active is False
    assert rows[0].sold_on is None and str(rows[1].sold_on) == "2024-02-03"
    assert rows[0].origin == "unknown" and rows[1].origin == "usa"


def test_standardize_turns_fractions_declared_as_int_into_null(spark):
    df = spark.createDataFrame([("18.7",), ("18\n",), (" 18 ",)], "n string")
    assert [r.n for r in st.standardize(df, (st.ColumnSpec("n", "int"),)).collect()] == [None, None, 18]


def test_vehicle_spec_keeps_every_row(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert st.standardize_table_from_tables(spark, base).count() == Tables(spark, base)["cars"].count()


def test_recreate_and_append_matches_columns_by_position(spark, tmp_path):
    from larder.sources.storage import recreate_and_append

    # made-up metric batches with their own column names
    a = spark.createDataFrame([("aisles", "volume", 1, 134)], "t string, c string, k int, v long")
    b = spark.createDataFrame([("orders", "ids", 0, 2.5)], "x string, y string, z int, w double")
    path = str(tmp_path / "metrics")
    schema = "table_name string, check_name string, is_critical int, metric_value double"
    out = recreate_and_append(spark, path, schema, [a, b])
    assert sorted(tuple(r) for r in out.collect()) == [("aisles", "volume", 1, 134.0),
                                                       ("orders", "ids", 0, 2.5)]
    again = recreate_and_append(spark, path, schema, [b])
    assert again.count() == 1
