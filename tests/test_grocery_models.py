import pytest

from larder.plans import grocery_clean as gc
from larder.plans import grocery_marts as gm
from tests.oracle import assert_matches

CASES = [
    (gc.clean_aisles_from_tables, gc.CLEAN_AISLES_SQL),
    (gc.clean_departments_from_tables, gc.CLEAN_DEPARTMENTS_SQL),
    (gc.clean_products_from_tables, gc.CLEAN_PRODUCTS_SQL),
    (gc.clean_orders_from_tables, gc.CLEAN_ORDERS_SQL),
    (gc.clean_order_products_prior_from_tables, gc.CLEAN_ORDER_PRODUCTS_PRIOR_SQL),
    (gc.clean_order_products_train_from_tables, gc.CLEAN_ORDER_PRODUCTS_TRAIN_SQL),
    (gc.aisle_department_map_from_tables, gc.AISLE_DEPARTMENT_MAP_SQL),
    (gc.order_details_from_tables, gc.ORDER_DETAILS_SQL),
    (gc.order_sequence_from_tables, gc.ORDER_SEQUENCE_SQL),
    (gc.product_details_from_tables, gc.PRODUCT_DETAILS_SQL),
    (gc.aisle_department_conflicts_from_tables, gc.AISLE_DEPARTMENT_CONFLICTS_SQL),
    (gm.dim_aisles_from_tables, gm.DIM_AISLES_SQL),
    (gm.dim_departments_from_tables, gm.DIM_DEPARTMENTS_SQL),
    (gm.dim_products_from_tables, gm.DIM_PRODUCTS_SQL),
    (gm.dim_time_from_tables, gm.DIM_TIME_SQL),
    (gm.dim_time_smart_key_from_tables, gm.DIM_TIME_SMART_KEY_SQL),
    (gm.dim_users_from_tables, gm.DIM_USERS_SQL),
    (gm.fact_orders_from_tables, gm.FACT_ORDERS_SQL),
    (gm.fact_order_products_from_tables, gm.FACT_ORDER_PRODUCTS_SQL),
    (gm.fact_orders_basket_size_from_tables, gm.FACT_ORDERS_BASKET_SIZE_SQL),
    (gm.fact_order_lines_keyed_from_tables, gm.FACT_ORDER_LINES_KEYED_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, build, sql):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(build(spark, base), base, sql)


@pytest.mark.parametrize("build,sql", CASES[-6:], ids=[c[0].__name__ for c in CASES[-6:]])
def test_matches_duckdb_at_sf001(spark, mid_dir, build, sql):
    assert_matches(build(spark, mid_dir), mid_dir, sql)
