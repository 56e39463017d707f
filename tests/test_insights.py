import os

import pytest

from larder.plans import grocery_insights as gi
from larder.plans import sales
from tests.oracle import assert_matches

CASES = [
    (gi.top_reordered_products_from_tables, gi.TOP_REORDERED_PRODUCTS_SQL),
    (gi.reorder_ratio_by_category_from_tables, gi.REORDER_RATIO_BY_CATEGORY_SQL),
    (gi.category_hierarchy_rollup_from_tables, gi.CATEGORY_HIERARCHY_ROLLUP_SQL),
    (gi.top_products_per_department_from_tables, gi.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
    (gi.customer_reorder_frequency_from_tables, gi.CUSTOMER_REORDER_FREQUENCY_SQL),
    (gi.orders_by_day_hour_from_tables, gi.ORDERS_BY_DAY_HOUR_SQL),
    (gi.repeat_customer_share_from_tables, gi.REPEAT_CUSTOMER_SHARE_SQL),
    (gi.product_affinity_from_tables, gi.PRODUCT_AFFINITY_SQL),
    (gi.product_reorder_intervals_from_tables, gi.PRODUCT_REORDER_INTERVALS_SQL),
    (sales.fact_sales_from_tables, sales.FACT_SALES_SQL),
    (sales.top_customers_by_revenue_from_tables, sales.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (sales.cohort_retention_from_tables, sales.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insights_match_duckdb(spark, build, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(build(spark, base), base, sql)


def test_affinity_matches_brute_force_on_made_up_baskets(spark):
    # made-up baskets: product 1 in every order, 2 and 3 often together
    rows = []
    for order in range(60):
        rows.append((order, 1))
        if order % 2 == 0:
            rows += [(order, 2), (order, 3)]
        if order % 3 == 0:
            rows.append((order, 4))
        rows.append((order, 100 + order))  # a rare product in each basket
    lines = spark.createDataFrame(rows + rows[:5], "order_id int, product_id int")
    got = {(r.product_a, r.product_b): r.pair_orders
           for r in gi.product_affinity(lines, min_count=20).collect()}
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    want = {}
    for items in baskets.values():
        for a in items:
            for b in items:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 20}


def test_affinity_pairs_large_baskets_in_parts(spark, monkeypatch):
    monkeypatch.setattr(gi, "BASKET_PART", 3)
    lines = spark.createDataFrame([(o, p) for o in range(2) for p in range(10)], "order_id int, product_id int")
    got = gi.product_affinity(lines, min_count=2).collect()
    assert sorted((r.product_a, r.product_b, r.pair_orders) for r in got) == [
        (a, b, 2) for a in range(10) for b in range(a + 1, 10)]


def test_hierarchy_levels_count_distinct_orders(spark):
    fact = spark.createDataFrame([(1, 1, 1, 7), (1, 1, 1, 7), (1, 2, 2, 7), (None, None, 3, 8)],
                                 "department_id int, aisle_id int, product_id int, order_id int")
    got = {tuple(r) for r in gi.category_hierarchy_rollup(fact).collect()}
    assert got == {("all", None, None, None, 4, 2), ("department", 1, None, None, 3, 1),
                   ("department", None, None, None, 1, 1), ("aisle", 1, 1, None, 2, 1),
                   ("aisle", 1, 2, None, 1, 1), ("aisle", None, None, None, 1, 1),
                   ("product", 1, 1, 1, 2, 1), ("product", 1, 2, 2, 1, 1), ("product", None, None, 3, 1, 1)}


def test_reorder_ratio_of_an_empty_fact_is_one_overall_row(spark):
    fact = spark.createDataFrame([], "department_id int, aisle_id int, reordered int")
    assert [tuple(r) for r in gi.reorder_ratio_by_category(fact).collect()] == [("overall", None, None, 0, 0, None)]


def test_reorder_intervals_of_made_up_purchases(spark):
    checkouts = spark.sql("""SELECT * FROM VALUES (1, 5L, TIMESTAMP '2024-01-01 23:00:00'), (2, 5L, TIMESTAMP '2024-01-03 01:00:00'),
        (2, 5L, TIMESTAMP '2024-01-03 01:00:00'), (3, 5L, TIMESTAMP '2024-01-08 01:00:00'), (4, null, TIMESTAMP '2024-02-01 00:00:00')
        AS t(order_id, user_id, ordered_at)""")
    lines = spark.createDataFrame([(1, 9), (2, 9), (2, 9), (3, 9), (4, 9), (1, 8), (77, 8)], "order_id int, product_id int")
    assert [tuple(r) for r in gi.product_reorder_intervals(lines, checkouts).collect()] == [(9, 1, 2, 3.5, 3.5)]
