import os

import pytest

from larder.plans import grocery_audit as ga
from tests.oracle import assert_matches

REPORTS = [
    (ga.audit_raw_orders_from_tables, ga.AUDIT_RAW_ORDERS_SQL, 9),
    (ga.audit_raw_products_from_tables, ga.AUDIT_RAW_PRODUCTS_SQL, 9),
    (ga.audit_raw_order_lines_from_tables, ga.AUDIT_RAW_ORDER_LINES_SQL, 12),
    (ga.dq_raw_profile_from_tables, ga.DQ_RAW_PROFILE_SQL, 13),
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("build,sql,n", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_raw_reports_match_duckdb(spark, odd_dir, build, sql, n):
    df = build(spark, odd_dir)
    assert df.columns == ["table_name", "check_name", "is_critical", "metric_value", "description"]
    assert df.count() == n
    assert_matches(df.drop("description"), odd_dir, sql)


def test_full_raw_audit_has_forty_distinct_checks(spark, odd_dir):
    df = ga.grocery_raw_audit_from_tables(spark, odd_dir)
    rows = df.collect()
    assert len(rows) == 40
    assert len({(r.table_name, r.check_name) for r in rows}) == 40


def test_mart_report_matches_duckdb(spark, odd_dir):
    df = ga.dq_mart_report_from_tables(spark, odd_dir)
    assert df.count() == 21
    assert_matches(df.drop("description"), odd_dir, ga.DQ_MART_REPORT_SQL)
