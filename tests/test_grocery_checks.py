import os

import pytest

from larder.plans import grocery_checks as gk
from tests.oracle import assert_matches

CASES = [
    (gk.check_not_null_from_tables, gk.CHECK_NOT_NULL_SQL),
    (gk.check_unique_from_tables, gk.CHECK_UNIQUE_SQL),
    (gk.check_accepted_values_from_tables, gk.CHECK_ACCEPTED_VALUES_SQL),
    (gk.check_relationships_from_tables, gk.CHECK_RELATIONSHIPS_SQL),
    (gk.check_accepted_range_from_tables, gk.CHECK_ACCEPTED_RANGE_SQL),
    (gk.check_row_count_from_tables, gk.CHECK_ROW_COUNT_SQL),
    (gk.check_thresholds_from_tables, gk.CHECK_THRESHOLDS_SQL),
    (gk.check_cast_validity_from_tables, gk.CHECK_CAST_VALIDITY_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_duckdb(spark, build, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(build(spark, base), base, sql)


def test_suite_reports_every_declared_test(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = gk.grocery_test_suite_from_tables(spark, base).collect()
    assert len(rows) == len(gk.CLEAN_TESTS) + len(gk.MART_TESTS)
    by_key = {(r.table_name, r.column_name, r.test): r for r in rows}
    # repeated landed orders make the clean order key repeat, which only warns
    assert by_key[("clean_orders", "order_id", "unique")].status == "warn"
    assert by_key[("dim_users", "user_id", "unique")].failures == 0
    assert all(r.status in ("pass", "warn") for r in rows if r.severity == "warn")
