import os

import pytest

from larder.plans import vehicles as v
from tests.oracle import assert_matches

CASES = [
    (v.clean_vehicles_from_tables, v.CLEAN_VEHICLES_SQL),
    (v.cylinders_by_origin_from_tables, v.CYLINDERS_BY_ORIGIN_SQL),
    (v.dq_vehicle_summary_from_tables, v.DQ_VEHICLE_SUMMARY_SQL),
    (v.dq_vehicle_anomalies_from_tables, v.DQ_VEHICLE_ANOMALIES_SQL),
    (v.vehicle_rule_counts_from_tables, v.VEHICLE_RULE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_vehicle_models_match_duckdb(spark, build, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(build(spark, base), base, sql)


def test_first_rule_wins_and_nan_is_null(spark):
    # made-up vehicle rows for the test
    rows = [("0", "7", "0", "nan", "0", "0", "83", " mars ", " a "),
            ("18", "4", "100", "NaN", "2000", "12", "75", "usa", "b"),
            ("18", "4", "100", "90", "2000", "12", "75", " europe ", "c")]
    raw = spark.createDataFrame(rows, ",".join(f"{c} string" for c in v.RAW_VEHICLE_COLUMNS))
    clean = v.clean_vehicles(raw)
    got = {r.make: r.dq_issue for r in v.label_first_issue(clean).collect()}
    assert got == {"a": "nonpositive_mpg", "b": "null_horsepower"}
    summary = v.dq_vehicle_summary(raw, clean).first()
    assert summary.nonpositive_mpg == 1 and summary.invalid_cylinders == 1
    assert summary.invalid_origin == 1 and summary.out_of_range_model_year == 1
    assert summary.pct_null_horsepower == 66.67
