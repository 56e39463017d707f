import os

import pytest

from larder.plans import prices
from tests.oracle import assert_matches

CASES = [
    (prices.ohlc_bars_from_tables, prices.OHLC_BARS_SQL),
    (prices.moving_average_from_tables, prices.MOVING_AVERAGE_SQL),
    (prices.period_trend_from_tables, prices.PERIOD_TREND_SQL),
    (prices.late_load_report_from_tables, prices.LATE_LOAD_REPORT_SQL),
    (prices.check_freshness_from_tables, prices.CHECK_FRESHNESS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_price_models_match_duckdb(spark, build, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(build(spark, base), base, sql)


def test_latest_load_wins_and_ties_go_to_greater_load(spark):
    # made-up poll rows for the test
    rows = [("c", "usd", "2024-01-01 00:00:00", 1.0, "L1", "2024-01-01 01:00:00"),
            ("c", "usd", "2024-01-01 00:00:00", 2.0, "L2", "2024-01-01 02:00:00"),
            ("c", "usd", "2024-01-01 00:00:00", 3.0, "L0", "2024-01-01 02:00:00"),
            ("c", "usd", "2024-01-01 01:00:00", None, "L2", "2024-01-01 02:00:00")]
    df = spark.createDataFrame(rows, "coin_id string, vs_currency string, price_ts string, "
                               "price double, load_id string, loaded_at string")
    df = (df.selectExpr("coin_id", "vs_currency", "to_timestamp(price_ts) AS price_ts", "price",
                        "CAST(NULL AS double) AS market_cap", "CAST(NULL AS double) AS total_volume",
                        "load_id", "to_timestamp(loaded_at) AS loaded_at"))
    pts = prices.latest_points(df).orderBy("price_ts").collect()
    assert [p.price for p in pts] == [2.0, None]
    bars = prices.ohlc_bars(prices.priced_points(df)).collect()
    assert len(bars) == 1 and bars[0].n_points == 1 and bars[0].open == 2.0
