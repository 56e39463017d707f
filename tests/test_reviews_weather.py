import os

import pytest

from larder.plans import reviews as rv
from larder.plans import review_model as rm
from larder.plans import weather as wx
from tests.oracle import assert_matches

CASES = [
    (rv.restaurant_leaderboard_from_tables, rv.RESTAURANT_LEADERBOARD_SQL),
    (rv.sentiment_distribution_from_tables, rv.SENTIMENT_DISTRIBUTION_SQL),
    (rv.outcome_rate_by_group_from_tables, rv.OUTCOME_RATE_BY_GROUP_SQL),
    (rv.measure_correlation_from_tables, rv.MEASURE_CORRELATION_SQL),
    (wx.flatten_weather_payloads_from_tables, wx.FLATTEN_WEATHER_PAYLOADS_SQL),
    (wx.weather_history_build_from_tables, wx.WEATHER_HISTORY_BUILD_SQL),
    (wx.check_domain_table_from_tables, wx.CHECK_DOMAIN_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_models_match_duckdb(spark, build, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(build(spark, base), base, sql)


def test_sentiment_model_holdout_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    reviews = spark.read.parquet(f"{base}/restaurant_reviews.parquet")
    preds = rm.predict_sentiment(rm.fit_sentiment_model(reviews), reviews).cache()
    assert preds.count() == reviews.select("review_id").distinct().count()
    assert preds.where("predicted_sentiment IS NULL").count() == 0
    acc = rm.holdout_accuracy(reviews, preds).first()
    assert acc.n_holdout > 20 and acc.accuracy >= 0.70


def test_truncated_bodies_are_quarantined(spark):
    # made-up payload bodies for the test
    good = ('{"latitude":1.0,"longitude":2.0,"location_name":"X","hourly":{"time":'
            '["2024-01-01T00:00","2024-01-01T01:00"],"temperature_2m":[1.5,null],'
            '"precipitation":[0.0],"weather_code":[3,99]}}')
    rows = [(1, 10, good), (2, 10, good[:40]), (3, 10, ""), (4, 10, "[1,2]")]
    df = spark.createDataFrame(rows, "payload_id long, location_id long, body string") \
        .selectExpr("payload_id", "location_id", "current_timestamp() AS fetched_at", "body")
    flat = wx.flatten_weather_payloads(df).orderBy("local_ts").collect()
    assert [r.temperature_2m for r in flat] == [1.5, None]
    assert [r.precipitation for r in flat] == [0.0, None]
    assert sorted(r.payload_id for r in wx.quarantined_payloads(df).collect()) == [2, 3, 4]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_review_job_writes_three_tables(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(rv.review_insights_build_from_tables(spark, base), base,
                   rv.REVIEW_INSIGHTS_BUILD_SQL)


def test_only_whole_json_objects_are_weather(spark):
    body = '{"latitude": 1.5, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "temperature_2m": [3.5], "weather_code": [1, null, 7]}}'
    rows = [(1, body), (2, body + "xyz"), (3, body + "," + body), (4, body + "\n"), (5, body[:-1]), (6, ""), (7, None)]
    payloads = spark.createDataFrame([(i, 9, b) for i, b in rows], "payload_id long, location_id long, body string").selectExpr(
        "payload_id", "location_id", "TIMESTAMP '2024-01-02 00:00:00' AS fetched_at", "body")
    hours = wx.flatten_weather_payloads(payloads).collect()
    assert sorted((r.payload_id, r.local_ts.hour, r.temperature_2m, r.weather_code) for r in hours) == [
        (1, 0, 3.5, 1), (1, 1, None, None), (4, 0, 3.5, 1), (4, 1, None, None)]
    assert sorted(r.payload_id for r in wx.quarantined_payloads(payloads).collect()) == [2, 3, 5, 6, 7]
