import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from larder.plans import churn_model as cm
from larder.session import new_run_folder
from larder.sources import Tables
from larder.streaming import matching


def test_orders_are_matched_at_once_and_missing_ones_reported_in_time(spark):
    start, root = datetime(2025, 1, 1, tzinfo=timezone.utc), new_run_folder(spark, "match-test")

    def run(orders, checkouts):
        """Land rows (order id, hour of arrival), then return all that is reported so far."""
        for name, rows, schema in (("orders", orders, matching.ARRIVED_ORDER), ("checkouts", checkouts, matching.ARRIVED_CHECKOUT)):
            landed = [(i, *([start] * (name == "checkouts")), start + timedelta(hours=h)) for i, h in rows]
            spark.createDataFrame(landed, schema).write.mode("append").parquet(f"{root}/{name}")
        matching.run_order_matching(spark, f"{root}/orders", f"{root}/checkouts", f"{root}/out", f"{root}/checkpoint")
        return sorted((r.order_id, r.status, r.ordered_at is not None) for r in matching.read_matches(spark, f"{root}/out").collect())

    assert run([(1, 0), (1, 1), (2, 0)], [(1, 5), (3, 2)]) == [(1, "matched", True)]
    assert run([(3, 47), (4, 40)], [(1, 6)]) == [(1, "matched", True), (3, "matched", True)]
    done = run([(None, 300)], [(None, 300)])
    assert done == [(1, "matched", True), (2, "no checkout", False), (3, "matched", True), (4, "no checkout", False)]
    assert run([(5, 301)], [(None, 302)]) == done


def test_churn_risk_is_learned_before_the_cut_off(spark):
    log = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))["checkouts"]
    risks = cm.churn_risk(log)
    early = log.where(F.col("ordered_at") < F.lit(cm.CUT_OFF))
    assert {tuple(r) for r in risks.collect()} == {tuple(r) for r in cm.churn_risk(early).collect()}
    assert risks.count() == early.where("user_id is not null").agg(F.count_distinct("user_id")).first()[0]
    assert cm.brier_score(risks, log).first().brier_score <= 0.1
    assert cm.churn_risk(log.limit(0)).count() == 0


def test_outcomes_at_the_edges_of_the_window(spark):
    days = {1: [-1], 2: [-1, 0], 3: [-5, 29.99], 4: [-5, 30], 5: [3]}
    rows = [(u, cm.CUT_OFF + timedelta(days=d)) for u, found in days.items() for d in found]
    log = spark.createDataFrame(rows, "user_id long, ordered_at timestamp")
    outcomes = cm.with_outcome(cm.customer_state(log, cm.CUT_OFF), log, cm.CUT_OFF).collect()
    assert {r.user_id: r.lost for r in outcomes} == {1: 1, 2: 0, 3: 0, 4: 1}
