import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

from pyspark.sql import functions as F
from larder.operators.intervals import join_valid_version
from larder.plans import activity, bundles, grocery_revenue
from larder.session import new_run_folder
from tests.oracle import assert_matches


def test_bundles_equal_brute_force(spark):
    rng = random.Random(4)
    baskets = [{p for p in range(9) if rng.random() < (0.9 if p < 4 else 0.3)} for _ in range(60)]
    rows = [(o, p) for o, items in enumerate(baskets) for p in items] * 2 + [(None, 1), (3, None)]
    got = {tuple(r.products): r for r in bundles.product_bundles(spark.createDataFrame(rows, "order_id int, product_id int"), 12, 250).collect()}
    orders, single = sum(map(bool, baskets)), Counter(p for b in baskets for p in b)
    wanted = {s: n for k in range(3, 10) for s in combinations(range(9), k) if (n := sum(set(s) <= b for b in baskets)) >= max(12, orders / 4)}
    assert {s: r.bundle_orders for s, r in got.items()} == wanted and max(map(len, wanted)) > 3
    for s, r in got.items():
        expected = 1.0
        for p in s:
            expected *= single[p] / orders
        assert abs(r.lift - r.support / expected) < 1e-9 and r.support == r.bundle_orders / orders


def test_each_sale_gets_the_version_of_its_time(spark):
    rng, start = random.Random(6), datetime(2024, 1, 1, tzinfo=timezone.utc)
    versions = []
    for key in range(4):
        edges = sorted(rng.sample(range(200), 5))
        versions += [(key, start + timedelta(days=a), start + timedelta(days=b) if b else None, f"{key}/{a}") for a, b in zip(edges, [*edges[1:-1], None])]
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 3, 9, None]), rng.choice([None, start + timedelta(days=rng.randrange(-9, 230))])) for i in range(400)]
    got = join_valid_version(spark.createDataFrame(rows, "id int, k int, at timestamp"),
                             spark.createDataFrame(versions, "k int, valid_from timestamp, valid_to timestamp, name string"), "k", "at", ("name",))
    wanted = {i: next((n for key, a, b, n in versions if key == k and at and a <= at and (b is None or at < b)), None) for i, k, at in rows}
    assert {r.id: r.name for r in got.collect()} == wanted and got.count() == 400


def test_revenue_matches_its_statement(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(grocery_revenue.grocery_revenue_build_from_tables(spark, base), base, grocery_revenue.REVENUE_BY_MONTH_SQL)


def test_visits_end_after_a_pause_and_go_on_over_midnight(spark):
    # made-up clicks of three users: minutes after 23:00, event type
    clicks = [(1, 0, "view"), (1, 29, "purchase"), (1, 58, "view"), (1, 80, "view"), (1, 110, "purchase"), (1, 110, None),
              (2, 5, "Purchase"), (2, 5, "purchase"), (None, 5, "view"), (3, None, "view")]
    start = datetime(2024, 3, 1, 23, tzinfo=timezone.utc)
    rows = [(u, None if m is None else start + timedelta(minutes=m), e) for u, m, e in clicks]
    rows += [(4, start + timedelta(minutes=20 * i), "view") for i in range(500)]  # one visit of seven days
    got = activity.user_sessions(spark.createDataFrame(rows, "user_id long, ts timestamp, event_type string"))
    minutes = [((F.unix_micros(c) - int(start.timestamp()) * 10**6) / 60_000_000).cast("int") for c in ("session_start", "session_end")]
    assert {tuple(r) for r in got.select("user_id", *minutes, "n_events", "n_purchases").collect()} == {
        (1, 0, 80, 4, 1), (1, 110, 110, 2, 1), (2, 5, 5, 2, 1), (4, 0, 20 * 499, 500, 0)}
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(activity.user_sessions_from_tables(spark, base), base, activity.USER_SESSIONS_SQL)


def test_active_customers_are_close_and_days_can_be_added(spark):
    rng, start = random.Random(7), datetime(2024, 1, 20, 12, tzinfo=timezone.utc)
    rows = [(i, rng.choice([None, *range(3000)]), start + timedelta(days=d)) for i, d in enumerate([rng.choice([*range(20), *range(25, 40)]) for _ in range(20_000)])]
    log = spark.createDataFrame(rows + rows[:50], "order_id long, user_id long, ordered_at timestamp")
    path = f"{new_run_folder(spark, 'activity-test')}/days"
    cut = F.lit(start + timedelta(days=30))
    activity.add_days(log.where(F.col("ordered_at") < cut), path)
    for _ in range(2):  # the same days again change nothing
        activity.add_days(log.where(F.col("ordered_at") >= cut), path)
    found = sorted(activity.active_customers(spark.read.parquet(path)).collect())
    assert len(found) == 40
    for r in found:
        day = (r.activity_date - start.date()).days
        assert r.orders == sum((at - start).days == day for _, _, at in rows)
        for n in activity.RANGES:
            exact = len({u for _, u, at in rows if u is not None and day - n < (at - start).days <= day})
            assert abs(r[f"active_{n}d"] - exact) <= max(2, 0.05 * exact)
