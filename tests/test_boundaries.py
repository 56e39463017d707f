"""Boundary cases on made-up rows: segment and tier thresholds, rounding,
dayparts, and the publication gate."""

import pytest

from larder.operators.quality import ColumnTest, DeclaredTestsFailed, require_passing, run_suite
from larder.plans import grocery_marts as gm


def _details(spark, rows):
    return spark.createDataFrame(rows, "order_id int, user_id int, eval_set string, order_dow int, "
                                       "order_hour_of_day int, days_since_prior_order double")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "order_id int, product_id int, add_to_cart_order int, "
                                       "reordered int")


def test_segments_at_their_thresholds(spark):
    # made-up users with 9, 10, 19, 20, 49 and 50 prior orders
    counts = {1: 9, 2: 10, 3: 19, 4: 20, 5: 49, 6: 50}
    details, oid = [], 0
    for user, n in counts.items():
        for _ in range(n):
            oid += 1
            details.append((oid, user, "prior", 1, 10, 7.0))
    out = {r.user_id: r.customer_segment
           for r in gm.dim_users(_details(spark, details), _lines(spark, [])).collect()}
    assert out == {1: "low frequency", 2: "regular", 3: "regular", 4: "medium frequency",
                   5: "medium frequency", 6: "high frequency"}


def test_tiers_at_exact_shares_and_rounding_ties_to_even(spark):
    # made-up users: reorder shares of exactly 0.3, 0.5 and 0.7 over 10 lines,
    # and one user with 17 lines over 8 orders (2.125 rounds to 2.12)
    details, lines = [], []
    for user, reorders in ((1, 3), (2, 5), (3, 7)):
        details.append((user, user, "prior", 1, 10, None))
        lines += [(user, p, p, 1 if p <= reorders else 0) for p in range(1, 11)]
    for k in range(8):
        details.append((100 + k, 9, "prior", 1, 10, float(k)))
    lines += [(100 + (p % 8), p, 1, 0) for p in range(17)]
    out = {r.user_id: r for r in gm.dim_users(_details(spark, details), _lines(spark, lines)).collect()}
    assert [out[u].loyalty_tier for u in (1, 2, 3)] == ["moderate", "loyal", "very loyal"]
    assert out[9].avg_basket_size == 2.12 and out[9].total_products_ordered == 17
    assert out[9].avg_days_between_orders == 3.5
    assert out[1].avg_days_between_orders is None


def test_dayparts_at_hour_borders(spark):
    # made-up orders at each border hour, one with no hour
    hours = [5, 6, 11, 12, 17, 18, 21, 22, None]
    details = _details(spark, [(i, 1, "prior", 6, h, None) for i, h in enumerate(hours)])
    got = {r.order_hour_of_day: (r.time_of_day, r.is_weekend) for r in gm.dim_time(details).collect()}
    assert got == {5: ("late night", 1), 6: ("morning", 1), 11: ("morning", 1),
                   12: ("afternoon", 1), 17: ("afternoon", 1), 18: ("evening", 1),
                   21: ("evening", 1), 22: ("late night", 1), None: ("late night", 1)}
    ids = [r.time_id for r in gm.dim_time(details).orderBy("time_id").collect()]
    assert ids == list(range(1, len(hours) + 1))


def test_gate_stops_only_on_error_severity(spark):
    # made-up table with one NULL key and one repeated key
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    warn_only = run_suite({"t": df}, [ColumnTest("t", "k", "unique", severity="warn")])
    require_passing(warn_only)
    assert warn_only.first().status == "warn"
    failing = run_suite({"t": df}, [ColumnTest("t", "k", "not_null"),
                                    ColumnTest("t", "k", "unique", severity="warn")])
    with pytest.raises(DeclaredTestsFailed):
        require_passing(failing)
