"""Plans that must stay cheap on large tables: what is shuffled, broadcast or held in memory."""
from larder.operators.quality import orphan_count
from larder.plans import bundles, grocery_insights, grocery_marts, grocery_revenue


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def staged_plans(monkeypatch, module) -> list[str]:
    """The plans of everything that ``module`` stages from now on."""
    plans, stage = [], module.stage
    monkeypatch.setattr(module, "stage", lambda df, *name: plans.append(plan_of(df)) or stage(df, *name))
    return plans


def test_products_without_two_frequent_partners_leave_the_baskets(spark):
    baskets = spark.createDataFrame([([1, 2, 3],), ([1, 2, 3],), ([1, 4, 5],), ([1, 4, 6],), ([7],), ([],)], "items array<int>")
    assert sorted(r.product_id for r in bundles.paired_products(baskets, 2).collect()) == [1, 2, 3]


def test_category_rollup_keeps_no_table_of_order_lines_in_memory(spark, monkeypatch):
    plans = staged_plans(monkeypatch, grocery_insights)
    fact = spark.createDataFrame([(1, 10, 1, 1), (1, 10, 1, 1), (1, 11, 1, 1), (2, 10, 1, 1), (None, 10, 1, 1)],
                                 "order_id int, product_id int, aisle_id int, department_id int")
    got = {(r.level, r.product_id): (r.lines, r.orders) for r in grocery_insights.category_hierarchy_rollup(fact).collect()}
    assert got == {("product", 10): (4, 2), ("product", 11): (1, 1), ("aisle", None): (5, 2), ("department", None): (5, 2), ("all", None): (5, 2)}
    assert not [line for plan in plans for line in plan.splitlines() if "Aggregate(keys=[" in line and "order_id" in line.split("]")[0]]


def test_orphans_are_joined_once_per_key(spark):
    child, parent = (spark.createDataFrame([(k,) for k in keys], "k int") for keys in ([1, 1, 2, 3, 3, 3, None, None], [1, 2, 2, None]))
    found = orphan_count(child, child.k, parent, parent.k)
    plan = plan_of(found)
    assert "Join" not in plan and "Sort" not in plan
    assert "partial_sum(_rows" in plan.split("Exchange hashpartitioning(_key")[1]
    assert found.collect() == [(5.0,)]
    assert orphan_count(child.limit(0), child.k, parent, parent.k).collect() == [(0.0,)]


def test_priced_sales_shuffle_lines_once_before_they_are_stored(spark, monkeypatch):
    monkeypatch.setattr(grocery_revenue, "join_valid_version", lambda sales, *rest: sales)
    plans = staged_plans(monkeypatch, grocery_revenue)
    lines = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (3, 6)], "order_id int, product_id int")
    placed = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "order_id bigint, ordered_at string")
    history = spark.createDataFrame([(1,)], "valid_from int")
    got = grocery_revenue.fact_priced_sales(lines, placed.hint("merge"), history)
    assert dict(got.dtypes)["order_id"] == "int"
    assert sorted(((r.order_id, r.product_id, r.ordered_at) for r in got.collect()), key=str) == [(1, 5, "a"), (2, 5, "b"), (3, 6, None)]
    assert plans[0].count("Exchange hashpartitioning(") == 3  # lines, checkouts for their distinct rows and for the join


def test_affinity_forms_pairs_without_joining_order_lines(spark, monkeypatch):
    plans = staged_plans(monkeypatch, grocery_insights)
    lines = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 5), (2, 6), (3, 7), (None, 5), (None, 6)], "order_id int, product_id int")
    got = grocery_insights.product_affinity(lines, min_count=2)
    assert not [plan for plan in [*plans, plan_of(got)] if "Join [order_id" in plan]
    assert [(r.product_a, r.product_b, r.pair_orders, r.support) for r in got.collect()] == [(5, 6, 2, 2 / 3)]


DETAILS = "order_id int, user_id int, eval_set string, order_dow int, order_hour_of_day int, days_since_prior_order double"


def test_customer_figures_combine_lines_before_they_are_shuffled(spark):
    details = spark.createDataFrame([(1, 7, "prior", 0, 8, 2.0), (2, 7, "prior", 0, 8, 4.0), (2, 7, "prior", 0, 8, 4.0), (3, 7, "train", 0, 8, None),
                                     (4, 8, "prior", 0, 8, None), (5, 9, "prior", 0, 8, None)], DETAILS)
    lines = spark.createDataFrame([(1, 10, 0), (1, 10, 1), (1, 11, None), (2, 10, 1), (2, None, 1), (3, 12, 0), (4, None, None), (6, 13, 1), (None, 13, 1)],
                                  "order_id int, product_id int, reordered int")
    users = grocery_marts.dim_users(details, lines)
    plan = plan_of(users)
    assert "partial_collect_set(product_id" in plan.split("Exchange hashpartitioning(order_id")[-1]
    assert "hashpartitioning(user_id" in plan and ", product_id" not in "".join(part.split(")")[0] for part in plan.split("hashpartitioning(")[1:])
    got = users.select("user_id", "total_orders", "total_products_ordered", "unique_products_ordered", "loyalty_tier")
    assert sorted(tuple(r) for r in got.collect()) == [(7, 2, 8, 3, "loyal"), (8, 1, 1, 0, "exploratory"), (9, 1, 0, 0, "exploratory")]


def test_sorted_line_fact_shuffles_lines_once(spark):
    details = spark.createDataFrame([(n, n % 5, "prior", 0, n % 3, None) for n in range(40)] + [(3, 3, "prior", 0, 0, None), (3, 77, "prior", 9, 0, None),
                                                                                                (None, 1, "prior", 0, 0, None)], DETAILS)
    lines = spark.createDataFrame([(n % 50, n % 7, n, n % 2) for n in range(300)] + [(3, 1, 1, 0), (3, 1, 1, 0), (None, 1, 1, 0), (4, None, 1, None)],
                                  "order_id int, product_id int, add_to_cart_order int, reordered int")
    products = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (2, 5, None), (3, 5, 6)], "product_id int, aisle_id int, department_id int")
    times = spark.createDataFrame([(1, 0, 0), (2, 0, 1)], "time_id int, order_dow int, order_hour_of_day int")
    given = lines, products, details, spark.createDataFrame([(u,) for u in range(4)], "user_id int"), times
    fact, joined = grocery_marts.sorted_fact_order_products(*given), grocery_marts.fact_order_products(*given)
    assert "Exchange rangepartitioning(order_id" in plan_of(fact) and "Exchange hashpartitioning(order_id" not in plan_of(fact)
    assert fact.schema.simpleString() == joined.schema.simpleString()
    assert sorted(map(repr, fact.collect())) == sorted(map(repr, joined.collect()))
    ids = [r.order_id for r in fact.collect()]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)


def test_product_keys_join_the_line_fact_after_its_shuffle(spark, tmp_path):
    columns = "order_id int, product_id int, add_to_cart_order int, reordered int"
    spark.createDataFrame([(1, 1, 1), (1, 1, 2)], "product_id int, aisle_id int, department_id int").write.parquet(f"{tmp_path}/products")
    fact = grocery_marts.sorted_fact_order_products(
        spark.createDataFrame([(5, 1, 1, 0), (5, 2, 2, 1)], columns), spark.read.parquet(f"{tmp_path}/products"),
        spark.createDataFrame([(5, 3, "prior", 0, 1, None)], DETAILS), spark.createDataFrame([(3,)], "user_id int"),
        spark.createDataFrame([(9, 0, 1)], "time_id int, order_dow int, order_hour_of_day int"))
    above_shuffle = plan_of(fact).split("Exchange rangepartitioning(order_id")[0]
    assert "BroadcastHashJoin [product_id" in above_shuffle
    assert sorted(map(tuple, fact.collect()), key=repr) == [(5, 1, 1, 1, 3, 9, 1, 0), (5, 1, 1, 2, 3, 9, 1, 0), (5, None, None, None, 3, 9, 2, 1)]
