"""Business questions over the grocery star: reorders, baskets, timing, affinity.

Plan choices for large data:

- Aggregate before ranking or joining. Rankings run over aggregated rows
  (products, departments, weekday-hour pairs), never over raw lines, and a
  global top-k is ``orderBy().limit(k)``, which Spark runs as a distributed
  take-ordered without a full sort.
- Hierarchy totals first aggregate at the finest level, then roll the small
  result up, so the line fact is shuffled once.
- Product pairs use the support threshold to drop rare products *before* pairs
  are formed (a pair can only reach ``min_count`` orders if both products do),
  which keeps the exact answer while bounding the pairs emitted per basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import ratio, utc_date
from larder.operators.quality import union_all
from larder.operators.staging import stage
from larder.operators.ranking import top_k, top_k_per_group
from larder.plans.grocery_clean import CleanLayer
from larder.plans.grocery_marts import MART_CTES_SQL, Marts
from larder.plans import grocery_clean as gc
from larder.sources import Tables

# Products of a basket that are paired with all the others in one task.
BASKET_PART = 1_000
# Product pairs that one task counts in memory before they are shuffled.
TASK_PAIRS = 10_000_000


def top_reordered_products(fact: DataFrame, products_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most reorders, with line count and reorder ratio."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.coalesce(F.sum("reordered"), F.lit(0)).cast("bigint").alias("reorders"),
                        F.count(F.lit(1)).alias("lines")))
    # At most k rows, so they may be shipped to every task; stored because two joins read them.
    best = F.broadcast(stage(top_k(per_product, [F.col("reorders").desc(), F.col("product_id").asc()], k)))
    names = (products_dim.where(F.col("product_name").isNotNull())
             .join(best, "product_id", "left_semi")
             .groupBy("product_id").agg(F.min("product_name").alias("product_name")))
    return (best.join(names, "product_id", "left")
            .select("rank", "product_id", "product_name", "reorders", "lines",
                    ratio("reorders", "lines").alias("reorder_ratio")))


def reorder_ratio_by_category(fact: DataFrame) -> DataFrame:
    """Reorder ratio per (department, aisle), per department and overall.

    The overall row is there even when the fact has no lines; its ratio is then NULL.
    """
    # One row per aisle, which the two upper levels read again.
    finest = stage(fact.groupBy("department_id", "aisle_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.coalesce(F.sum("reordered"), F.lit(0)).alias("reorders")))
    keys = ("department_id", "aisle_id")
    parts = []
    for level, by in (("aisle", keys), ("department", keys[:1]), ("overall", ())):
        sums = finest.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("lines", "reorders")])
        parts.append(sums.select(F.lit(level).alias("level"), *_keys_or_null(fact, keys, by), "lines",
                                 "reorders", ratio("reorders", "lines").alias("reorder_ratio")))
    return union_all(parts)


def _keys_or_null(fact: DataFrame, keys, by) -> list[Column]:
    """``keys`` in their types in ``fact``, with NULL for those outside ``by``."""
    types = dict(fact.select(*keys).dtypes)
    return [(F.col(c) if c in by else F.lit(None)).cast(types[c]).alias(c) for c in keys]


def category_hierarchy_rollup(fact: DataFrame) -> DataFrame:
    """Line and distinct-order totals at every level of department > aisle > product.

    Of an order's lines, the first of each product, each aisle, each department
    and overall stands for the order there, so distinct orders of every level are
    sums over products, and only one row per product is left when the levels are
    formed. Lines are sorted within their order and never held in a hash table.
    """
    keys = ("department_id", "aisle_id", "product_id")
    basket = Window.partitionBy("order_id").orderBy(*keys)
    starts = {"all": F.row_number().over(basket) == 1}
    for level, key, above in (("department", "department_id", "all"), ("aisle", "aisle_id", "department"),
                              ("product", "product_id", "aisle")):
        starts[level] = starts[above] | ~F.lag(key).over(basket).eqNullSafe(F.col(key))
    marked = fact.select(*keys, "order_id", *[start.alias(level) for level, start in starts.items()])
    products = stage(marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(F.col(level) & F.col("order_id").isNotNull()).alias(level) for level in starts]))
    parts = []
    for depth, level in ((3, "product"), (2, "aisle"), (1, "department"), (0, "all")):
        by = keys[:depth]
        totals = products.groupBy(*by).agg(*[F.coalesce(F.sum(total), F.lit(0)).alias(name)
                                             for total, name in (("lines", "lines"), (level, "orders"))])
        parts.append(totals.select(F.lit(level).alias("level"), *_keys_or_null(fact, keys, by),
                                   "lines", "orders"))
    return union_all(parts)


def top_products_per_department(fact: DataFrame, k: int = 3) -> DataFrame:
    """The k products with the most lines in each department."""
    per_product = (fact.where(F.col("department_id").isNotNull() & F.col("product_id").isNotNull())
                   .groupBy("department_id", "product_id").agg(F.count(F.lit(1)).alias("lines")))
    ranked = top_k_per_group(per_product, ["department_id"],
                             [F.col("lines").desc(), F.col("product_id").asc()], k)
    return ranked.select("department_id", "rank", "product_id", "lines")


def customer_reorder_frequency(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per user: distinct orders, reordered lines per order and mean gap."""
    visits = orders.select("order_id", "user_id", "days_since_prior_order").distinct()
    per_user = (visits.groupBy("user_id")
                .agg(F.count_distinct("order_id").alias("n_orders"),
                     F.avg("days_since_prior_order").alias("mean_days_between")))
    # Lines are summed per order first, so the join carries one row per order.
    per_order = lines.groupBy("order_id").agg(F.sum("reordered").alias("reordered_lines"))
    owners = visits.select("order_id", "user_id").distinct()
    per_user_lines = (owners.join(per_order, "order_id")
                      .groupBy("user_id").agg(F.sum("reordered_lines").alias("reordered_lines")))
    reordered = F.coalesce(F.col("reordered_lines"), F.lit(0)).cast("bigint")
    return (per_user.join(per_user_lines, "user_id", "left")
            .select("user_id", F.col("n_orders").cast("bigint"),
                    reordered.alias("reordered_lines"),
                    ratio(reordered, F.col("n_orders")).alias("reorders_per_order"),
                    "mean_days_between"))


def orders_by_day_hour(orders: DataFrame) -> DataFrame:
    """Distinct orders per (weekday, hour), their share and a popularity rank.

    The rank window runs over at most 7 x 24 aggregated rows.
    """
    valid = orders.where(F.col("order_dow").between(0, 6)
                         & F.col("order_hour_of_day").between(0, 23))
    cells = valid.groupBy("order_dow", "order_hour_of_day").agg(
        F.count_distinct("order_id").alias("n_orders"))
    total = valid.agg(F.count_distinct("order_id")).scalar()
    order = Window.orderBy(F.col("n_orders").desc(), F.col("order_dow").asc(),
                           F.col("order_hour_of_day").asc())
    return cells.select("order_dow", "order_hour_of_day", F.col("n_orders").cast("bigint"),
                        ratio(F.col("n_orders"), total).alias("share"),
                        F.row_number().over(order).cast("int").alias("rank"))


def repeat_customer_share(orders: DataFrame) -> DataFrame:
    """Share of orders placed by users with two or more orders."""
    pairs = orders.select("order_id", "user_id").distinct()
    repeaters = (pairs.groupBy("user_id").agg(F.count_distinct("order_id").alias("n"))
                 .where(F.col("n") >= 2).select("user_id"))
    repeat = (pairs.join(repeaters, "user_id", "left_semi")
              .agg(F.count_distinct("order_id")).scalar())
    totals = pairs.agg(F.count_distinct("order_id").cast("bigint").alias("total_orders"))
    return (totals.select("total_orders", repeat.cast("bigint").alias("repeat_orders"))
            .withColumn("repeat_share", ratio("repeat_orders", "total_orders")))


def product_affinity(lines: DataFrame, min_count: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_count`` orders, with
    support, confidence (a to b) and lift.

    Exact: a product with fewer than ``min_count`` lines can't be in such a
    pair, so it is left out of the baskets. Lines are shuffled once, into one row
    per order with its sorted products, which then yields its pairs in place,
    each once (``a < b``). They are counted with a map-side partial aggregation.
    """
    # Stored, so that Spark knows the size of this list and need not shuffle the lines to join it.
    sold = stage(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
                 .select("product_id", F.col("product_id").alias("item")))
    # One row per order, also for those without such products: they count for the support.
    baskets = stage(lines.select("order_id", "product_id").join(sold, "product_id", "left").select("order_id", "item")
                    .repartition("order_id").groupBy("order_id").agg(F.sort_array(F.collect_set("item")).alias("items")))
    n_orders = baskets.agg(F.count("order_id")).scalar()
    item_orders = stage(baskets.select(F.explode("items").alias("product_id"))
                        .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_item")))
    pairs = (basket_pairs(baskets.where(F.col("order_id").isNotNull()))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders"))
             .where(F.col("pair_orders") >= min_count))
    na = item_orders.select(F.col("product_id").alias("product_a"), F.col("n_item").alias("n_a"))
    nb = item_orders.select(F.col("product_id").alias("product_b"), F.col("n_item").alias("n_b"))
    joined = pairs.join(na, "product_a").join(nb, "product_b")
    n_ab, n_all = F.col("pair_orders").cast("double"), n_orders.cast("double")
    return joined.select(
        "product_a", "product_b", F.col("pair_orders").cast("bigint"),
        (n_ab / n_all).alias("support"),
        (n_ab / F.col("n_a")).alias("confidence"),
        (n_ab * n_all / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def basket_pairs(baskets: DataFrame) -> DataFrame:
    """Every two products of each basket (order_id, sorted items) as product_a < product_b.

    Baskets are dealt to as many tasks as their pairs need, so that each can count
    its pairs in memory. A basket of more than ``BASKET_PART`` products goes to
    several tasks, each of which pairs some of them with all that follow.
    """
    size = F.size("items").cast("bigint")
    n_pairs = baskets.agg(F.coalesce(F.sum(size * (size - 1)), F.lit(0))).first()[0] // 2
    last = F.greatest(F.ceil(size / BASKET_PART).cast("int") - 1, F.lit(0))
    firsts = (baskets.select("order_id", "items", F.explode(F.sequence(F.lit(0), last)).alias("part"))
              .repartition(n_pairs // TASK_PAIRS + 1, "order_id", "part")
              .select("items", "part", F.posexplode(F.slice("items", F.col("part") * BASKET_PART + 1, F.lit(BASKET_PART))).alias("at", "product_a")))
    following = F.slice("items", F.col("part") * BASKET_PART + F.col("at") + 2, F.size("items"))
    return firsts.select("product_a", F.explode(following).alias("product_b"))


def product_reorder_intervals(lines: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per product, the days that customers let pass before they buy it again.

    Buying days are distinct (user, product, date), so repeated lines and
    checkouts don't count twice, and the window over a user's product holds at
    most one row per day.
    """
    placed = (checkouts.where(F.col("user_id").isNotNull() & F.col("ordered_at").isNotNull())
              .select("order_id", "user_id", utc_date("ordered_at").alias("day")).distinct())
    days = (lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
            .join(placed, "order_id").select("user_id", "product_id", "day").distinct())
    earlier = F.lag("day").over(Window.partitionBy("user_id", "product_id").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", earlier)).where(F.col("gap").isNotNull())
    # Summed per user first: a product that everybody buys again is spread over its users.
    return (gaps.groupBy("product_id", "gap", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("product_id").agg(
                F.count_distinct("user_id").alias("n_users"), F.sum("n").alias("n_intervals"),
                (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("mean_days"),
                F.percentile("gap", F.lit(0.5), F.col("n")).alias("median_days")))


# --------------------------------------------------------------------------
# Over a folder of raw tables
# --------------------------------------------------------------------------

def top_reordered_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    m = Marts(spark, base)
    return top_reordered_products(m.fact_order_products(), m.dim_products())


def reorder_ratio_by_category_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return reorder_ratio_by_category(Marts(spark, base).fact_order_products())


def category_hierarchy_rollup_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return category_hierarchy_rollup(Marts(spark, base).fact_order_products())


def top_products_per_department_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_products_per_department(Marts(spark, base).fact_order_products())


def customer_reorder_frequency_from_tables(spark: SparkSession, base: str) -> DataFrame:
    c = CleanLayer(spark, base)
    return customer_reorder_frequency(c.orders(), c.lines())


def orders_by_day_hour_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return orders_by_day_hour(CleanLayer(spark, base).orders())


def repeat_customer_share_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return repeat_customer_share(CleanLayer(spark, base).orders())


def product_reorder_intervals_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return product_reorder_intervals(CleanLayer(spark, base).lines(), Tables(spark, base)["checkouts"])


def product_affinity_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return product_affinity(CleanLayer(spark, base).prior_lines())


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

TOP_REORDERED_PRODUCTS_SQL = f"""
WITH {MART_CTES_SQL},
per AS (SELECT product_id, CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders,
               count(*) AS lines
        FROM fact_order_products WHERE product_id IS NOT NULL GROUP BY product_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY reorders DESC, product_id) AS INTEGER) AS rank,
                  * FROM per)
SELECT r.rank, r.product_id,
       (SELECT min(product_name) FROM dim_products d WHERE d.product_id = r.product_id) AS product_name,
       r.reorders, r.lines, CAST(r.reorders AS DOUBLE) / r.lines AS reorder_ratio
FROM ranked r WHERE rank <= 10
"""

REORDER_RATIO_BY_CATEGORY_SQL = f"""
WITH {MART_CTES_SQL}
SELECT CASE grouping(department_id, aisle_id) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
            ELSE 'overall' END AS level,
       department_id, aisle_id, count(*) AS lines,
       CAST(coalesce(sum(reordered), 0) AS BIGINT) AS reorders,
       CAST(coalesce(sum(reordered), 0) AS DOUBLE) / count(*) AS reorder_ratio
FROM fact_order_products GROUP BY ROLLUP (department_id, aisle_id)
"""

CATEGORY_HIERARCHY_ROLLUP_SQL = f"""
WITH {MART_CTES_SQL}
SELECT CASE grouping(department_id, aisle_id, product_id) WHEN 0 THEN 'product'
            WHEN 1 THEN 'aisle' WHEN 3 THEN 'department' ELSE 'all' END AS level,
       department_id, aisle_id, product_id, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM fact_order_products GROUP BY ROLLUP (department_id, aisle_id, product_id)
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {MART_CTES_SQL},
per AS (SELECT department_id, product_id, count(*) AS lines FROM fact_order_products
        WHERE department_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
SELECT department_id, rank, product_id, lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY department_id ORDER BY lines DESC, product_id)
                 AS INTEGER) AS rank FROM per)
WHERE rank <= 3
"""

CUSTOMER_REORDER_FREQUENCY_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id, days_since_prior_order FROM ({gc.CLEAN_ORDERS_SQL})),
l AS ({gc.CLEAN_ORDER_PRODUCTS_PRIOR_SQL} UNION ALL {gc.CLEAN_ORDER_PRODUCTS_TRAIN_SQL}),
u AS (SELECT user_id, count(DISTINCT order_id) AS n_orders,
             avg(days_since_prior_order) AS mean_days_between FROM o GROUP BY user_id),
r AS (SELECT p.user_id, sum(l.reordered) AS reordered_lines
      FROM (SELECT DISTINCT order_id, user_id FROM o) p JOIN l ON p.order_id = l.order_id
      GROUP BY p.user_id)
SELECT u.user_id, u.n_orders, CAST(coalesce(r.reordered_lines, 0) AS BIGINT) AS reordered_lines,
       CAST(coalesce(r.reordered_lines, 0) AS DOUBLE) / u.n_orders AS reorders_per_order,
       u.mean_days_between
FROM u LEFT JOIN r ON u.user_id = r.user_id
"""

ORDERS_BY_DAY_HOUR_SQL = f"""
WITH v AS (SELECT * FROM ({gc.CLEAN_ORDERS_SQL})
           WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23),
c AS (SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS n_orders FROM v GROUP BY ALL)
SELECT order_dow, order_hour_of_day, n_orders,
       CAST(n_orders AS DOUBLE) / (SELECT count(DISTINCT order_id) FROM v) AS share,
       CAST(row_number() OVER (ORDER BY n_orders DESC, order_dow, order_hour_of_day) AS INTEGER)
         AS rank
FROM c
"""

REPEAT_CUSTOMER_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT order_id, user_id FROM ({gc.CLEAN_ORDERS_SQL})),
r AS (SELECT user_id FROM p GROUP BY user_id HAVING count(DISTINCT order_id) >= 2)
SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE user_id IN (SELECT user_id FROM r)) AS repeat_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE user_id IN (SELECT user_id FROM r)) AS DOUBLE)
         / nullif(count(DISTINCT order_id), 0) AS repeat_share
FROM p
"""

PRODUCT_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({gc.CLEAN_ORDER_PRODUCTS_PRIOR_SQL})),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
i AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY ALL HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.pair_orders,
       CAST(p.pair_orders AS DOUBLE) / n.n AS support,
       CAST(p.pair_orders AS DOUBLE) / ia.c AS confidence,
       CAST(p.pair_orders AS DOUBLE) * n.n / (CAST(ia.c AS DOUBLE) * ib.c) AS lift
FROM p, n, i ia, i ib WHERE ia.product_id = p.product_a AND ib.product_id = p.product_b
"""

PRODUCT_REORDER_INTERVALS_SQL = f"""
WITH l AS ({gc.CLEAN_ORDER_PRODUCTS_PRIOR_SQL} UNION ALL {gc.CLEAN_ORDER_PRODUCTS_TRAIN_SQL}),
d AS (SELECT DISTINCT c.user_id, l.product_id, CAST(c.ordered_at AS DATE) AS day
      FROM l JOIN checkouts c ON c.order_id = l.order_id WHERE c.user_id IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY day) AS gap FROM d)
SELECT product_id, count(DISTINCT user_id) AS n_users, count(*) AS n_intervals, avg(gap) AS mean_days,
       median(gap) AS median_days
FROM g WHERE gap IS NOT NULL GROUP BY product_id
"""
