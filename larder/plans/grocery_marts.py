"""Mart layer of the grocery warehouse: a star with a snowflaked product chain.

Dimensions: aisles, departments, products (department taken from the aisle),
time of week and users. Facts: orders and order lines.

Plan shape, chosen for large data:

- Per-user figures are aggregated before any join, so joins carry one row per
  user instead of one per line. Distinct counts use Spark's two-level
  aggregation, which shuffles on (user, value) first and so spreads a user
  holding a large share of the rows over many tasks.
- The line fact attaches the user and time keys to *orders* first, then joins
  the lines once to that keyed order table.
- The small lists (time of week, products) are stored once and read by every
  mart that needs them. Spark knows the size of a stored table and broadcasts it
  only below its threshold; otherwise the join stays a shuffle join and adaptive
  execution splits skewed partitions, such as the paper bag that sits in most
  baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import first_band, ratio, round_even, trim_spaces
from larder.operators.staging import stage
from larder.plans import grocery_clean as gc
from larder.plans.grocery_clean import CleanLayer

# Labels of the customer dimension, lower case as the marts publish them.
SEGMENT_LABELS = ("high frequency", "medium frequency", "regular", "low frequency")
TIER_LABELS = ("very loyal", "loyal", "moderate", "exploratory")
# The same labels in Title Case, for reports that prefer them.
SEGMENT_LABELS_TITLE = ("High Frequency", "Medium Frequency", "Regular", "Low Frequency")
TIER_LABELS_TITLE = ("Very Loyal", "Loyal", "Moderate", "Exploratory")
# Lower bounds: orders for the segments, reorder share for the tiers.
SEGMENT_BOUNDS = (50, 20, 10)
TIER_BOUNDS = (0.7, 0.5, 0.3)

# Day names for weekdays 0..6 in the time dimension.
DAY_NAMES_LOWER = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
DAY_NAMES_TITLE = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
# Parts of the day by hour: 6-11, 12-17, 18-21, and everything else.
DAYPARTS_LOWER = ("morning", "afternoon", "evening", "late night")
DAYPARTS_TITLE = ("Morning", "Afternoon", "Evening", "Late Night")
WEEKEND_DAYS = (0, 6)


def _day_name(dow, names, default):
    out = None
    for i, name in enumerate(names):
        cond = dow == F.lit(i)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(default).cast("string"))


def _daypart(hour, labels):
    return (F.when(hour.between(6, 11), F.lit(labels[0]))
            .when(hour.between(12, 17), F.lit(labels[1]))
            .when(hour.between(18, 21), F.lit(labels[2]))
            .otherwise(F.lit(labels[3])))


def _is_weekend(dow):
    return F.when(dow.isin(*WEEKEND_DAYS), 1).otherwise(0).cast("int")


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def dim_aisles(aisles: DataFrame, aisle_map: DataFrame) -> DataFrame:
    """Each clean aisle with its trimmed name and every department it maps to."""
    return (aisles.join(aisle_map, on="aisle_id", how="left")
            .select("aisle_id", trim_spaces("aisle").alias("aisle_name"), "department_id"))


def dim_departments(departments: DataFrame) -> DataFrame:
    return departments.select("department_id",
                              trim_spaces("department").alias("department_name"))


def dim_products(details: DataFrame, aisles_dim: DataFrame) -> DataFrame:
    """Products with the department of their aisle (not the product's own)."""
    aisle_departments = aisles_dim.select("aisle_id", "department_id")
    return (details.join(aisle_departments, on="aisle_id", how="left")
            .select("product_id", trim_spaces("product_name").alias("product_name"),
                    "aisle_id", "department_id"))


def dim_time(details: DataFrame) -> DataFrame:
    """Time-of-week dimension over observed (weekday, hour) pairs, numbered 1..n.

    The numbering window runs over the *distinct* pairs only, whose count is
    bounded by the distinct weekday and hour values, not by the order count.
    """
    pairs = (details.where(F.col("order_dow").isNotNull())
             .select("order_dow", "order_hour_of_day").distinct())
    order = Window.orderBy(F.col("order_dow").asc(), F.col("order_hour_of_day").asc_nulls_last())
    dow, hour = F.col("order_dow"), F.col("order_hour_of_day")
    return pairs.select(
        F.row_number().over(order).cast("int").alias("time_id"),
        dow,
        _day_name(dow, DAY_NAMES_LOWER, "unknown").alias("day_name"),
        hour,
        _daypart(hour, DAYPARTS_LOWER).alias("time_of_day"),
        _is_weekend(dow).alias("is_weekend"),
    )


def dim_time_smart_key(orders: DataFrame) -> DataFrame:
    """Time-of-week dimension keyed weekday*100+hour, which needs no lookup."""
    pairs = orders.select("order_dow", "order_hour_of_day").distinct()
    dow, hour = F.col("order_dow"), F.col("order_hour_of_day")
    return pairs.select(
        (dow * 100 + hour).cast("int").alias("time_id"),
        hour.alias("hour"),
        dow.alias("day_of_week"),
        _day_name(dow, DAY_NAMES_TITLE, None).alias("day_name"),
        _daypart(hour, DAYPARTS_TITLE).alias("time_of_day"),
        _is_weekend(dow).alias("is_weekend"),
    )


def users_with_prior_orders(details: DataFrame) -> DataFrame:
    """The key set of the customer dimension: users with a prior-set order."""
    return details.where(F.col("eval_set") == "prior").select("user_id").distinct()


def dim_users(details: DataFrame, prior_lines: DataFrame,
              segment_labels=SEGMENT_LABELS, tier_labels=TIER_LABELS) -> DataFrame:
    """Customer dimension: orders, mean gap, basket size, segment and loyalty tier.

    One row per user with a prior-set order. Order figures come from prior
    orders; line figures from every order joined to the prior lines.

    Lines travel as one row per order with its set of products, and products as
    sets per user. Both are combined before they are shuffled, and no set is
    larger than the product list, however many lines an order or a user has.
    """
    per_user_orders = (details.where(F.col("eval_set") == "prior")
                       .groupBy("user_id")
                       .agg(F.count_distinct("order_id").alias("total_orders"),
                            F.avg("days_since_prior_order").alias("mean_gap")))
    baskets = prior_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("reorders"), F.collect_set("product_id").alias("products"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0  # an order's counts stand on each of its products
    per_user_lines = (details.select("order_id", "user_id")
                      .join(baskets, "order_id")
                      .select("user_id", "lines", "reorders", F.posexplode_outer("products").alias("at", "product_id"))
                      .groupBy("user_id")
                      .agg(F.sum(F.when(first, F.col("lines"))).alias("lines"),
                           F.size(F.collect_set("product_id")).alias("products"),
                           F.sum(F.when(first, F.col("reorders"))).alias("reorders")))
    joined = per_user_orders.join(per_user_lines, "user_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    products = F.coalesce(F.col("products"), F.lit(0)).cast("bigint")
    reorders = F.coalesce(F.col("reorders"), F.lit(0)).cast("bigint")
    share = ratio(reorders, lines)
    return joined.select(
        F.col("user_id"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_even("mean_gap").alias("avg_days_between_orders"),
        lines.alias("total_products_ordered"),
        products.alias("unique_products_ordered"),
        round_even(ratio(lines, F.col("total_orders"))).alias("avg_basket_size"),
        first_band(F.col("total_orders"), list(zip(SEGMENT_BOUNDS, segment_labels[:3])),
                   segment_labels[3]).alias("customer_segment"),
        first_band(share, list(zip(TIER_BOUNDS, tier_labels[:3])),
                   tier_labels[3]).alias("loyalty_tier"),
    )


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------

def _keyed_orders(details: DataFrame, known_users: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Orders with the user key (NULL without a prior order) and time key attached."""
    users = known_users.select(F.col("user_id").alias("dim_user_id"))
    times = time_dim.select("order_dow", "order_hour_of_day", "time_id")
    return (details
            .join(users, details["user_id"] == users["dim_user_id"], "left")
            .join(times, ["order_dow", "order_hour_of_day"], "left"))


def fact_orders(details: DataFrame, sequence: DataFrame, known_users: DataFrame,
                time_dim: DataFrame) -> DataFrame:
    """Order fact: each order with its user key, time key and sequence number."""
    keyed = _keyed_orders(details, known_users, time_dim)
    seq = sequence.select("order_id", "order_number")
    return (keyed.join(seq, "order_id", "left")
            .select("order_id", F.col("dim_user_id").alias("user_id"), "time_id",
                    "order_number", trim_spaces("eval_set").alias("eval_set"),
                    "days_since_prior_order"))


def fact_order_products(lines: DataFrame, products_dim: DataFrame, details: DataFrame,
                        known_users: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Line-level fact over prior and train lines with every dimension key."""
    keyed = (_keyed_orders(details, known_users, time_dim)
             .select("order_id", "dim_user_id", "time_id"))
    prods = products_dim.select(F.col("product_id").alias("dim_product_id"),
                                "aisle_id", "department_id")
    joined = (lines
              .join(keyed, "order_id", "left")
              .join(prods, F.col("product_id") == F.col("dim_product_id"), "left"))
    return joined.select("order_id", F.col("dim_product_id").alias("product_id"),
                         "aisle_id", "department_id", F.col("dim_user_id").alias("user_id"),
                         "time_id", "add_to_cart_order", "reordered")


def sorted_fact_order_products(lines: DataFrame, products_dim: DataFrame, details: DataFrame,
                               known_users: DataFrame, time_dim: DataFrame) -> DataFrame:
    """The rows of ``fact_order_products``, range-partitioned and sorted on order_id.

    Orders and lines go through one range shuffle together and meet where they
    are stored. Joining first and sorting then would shuffle every line twice.
    Products come last, so the shuffle carries neither their keys nor the copies
    of a line whose product has several departments. A product list that is too
    large to broadcast costs a shuffle of the lines in either order; rows are
    then sorted within each file, but files overlap.
    """
    key = F.struct(F.col("dim_user_id").alias("user_id"), "time_id")
    orders = _keyed_orders(details, known_users, time_dim).where(F.col("order_id").isNotNull()).select("order_id", key.alias("_order"))
    prods = products_dim.select(F.col("product_id").alias("dim_product_id"), "aisle_id", "department_id")
    columns = lines.select("order_id", "product_id", "add_to_cart_order", "reordered")
    both = columns.unionByName(orders, allowMissingColumns=True).repartitionByRange("order_id")
    matches = F.collect_list("_order").over(Window.partitionBy("order_id"))
    return (both.withColumn("_matches", matches).where(F.col("_order").isNull())
            .withColumn("_match", F.explode_outer("_matches"))
            .join(prods, F.col("product_id") == F.col("dim_product_id"), "left")
            .select("order_id", F.col("dim_product_id").alias("product_id"), "aisle_id", "department_id",
                    "_match.user_id", "_match.time_id", "add_to_cart_order", "reordered")
            .sortWithinPartitions("order_id"))


def fact_orders_basket_size(orders: DataFrame, prior_lines: DataFrame,
                            train_lines: DataFrame) -> DataFrame:
    """Order fact with an arithmetic time key and line counts per line set."""
    counts = (prior_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("total_items"))
              .unionByName(train_lines.groupBy("order_id")
                           .agg(F.count(F.lit(1)).alias("total_items"))))
    return (orders.join(counts, "order_id", "left")
            .select("order_id", "user_id",
                    (F.col("order_dow") * 100 + F.col("order_hour_of_day")).cast("int")
                    .alias("time_id"),
                    "order_number", "days_since_prior_order",
                    F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint")
                    .alias("total_items")))


def fact_order_lines_keyed(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Prior and train lines stacked, with a text line key and unit quantity."""
    lines = prior_lines.unionByName(train_lines)
    return lines.select(
        F.concat(F.col("order_id").cast("string"), F.lit("_"),
                 F.col("product_id").cast("string")).alias("order_product_id"),
        "order_id", "product_id", "add_to_cart_order",
        F.col("reordered").alias("is_reordered"),
        F.lit(1).cast("int").alias("quantity"),
    )


# --------------------------------------------------------------------------
# The marts read from a folder of raw tables
# --------------------------------------------------------------------------

class Marts:
    """The mart models over the raw grocery tables of one folder.

    The parsed orders feed several marts and several joins of one mart (user
    keys, time keys, the order join itself), and so do the product and time
    dimensions. They are computed once per ``Marts`` and staged in the shared
    scratch folder on first use. Order
    lines are read once per mart and stream straight into their joins.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.clean = CleanLayer(spark, base)
        self._staged: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._staged:
            self._staged[name] = stage(build())
        return self._staged[name]

    def details(self) -> DataFrame:
        return self._once("order_details", self.clean.order_details)

    def prior_lines(self) -> DataFrame:
        return self.clean.prior_lines()

    def lines(self) -> DataFrame:
        return self.clean.lines()

    def dim_aisles(self) -> DataFrame:
        return dim_aisles(self.clean.aisles(), gc.aisle_department_map(self.clean.products()))

    def dim_departments(self) -> DataFrame:
        return dim_departments(self.clean.departments())

    def dim_products(self) -> DataFrame:
        return self._once("dim_products", lambda: dim_products(
            gc.product_details(self.clean.products()), self.dim_aisles()))

    def dim_time(self) -> DataFrame:
        return self._once("dim_time", lambda: dim_time(self.details()))

    def dim_users(self) -> DataFrame:
        return dim_users(self.details(), self.prior_lines())

    def fact_orders(self) -> DataFrame:
        details = self.details()
        return fact_orders(details, gc.order_sequence(self.clean.orders()),
                           users_with_prior_orders(details), self.dim_time())

    def fact_order_products(self) -> DataFrame:
        details = self.details()
        return fact_order_products(self.lines(), self.dim_products(), details,
                                   users_with_prior_orders(details), self.dim_time())


def dim_aisles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).dim_aisles()


def dim_departments_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).dim_departments()


def dim_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).dim_products()


def dim_time_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).dim_time()


def dim_time_smart_key_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return dim_time_smart_key(CleanLayer(spark, base).orders())


def dim_users_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).dim_users()


def dim_users_title_case_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The customer dimension with Title Case segment and tier labels, for reports."""
    m = Marts(spark, base)
    return dim_users(m.details(), m.prior_lines(), SEGMENT_LABELS_TITLE, TIER_LABELS_TITLE)


def fact_orders_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).fact_orders()


def fact_order_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return Marts(spark, base).fact_order_products()


def fact_orders_basket_size_from_tables(spark: SparkSession, base: str) -> DataFrame:
    clean = CleanLayer(spark, base)
    return fact_orders_basket_size(clean.orders(), clean.prior_lines(), clean.train_lines())


def fact_order_lines_keyed_from_tables(spark: SparkSession, base: str) -> DataFrame:
    clean = CleanLayer(spark, base)
    return fact_order_lines_keyed(clean.prior_lines(), clean.train_lines())


# --------------------------------------------------------------------------
# DuckDB statements over the raw tables
# --------------------------------------------------------------------------

_CLEAN_CTES = f"""
clean_aisles AS ({gc.CLEAN_AISLES_SQL}),
clean_departments AS ({gc.CLEAN_DEPARTMENTS_SQL}),
clean_products AS ({gc.CLEAN_PRODUCTS_SQL}),
clean_orders AS ({gc.CLEAN_ORDERS_SQL}),
prior_lines AS ({gc.CLEAN_ORDER_PRODUCTS_PRIOR_SQL}),
train_lines AS ({gc.CLEAN_ORDER_PRODUCTS_TRAIN_SQL}),
order_details AS (SELECT order_id, user_id, eval_set, order_dow, order_hour_of_day,
                         days_since_prior_order FROM clean_orders),
aisle_map AS (SELECT DISTINCT aisle_id, department_id FROM clean_products)
"""

_DIM_CTES = _CLEAN_CTES + """,
dim_departments AS (
  SELECT department_id, trim(department, ' ') AS department_name FROM clean_departments),
dim_aisles AS (
  SELECT a.aisle_id, trim(a.aisle, ' ') AS aisle_name, m.department_id
  FROM clean_aisles a LEFT JOIN aisle_map m ON a.aisle_id = m.aisle_id),
dim_products AS (
  SELECT p.product_id, trim(p.product_name, ' ') AS product_name, p.aisle_id, d.department_id
  FROM clean_products p LEFT JOIN dim_aisles d ON p.aisle_id = d.aisle_id),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY order_dow, order_hour_of_day NULLS LAST) AS INTEGER)
           AS time_id,
         order_dow,
         CASE order_dow WHEN 0 THEN 'sunday' WHEN 1 THEN 'monday' WHEN 2 THEN 'tuesday'
              WHEN 3 THEN 'wednesday' WHEN 4 THEN 'thursday' WHEN 5 THEN 'friday'
              WHEN 6 THEN 'saturday' ELSE 'unknown' END AS day_name,
         order_hour_of_day,
         CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'morning'
              WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'afternoon'
              WHEN order_hour_of_day BETWEEN 18 AND 21 THEN 'evening'
              ELSE 'late night' END AS time_of_day,
         CASE WHEN order_dow IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM order_details
        WHERE order_dow IS NOT NULL)),
dim_users AS (
  SELECT p.user_id,
         CAST(p.total_orders AS BIGINT) AS total_orders,
         round_even(p.mean_gap * 100, 0) / 100 AS avg_days_between_orders,
         CAST(coalesce(l.lines, 0) AS BIGINT) AS total_products_ordered,
         CAST(coalesce(l.products, 0) AS BIGINT) AS unique_products_ordered,
         round_even((CAST(coalesce(l.lines, 0) AS DOUBLE) / p.total_orders) * 100, 0) / 100
           AS avg_basket_size,
         CASE WHEN p.total_orders >= 50 THEN 'high frequency'
              WHEN p.total_orders >= 20 THEN 'medium frequency'
              WHEN p.total_orders >= 10 THEN 'regular'
              ELSE 'low frequency' END AS customer_segment,
         CASE WHEN CAST(coalesce(l.reorders, 0) AS DOUBLE) / nullif(coalesce(l.lines, 0), 0) >= 0.7
                THEN 'very loyal'
              WHEN CAST(coalesce(l.reorders, 0) AS DOUBLE) / nullif(coalesce(l.lines, 0), 0) >= 0.5
                THEN 'loyal'
              WHEN CAST(coalesce(l.reorders, 0) AS DOUBLE) / nullif(coalesce(l.lines, 0), 0) >= 0.3
                THEN 'moderate'
              ELSE 'exploratory' END AS loyalty_tier
  FROM (SELECT user_id, count(DISTINCT order_id) AS total_orders,
               avg(days_since_prior_order) AS mean_gap
        FROM order_details WHERE eval_set = 'prior' GROUP BY user_id) p
  LEFT JOIN (SELECT o.user_id, count(*) AS lines, count(DISTINCT l.product_id) AS products,
                    sum(l.reordered) AS reorders
             FROM order_details o JOIN prior_lines l ON o.order_id = l.order_id
             GROUP BY o.user_id) l
  ON p.user_id = l.user_id),
fact_orders AS (
  SELECT o.order_id, u.user_id, t.time_id, s.order_number, trim(o.eval_set, ' ') AS eval_set,
         o.days_since_prior_order
  FROM order_details o
  LEFT JOIN (SELECT DISTINCT user_id, order_id, order_number FROM clean_orders) s
    ON o.order_id = s.order_id
  LEFT JOIN dim_users u ON o.user_id = u.user_id
  LEFT JOIN dim_time t ON o.order_dow = t.order_dow AND o.order_hour_of_day = t.order_hour_of_day),
fact_order_products AS (
  SELECT l.order_id, p.product_id, p.aisle_id, p.department_id, u.user_id, t.time_id,
         l.add_to_cart_order, l.reordered
  FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines) l
  LEFT JOIN dim_products p ON l.product_id = p.product_id
  LEFT JOIN order_details o ON l.order_id = o.order_id
  LEFT JOIN dim_users u ON o.user_id = u.user_id
  LEFT JOIN dim_time t ON o.order_dow = t.order_dow AND o.order_hour_of_day = t.order_hour_of_day)
"""

MART_CTES_SQL = _DIM_CTES

DIM_AISLES_SQL = f"WITH {_DIM_CTES} SELECT * FROM dim_aisles"
DIM_DEPARTMENTS_SQL = (f"WITH {_CLEAN_CTES} SELECT department_id, trim(department, ' ') "
                       "AS department_name FROM clean_departments")
DIM_PRODUCTS_SQL = f"WITH {_DIM_CTES} SELECT * FROM dim_products"
DIM_TIME_SQL = f"WITH {_DIM_CTES} SELECT * FROM dim_time"
DIM_USERS_SQL = f"WITH {_DIM_CTES} SELECT * FROM dim_users"
FACT_ORDERS_SQL = f"WITH {_DIM_CTES} SELECT * FROM fact_orders"
FACT_ORDER_PRODUCTS_SQL = f"WITH {_DIM_CTES} SELECT * FROM fact_order_products"

DIM_TIME_SMART_KEY_SQL = f"""
WITH {_CLEAN_CTES}
SELECT CAST(order_dow * 100 + order_hour_of_day AS INTEGER) AS time_id,
       order_hour_of_day AS hour, order_dow AS day_of_week,
       CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
            WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday'
            WHEN 6 THEN 'Saturday' END AS day_name,
       CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning'
            WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN order_hour_of_day BETWEEN 18 AND 21 THEN 'Evening'
            ELSE 'Late Night' END AS time_of_day,
       CASE WHEN order_dow IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT order_dow, order_hour_of_day FROM clean_orders)
"""

FACT_ORDERS_BASKET_SIZE_SQL = f"""
WITH {_CLEAN_CTES},
counts AS (SELECT order_id, count(*) AS total_items FROM prior_lines GROUP BY order_id
           UNION ALL
           SELECT order_id, count(*) AS total_items FROM train_lines GROUP BY order_id)
SELECT o.order_id, o.user_id, CAST(o.order_dow * 100 + o.order_hour_of_day AS INTEGER) AS time_id,
       o.order_number, o.days_since_prior_order,
       CAST(coalesce(c.total_items, 0) AS BIGINT) AS total_items
FROM clean_orders o LEFT JOIN counts c ON o.order_id = c.order_id
"""

FACT_ORDER_LINES_KEYED_SQL = f"""
WITH {_CLEAN_CTES}
SELECT CAST(order_id AS VARCHAR) || '_' || CAST(product_id AS VARCHAR) AS order_product_id,
       order_id, product_id, add_to_cart_order, reordered AS is_reordered,
       CAST(1 AS INTEGER) AS quantity
FROM (SELECT * FROM prior_lines UNION ALL SELECT * FROM train_lines)
"""
