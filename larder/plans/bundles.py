"""Sets of three or more products that customers often buy together.

A frequent-pattern tree is grown in parallel for groups of products, each from
the baskets that hold them, so no task needs all baskets and no set of products
is listed that isn't frequent.

Each two products of a bundle are together at least as often as the bundle. So
pairs are counted first, and a product that isn't often together with two others
leaves the baskets before the trees are grown.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.staging import stage
from larder.plans.grocery_clean import clean_order_lines
from larder.sources import Tables

MIN_ORDERS = 10
MIN_PER_THOUSAND = 1


def _baskets(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Per order with three or more of ``products``, those that it holds (items), in order."""
    items = F.array_sort(F.collect_list("product_id")).alias("items")
    return bought.join(products, "product_id", "left_semi").groupBy("order_id").agg(items).where(F.size("items") > 2).select("items")


def paired_products(baskets: DataFrame, least: int) -> DataFrame:
    """The product_id that are in ``least`` or more of ``baskets`` (items, each once and in order) with each of two or more others."""
    first = baskets.select("items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    often = pairs.groupBy("a", "b").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return often.select(F.explode(F.array("a", "b")).alias("product_id")).groupBy("product_id").count().where("count > 1").select("product_id")


def product_bundles(lines: DataFrame, min_orders: int = MIN_ORDERS, min_per_thousand: float = MIN_PER_THOUSAND) -> DataFrame:
    """Every set of three or more products that are together in enough orders, with support and lift.

    Enough is at least ``min_orders`` and ``min_per_thousand`` of a thousand
    orders. Products and pairs below that can't be in such a set and are left out
    first. Repeated lines count once.
    """
    bought = stage(lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct(), "baskets")
    orders = bought.agg(F.count_distinct("order_id")).first()[0]
    least = max(min_orders, -(-orders * min_per_thousand // 1000))
    counts = stage(bought.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least), "frequent-products")
    baskets = _baskets(bought, counts)
    baskets = stage(_baskets(bought, stage(paired_products(baskets, least), "paired-products")), "frequent-baskets")
    # Half an order below the limit: the share is turned back into a whole number of baskets, rounded up.
    share = min(1.0, (least - 0.5) / max(1, baskets.count()))
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.size("items") > 2)
    sets = stage(sets.select(F.array_sort("items").alias("products"), F.col("freq").alias("bundle_orders")), "bundles")
    alone = sets.select("products", F.explode("products").alias("product_id")).join(counts, "product_id").groupBy("products").agg(
        F.array_sort(F.collect_list(F.struct("product_id", "n"))).alias("parts"))
    expected = F.aggregate("parts", F.lit(1.0), lambda chance, p: chance * p["n"] / orders)
    support = F.col("bundle_orders") / orders
    return sets.join(alone, "products").select("products", "bundle_orders", support.alias("support"), (support / expected).alias("lift"))


def product_bundles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return product_bundles(clean_order_lines(Tables(spark, base)["order_products_prior"], "order_products_prior"))
