"""Product catalog models: change history, current catalog, calendar and name words.

The change feed carries inserts, updates and deletes for products, with exact
repeated rows. A popular product changes often, so no step groups a
product's whole history into one task (see ``operators.history``).

The current catalog is kept as a versioned table whose stored state holds the
latest change of every product *including deletes* (tombstones). Merging a
batch is a latest-wins aggregation of the state and the batch, which is
idempotent and order-free: applying a batch again, or all rows at once, gives
the same state. Published rows are the state without tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import date_key, utc_date
from larder.functions.text import trim_lower
from larder.operators.history import dense_number, type2_history
from larder.operators.latest import latest_per_key
from larder.plans.grocery_clean import CleanLayer
from larder.sources import Tables
from larder.sources.storage import read_versioned, replace_versioned, write_table

CHANGE_COLUMNS = ("change_id", "product_id", "product_name", "aisle_id", "department_id",
                  "unit_price", "op", "changed_at")
CHANGE_SCHEMA = ("change_id bigint, product_id bigint, product_name string, aisle_id int, "
                 "department_id int, unit_price decimal(10,2), op string, changed_at timestamp")
HISTORY_ATTRS = ("product_name", "aisle_id", "department_id", "unit_price", "is_deleted")


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per change id (repeats are identical rows)."""
    return changes.dropDuplicates(["change_id"])


def product_history(changes: DataFrame, bucket: str = "day") -> DataFrame:
    """Type-2 history of product attributes with validity intervals."""
    feed = unique_changes(changes).withColumn("is_deleted", F.col("op") == "D")
    hist = type2_history(feed, "product_id", HISTORY_ATTRS, "changed_at", "change_id", bucket)
    return hist.select("product_id", *HISTORY_ATTRS[:4], "is_deleted", "valid_from", "valid_to",
                       "is_current", "change_id")


def dim_date(changes: DataFrame, ts: str = "changed_at") -> DataFrame:
    """Gap-free calendar over the UTC dates of the feed.

    Only the range (two values) is aggregated; the calendar has one row per
    day of that range.
    """
    bounds = changes.agg(F.min(utc_date(ts)).alias("lo"), F.max(utc_date(ts)).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return days.select(date_key("date").alias("date_key"), "date",
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       F.dayofmonth("date").alias("day"), dow.alias("day_of_week"),
                       (dow >= 6).alias("is_weekend"))


# --------------------------------------------------------------------------
# Current catalog by idempotent merges
# --------------------------------------------------------------------------

def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest change per product over the stored state plus a batch (tombstones kept)."""
    rows = state.select(*CHANGE_COLUMNS).unionByName(batch.select(*CHANGE_COLUMNS))
    return latest_per_key(rows, ("product_id",), ("changed_at", "change_id"), CHANGE_COLUMNS)


def merge_batch(spark: SparkSession, table_root: str, batch: DataFrame) -> str:
    """Merge a batch of changes into the catalog stored at ``table_root``.

    The merged state is written to a new folder and only then made current.
    """
    state = read_versioned(spark, table_root, CHANGE_SCHEMA)
    return replace_versioned(spark, merge_state(state, batch), table_root)


def current_catalog(state: DataFrame) -> DataFrame:
    """Published catalog rows: the latest change of each product unless it is a delete."""
    return state.where(F.col("op") != "D").select(
        "product_id", "product_name", "aisle_id", "department_id", "unit_price", "changed_at",
        "change_id")


def read_current_catalog(spark: SparkSession, table_root: str) -> DataFrame:
    return current_catalog(read_versioned(spark, table_root, CHANGE_SCHEMA))


# --------------------------------------------------------------------------
# Word bridge of product names
# --------------------------------------------------------------------------

def product_words(products: DataFrame) -> DataFrame:
    """Distinct (product, word) pairs; names split on runs of U+0020 spaces."""
    words = F.filter(F.split(F.col("product_name"), " +"), lambda w: w != "")
    return (products.select("product_id", F.explode(words).alias("word")).distinct())


def word_bridge(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word dimension, product-word bridge); word ids follow code-point order."""
    pairs = product_words(products)
    words = dense_number(pairs, "word", "word_id")
    bridge = pairs.join(words, "word").select("product_id", "word_id", "word")
    return words.select("word_id", "word"), bridge


# --------------------------------------------------------------------------
# Over a folder of tables
# --------------------------------------------------------------------------

def product_history_scd2_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return product_history(Tables(spark, base)["product_changes"])


def dim_date_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return dim_date(Tables(spark, base)["product_changes"])


def explode_bridge_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write the word dimension and return the product-word bridge."""
    from larder.session import new_run_folder

    words, bridge = word_bridge(CleanLayer(spark, base).products())
    folder = new_run_folder(spark, "words")
    write_table(words, f"{folder}/dim_word", sort_by=("word_id",))
    write_table(bridge, f"{folder}/bridge_product_word", sort_by=("product_id",))
    return spark.read.parquet(f"{folder}/bridge_product_word")


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

PRODUCT_HISTORY_SCD2_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) *, op = 'D' AS is_deleted FROM product_changes),
p AS (SELECT *, lag(struct_pack(product_name, aisle_id, department_id, unit_price, is_deleted))
                  OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS prev
      FROM c),
v AS (SELECT * FROM p WHERE prev IS NULL
        OR prev IS DISTINCT FROM struct_pack(product_name, aisle_id, department_id, unit_price,
                                             is_deleted))
SELECT product_id, product_name, aisle_id, department_id, unit_price, is_deleted,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, change_id) IS NULL
         AS is_current,
       change_id
FROM v
"""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(CAST(changed_at AS DATE)), max(CAST(changed_at AS DATE)),
                                    INTERVAL 1 DAY)) AS d FROM product_changes)
"""

PRODUCT_CATALOG_MERGE_SQL = """
SELECT product_id, product_name, aisle_id, department_id, unit_price, changed_at, change_id
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC,
                                   change_id DESC) AS rn FROM product_changes)
WHERE rn = 1 AND op <> 'D'
"""
