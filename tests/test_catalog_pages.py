import os
import re

import pytest
from pyspark.sql import functions as F

from larder.operators.history import dense_number
from larder.plans import catalog, engagement
from larder.session import new_run_folder
from tests.oracle import assert_matches, rows_of, spark_rows

CASES = [
    (catalog.product_history_scd2_from_tables, catalog.PRODUCT_HISTORY_SCD2_SQL),
    (catalog.dim_date_from_tables, catalog.DIM_DATE_SQL),
    (engagement.fact_engagement_from_tables, engagement.FACT_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_models_match_duckdb(spark, build, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches(build(spark, base), base, sql)


def test_history_buckets_do_not_change_versions(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    changes = spark.read.parquet(f"{base}/product_changes.parquet")
    by_day = spark_rows(catalog.product_history(changes, bucket="day"))
    by_hour = spark_rows(catalog.product_history(changes, bucket="hour"))
    by_year = spark_rows(catalog.product_history(changes, bucket="year"))
    assert by_day == by_hour == by_year


def test_monthly_merges_are_idempotent_and_equal_one_shot(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    changes = spark.read.parquet(f"{base}/product_changes.parquet")
    root = new_run_folder(spark, "catalog-test")
    months = sorted(r.m for r in changes.select(F.month("changed_at").alias("m")).distinct().collect())
    for m in months:
        catalog.merge_batch(spark, root, changes.where(F.month("changed_at") == m))
    once = spark_rows(catalog.read_current_catalog(spark, root))
    catalog.merge_batch(spark, root, changes.where(F.month("changed_at") == months[0]))
    catalog.merge_batch(spark, root, changes.where(F.month("changed_at") == months[-1]))
    again = spark_rows(catalog.read_current_catalog(spark, root))
    assert once == again
    assert_matches(catalog.read_current_catalog(spark, root), base, catalog.PRODUCT_CATALOG_MERGE_SQL)


def test_dense_number_is_gap_free_in_code_point_order(spark):
    # made-up words, including case and accents, to check the ordering
    words = ["pear", "Apple", "apple", "éclair", "zebra", "pear", "Zoo", "a b"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.id for r in dense_number(df, "word", partitions=3).collect()}
    expected = {w: i + 1 for i, w in enumerate(sorted(set(words)))}
    assert got == expected


def test_word_bridge_matches_python_split(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from larder.plans.grocery_clean import CleanLayer

    products = CleanLayer(spark, base).products()
    words, bridge = catalog.word_bridge(products)
    pairs = {(r.product_id, w) for r in products.collect() for w in r.product_name.split(" ") if w}
    vocab = sorted({w for _, w in pairs})
    want = rows_of([(p, vocab.index(w) + 1, w) for p, w in pairs])
    assert spark_rows(bridge) == want


def _python_fields(html):
    if html is None:
        return None, None, [], 0
    m = re.search(r"<title(?:\s[^>]*)?>(.*?)</title>", html, re.I | re.S)
    title = m.group(1).strip(" \t\n\r\f\v") if m else None
    tag = re.search(r"<html(?:\s[^>]*)?>", html, re.I | re.S)
    lang = None
    if tag:
        lm = re.search(r"""\slang\s*=\s*("[^"]*"|'[^']*')""", tag.group(0), re.I | re.S)
        lang = lm.group(1)[1:-1] if lm else None
    links = [q[1:-1] for q in re.findall(r"""<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*')""", html,
                                         re.I | re.S)]
    return title, lang, links, len(links)
