"""Landing, versioned tables and price bars, with expected rows written out."""

import os

import pytest

from larder.plans.prices import price_gaps
from larder.functions import lenient_int, strict_int
from larder.sources import storage
from larder.sources.landing import read_csv_as_text, read_tsv_as_text
from larder.streaming import prices


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_tsv_keeps_data_lines_that_repeat_the_header(spark, tmp_path):
    _write(tmp_path, "a.tsv", "id\tname\n1\t\nid\tname\nid\tname\n")
    _write(tmp_path, "b.tsv", "id\tname\n\\N\tx\n")
    got = read_tsv_as_text(spark, str(tmp_path), ["id", "name"]).collect()
    assert sorted(map(tuple, got), key=str) == [("1", ""), ("id", "name"), ("id", "name"), (None, "x")]


def test_csv_tells_null_from_empty_and_refuses_swapped_columns(spark, tmp_path):
    path = _write(tmp_path, "a.csv", 'id,name\n1,""\n2,\n3,\u0001\n4,"a ""b"", c"\n')
    got = read_csv_as_text(spark, path, ["id", "name"]).collect()
    assert [tuple(r) for r in got] == [("1", ""), ("2", None), ("3", "\u0001"), ("4", 'a "b", c')]
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_as_text(spark, path, ["name", "id"]).collect()


def test_csv_line_breaks_need_multi_line(spark, tmp_path):
    path = _write(tmp_path, "a.csv", 'id,name\n1,"a\nb"\n')
    assert [tuple(r) for r in read_csv_as_text(spark, path, ["id", "name"], True).collect()] == [("1", "a\nb")]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_as_text(spark, path, ["id", "name"]).collect()


def test_integer_text_ends_where_the_value_ends(spark):
    df = spark.createDataFrame([("12\n",), (" 12 ",)], "n string")
    assert [r[0] for r in df.select(lenient_int("n")).collect()] == [None, 12]
    with pytest.raises(Exception, match="malformed integer"):
        df.select(strict_int("n")).collect()


def test_versioned_table_switches_and_refuses_an_empty_pointer(spark, tmp_path):
    root = str(tmp_path)
    assert storage.read_versioned(spark, root, "n long").count() == 0
    for n in (1, 2):
        storage.replace_versioned(spark, spark.range(n), root)
        assert storage.read_versioned(spark, root).count() == n
    storage.write_text_file(spark, f"{root}/_CURRENT", "")
    with pytest.raises(ValueError):
        storage.read_versioned(spark, root, "n long")


# Made-up polls of one coin: the second one withdraws the only price of the first day.
POLLS = """SELECT 'c' AS coin_id, 'usd' AS vs_currency, TIMESTAMP '2024-01-0{day} 0{hour}:00:00' AS price_ts,
    CAST({price} AS DOUBLE) AS price, CAST(NULL AS DOUBLE) AS market_cap, CAST(NULL AS DOUBLE) AS total_volume,
    '{load}' AS load_id, TIMESTAMP '2024-01-03 0{load}:00:00' AS loaded_at"""


def test_withdrawn_prices_remove_the_bar(spark, tmp_path):
    tables = prices.PriceTables(str(tmp_path))
    first = spark.sql(POLLS.format(day=1, hour=1, price=5, load=1)).union(spark.sql(POLLS.format(day=2, hour=1, price=6, load=1)))
    prices.apply_price_batch(first, 0, tables)
    assert prices.read_bars(spark, tables).count() == 2
    prices.apply_price_batch(spark.sql(POLLS.format(day=1, hour=1, price="NULL", load=2)), 1, tables)
    assert [(str(r.bar_date), r.open, r.n_points) for r in prices.read_bars(spark, tables).collect()] == [("2024-01-02", 6.0, 1)]


def test_price_gaps_lie_between_covered_hours(spark):
    polls = [spark.sql(POLLS.format(day=1, hour=h, price="NULL", load=1)) for h in (1, 1, 2, 4, 8)]
    points = polls[0].union(polls[1]).union(polls[2]).union(polls[3]).union(polls[4])
    got = [(r.gap_start.hour, r.gap_end.hour, r.missing_hours) for r in price_gaps(points).collect()]
    base = spark.sql("SELECT TIMESTAMP '2024-01-01 00:00:00' AS t").first().t.hour
    assert sorted(((a - base) % 24, (b - base) % 24, n) for a, b, n in got) == [(3, 3, 1), (5, 7, 3)]
