import pytest

from larder.sources.contracts import ContractedTable, Version

COLUMNS = {"id": "bigint", "name": "string", "price": "int"}
FIRST = Version(1, {"id": "bigint", "name": "string"})
SECOND = Version(2, {"price": "int", "label": "string", "id": "bigint"}, {"label": "name"})


def deliver(spark, tmp_path, name, rows, schema):
    path = str(tmp_path / "files" / name)
    spark.createDataFrame(rows, schema).write.parquet(path)
    return path


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_versions_land_side_by_side_and_only_once(spark, tmp_path):
    table = ContractedTable(spark, str(tmp_path / "table"), COLUMNS, (FIRST, SECOND))
    assert table.read().count() == 0 and table.set_aside().count() == 0
    new = deliver(spark, tmp_path, "new", [("b", 5, 2), (None, None, 2)], "label string, price int, id bigint")
    old = deliver(spark, tmp_path, "old", [(1, "a"), (1, "a")], "id bigint, name string")
    empty = deliver(spark, tmp_path, "empty", [], "id bigint, name string")
    assert [table.land(new, "new"), table.land(old, "old"), table.land(new, "new"), table.land(empty, "empty")] == [2, 1, 2, 1]
    assert rows_of(table.read()) == sorted([(1, "a", None, 1), (1, "a", None, 1), (2, "b", 5, 2), (2, None, None, 2)], key=repr)


def test_misfits_are_set_aside_with_the_reason_until_a_version_fits(spark, tmp_path):
    root = str(tmp_path / "table")
    table = ContractedTable(spark, root, COLUMNS, (FIRST,))
    typed = deliver(spark, tmp_path, "typed", [("1", "a")], "id string, name string")
    later = deliver(spark, tmp_path, "later", [(3, "c", 7)], "id bigint, label string, price int")
    assert table.land(typed, "typed") is None and table.land(later, "later") is None
    reasons = {r.delivery: r.reason for r in table.set_aside().collect()}
    assert reasons["typed"].endswith("nearest is 1: has id as string, not bigint")
    assert "lacks name" in reasons["later"] and "has unknown label" in reasons["later"]
    assert spark.read.parquet(f"{root}/set_aside/rows/typed").count() == 1
    table = ContractedTable(spark, root, COLUMNS, (FIRST, SECOND))
    assert table.land(later, "later") == 2
    assert rows_of(table.read()) == [(3, "c", 7, 2)]
    assert [r.delivery for r in table.set_aside().collect()] == ["typed"]


def test_versions_must_fill_columns_of_the_table(spark):
    with pytest.raises(ValueError, match="version 1"):
        ContractedTable(spark, "unused", {"id": "int"}, (FIRST,))
