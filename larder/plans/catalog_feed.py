"""The supplier's catalogue feed: its four layouts so far, and the table they fill.

Prices came with the second layout. The third names products by title, and the
fourth states the currency of its prices.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from larder.sources.contracts import ContractedTable, Version

COLUMNS = {"change_id": "bigint", "product_id": "bigint", "product_name": "string", "aisle_id": "int", "department_id": "int",
           "unit_price": "decimal(10,2)", "currency": "string", "op": "string", "changed_at": "timestamp"}


def _layout(number: int, *names: str) -> Version:
    renamed = {"title": "product_name"} if "title" in names else {}
    return Version(number, {n: COLUMNS[renamed.get(n, n)] for n in names}, renamed)


VERSIONS = (
    _layout(1, "change_id", "product_id", "product_name", "aisle_id", "department_id", "op", "changed_at"),
    _layout(2, "change_id", "product_id", "product_name", "aisle_id", "department_id", "unit_price", "op", "changed_at"),
    _layout(3, "changed_at", "op", "change_id", "product_id", "title", "unit_price", "department_id", "aisle_id"),
    _layout(4, "changed_at", "op", "change_id", "product_id", "title", "unit_price", "department_id", "aisle_id", "currency"),
)


def catalog_feed(spark: SparkSession, root: str) -> ContractedTable:
    """The catalogue feed's table under ``root``."""
    return ContractedTable(spark, root, COLUMNS, VERSIONS)
