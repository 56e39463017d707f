"""Both warehouses as named tables and views that every session of the catalog finds.

A table name points at files that a build wrote. Publishing again writes new
files first and then moves the name, so a failed build leaves the old table
readable. The vehicle results are stored as views: they hold no rows and show
the vehicle tables as they are when someone reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import union_all
from larder.operators.staging import stage
from larder.plans import vehicles
from larder.plans.grocery_warehouse import CLEAN_NAMES, MART_NAMES, RAW_NAMES, build_grocery_warehouse
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.layers import Layer
from larder.sources.storage import new_version

LAYERS = ("raw", "clean", "mart", "sandbox")


def create_layers(spark: SparkSession) -> None:
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def name_table(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Let ``layer.name`` show the Parquet files in ``path``; files that it showed before stay."""
    full, schema = f"`{layer}`.`{name}`", spark.read.parquet(path).schema
    if spark.catalog.tableExists(full) and spark.table(full).schema.simpleString() != schema.simpleString():
        spark.sql(f"DROP TABLE {full}")  # the table is external: only the name goes
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    spark.catalog.refreshTable(full)


def publish_vehicles(spark: SparkSession, raw: DataFrame, root: str) -> Layer:
    """Store the raw and clean vehicles and name them; views over the returned layer show the new rows at once."""
    version, stored = new_version(), Layer(spark, root, "vehicles")
    stored.write(vehicles.clean_vehicles(stored.write(raw, "cars", version)), "clean_vehicles", version)
    stored.publish(version)
    name_table(spark, "raw", "cars", stored.path("cars", version))
    name_table(spark, "clean", "clean_vehicles", stored.path("clean_vehicles", version))
    return stored


def publish_warehouses(spark: SparkSession, groceries: dict[str, DataFrame], cars: DataFrame, root: str) -> None:
    """Build both warehouses below ``root`` and name all their tables and views."""
    create_layers(spark)
    build_grocery_warehouse(spark, groceries, root)
    for layer, names in (("clean", CLEAN_NAMES), ("mart", MART_NAMES)):
        for name in names:
            name_table(spark, layer, name, Layer(spark, root, layer).path(name))
    stored = publish_vehicles(spark, cars, root)
    for name, statement in vehicles.view_statements(*(f"({stored.statement(t)})" for t in ("cars", "clean_vehicles"))).items():
        spark.sql(f"CREATE OR REPLACE VIEW mart.`{name}` AS {statement}")


def describe_columns(spark: SparkSession, layers: tuple[str, ...] = ("clean", "mart"), names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per column of each table and view in ``layers``: its place, type, rows and NULLs.

    Each object is read once; all its NULLs are counted together. With
    ``names``, other objects are left out.
    """
    found = []
    for layer in layers:
        views = {r.viewName for r in spark.sql(f"SHOW VIEWS IN `{layer}`").collect()}
        objects = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{layer}`").where("not isTemporary").collect()}
        for name in sorted(objects if names is None else objects & set(names)):
            table = spark.table(f"`{layer}`.`{name}`")
            counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*(F.count_if(F.col(f"`{c}`").isNull()) for c in table.columns)).alias("nulls"))
            fields = F.array(*(F.struct(F.lit(f.name).alias("name"), F.lit(f.dataType.simpleString()).alias("type")) for f in table.schema.fields))
            found.append(counts.select("rows", "nulls", F.posexplode(fields).alias("at", "field")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("object_name"), F.lit("view" if name in views else "table").alias("object_type"),
                (F.col("at") + 1).alias("position"), F.col("field.name").alias("column_name"), F.col("field.type").alias("data_type"),
                F.col("rows").alias("row_count"), F.col("nulls")[F.col("at")].alias("null_count")))
    return union_all(found)


def warehouse_catalog_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish both warehouses, then describe every column as another session finds it."""
    t = Tables(spark, base)
    publish_warehouses(spark, {n: t[n] for n in RAW_NAMES}, t["cars"], new_run_folder(spark, "warehouses"))
    names = (*CLEAN_NAMES, "clean_vehicles", *MART_NAMES, *vehicles.view_statements("", ""))
    described = stage(describe_columns(spark.newSession(), names=names), "catalog")
    return spark.read.parquet(*{f.rsplit("/", 1)[0] for f in described.inputFiles()})
