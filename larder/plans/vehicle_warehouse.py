"""End-to-end vehicle job: land the CSV as text, clean, publish, test.

The raw table ``autompg___cars`` is appended to; ``clean_vehicles`` is written
as a table; the origin summary and both quality views are published as views
over the written clean table, so they always reflect its current contents.
The declared column tests run on the clean table and on the origin summary;
their results are stored and reported, not used to stop the job, because the
vehicle feed is known to hold out-of-domain values that the quality views
exist to show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.quality import ColumnTest, run_suite, union_all
from larder.plans import vehicles as v
from larder.sources.landing import read_csv_as_text
from larder.sources.raw_landing import raw_table_name
from larder.sources.layers import Layer
from larder.sources.storage import append_table, new_version, table_path, write_table

VEHICLE_TESTS = (
    *[ColumnTest("clean_vehicles", c, "not_null", severity="warn")
      for c in ("mpg", "cylinders", "displacement", "weight", "acceleration", "model_year",
                "origin")],
    ColumnTest("clean_vehicles", "cylinders", "accepted_values", v.VALID_CYLINDERS,
               severity="warn"),
    ColumnTest("clean_vehicles", "origin", "accepted_values", v.VALID_ORIGINS, severity="warn"),
    ColumnTest("cylinders_by_origin", "origin", "not_null", severity="warn"),
    ColumnTest("cylinders_by_origin", "origin", "accepted_values", v.VALID_ORIGINS,
               severity="warn"),
)


def build_vehicle_warehouse(spark: SparkSession, csv_paths, root: str,
                            view_prefix: str = "") -> DataFrame:
    """Run the vehicle job into ``root``; returns (table_name, row_count) per object."""
    raw_name = raw_table_name("autompg", "cars")
    raw_path = table_path(root, "raw", raw_name)
    append_table(read_csv_as_text(spark, csv_paths, v.RAW_VEHICLE_COLUMNS, multi_line=True), raw_path)
    raw = spark.read.parquet(raw_path)
    cleaned, version = Layer(spark, root, "clean"), new_version()
    clean = cleaned.write(v.clean_vehicles(raw), "clean_vehicles", version)
    cleaned.publish(version)

    views = {
        "cylinders_by_origin": v.cylinders_by_origin(clean),
        "dq_vehicle_summary": v.dq_vehicle_summary(raw, clean),
        "dq_vehicle_anomalies": v.dq_vehicle_anomalies(clean),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
    results = run_suite({"clean_vehicles": clean,
                         "cylinders_by_origin": spark.table(f"{view_prefix}cylinders_by_origin")},
                        VEHICLE_TESTS)
    write_table(results, table_path(root, "tests", "vehicle_tests"))

    objects = [(raw_name, raw), ("clean_vehicles", clean)] + \
        [(name, spark.table(f"{view_prefix}{name}")) for name in views]
    return union_all(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count")
                     for name, df in objects)


def vehicle_test_suite(raw: DataFrame) -> DataFrame:
    """The declared vehicle column tests with failure counts and verdicts."""
    clean = v.clean_vehicles(raw)
    return run_suite({"clean_vehicles": clean, "cylinders_by_origin": v.cylinders_by_origin(clean)},
                     VEHICLE_TESTS)


def vehicle_test_suite_from_tables(spark: SparkSession, base: str) -> DataFrame:
    from larder.sources import Tables

    return vehicle_test_suite(Tables(spark, base)["cars"])


# Failures per declared vehicle test: NULL counts, and distinct values outside
# the accepted lists.
VEHICLE_TEST_SUITE_SQL = f"""
WITH c AS ({v.CLEAN_VEHICLES_SQL}), m AS ({v.CYLINDERS_BY_ORIGIN_SQL})
SELECT 'clean_vehicles' AS table_name, col AS column_name, 'not_null' AS test,
       'warn' AS severity, n AS failures, CASE WHEN n = 0 THEN 'pass' ELSE 'warn' END AS status
FROM (SELECT 'mpg' AS col, count(*) FILTER (WHERE mpg IS NULL) AS n FROM c
      UNION ALL SELECT 'cylinders', count(*) FILTER (WHERE cylinders IS NULL) FROM c
      UNION ALL SELECT 'displacement', count(*) FILTER (WHERE displacement IS NULL) FROM c
      UNION ALL SELECT 'weight', count(*) FILTER (WHERE weight IS NULL) FROM c
      UNION ALL SELECT 'acceleration', count(*) FILTER (WHERE acceleration IS NULL) FROM c
      UNION ALL SELECT 'model_year', count(*) FILTER (WHERE model_year IS NULL) FROM c
      UNION ALL SELECT 'origin', count(*) FILTER (WHERE origin IS NULL) FROM c)
UNION ALL
SELECT t, col, 'accepted_values', 'warn', n, CASE WHEN n = 0 THEN 'pass' ELSE 'warn' END
FROM (SELECT 'clean_vehicles' AS t, 'cylinders' AS col,
             count(DISTINCT cylinders) FILTER (WHERE cylinders NOT IN (3, 4, 5, 6, 8)) AS n FROM c
      UNION ALL SELECT 'clean_vehicles', 'origin',
             count(DISTINCT origin) FILTER (WHERE origin NOT IN ('usa', 'europe', 'japan')) FROM c
      UNION ALL SELECT 'cylinders_by_origin', 'origin',
             count(DISTINCT origin) FILTER (WHERE origin NOT IN ('usa', 'europe', 'japan')) FROM m)
UNION ALL
SELECT 'cylinders_by_origin', 'origin', 'not_null', 'warn', n,
       CASE WHEN n = 0 THEN 'pass' ELSE 'warn' END
FROM (SELECT count(*) FILTER (WHERE origin IS NULL) AS n FROM m)
"""
