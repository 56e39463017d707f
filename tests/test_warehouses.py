import os
from decimal import Decimal

import pytest

from larder.plans import sales_warehouse as sw
from larder.plans import vehicles
from larder.plans import warehouse_catalog as wc
from larder.session import new_run_folder
from larder.sources import Tables
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_vehicle_views_show_reloaded_rows_to_other_sessions(spark, odd):
    root, cars = new_run_folder(spark, "catalog-test"), Tables(spark, odd)["cars"]
    wc.create_layers(spark)
    layer = wc.publish_vehicles(spark, cars, root)
    for name, statement in vehicles.view_statements(*(f"({layer.statement(t)})" for t in ("cars", "clean_vehicles"))).items():
        spark.sql(f"CREATE OR REPLACE VIEW sandbox.{name} AS {statement}")
    other = spark.newSession()
    for name, statement in (("cylinders_by_origin", vehicles.CYLINDERS_BY_ORIGIN_SQL), ("dq_vehicle_summary", vehicles.DQ_VEHICLE_SUMMARY_SQL),
                            ("dq_vehicle_anomalies", vehicles.DQ_VEHICLE_ANOMALIES_SQL)):
        assert_matches(other.table(f"sandbox.{name}"), odd, statement)
    described = {r.column_name: r for r in wc.describe_columns(other, ("clean",), ("clean_vehicles",)).collect()}
    assert list(described) == list(vehicles.VEHICLE_COLUMNS) and described["cylinders"].data_type == "int"
    assert described["horsepower"].null_count == spark.table("clean.clean_vehicles").where("horsepower is null").count()
    wc.publish_vehicles(spark, cars.limit(7), root)
    assert other.table("sandbox.dq_vehicle_summary").first().row_count_raw == 7


def test_sales_report_matches_its_statement_and_keeps_every_line(spark, odd):
    report = sw.sales_warehouse_build_from_tables(spark, odd)
    assert_matches(report, odd, sw.GENRES_BY_COUNTRY_SQL)
    assert sum(r.lines for r in report.collect()) == Tables(spark, odd)["lineitem"].count()
