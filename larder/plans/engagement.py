"""Interaction log rolled up to user, activity type and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from larder.functions import utc_date
from larder.sources import Tables


def activity_date(df: DataFrame, ts: str):
    """Calendar date of ``ts``: as written for zone-less timestamps, else in UTC."""
    if isinstance(df.schema[ts].dataType, TimestampNTZType):
        return F.to_date(F.col(ts))
    return utc_date(ts)


def fact_engagement(events: DataFrame) -> DataFrame:
    """Events and summed value per (user, event type, day); NULL keys form groups."""
    return (events.withColumn("activity_date", activity_date(events, "ts"))
            .groupBy("user_id", "event_type", "activity_date")
            .agg(F.count(F.lit(1)).alias("n_events"), F.sum("value").alias("total_value")))


def fact_engagement_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return fact_engagement(Tables(spark, base)["events"])


FACT_ENGAGEMENT_SQL = """
SELECT user_id, event_type, CAST(ts AS DATE) AS activity_date, count(*) AS n_events,
       sum(value) AS total_value
FROM events GROUP BY ALL
"""
