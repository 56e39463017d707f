"""Weather payloads: JSON flattening, hourly de-duplication and daily summaries.

Each landed payload is an API response holding parallel hourly arrays. It is
parsed with an explicit schema (``from_json``) and exploded by position, all
inside the JVM. Bodies that are not a JSON object with an ``hourly.time``
array (truncated or empty responses) give no rows and are set aside in a
quarantine table with their payload id.

One location holds a large share of the payloads. Every step groups by
(location, hour) or (location, day), which spreads that location over many
keys, and the aggregations combine map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from larder.operators.latest import latest_per_key
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.storage import write_table

BODY_SCHEMA = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("location_name", StringType()),
    StructField("timezone", StringType()),
    StructField("utc_offset_seconds", LongType()),
    StructField("hourly", StructType([
        StructField("time", ArrayType(StringType())),
        StructField("temperature_2m", ArrayType(DoubleType())),
        StructField("precipitation", ArrayType(DoubleType())),
        StructField("weather_code", ArrayType(IntegerType())),
    ])),
])

HOURLY_ARRAYS = ("time", "temperature_2m", "precipitation", "weather_code")
HOURLY_COLUMNS = ("payload_id", "location_id", "fetched_at", "location_name", "latitude",
                  "longitude", "local_ts", "obs_date", "temperature_2m", "precipitation",
                  "weather_code")


def _parsed(payloads: DataFrame) -> DataFrame:
    body = F.col("body")
    # The JSON functions stop after the first value, so text behind it is looked for separately.
    is_object = (F.json_object_keys(body).isNotNull()
                 & (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1)
                 & F.rtrim(body, F.lit(" \t\r\n")).endswith("}"))
    return payloads.select("payload_id", "location_id", "fetched_at",
                           F.when(is_object, F.from_json(body, BODY_SCHEMA)).alias("b"))


def _valid():
    return F.col("b.hourly.time").isNotNull()


def flatten_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One typed row per hour of every payload whose body parses.

    The parallel arrays are zipped before they are exploded, so an hour's row
    carries its own readings and not the whole payload's.
    """
    parsed = _parsed(payloads).where(_valid())
    # A payload may lack one of the arrays; its readings are then NULL.
    zipped = F.arrays_zip(*[F.coalesce(F.col(f"b.hourly.{name}"), F.array()).alias(name)
                            for name in HOURLY_ARRAYS])
    hours = F.slice(zipped, F.lit(1), F.size("b.hourly.time"))
    exploded = parsed.select("payload_id", "location_id", "fetched_at",
                             F.col("b.location_name").alias("location_name"),
                             F.col("b.latitude").alias("latitude"),
                             F.col("b.longitude").alias("longitude"), F.inline(hours))
    local_ts = F.to_timestamp_ntz("time", F.lit("yyyy-MM-dd'T'HH:mm"))
    return exploded.withColumns({"local_ts": local_ts, "obs_date": F.to_date(local_ts)}).select(
        *HOURLY_COLUMNS)


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows whose body does not parse as a weather response."""
    parsed = _parsed(payloads)
    return (parsed.where(~F.coalesce(_valid(), F.lit(False)))
            .select("payload_id", "location_id", "fetched_at"))


def newest_readings(hourly: DataFrame) -> DataFrame:
    """For each (location, local hour), the reading from the newest payload."""
    return latest_per_key(hourly, ("location_id", "local_ts"), ("fetched_at", "payload_id"),
                          [c for c in HOURLY_COLUMNS if c not in ("location_id", "local_ts")])


def daily_weather(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily temperature range and mean, total rain, hours and dominant weather code.

    The dominant code is the most frequent non-NULL code of the day, ties to
    the larger code, found by counting (day, code) pairs first.
    """
    day = ("location_id", "obs_date")
    stats = readings.groupBy(*day).agg(
        F.min("temperature_2m").alias("temp_min"), F.max("temperature_2m").alias("temp_max"),
        F.avg("temperature_2m").alias("temp_mean"), F.sum("precipitation").alias("precip_total"),
        F.count(F.lit(1)).alias("n_hours"))
    code_counts = (readings.where(F.col("weather_code").isNotNull())
                   .groupBy(*day, "weather_code").agg(F.count(F.lit(1)).alias("n")))
    dominant = code_counts.groupBy(*day).agg(
        F.max_by("weather_code", F.struct("n", "weather_code")).alias("dominant_code"))
    labels = codes.select(F.col("code").alias("dominant_code"), "description")
    return (stats.join(dominant, list(day), "left")
            .join(labels, "dominant_code", "left")
            .select(*day, "temp_min", "temp_max", "temp_mean", "precip_total", "n_hours",
                    "dominant_code", "description"))


def build_weather_history(payloads: DataFrame, codes: DataFrame, root: str) -> dict[str, str]:
    """Write the quarantine, the de-duplicated hourly table and the daily table under ``root``."""
    paths = {name: f"{root}/{name}" for name in ("weather_quarantine", "weather_hourly",
                                                 "weather_daily")}
    write_table(quarantined_payloads(payloads), paths["weather_quarantine"])
    write_table(newest_readings(flatten_weather_payloads(payloads)), paths["weather_hourly"],
                sort_by=("location_id", "local_ts"))
    hourly = payloads.sparkSession.read.parquet(paths["weather_hourly"])
    write_table(daily_weather(hourly, codes), paths["weather_daily"],
                sort_by=("location_id", "obs_date"))
    return paths


def flatten_weather_payloads_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Hourly rows of every payload; those that don't parse are written to a quarantine table."""
    payloads = Tables(spark, base)["weather_payloads"]
    write_table(quarantined_payloads(payloads),
                f"{new_run_folder(spark, 'weather')}/weather_quarantine")
    return flatten_weather_payloads(payloads)


def weather_history_build_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Run the weather job into a fresh folder under the scratch root; return the daily table."""
    t = Tables(spark, base)
    paths = build_weather_history(t["weather_payloads"], t["weather_codes"],
                                  new_run_folder(spark, "weather"))
    return spark.read.parquet(paths["weather_daily"])


def check_domain_table_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather codes missing from the code table, with their row counts."""
    from larder.operators.quality import check_domain_table

    t = Tables(spark, base)
    return check_domain_table(flatten_weather_payloads(t["weather_payloads"]), "weather_code",
                              t["weather_codes"], "code")


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

_FLAT_SQL = """
WITH p AS (SELECT payload_id, location_id, fetched_at, TRY_CAST(body AS JSON) AS j
           FROM weather_payloads),
v AS (SELECT * FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.hourly.time') = 'ARRAY'),
e AS (SELECT payload_id, location_id, fetched_at, j,
             unnest(range(CAST(json_array_length(j, '$.hourly.time') AS BIGINT))) AS i FROM v)
SELECT payload_id, location_id, fetched_at,
       json_extract_string(j, '$.location_name') AS location_name,
       CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
       strptime(json_extract_string(j, '$.hourly.time[' || i || ']'), '%Y-%m-%dT%H:%M') AS local_ts,
       CAST(strptime(json_extract_string(j, '$.hourly.time[' || i || ']'), '%Y-%m-%dT%H:%M')
            AS DATE) AS obs_date,
       TRY_CAST(json_extract_string(j, '$.hourly.temperature_2m[' || i || ']') AS DOUBLE)
         AS temperature_2m,
       TRY_CAST(json_extract_string(j, '$.hourly.precipitation[' || i || ']') AS DOUBLE)
         AS precipitation,
       TRY_CAST(json_extract_string(j, '$.hourly.weather_code[' || i || ']') AS INTEGER)
         AS weather_code
FROM e
"""

FLATTEN_WEATHER_PAYLOADS_SQL = _FLAT_SQL

WEATHER_HISTORY_BUILD_SQL = f"""
WITH f AS ({_FLAT_SQL}),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, local_ts
                                                   ORDER BY fetched_at DESC, payload_id DESC) AS rn
                     FROM f) WHERE rn = 1),
s AS (SELECT location_id, obs_date, min(temperature_2m) AS temp_min,
             max(temperature_2m) AS temp_max, avg(temperature_2m) AS temp_mean,
             sum(precipitation) AS precip_total, count(*) AS n_hours FROM r GROUP BY ALL),
c AS (SELECT location_id, obs_date, weather_code, count(*) AS n FROM r
      WHERE weather_code IS NOT NULL GROUP BY ALL),
d AS (SELECT location_id, obs_date, arg_max(weather_code, (n, weather_code)) AS dominant_code
      FROM c GROUP BY ALL)
SELECT s.*, d.dominant_code, w.description
FROM s LEFT JOIN d USING (location_id, obs_date) LEFT JOIN weather_codes w
  ON w.code = d.dominant_code
"""

CHECK_DOMAIN_TABLE_SQL = f"""
SELECT weather_code AS value_field, count(*) AS n_records FROM ({_FLAT_SQL})
WHERE weather_code IS NOT NULL AND weather_code NOT IN (SELECT code FROM weather_codes)
GROUP BY weather_code
"""
