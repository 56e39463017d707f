"""Vehicle data: clean model, origin summary and data-quality views.

The landed vehicle rows have no key and may repeat. Cleaning types the
numbers (not-a-number text becomes NULL, never NaN) and drops nothing, so the
quality views can count every rule a row breaks. All of it is narrow work
plus single small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import round_even, strict_double_or_nan_null, strict_int_or_nan_null
from larder.functions.text import trim_spaces
from larder.sources import Tables

VEHICLE_COLUMNS = ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
                   "model_year", "origin", "make")
RAW_VEHICLE_COLUMNS = ("mpg", "cylinders", "displacement", "horsepower", "weight",
                       "acceleration", "model_year", "origin", "name")

# Accepted domains of the quality rules.
VALID_CYLINDERS = (3, 4, 5, 6, 8)
VALID_ORIGINS = ("usa", "europe", "japan")
MODEL_YEAR_RANGE = (70, 82)

# Rule counters of the summary, in report order.
RULES = ("invalid_cylinders", "invalid_origin", "nonpositive_mpg", "nonpositive_displacement",
         "nonpositive_weight", "nonpositive_acceleration", "out_of_range_model_year")


def clean_vehicles(raw: DataFrame) -> DataFrame:
    """Typed vehicles: cylinders, weight and year as int, other numbers as double."""
    return raw.select(
        strict_double_or_nan_null("mpg", "cars.mpg").alias("mpg"),
        strict_int_or_nan_null("cylinders", "cars.cylinders").alias("cylinders"),
        strict_double_or_nan_null("displacement", "cars.displacement").alias("displacement"),
        strict_double_or_nan_null("horsepower", "cars.horsepower").alias("horsepower"),
        strict_int_or_nan_null("weight", "cars.weight").alias("weight"),
        strict_double_or_nan_null("acceleration", "cars.acceleration").alias("acceleration"),
        strict_int_or_nan_null("model_year", "cars.model_year").alias("model_year"),
        trim_spaces("origin").alias("origin"),
        trim_spaces("name").alias("make"),
    )


def cylinders_by_origin(vehicles: DataFrame) -> DataFrame:
    """Mean cylinders (unrounded) and vehicle count per exact origin text."""
    return vehicles.groupBy("origin").agg(F.avg("cylinders").alias("avg_cylinders"),
                                          F.count(F.lit(1)).alias("n"))


def _rule_conditions() -> dict[str, F.Column]:
    """Each rule as a condition that is NULL (never true) for NULL inputs."""
    return {
        "nonpositive_mpg": F.col("mpg") <= 0,
        "nonpositive_displacement": F.col("displacement") <= 0,
        "nonpositive_weight": F.col("weight") <= 0,
        "nonpositive_acceleration": F.col("acceleration") <= 0,
        "invalid_cylinders": ~F.col("cylinders").isin(*VALID_CYLINDERS),
        "invalid_origin": ~F.lower(F.col("origin")).isin(*VALID_ORIGINS),
        "out_of_range_model_year": ~F.col("model_year").between(*MODEL_YEAR_RANGE),
        "null_horsepower": F.col("horsepower").isNull(),
    }


def dq_vehicle_summary(raw: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row: row counts, NULL-horsepower share and the seven rule counters."""
    rules = _rule_conditions()
    raw_count = raw.agg(F.count(F.lit(1))).scalar()
    both = vehicles.agg(
        raw_count.alias("row_count_raw"),
        F.count(F.lit(1)).alias("row_count_clean"),
        F.count_if(F.col("horsepower").isNull()).alias("null_hp"),
        *[F.count_if(rules[r]).alias(r) for r in RULES])
    pct = F.try_divide(F.col("null_hp").cast("double") * 100.0,
                       F.col("row_count_clean").cast("double"))
    return both.select(
        F.col("row_count_raw").cast("bigint"), F.col("row_count_clean").cast("bigint"),
        (F.col("row_count_raw") - F.col("row_count_clean")).cast("bigint").alias("dropped_rows"),
        round_even(pct).alias("pct_null_horsepower"),
        *[F.col(r).cast("bigint") for r in RULES])


ANOMALY_ORDER = ("nonpositive_mpg", "nonpositive_displacement", "nonpositive_weight",
                 "nonpositive_acceleration", "invalid_cylinders", "invalid_origin",
                 "out_of_range_model_year", "null_horsepower")


def label_first_issue(vehicles: DataFrame) -> DataFrame:
    """Vehicles with ``dq_issue``, the first rule each breaks; rows breaking none are dropped."""
    rules = _rule_conditions()
    issue = None
    for name in ANOMALY_ORDER:
        cond = F.coalesce(rules[name], F.lit(False))
        issue = F.when(cond, F.lit(name)) if issue is None else issue.when(cond, F.lit(name))
    return (vehicles.select(*VEHICLE_COLUMNS, issue.alias("dq_issue"))
            .where(F.col("dq_issue").isNotNull()))


def dq_vehicle_anomalies(vehicles: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` labelled anomalies in a fixed order (all columns, NULLs last).

    The limit is the feature (a dashboard page); the sort plus limit runs as a
    distributed top-k, never a full sort.
    """
    order = [F.col(c).asc_nulls_last() for c in (*VEHICLE_COLUMNS, "dq_issue")]
    return label_first_issue(vehicles).orderBy(*order).limit(limit)


def vehicle_rule_counts(summary: DataFrame) -> DataFrame:
    """The summary's seven rule counters as (rule, violations) rows."""
    return summary.unpivot([], list(RULES), "rule", "violations").select(
        "rule", F.col("violations").cast("bigint"))


def clean_vehicles_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return clean_vehicles(Tables(spark, base)["cars"])


def cylinders_by_origin_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return cylinders_by_origin(clean_vehicles_from_tables(spark, base))


def dq_vehicle_summary_from_tables(spark: SparkSession, base: str) -> DataFrame:
    raw = Tables(spark, base)["cars"]
    return dq_vehicle_summary(raw, clean_vehicles(raw))


def dq_vehicle_anomalies_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return dq_vehicle_anomalies(clean_vehicles_from_tables(spark, base))


def vehicle_rule_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return vehicle_rule_counts(dq_vehicle_summary_from_tables(spark, base))


# --------------------------------------------------------------------------
# DuckDB statements
# --------------------------------------------------------------------------

def _sql_num(c: str, kind: str) -> str:
    t = f"trim({c}, ' ')"
    return f"(CASE WHEN lower({t}) = 'nan' THEN NULL ELSE CAST({t} AS {kind}) END)"


CLEAN_VEHICLES_SQL = f"""
SELECT {_sql_num('mpg', 'DOUBLE')} AS mpg, {_sql_num('cylinders', 'INTEGER')} AS cylinders,
       {_sql_num('displacement', 'DOUBLE')} AS displacement,
       {_sql_num('horsepower', 'DOUBLE')} AS horsepower, {_sql_num('weight', 'INTEGER')} AS weight,
       {_sql_num('acceleration', 'DOUBLE')} AS acceleration,
       {_sql_num('model_year', 'INTEGER')} AS model_year,
       trim(origin, ' ') AS origin, trim(name, ' ') AS make
FROM cars
"""

CYLINDERS_BY_ORIGIN_SQL = f"""
SELECT origin, avg(cylinders) AS avg_cylinders, count(*) AS n FROM ({CLEAN_VEHICLES_SQL})
GROUP BY origin
"""

_RULES_SQL = {
    "nonpositive_mpg": "mpg <= 0",
    "nonpositive_displacement": "displacement <= 0",
    "nonpositive_weight": "weight <= 0",
    "nonpositive_acceleration": "acceleration <= 0",
    "invalid_cylinders": "cylinders NOT IN (3, 4, 5, 6, 8)",
    "invalid_origin": "lower(origin) NOT IN ('usa', 'europe', 'japan')",
    "out_of_range_model_year": "model_year NOT BETWEEN 70 AND 82",
    "null_horsepower": "horsepower IS NULL",
}



def summary_statement(raw: str, clean: str, percent: str) -> str:
    """The vehicle summary over two tables or subqueries; ``percent`` rounds ``share`` to two places, ties to even."""
    return f"""
SELECT r.n AS row_count_raw, c.n AS row_count_clean, r.n - c.n AS dropped_rows,
       {percent.format(share="CAST(c.null_hp AS DOUBLE) * 100 / nullif(c.n, 0)")} AS pct_null_horsepower,
       {", ".join(f"c.{r}" for r in RULES)}
FROM (SELECT count(*) AS n FROM {raw}) r,
     (SELECT count(*) AS n, count(*) FILTER (WHERE horsepower IS NULL) AS null_hp,
             {", ".join(f"count(*) FILTER (WHERE {_RULES_SQL[r]}) AS {r}" for r in RULES)}
      FROM {clean}) c
"""


def anomalies_statement(clean: str) -> str:
    """The first vehicles that break a rule, over a table or subquery."""
    return f"""
SELECT * FROM (
  SELECT *, CASE {" ".join(f"WHEN {_RULES_SQL[r]} THEN '{r}'" for r in ANOMALY_ORDER)} END
    AS dq_issue
  FROM {clean})
WHERE dq_issue IS NOT NULL
ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in (*VEHICLE_COLUMNS, "dq_issue"))}
LIMIT 50
"""


def view_statements(raw: str, clean: str) -> dict[str, str]:
    """Spark SQL of the vehicle results, to be stored as views over a raw and a clean table."""
    return {
        "cylinders_by_origin": f"SELECT origin, avg(cylinders) AS avg_cylinders, count(*) AS n FROM {clean} GROUP BY origin",
        "dq_vehicle_summary": summary_statement(raw, clean, "rint(({share}) * 100) / 100"),
        "dq_vehicle_anomalies": anomalies_statement(clean),
    }


DQ_VEHICLE_SUMMARY_SQL = summary_statement("cars", f"({CLEAN_VEHICLES_SQL})", "round_even({share} * 100, 0) / 100")

DQ_VEHICLE_ANOMALIES_SQL = anomalies_statement(f"({CLEAN_VEHICLES_SQL})")

VEHICLE_RULE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS rule, CAST({r} AS BIGINT) AS violations FROM ({DQ_VEHICLE_SUMMARY_SQL})"
    for r in RULES)
