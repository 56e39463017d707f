"""Data-quality checks.

Two shapes of result:

- *test results*: the violating rows or values of one declared test (no rows
  means pass), as in ``check_not_null`` or ``check_relationships``;
- *metric reports*: long tables of ``(table_name, check_name, is_critical,
  metric_value, description)`` rows. A table's metrics are computed by **one**
  aggregation over **one** scan, then turned into rows, so adding a metric
  never adds a pass over the data. Only checks that need a grouping
  of their own (orphans, repeated keys) run as separate plans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("table_name", "check_name", "is_critical", "metric_value", "description")


@dataclass(frozen=True)
class Metric:
    """One named aggregate over a table, reported as a double."""

    name: str
    expr: Column
    critical: bool = True
    description: str = ""


def metric_rows(table_name: str, df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Evaluate ``metrics`` in one aggregation over ``df`` and return one row each."""
    wide = df.agg(*[m.expr.cast("double").alias(f"m{i}") for i, m in enumerate(metrics)])
    return wide_to_metric_rows(table_name, wide, metrics)


def wide_to_metric_rows(table_name: str, wide: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Turn a one-row frame with columns m0..mN into long metric rows."""
    entries = [F.struct(F.lit(table_name).alias("table_name"),
                        F.lit(m.name).alias("check_name"),
                        F.lit(1 if m.critical else 0).cast("int").alias("is_critical"),
                        F.col(f"m{i}").cast("double").alias("metric_value"),
                        F.lit(m.description).alias("description"))
               for i, m in enumerate(metrics)]
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def scalar_metric(table_name: str, value: DataFrame, metric: Metric) -> DataFrame:
    """One metric row from a frame holding a single value in column ``m0``."""
    return wide_to_metric_rows(table_name, value, [metric])


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------------------------
# Declared column tests
# --------------------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; an empty result is a pass."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with its count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values`` with its row count (NULL passes)."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame,
                        field: str) -> DataFrame:
    """Child keys with no parent row, once per child row; NULL child keys are exempt."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
            .select(F.col(column).alias("from_field")))


def check_accepted_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside [lo, hi]."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi))))


def check_domain_table(df: DataFrame, column: str, domain: DataFrame,
                       domain_column: str) -> DataFrame:
    """Values of ``column`` missing from a lookup table, with their row counts."""
    keys = domain.select(F.col(domain_column).alias("_domain_key")).distinct()
    return (df.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_domain_key"), "left_anti")
            .groupBy(F.col(column).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def orphan_count(child: DataFrame, child_key: Column, parent: DataFrame,
                 parent_key: Column) -> DataFrame:
    """Child rows whose key is NULL or matches no parent key, as ``m0``.

    Both tables are counted together per key in one aggregation. A join would
    hold the keys of each side in a table of its own and sort them as well.
    Child rows are counted before they are shuffled, so a key that many rows
    share costs no more than any other.
    """
    keys = child.select(child_key.alias("_key"), F.lit(1).alias("_rows"), F.lit(False).alias("_known")).union(
        parent.select(parent_key.alias("_pk"), F.lit(0), F.lit(True)).where(F.col("_pk").isNotNull()))
    totals = keys.groupBy("_key").agg(F.sum("_rows").alias("_rows"), F.max("_known").alias("_known"))
    return totals.agg(F.coalesce(F.sum(F.when(~F.col("_known"), F.col("_rows"))), F.lit(0)).cast("double").alias("m0"))


def check_row_count(raw: DataFrame, clean: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Verdict on the share of rows lost between two layers."""
    both = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                   clean.agg(F.count(F.lit(1))).scalar().alias("clean_rows"))
    diff = F.col("raw_rows") - F.col("clean_rows")
    share = F.try_divide(diff.cast("double"), F.col("raw_rows").cast("double"))
    return both.select(
        F.col("raw_rows").cast("bigint"), F.col("clean_rows").cast("bigint"),
        diff.cast("bigint").alias("difference"), share.alias("diff_ratio"),
        F.when(share.isNull() | (F.abs(share) <= F.lit(tolerance)), "PASS")
        .otherwise("FAIL").alias("status"))


@dataclass(frozen=True)
class ThresholdRule:
    column: str
    pattern: str


def check_thresholds(df: DataFrame, rules: Sequence[ThresholdRule],
                     threshold: float = 0.01) -> DataFrame:
    """Null share and pattern-mismatch share per column against a tolerated share.

    A value is null when NULL or empty; the mismatch share is over the other
    values. All rules are evaluated in one aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, r in enumerate(rules):
        c = F.col(r.column)
        present = c.isNotNull() & (c != "")
        aggs += [F.count_if(~present).alias(f"n{i}"),
                 F.count_if(present).alias(f"p{i}"),
                 F.count_if(present & ~c.rlike(r.pattern)).alias(f"x{i}")]
    wide = df.agg(*aggs)
    entries = []
    for i, r in enumerate(rules):
        for rule, num, den in (("null_ratio", f"n{i}", "rows"),
                               ("pattern_mismatch", f"x{i}", f"p{i}")):
            observed = F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))
            entries.append(F.struct(
                F.lit(r.column).alias("column_name"), F.lit(rule).alias("rule"),
                observed.alias("observed"), F.lit(float(threshold)).alias("threshold"),
                F.when(observed.isNull() | (observed <= F.lit(threshold)), "PASS")
                .otherwise("FAIL").alias("status")))
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def check_freshness(df: DataFrame, keys: Sequence[str], ts: str, as_of: Column,
                    max_age_seconds: int) -> DataFrame:
    """Age in whole seconds of the newest ``ts`` per series against a limit."""
    newest = df.groupBy(*keys).agg(F.max(ts).alias("newest_ts"))
    age = F.floor((F.unix_micros(as_of) - F.unix_micros(F.col("newest_ts"))) / 1_000_000)
    return newest.select(*keys, "newest_ts", age.cast("bigint").alias("age_seconds"),
                         (age <= F.lit(max_age_seconds)).alias("is_fresh"))


# --------------------------------------------------------------------------
# A suite of declared column tests
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class ColumnTest:
    """A declared test on one column: not_null, unique, accepted_values or relationships.

    ``severity`` is "error" for properties the model guarantees (a failure
    stops publication) and "warn" for properties the data may break by design
    (repeated landed rows, dangling raw ids), which are reported only.
    """

    table: str
    column: str
    kind: str
    values: tuple = ()
    to_table: str | None = None
    to_column: str | None = None
    severity: str = "error"


def run_suite(tables: dict[str, DataFrame], tests: Sequence[ColumnTest]) -> DataFrame:
    """Evaluate declared tests; one row per test with its failure count and verdict.

    not_null and accepted_values are row predicates and share one aggregation
    per table. accepted_values counts failing *values*, unique counts repeated
    values, relationships counts orphan child rows.
    """
    parts = []
    by_table: dict[str, list[ColumnTest]] = {}
    for t in tests:
        if t.kind in ("not_null", "accepted_values"):
            by_table.setdefault(t.table, []).append(t)
    for table, group in by_table.items():
        df = tables[table]
        aggs = []
        for i, t in enumerate(group):
            c = F.col(t.column)
            if t.kind == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
            else:
                aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*t.values), c))
                            .alias(f"f{i}"))
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"),
                            F.lit(t.kind).alias("test"),
                            F.col(f"f{i}").cast("bigint").alias("failures"))
                   for i, t in enumerate(group)]
        parts.append(wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    for t in tests:
        if t.kind == "unique":
            failures = check_unique(tables[t.table], t.column).agg(F.count(F.lit(1)).alias("failures"))
        elif t.kind == "relationships":
            child = tables[t.table].where(F.col(t.column).isNotNull())
            failures = orphan_count(child, F.col(t.column), tables[t.to_table],
                                    F.col(t.to_column)).withColumnRenamed("m0", "failures")
        else:
            continue
        parts.append(failures.select(F.lit(t.table).alias("table_name"),
                                     F.lit(t.column).alias("column_name"),
                                     F.lit(t.kind).alias("test"),
                                     F.col("failures").cast("bigint")))
    severity = {(t.table, t.column, t.kind): t.severity for t in tests}
    sev = None
    for (table, column, kind), level in severity.items():
        cond = ((F.col("table_name") == table) & (F.col("column_name") == column)
                & (F.col("test") == kind))
        sev = F.when(cond, level) if sev is None else sev.when(cond, level)
    results = union_all(parts).withColumn("severity", sev.otherwise("error"))
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return results.select("table_name", "column_name", "test", "severity", "failures",
                          status.alias("status"))


class DeclaredTestsFailed(RuntimeError):
    """Raised when a gated step finds failing declared tests."""


def require_passing(results: DataFrame) -> None:
    """Stop before publishing when an error-severity test failed.

    Only the failing rows (at most one per declared test) reach the driver.
    """
    failed = results.where(F.col("status") == "fail").select("table_name", "column_name", "test",
                                                             "failures").collect()
    if failed:
        raise DeclaredTestsFailed("; ".join(f"{r.table_name}.{r.column_name} {r.test}: {r.failures}"
                                    for r in failed))


# --------------------------------------------------------------------------
# History of metric reports
# --------------------------------------------------------------------------

def stamp_report(report: DataFrame, run_ts: Column) -> DataFrame:
    """A metric report with the run time in front, ready to append to a history."""
    return report.select(run_ts.alias("run_ts"), "table_name", "check_name", "metric_value")


def history_with_deltas(history: DataFrame) -> DataFrame:
    """Each metric's change since the previous run of the same check (NULL at first).

    The window is per check, so it holds one row per run of one metric.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("table_name", "check_name").orderBy("run_ts")
    return history.select("run_ts", "table_name", "check_name", "metric_value",
                          (F.col("metric_value") - F.lag("metric_value").over(w)).alias("delta"))
