"""Invoice-line sales star: fact, top customers and monthly cohort retention.

Invoices are the ``orders`` table, invoice lines are ``lineitem``, suppliers
act as employees and parts as items. Amounts are exact decimals: the line
amount is computed in decimal arithmetic and rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import date_key, ratio
from larder.operators.ranking import top_k
from larder.sources import Tables


def fact_sales(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per invoice line with customer, employee, item and date keys.

    Lines and invoices are both large, so this is a shuffle join on the
    invoice key; adaptive execution splits a skewed invoice if one appears.
    """
    inv = invoices.select(F.col("o_orderkey"), F.col("o_custkey"), F.col("o_orderdate"))
    amount = F.round(F.col("l_extendedprice").cast("decimal(20,4)")
                     * (F.lit(1).cast("decimal(10,4)") - F.col("l_discount").cast("decimal(10,4)")),
                     2).cast("decimal(18,2)")
    return (lines.join(inv, lines["l_orderkey"] == inv["o_orderkey"], "left")
            .select(F.col("l_orderkey").alias("invoice_id"),
                    F.col("l_linenumber").alias("line_number"),
                    F.col("o_custkey").alias("customer_key"),
                    F.col("l_suppkey").alias("employee_key"),
                    F.col("l_partkey").alias("item_key"),
                    date_key(F.to_date("o_orderdate")).alias("date_key"),
                    F.col("l_quantity").alias("quantity"),
                    amount.alias("line_amount")))


def top_customers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest summed line amount (exact decimals)."""
    per_customer = (fact.where(F.col("customer_key").isNotNull())
                    .groupBy("customer_key")
                    .agg(F.sum("line_amount").cast("decimal(28,2)").alias("revenue"),
                         F.count(F.lit(1)).alias("lines")))
    best = top_k(per_customer, [F.col("revenue").desc(), F.col("customer_key").asc()], k)
    return best.select("rank", "customer_key", "revenue", "lines")


def cohort_retention(orders: DataFrame, customer: str = "o_custkey",
                     ts: str = "o_orderdate") -> DataFrame:
    """Share of each first-order-month cohort still ordering in each later month.

    Orders are first reduced to distinct (customer, month) activity, so every
    later step works on at most one row per customer and month.
    """
    active = (orders.where(F.col(customer).isNotNull() & F.col(ts).isNotNull())
              .select(F.col(customer).alias("customer"),
                      F.trunc(F.to_date(ts), "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per_cell = (active.join(cohorts, "customer")
                .select("cohort_month",
                        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                        "customer")
                .groupBy("cohort_month", "months_since")
                .agg(F.count(F.lit(1)).alias("active_customers")))
    return (per_cell.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint"),
                    ratio("active_customers", "cohort_size").alias("retention")))


def fact_sales_from_tables(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return fact_sales(t["lineitem"], t["orders"])


def top_customers_by_revenue_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_customers_by_revenue(fact_sales_from_tables(spark, base))


def cohort_retention_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(Tables(spark, base)["orders"])


FACT_SALES_SQL = """
SELECT l.l_orderkey AS invoice_id, l.l_linenumber AS line_number, o.o_custkey AS customer_key,
       l.l_suppkey AS employee_key, l.l_partkey AS item_key,
       CAST(strftime(o.o_orderdate, '%Y%m%d') AS INTEGER) AS date_key,
       l.l_quantity AS quantity,
       CAST(round(CAST(l.l_extendedprice AS DECIMAL(20, 4))
                  * (1 - CAST(l.l_discount AS DECIMAL(10, 4))), 2) AS DECIMAL(18, 2)) AS line_amount
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH f AS ({FACT_SALES_SQL}),
c AS (SELECT customer_key, CAST(sum(line_amount) AS DECIMAL(28, 2)) AS revenue, count(*) AS lines
      FROM f WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_key) AS INTEGER) AS rank,
         customer_key, revenue, lines FROM c)
WHERE rank <= 10
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT o_custkey AS c, date_trunc('month', o_orderdate)::DATE AS m FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT c, min(m) AS cohort_month FROM a GROUP BY c),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.m) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN f ON a.c = f.c JOIN s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
"""
