"""Which customers are about to stop ordering?

A customer is lost at some date if they place no order in the ``WINDOW_DAYS``
days that begin with it. What their orders looked like before the date gives
the chance of that, learned at earlier dates whose windows end by the cut-off,
so nothing placed at or after the cut-off is read to learn or to score.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import ratio
from larder.operators.staging import stage
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.storage import write_table

CUT_OFF = datetime(2024, 10, 1, tzinfo=timezone.utc)
WINDOW_DAYS = 30
# Earlier dates to learn from, in days before the cut-off.
LEARN_AT = (30, 60, 90)
FEATURES = ("orders", "since_last", "tenure", "mean_gap", "overdue", "recent_30", "recent_60", "recent_120", "season")


def customer_state(log: DataFrame, at: datetime) -> DataFrame:
    """Per customer with an order before ``at``: what their orders until then looked like."""
    back = (F.lit(at.timestamp()) - F.unix_micros("ordered_at") / 1e6) / 86_400
    found = log.where(F.col("ordered_at") < F.lit(at)).select("user_id", back.alias("back")).groupBy("user_id").agg(
        F.count("*").cast("double").alias("orders"), F.min("back").alias("since_last"), F.max("back").alias("tenure"),
        *(F.count_if(F.col("back") <= n).cast("double").alias(f"recent_{n}") for n in (30, 60, 120)))
    gap = (F.col("tenure") - F.col("since_last")) / F.greatest(F.col("orders") - 1, F.lit(1.0))
    return found.withColumn("mean_gap", gap).withColumn("overdue", F.col("since_last") / (F.col("mean_gap") + 1)).withColumn(
        "season", F.lit(float(at.timetuple().tm_yday)))


def with_outcome(states: DataFrame, log: DataFrame, at: datetime) -> DataFrame:
    """``states`` with ``lost``: 1 if the customer places no order in the days that begin with ``at``, else 0."""
    back = log.where((F.col("ordered_at") >= F.lit(at)) & (F.col("ordered_at") < F.lit(at + timedelta(days=WINDOW_DAYS))))
    return states.join(back.select("user_id", F.lit(0.0).alias("lost")).distinct(), "user_id", "left").fillna(1.0, ["lost"])


def churn_risk(checkouts: DataFrame, cut_off: datetime = CUT_OFF, learn_at: Sequence[int] = LEARN_AT) -> DataFrame:
    """user_id and churn_risk, from 0 to 1, for every customer with an order before ``cut_off``.

    Guest checkouts are left out and repeated rows count once. If the earlier
    dates show only one outcome, its smoothed share is everybody's risk.
    """
    log = stage(checkouts.where((F.col("ordered_at") < F.lit(cut_off)) & F.col("user_id").isNotNull()).dropDuplicates(["order_id"]).select(
        "user_id", "ordered_at"), "checkout-log")
    earlier = [cut_off - timedelta(days=d) for d in learn_at]
    known = None
    for at in earlier:
        rows = with_outcome(customer_state(log, at), log, at)
        known = rows if known is None else known.unionByName(rows)
    known, states = stage(known, "known-outcomes"), customer_state(log, cut_off)
    lost, total = known.agg(F.coalesce(F.sum("lost"), F.lit(0.0)), F.count("*")).first()
    if lost in (0, total):
        return states.select("user_id", F.lit((lost + 1) / (total + 2)).alias("churn_risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             GBTClassifier(labelCol="lost", maxIter=20, maxDepth=4, stepSize=0.2, seed=1)]).fit(known)
    return model.transform(states).select("user_id", vector_to_array("probability")[1].alias("churn_risk"))


def brier_score(risks: DataFrame, checkouts: DataFrame, cut_off: datetime = CUT_OFF) -> DataFrame:
    """One row: customers, those lost after all, and the mean squared difference between risk and outcome."""
    return with_outcome(risks, checkouts.where("user_id is not null"), cut_off).agg(
        F.count("*").alias("customers"), F.sum("lost").cast("bigint").alias("lost"),
        ratio(F.sum((F.col("churn_risk") - F.col("lost")) ** 2), F.count("*")).alias("brier_score"))


def customer_churn_risk_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """The risk of every customer; its score on the days after the cut-off is written beside it."""
    checkouts, root = Tables(spark, base)["checkouts"], new_run_folder(spark, "churn")
    write_table(churn_risk(checkouts), f"{root}/churn_risk")
    risks = spark.read.parquet(f"{root}/churn_risk")
    write_table(brier_score(risks, checkouts), f"{root}/score")
    return risks
