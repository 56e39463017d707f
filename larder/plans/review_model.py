"""Review sentiment model.

A multinomial logistic regression learns the hand labels from the review text
(word and emoji tokens, hashed to a fixed-width vector and IDF-weighted) and
the star rating (one-hot). Fitting and scoring are Spark ML stages, so both
run on executors over the whole table. Reviews whose id is divisible by five
are held out: their labels are never seen by the fit and serve only to
measure accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.staging import stage
from larder.plans.reviews import SENTIMENTS, unique_reviews
from larder.session import new_run_folder
from larder.sources import Tables
from larder.sources.storage import write_table

HOLDOUT_MODULUS = 5
TEXT_FEATURES = 1 << 16


def _features(reviews: DataFrame) -> DataFrame:
    return unique_reviews(reviews).select(
        "review_id", "sentiment",
        F.lower(F.coalesce(F.col("review_text"), F.lit(""))).alias("text"),
        # Star ratings 0..5 are categories of their own; NULL or other values share one more.
        F.when(F.col("rating").between(0, 5), F.col("rating")).otherwise(F.lit(6))
        .cast("double").alias("stars"))


def _is_holdout(review_id) -> F.Column:
    return F.pmod(review_id, F.lit(HOLDOUT_MODULUS)) == 0


def _model_stages():
    label_order = list(SENTIMENTS)
    return [
        StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="alphabetAsc",
                      handleInvalid="skip"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\s,.!?;:()\"']+",
                       minTokenLength=1, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        OneHotEncoder(inputCols=["stars"], outputCols=["stars_vec"], handleInvalid="keep",
                      dropLast=False),
        VectorAssembler(inputCols=["tfidf", "stars_vec"], outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=60, regParam=0.01,
                           elasticNetParam=0.0),
    ], label_order


def fit_sentiment_model(reviews: DataFrame):
    """Fit on labelled reviews outside the hold-out."""
    stages, _ = _model_stages()
    train = (_features(reviews)
             .where(F.col("sentiment").isin(*SENTIMENTS) & ~_is_holdout(F.col("review_id"))))
    return Pipeline(stages=stages).fit(train)


def _label_names(model) -> list[str]:
    return list(model.stages[0].labels)


def predict_sentiment(model, reviews: DataFrame) -> DataFrame:
    """One predicted label per review id, for every review (labelled or not)."""
    feats = _features(reviews).withColumn("sentiment", F.lit(None).cast("string"))
    # The label indexer is only needed for fitting; scoring starts at the tokenizer.
    scored = feats
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    names = _label_names(model)
    label = F.element_at(F.array(*[F.lit(n) for n in names]),
                         F.col("prediction").cast("int") + 1)
    return scored.select("review_id", label.alias("predicted_sentiment"))


def holdout_accuracy(reviews: DataFrame, predictions: DataFrame) -> DataFrame:
    """Share of held-out labelled reviews whose prediction equals the label."""
    truth = (unique_reviews(reviews)
             .where(F.col("sentiment").isin(*SENTIMENTS) & _is_holdout(F.col("review_id")))
             .select("review_id", "sentiment"))
    return (truth.join(predictions, "review_id")
            .agg(F.count(F.lit(1)).alias("n_holdout"),
                 F.avg((F.col("sentiment") == F.col("predicted_sentiment")).cast("double"))
                 .alias("accuracy")))


def review_sentiment_model_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """A label for every review; the accuracy on the hold-out is written to a metrics table."""
    reviews = Tables(spark, base)["restaurant_reviews"]
    labelled = stage(predict_sentiment(fit_sentiment_model(reviews), reviews))
    write_table(holdout_accuracy(reviews, labelled),
                f"{new_run_folder(spark, 'review-model')}/holdout_accuracy")
    return labelled
