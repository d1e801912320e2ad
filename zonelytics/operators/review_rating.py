"""Predict a hotel review's overall rating from its title and text.

A Spark ML pipeline: the title and text are lower-cased and tokenised into
words, hashed into a fixed-width term-frequency vector,
weighted by inverse document frequency and fed to a linear regression with
elastic-net regularisation.  Predictions are clipped to the 1-5 rating
scale.  Hashing keeps the feature width fixed however large the vocabulary
grows, and every stage is a distributed Spark ML transformer, so training
scales with the number of reviews.

Reviews are the clean rows with an overall rating and text, one per
``review_id`` (the first delivered).  Reviews whose id is divisible by 5 are
held out for testing; the model sees only the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ("loaded_at", "file_name", "line_no")

# Held-out reviews: review_id divisible by this.
TEST_MODULUS = 5

# Width of the hashed word vector.
NUM_FEATURES = 1 << 14


def rated_reviews(clean_with_arrival: DataFrame) -> DataFrame:
    """One row per review id with an overall rating and text: the first delivered copy."""
    rows = clean_with_arrival.where(F.col("overall").isNotNull() & F.col("text").isNotNull()
                                    & F.col("review_id").isNotNull())
    first = F.min(F.struct(*ARRIVAL, "title", "text", "overall")).alias("first")
    return rows.groupBy("review_id").agg(first).select(
        "review_id", "first.title", "first.text", "first.overall")


def split(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, test) by review id."""
    held_out = (F.col("review_id") % TEST_MODULUS) == 0
    return reviews.where(~held_out), reviews.where(held_out)


def rating_pipeline(num_features: int = NUM_FEATURES, reg: float = 0.05, elastic: float = 0.5) -> Pipeline:
    """Words of title and text -> TF-IDF -> elastic-net linear regression on ``overall``.

    The title is counted twice: it is short and says most about the rating.
    The L1 part of the penalty keeps the few words that carry the rating and
    zeroes the rest, which matters when there are few reviews to learn from.
    The solver is iterative (L-BFGS / OWL-QN), so no feature-by-feature
    matrix is ever formed.
    """
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, concat_ws(' ', coalesce(title, ''), coalesce(title, ''), text) AS doc "
                                 "FROM __THIS__"),
        RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LinearRegression(featuresCol="features", labelCol="overall", predictionCol="raw_prediction",
                         regParam=reg, elasticNetParam=elastic, maxIter=100, solver="l-bfgs"),
    ])


def fit(training: DataFrame, **params) -> PipelineModel:
    return rating_pipeline(**params).fit(training)


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``review_id`` and ``predicted_overall`` clipped to 1-5."""
    scored = model.transform(reviews)
    clipped = F.least(F.greatest(F.col("raw_prediction"), F.lit(1.0)), F.lit(5.0))
    return scored.select("review_id", clipped.alias("predicted_overall"))


def train_and_predict(clean_with_arrival: DataFrame, model_path: str | None = None, **params) -> DataFrame:
    """Fit on the training reviews, save the model when a path is given, predict the held-out ones."""
    training, test = split(rated_reviews(clean_with_arrival))
    model = fit(training, **params)
    if model_path:
        model.write().overwrite().save(model_path)
    return predict(model, test)


def mean_absolute_errors(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Model MAE on the test set beside the MAE of always predicting the training mean."""
    training, test = split(reviews)
    mean = training.agg(F.avg("overall")).first()[0]
    joined = test.join(predictions, "review_id")
    return joined.agg(
        F.avg(F.abs(F.col("predicted_overall") - F.col("overall"))).alias("model_mae"),
        F.avg(F.abs(F.lit(mean) - F.col("overall"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_reviews"),
    )
