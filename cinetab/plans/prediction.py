"""Rating prediction from catalogue attributes with Spark ML.

Features: title type (one-hot), start year, runtime and adult flag (with
missing values imputed by the training median), and genres (multi-hot).
The label is a title's mean finite rating over its rating rows. Training
is a distributed linear regression with elastic-net regularisation; all
feature steps are fitted on the training titles only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERIC = ["startYear", "runtimeMinutes", "isAdult"]


def title_features(titles: DataFrame) -> DataFrame:
    """One row per title key with the raw feature columns; when a key
    repeats, the row with the smallest features is used, compared in the
    order of ``startYear, runtimeMinutes, isAdult, titleType, genres``."""
    first = F.min(F.struct("startYear", "runtimeMinutes", "isAdult", "titleType", "genres"))
    per_key = titles.groupBy("tconst").agg(first.alias("t"))
    return per_key.select(
        "tconst",
        F.coalesce(F.col("t.titleType"), F.lit("(none)")).alias("titleType"),
        *[F.col(f"t.{c}").cast("double").alias(c) for c in NUMERIC],
        F.coalesce(F.col("t.genres"), F.array().cast("array<string>")).alias("genres"),
    )


def rating_labels(ratings: DataFrame) -> DataFrame:
    """(tconst, label): mean finite rating per title."""
    numeric = ratings.where(F.abs("averageRating") < float("inf"))  # NaN counts as larger
    return numeric.groupBy("tconst").agg(F.avg(F.col("averageRating").cast("double")).alias("label"))


def fit_rating_model(training: DataFrame) -> PipelineModel:
    """The fitted pipeline. Training rows are joined once and kept for its
    steps; every genre there is gets a place in the vocabulary."""
    training = training.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        genres = training.select(F.explode("genres").alias("genre")).distinct().count()
        return rating_pipeline(genres).fit(training)
    finally:
        training.unpersist()


def rating_pipeline(genres: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="titleType", outputCol="typeIndex", handleInvalid="keep"),
            OneHotEncoder(inputCols=["typeIndex"], outputCols=["typeVec"], handleInvalid="keep"),
            Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median"),
            CountVectorizer(inputCol="genres", outputCol="genreVec", binary=True, minDF=1.0, vocabSize=max(genres, 1)),
            VectorAssembler(inputCols=["typeVec", "genreVec", *[f"{c}_f" for c in NUMERIC]], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.1, maxIter=50),
        ]
    )


def train_rating_model(titles: DataFrame, ratings: DataFrame) -> PipelineModel:
    data = title_features(titles).join(rating_labels(ratings), "tconst")
    return fit_rating_model(data)


def rating_prediction(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """(tconst, rated, averageRating, predicted_rating) for every title key:
    the model is trained on all rated titles and scores every title."""
    model = train_rating_model(titles, ratings)
    scored = model.transform(title_features(titles).join(rating_labels(ratings), "tconst", "left"))
    return scored.select(
        "tconst",
        F.col("label").isNotNull().alias("rated"),
        F.col("label").alias("averageRating"),
        F.col("prediction").alias("predicted_rating"),
    )


def holdout_rmse(titles: DataFrame, ratings: DataFrame, *, test_fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) on held-out titles.

    Titles are split by a hash of their key, so the split does not depend on
    partitioning and a title is never on both sides.
    """
    data = title_features(titles).join(rating_labels(ratings), "tconst")
    bucket = F.abs(F.xxhash64("tconst", F.lit(seed))) % 1000
    train = data.where(bucket >= int(test_fraction * 1000))
    test = data.where(bucket < int(test_fraction * 1000))
    model = fit_rating_model(train)
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(mean)))
    return rmse, baseline
