"""Review sentiment learned from rated reviews, for places where no language model can be called."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.plans.silver import SENTIMENTS

#: Number of word buckets; bounds the model's size.
WORD_BUCKETS = 1 << 15


def rated_sentiment(rating: Column) -> Column:
    """Positive from a rating of 4, neutral for 3, negative below; NULL without a rating."""
    return F.when(rating >= 4, "positive").when(rating == 3, "neutral").when(rating < 3, "negative")


def _text(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_text", F.coalesce("review_text", F.lit("")))


def learn(reviews: DataFrame, path: str) -> None:
    """Learn sentiment from the words of rated reviews and store the model at ``path``.

    Each class weighs the same in all, however rare it is. Each has been seen
    once without a word, so that a model exists even for no reviews at all.
    """
    spark = reviews.sparkSession
    rated = _text(reviews).select("_text", rated_sentiment(F.col("rating")).alias("sentiment")).where("sentiment IS NOT NULL")
    rows = rated.unionByName(spark.createDataFrame([("", s) for s in SENTIMENTS], "_text string, sentiment string"))
    counts = {r["sentiment"]: r["count"] for r in rows.groupBy("sentiment").count().collect()}
    pick = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("sentiment"))
    rows = rows.select("_text", pick({s: float(n) for n, s in enumerate(SENTIMENTS)}).alias("label"),
                       pick({s: 1.0 / n for s, n in counts.items()}).alias("weight"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}']+"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=WORD_BUCKETS, binary=True),
        LogisticRegression(featuresCol="_features", weightCol="weight", family="multinomial", regParam=0.001, maxIter=50,
                           predictionCol="_class", rawPredictionCol="_raw", probabilityCol="_probability"),
    ]).fit(rows)
    model.write().overwrite().save(path)


def predict(reviews: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_sentiment`` from the text alone, by the model stored at ``path``."""
    names = F.array(*[F.lit(s) for s in SENTIMENTS])
    scored = PipelineModel.load(path).transform(_text(reviews))
    return scored.select(*reviews.columns, F.get(names, F.col("_class").cast("int")).alias("predicted_sentiment"))
