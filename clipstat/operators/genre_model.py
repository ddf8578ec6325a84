"""A learned genre model for the videos the keyword rules leave as 'other'.

The rule labels of classified videos are the training set: their cleaned
search text is split into words and word pairs, hashed into a fixed-width
binary term vector and fitted with multinomial naive Bayes, which needs one
distributed aggregation pass. The fitted model then labels the 'other'
videos. Hashing keeps the model's size fixed whatever the vocabulary, so the
per-task aggregation buffer stays at labels x features doubles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.functions.genres import OTHER
from clipstat.sources.tables import shared_root


def fit_genre_model(labelled: DataFrame, num_features: int = 1 << 16, smoothing: float = 0.1) -> PipelineModel:
    """Fits words + word pairs -> hashed binary features -> naive Bayes on (text_clean, genre).

    The returned model needs only ``text_clean`` and adds ``predicted_genre``.
    """
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="skip").fit(labelled)
    stages = [
        RegexTokenizer(inputCol="text_clean", outputCol="words", pattern=r"[\s-]+", minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features, binary=True),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(indexer.transform(labelled))
    return PipelineModel(stages=fitted.stages + [
        IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=indexer.labels)])


def label_unclassified(classified: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """(year, video_id, predicted_genre, confidence) for every row the rules label 'other'.

    ``classified`` has year, video_id, text_clean and genre. It is
    checkpointed first: training reads it more than once, and the cut keeps
    the text-cleaning expression from being re-evaluated inside each filter.
    Without a model one is fitted on the rows the rules did label.
    """
    shared_root(classified.sparkSession)
    table = classified.select("year", "video_id", "text_clean", "genre").checkpoint()
    if model is None:
        model = fit_genre_model(table.where(F.col("genre") != OTHER))
    scored = model.transform(table.where(F.col("genre") == OTHER))
    return scored.select("year", "video_id", "predicted_genre",
                         F.array_max(vector_to_array(F.col("probability"))).alias("confidence"))
