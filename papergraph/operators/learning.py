"""Learning on the paper table: a field classifier over text and topic clusters of embeddings.

Both use Spark ML estimators, which train from partitioned data with
aggregated statistics (one pass for naive Bayes, per-iteration centroid sums
for k-means), so nothing is collected to the driver but the model.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.functions.columns import STOP_WORDS
from papergraph.operators import entities

# Papers whose id hashes (MD5, lower-case hex) to a first digit here are held out.
TEST_PREFIXES = ("0", "1", "2", "3")
HASH_FEATURES = 1 << 18


def field_labels(cleaned: DataFrame, category_map: DataFrame) -> DataFrame:
    """``(paper_id, field)``: the trimmed field of each paper's first mapped code."""
    mapping = entities.broadcast_category_map(category_map).select(
        "category", F.trim("field").alias("field")
    )
    listed = cleaned.select(
        F.col("id").alias("paper_id"), F.posexplode("categories").alias("pos", "category")
    )
    first = (
        listed.join(mapping, on="category")
        .groupBy("paper_id")
        .agg(F.min(F.struct("pos", "field")).alias("_first"))
    )
    return first.select("paper_id", F.col("_first.field").alias("field")).where(
        F.col("field").isNotNull()
    )


def is_held_out(paper_id: F.Column) -> F.Column:
    return F.substring(F.md5(paper_id), 1, 1).isin(*TEST_PREFIXES)


@dataclass(frozen=True)
class FieldClassifierRun:
    predictions: DataFrame
    accuracy: float
    model_path: str


def _text_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="field", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z]+", toLowercase=True),
            StopWordsRemover(inputCol="words", outputCol="content", stopWords=STOP_WORDS),
            HashingTF(inputCol="content", outputCol="tf", numFeatures=HASH_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5),
        ]
    )


def train_field_classifier(
    cleaned: DataFrame, category_map: DataFrame, model_path: str
) -> FieldClassifierRun:
    """Trains on title and abstract of labelled papers, saves the model, labels held-out papers.

    Returns predictions ``(paper_id, true_field, predicted_field)`` for the
    held-out papers and their accuracy.
    """
    labelled = field_labels(cleaned, category_map).join(
        cleaned.select(
            F.col("id").alias("paper_id"),
            F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit(""))).alias(
                "text"
            ),
        ),
        on="paper_id",
    )
    # The estimators pass over the training set several times; keep it in
    # executor memory (spilling to disk) instead of re-cleaning each time.
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    train = labelled.where(~is_held_out(F.col("paper_id")))
    test = labelled.where(is_held_out(F.col("paper_id")))
    model = _text_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    labels = model.stages[0].labels
    scored = model.transform(test)
    named = IndexToString(
        inputCol="prediction", outputCol="predicted_field", labels=labels
    ).transform(scored)
    predictions = named.select(
        "paper_id", F.col("field").alias("true_field"), "predicted_field"
    )
    accuracy_row = predictions.agg(
        F.avg((F.col("true_field") == F.col("predicted_field")).cast("double")).alias("a")
    ).first()
    accuracy = float(accuracy_row["a"] or 0.0)
    labelled.unpersist()
    metrics_path = os.path.join(model_path, "metrics")
    cleaned.sparkSession.createDataFrame(
        [(json.dumps({"test_accuracy": accuracy}),)], "value string"
    ).coalesce(1).write.mode("overwrite").text(metrics_path)
    return FieldClassifierRun(predictions, accuracy, model_path)


def topic_clusters(units: DataFrame, k: int, seed: int = 11) -> DataFrame:
    """``(paper_id, cluster)``: k-means on unit embedding vectors (cosine geometry)."""
    # K-means passes over the vectors once per iteration; keep them in executor memory.
    features = units.select("paper_id", array_to_vector("unit").alias("features")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    model = KMeans(
        k=k, seed=seed, maxIter=50, featuresCol="features", distanceMeasure="cosine"
    ).fit(features)
    return model.transform(features).select(
        "paper_id", F.col("prediction").cast("int").alias("cluster")
    )


def field_count(category_map: DataFrame) -> int:
    """Number of distinct trimmed field labels in the map."""
    return (
        category_map.where(F.col("field").isNotNull())
        .select(F.trim("field").alias("f"))
        .distinct()
        .count()
    )
