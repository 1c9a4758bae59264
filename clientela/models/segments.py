"""Segment buyers by recency, frequency and monetary value (RFM) using k-means.

The input, ``profiles``, is the output of :func:`clientela.operators.purchases.buyer_profiles`. All
three features are heavy-tailed, so they are log-transformed and standardised before clustering.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.plans.staging import stage
from clientela.sources.store import Store, Table

MODEL_TABLE = Table("segment_model")
FEATURE_COLUMNS = ["recency_days", "purchase_days", "revenue"]


def segment_buyers(
    profiles: DataFrame, store: Store, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Fit ``num_segments`` clusters, save the fitted pipeline, and add each buyer's ``segment``."""
    profiles = stage(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(profiles))
    with store.commit() as commit:
        model.save(commit.new_folder(MODEL_TABLE))
    return assign_segments(profiles, model)


def load(store: Store) -> PipelineModel:
    """Load the latest scaler and k-means pipeline saved by :func:`segment_buyers`."""
    return PipelineModel.load(store.snapshot().folder(MODEL_TABLE))


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, including for buyers not seen in training."""
    return model.transform(_with_log_features(profiles)).select(
        *profiles.columns, "segment"
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    log_features = (F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS)
    return profiles.withColumn("logs", array_to_vector(F.array(*log_features)))
