"""Scores, segments, recommendations and forecasts from models trained on the sales lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clientela.models import demand, recommendations, repurchase, segments
from clientela.operators.purchases import buyer_profiles, aggregate_customer_days
from clientela.plans.staging import stage
from clientela.queries.common import (
    AS_OF,
    CUTOFF,
    load_sales,
    open_store,
    select_output_columns,
)


def repurchase_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    output: str | None = None,
    training_years: int = repurchase.TRAINING_YEARS,
) -> DataFrame:
    """Train and save a one-year repurchase model, and score the year after the cutoff.

    The model is trained on outcomes from each of the ``training_years`` before the cutoff.
    """
    customer_days_df = stage(aggregate_customer_days(load_sales(spark, data_dir)))
    model = repurchase.train(
        customer_days_df, cutoff, open_store(spark, output), training_years
    )
    return repurchase.score(customer_days_df, cutoff, model)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    count: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value, and save the segments."""
    profiles_df = buyer_profiles(load_sales(spark, data_dir), as_of)
    return select_output_columns(
        segments.segment_buyers(profiles_df, open_store(spark, output), count)
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend new items to each customer based on what similar customers buy."""
    return recommendations.recommend_items(load_sales(spark, data_dir), cutoff, count)


def item_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast monthly shipment counts per item for the 12 months from the cutoff."""
    return demand.forecast_demand(load_sales(spark, data_dir), cutoff)
