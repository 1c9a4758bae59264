"""Predict the probability that each customer buys again within a year.

The model is a logistic regression on recency, frequency and monetary value (RFM). Training features
are computed as of earlier anniversaries of the cut-off and labelled from the year that followed
each, so no data from the cut-off onwards leaks into the model.

The input, ``customer_days``, is the output of
:func:`clientela.operators.purchases.aggregate_customer_days`.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import total
from clientela.plans.staging import stage
from clientela.sources.store import Store, Table

MODEL_TABLE = Table("repurchase_model")
TRAINING_YEARS = 2
RECENT_DAYS = (90, 365, 730)
FEATURE_COLUMNS = [
    "recency_days",
    "tenure_days",
    "purchase_days",
    "revenue",
    *(f"days_in_last_{span}" for span in RECENT_DAYS),
]


def train(
    customer_days: DataFrame,
    cutoff: date,
    store: Store,
    training_years: int = TRAINING_YEARS,
) -> LogisticRegressionModel:
    """Fit the model on data before ``cutoff`` and save it to ``store``.

    ``training_years`` bounds the training set: there is one labelled row per customer for each of
    that many years before the cut-off. Features always use the full preceding history.
    """
    as_of_dates = (
        F.add_months(F.lit(cutoff), -12 * years_back)
        for years_back in range(1, training_years + 1)
    )
    history = _build_features_and_labels(
        customer_days.filter(F.col("day") < cutoff), F.explode(F.array(*as_of_dates))
    )
    # One all-zero example per class keeps the fit defined when history is empty or has a single class.
    dummy_examples = customer_days.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("bought"),
        *(F.lit(0).alias(name) for name in FEATURE_COLUMNS),
    )
    examples = history.select(*dummy_examples.columns).union(dummy_examples)
    training_data = stage(
        examples.select(
            F.col("bought").cast("double").alias("label"), _feature_vector()
        )
    )
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(training_data)
    with store.commit() as commit:
        model.save(commit.new_folder(MODEL_TABLE))
    return model


def load(store: Store) -> LogisticRegressionModel:
    """Load the latest model saved by :func:`train`."""
    return LogisticRegressionModel.load(store.snapshot().folder(MODEL_TABLE))


def score(
    customer_days: DataFrame, cutoff: date, model: LogisticRegressionModel
) -> DataFrame:
    """Return the ``score`` and outcome (``bought``) for each customer who bought before ``cutoff``."""
    customers = _build_features_and_labels(customer_days, F.lit(cutoff))
    probability = vector_to_array("probability")[1].alias("score")
    scored = model.transform(customers.select("*", _feature_vector()))
    return scored.select("customer_code", "recency_days", "bought", probability)


def _build_features_and_labels(
    customer_days: DataFrame, as_of_date: Column
) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` and the next-year label for each existing buyer at ``as_of_date``."""
    bought_on = F.col("bought_on")
    origin = F.col("origin")
    days_ago = F.when(bought_on < origin, F.datediff(origin, bought_on))
    in_next_year = (bought_on >= origin) & (bought_on < F.add_months(origin, 12))
    return (
        customer_days.withColumn("origin", as_of_date)
        .groupBy("origin", "customer_code")
        .agg(
            F.min(days_ago).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count(days_ago).alias("purchase_days"),
            total("revenue", F.col("day") < origin).alias("revenue"),
            *(
                F.count_if(days_ago <= span).alias(f"days_in_last_{span}")
                for span in RECENT_DAYS
            ),
            (F.count_if(in_next_year) > 0).alias("bought"),
        )
        .filter(F.col("purchase_days") > 0)
    )


def _feature_vector() -> Column:
    log_features = (F.log1p(F.greatest(name, F.lit(0))) for name in FEATURE_COLUMNS)
    recency_years = F.least(F.col("recency_days") / 365, F.lit(5.0))
    return array_to_vector(F.array(*log_features, recency_years)).alias("features")
