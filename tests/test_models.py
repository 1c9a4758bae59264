"""Evaluate the models on a held-out year."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientela.models import demand, recommendations, repurchase, segments
from clientela.operators.cleansing import clean_sales
from clientela.operators.purchases import buyer_profiles, aggregate_customer_days
from clientela.queries import named_queries, sql
from clientela.queries.common import AS_OF, CUTOFF, load_sales
from tests.support import connect_duckdb, make_table_df, run_ahead, tuples

QUERIES = named_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow().to_pandas()

    with run_ahead(request, run_query) as futures:
        yield futures


def parametrize_query(name, *datasets):
    return pytest.mark.parametrize(
        ("name", "data"), [(name, dataset) for dataset in datasets]
    )


def exact(data_dir, query):
    return connect_duckdb(data_dir).sql(sql.with_shared_ctes(query)).fetchall()


def history(spark, data_dir):
    return load_sales(spark, data_dir).where(F.year("shipped_at") < CUTOFF.year)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@parametrize_query("repurchase_scores", "medium", "awkward", "empty")
def test_repurchase_scores(results, data_dirs, name, data):
    predictions = results[name, data].result()
    expected = exact(
        data_dirs[data],
        """SELECT customer_code, DATE '2026-01-01' - max(day) FILTER (year(day) < 2026) AS recency,
        bool_or(year(day) = 2026) FROM purchases GROUP BY 1 HAVING recency IS NOT NULL""",
    )
    assert sorted(
        zip(predictions.customer_code, predictions.recency_days, predictions.bought)
    ) == sorted(expected)
    assert predictions.score.between(0, 1).all()
    if data == "medium":
        baseline_auc = compute_roc_auc(-predictions.recency_days, predictions.bought)
        assert (
            compute_roc_auc(predictions.score, predictions.bought)
            >= baseline_auc - 0.03
        )
        assert (
            (predictions.score - predictions.bought) ** 2
        ).mean() <= 0.85 * predictions.bought.var(ddof=0)


@parametrize_query("repurchase_scores", "small")
def test_saved_model_trained_on_history_reproduces_scores(
    spark, results, data_dirs, store, name, data
):
    customer_days_df = aggregate_customer_days(history(spark, data_dirs[data]))
    repurchase.train(customer_days_df, CUTOFF, store)
    actual = tuples(
        repurchase.score(customer_days_df, CUTOFF, repurchase.load(store)),
        "customer_code",
        "score",
    )
    expected = results[name, data].result()
    assert dict(actual) == pytest.approx(
        dict(zip(expected.customer_code, expected.score)), abs=1e-9
    )


@parametrize_query("customer_segments", "medium", "awkward", "empty")
def test_segments(results, data_dirs, name, data):
    buyers = results[name, data].result()
    assert len(buyers) == len(exact(data_dirs[data], "FROM buyer_profiles"))
    assert buyers.segment.between(0, 4).all()
    if data == "medium":
        log_features = np.log1p(
            buyers[segments.FEATURE_COLUMNS].clip(lower=0).to_numpy()
        )
        points = (log_features - log_features.mean(0)) / log_features.std(0)
        assert set(buyers.segment) == set(range(5))
        centroids = np.array(
            [points[buyers.segment == segment].mean(0) for segment in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert (squared_distances.argmin(1) == buyers.segment).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(points)), buyers.segment].sum()
            <= 0.35 * (points**2).sum()
        )


def test_saved_model_assigns_segments_to_new_buyers(spark, store):
    def make_profiles(*buyers):
        rows = [
            {"customer_code": code, "amount": amount, "ship_date": "1/6/2026"}
            for code, amount in buyers
        ]
        return buyer_profiles(
            clean_sales(make_table_df(spark, "shipment_rows", rows)), AS_OF
        )

    train_segments = segments.segment_buyers(
        make_profiles(("a", 10), ("b", 10), ("c", 90_000)), store
    )
    train_segments = dict(tuples(train_segments, "customer_code", "segment"))
    assigned_df = segments.assign_segments(
        make_profiles(("x", 12), ("y", 70_000)), segments.load(store)
    )
    assert train_segments["a"] == train_segments["b"] != train_segments["c"]
    assert dict(tuples(assigned_df, "customer_code", "segment")) == {
        "x": train_segments["a"],
        "y": train_segments["c"],
    }


@parametrize_query("item_recommendations", "medium", "awkward", "empty")
def test_recommendations(results, data_dirs, name, data):
    recs = results[name, data].result().sort_values(["customer_code", "position"])
    train_items = defaultdict(set)
    held_out_items = defaultdict(set)
    for customer, item, year in exact(
        data_dirs[data],
        """SELECT customer_code, item_code, year(day) FROM purchases
        WHERE item_code <> '' AND year(day) <= 2026""",
    ):
        (held_out_items if year == 2026 else train_items)[customer].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    items_by_popularity = sorted(
        buyer_counts, key=lambda item: (-buyer_counts[item], item)
    )

    recs_by_customer = dict(list(recs.groupby("customer_code")))
    assert set(recs_by_customer) <= set(train_items)
    hits = baseline_hits = 0
    for customer, items in train_items.items():
        candidates = [item for item in items_by_popularity if item not in items]
        customer_recs = recs_by_customer.get(customer, recs[:0])
        assert list(customer_recs.position) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert customer_recs.item_code.is_unique and set(
            customer_recs.item_code
        ) <= set(candidates)
        assert (
            customer_recs.score.is_monotonic_decreasing
            and np.isfinite(customer_recs.score).all()
        )
        hits += len(held_out_items[customer] & set(customer_recs.item_code))
        baseline_hits += len(held_out_items[customer] & set(candidates[:10]))
    if data == "medium":
        assert hits >= 1.3 * baseline_hits


@parametrize_query("item_demand_forecast", "medium", "awkward", "empty")
def test_forecasts(results, data_dirs, name, data):
    forecasts = results[name, data].result()
    purchase_counts = Counter(
        exact(
            data_dirs[data],
            """SELECT item_code, year(day), month(day) FROM purchases
            WHERE item_code <> '' AND day IS NOT NULL""",
        )
    )
    assert sorted(
        zip(
            forecasts.item_code,
            forecasts.month,
            forecasts.actual,
            forecasts.year_before,
        )
    ) == [
        (
            item,
            date(2026, month, 1),
            purchase_counts[item, 2026, month],
            purchase_counts[item, 2025, month],
        )
        for item in sorted({item for item, year, _ in purchase_counts if year < 2026})
        for month in range(1, 13)
    ]
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    if data == "medium":
        seasonal_naive_sse = ((forecasts.year_before - forecasts.actual) ** 2).sum()
        assert (
            (forecasts.forecast - forecasts.actual) ** 2
        ).sum() <= 0.8 * seasonal_naive_sse


@parametrize_query("item_recommendations", "small")
def test_recommendations_have_no_data_leakage(spark, results, data_dirs, name, data):
    history_only_df = recommendations.recommend_items(
        history(spark, data_dirs[data]), CUTOFF
    )
    assert sorted(tuples(history_only_df)) == sorted(
        results[name, data].result().itertuples(index=False)
    )


@parametrize_query("item_demand_forecast", "small")
def test_forecasts_have_no_data_leakage(spark, results, data_dirs, name, data):
    forecasts = results[name, data].result()
    history_only_rows = demand.forecast_demand(
        history(spark, data_dirs[data]), CUTOFF
    ).collect()
    expected = dict(zip(zip(forecasts.item_code, forecasts.month), forecasts.forecast))
    assert {
        (row.item_code, row.month): row.forecast for row in history_only_rows
    } == pytest.approx(expected)


def test_forecast_matches_constant_demand(spark):
    rows = [
        {"customer_code": 1, "item_code": "A", "ship_date": datetime(year, month, 5)}
        for year in (2023, 2024, 2025)
        for month in range(1, 13)
    ]
    forecast_df = demand.forecast_demand(
        clean_sales(make_table_df(spark, "shipment_rows", rows * 3)), CUTOFF
    )
    assert [value for (value,) in tuples(forecast_df, "forecast")] == pytest.approx(
        [3] * 12
    )


def test_recommends_rare_items_bought_by_similar_customers(spark):
    common_purchases = [
        (customer, f"common {item}") for customer in range(6) for item in range(70)
    ]
    rare_purchases = [
        (10, "anvil"),
        *((code, item) for code in (11, 12, 13) for item in ("anvil", "tongs")),
    ]
    rows = [
        {
            "customer_code": customer,
            "item_code": item,
            "ship_date": datetime(2025, 1, 5),
        }
        for customer, item in common_purchases + rare_purchases
    ]
    sales_df = clean_sales(make_table_df(spark, "shipment_rows", rows))
    recs_df = recommendations.recommend_items(sales_df, CUTOFF, count=1)
    assert dict(tuples(recs_df, "customer_code", "item_code"))["10"] == "tongs"
