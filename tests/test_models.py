"""Tests for the ML models: holdout accuracy, future data leakage and edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tests.odd_data import generate_edge_case_tables
from tests.rows import index_by_key, make_fact, create_df, make_product, write_folder
from tillhouse.models.demand import weekly_forecast
from tillhouse.models.prices import find_price_outliers
from tillhouse.models.recommendations import recommend
from tillhouse.models.returning_customers import return_probabilities
from tillhouse.models.segments import segment_stores
from tillhouse.queries import models
from tillhouse.tables import FACTS, PRODUCTS


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def facts(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{FACTS.name}.parquet")


def test_forecast_beats_naive_last_week_baseline(spark, folder, facts):
    def get_week_offset(day):
        return (day - models.FORECAST_CUTOFF_DATE).days // 7

    counts = pd.crosstab(facts.store_key, facts.sales_date.map(get_week_offset))
    active_stores = counts[(counts.loc[:, -26:-1] > 0).sum(axis=1) >= 6]
    actual = active_stores.loc[:, 0:7]
    result = models.store_demand_forecast(spark, folder).toPandas()
    result = result.set_index(["store_key", result.week_start.map(get_week_offset)])
    assert result.actual.to_dict() == actual.stack().to_dict()
    assert (result.forecast >= 0).all()
    naive_error = actual.sub(active_stores[-1], axis=0).abs().to_numpy().sum()
    assert (result.forecast - result.actual).abs().sum() <= 0.9 * naive_error


def test_return_probabilities_meet_auc_and_calibration_thresholds(spark, folder, facts):
    result = models.customer_return_model(spark, folder).toPandas()
    day_offsets = facts.sales_date.map(
        lambda day: (day - models.RETURN_PREDICTION_CUTOFF_DATE).days
    )
    assert sorted(result.customer_id) == sorted(set(facts.customer_id[day_offsets < 0]))
    assert result.returned.equals(
        result.customer_id.isin(facts.customer_id[day_offsets.between(0, 89)])
    )
    mean_rank = result.probability.rank()[result.returned].mean()
    roc_auc = (mean_rank - (result.returned.sum() + 1) / 2) / (~result.returned).sum()
    assert roc_auc >= 0.8
    assert result.probability.mean() == pytest.approx(result.returned.mean(), abs=0.1)


def test_recommendations_beat_popularity_baseline(spark, folder, facts):
    is_train = facts.sales_date < models.RECOMMENDATION_CUTOFF_DATE
    purchase_history = facts[is_train].groupby("customer_id").product_key.agg(set)
    holdout_purchases = set(
        zip(facts.customer_id[~is_train], facts.product_key[~is_train])
    )
    buyer_counts = facts[is_train].groupby("product_key").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline_hits = sum(
        (customer, key) in holdout_purchases
        for customer, purchased in purchase_history.items()
        for key in [
            key for key in best_sellers[: len(purchased) + 10] if key not in purchased
        ][:10]
    )
    rows = models.product_recommendations(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (c, n) for c in purchase_history.index for n in range(1, 11)
    ]
    assert len({(customer, key) for customer, _, key, _ in rows}) == len(rows)
    purchase_history = purchase_history.to_dict()
    for customer, _, key, hit in rows:
        assert key not in purchase_history[customer] and hit == (
            (customer, key) in holdout_purchases
        )
    assert sum(row.hit for row in rows) > baseline_hits


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, folder, facts):
    joined_df = facts.merge(
        pd.read_parquet(f"{folder}/{PRODUCTS.name}.parquet"), on="product_key"
    )
    counts = pd.crosstab(joined_df.store_key, joined_df.product_category)
    counts = counts[counts.sum(axis=1) >= 50]
    category_shares = counts.div(counts.sum(axis=1), axis=0)
    result = (
        models.store_segments(spark, folder)
        .toPandas()
        .set_index("store_key")
        .sort_index()
    )
    assert result.transactions.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segment) == {0, 1, 2, 3}

    centroids = category_shares.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(category_shares.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.7 * (
        (category_shares - category_shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "model, outcome",
    [
        (weekly_forecast, "actual"),
        (return_probabilities, "returned"),
        (recommend, "hit"),
    ],
)
def test_future_data_does_not_leak_into_predictions(spark, model, outcome):
    cutoff_date = date(2024, 4, 8)
    sales = generate_edge_case_tables()[FACTS]
    train_sales = [sale for sale in sales if sale["sales_date"] < cutoff_date]
    alternate_holdout = [
        make_fact(cutoff_date, product_key=77, customer_id=key) for key in range(200)
    ]
    original_predictions, alternate_predictions = (
        model(create_df(spark, FACTS, rows), cutoff_date).drop(outcome).collect()
        for rows in (sales, alternate_holdout + train_sales)
    )
    assert original_predictions and sorted(original_predictions) == sorted(
        alternate_predictions
    )


def test_closed_store_gets_lower_forecast(spark):
    monday = date(2024, 9, 30)
    weeks = {1: range(1, 27), 2: range(21, 27), 3: range(22, 60)}
    sales = [
        make_fact(monday - timedelta(weeks=n), store_key=key)
        for key in weeks
        for n in weeks[key]
    ]
    forecast_df = weekly_forecast(create_df(spark, FACTS, sales * 10), monday, weeks=1)
    assert index_by_key(forecast_df, "store_key", "forecast") == pytest.approx(
        {1: 10, 2: 0}, abs=0.5
    )


def test_small_product_catalogue_returns_fewer_recommendations(spark):
    purchases = [(1, 7), (1, 8), (1, 9), (2, 8), (3, 8), (3, 9)]
    sales = [
        make_fact(customer_id=customer, store_key=customer, product_key=key)
        for customer, key in purchases
    ]
    recommendations_df = recommend(
        create_df(spark, FACTS, sales), date(2024, 6, 1)
    ).drop("hit")
    assert_same_rows(recommendations_df.collect(), [(2, 1, 9), (2, 2, 7), (3, 1, 7)])


@pytest.mark.parametrize("books", [[0], [0, 0, 1], [0] * 30 + [1, 2, 3]])
def test_up_to_four_category_mixes_get_separate_segments(spark, books):
    sales = [
        make_fact(store_key=key, product_key=1 if i < book_count else 2)
        for key, book_count in enumerate(books)
        for i in range(50)
    ]
    products_df = create_df(
        spark, PRODUCTS, [make_product(1), make_product(2, category="Toys")]
    )
    rows = segment_stores(
        create_df(spark, FACTS, [*sales, make_fact(product_key=3)]), products_df
    ).collect()
    assert len({row.segment for row in rows}) == len(set(books))
    assert [row.distance for row in rows] == pytest.approx([0] * len(books), abs=1e-12)


def test_large_price_outlier_does_not_mask_smaller_outlier(spark):
    sales = [make_fact(price=price) for price in [10] * 20 + [11] * 20 + [100, 10_000]]
    # The mean is 10 and the standard deviation is exactly 1, so 7 and 13 lie on the threshold.
    sales += [make_fact(product_key=2, price=price) for price in [7, 13] + [10] * 17]
    outliers_df = find_price_outliers(create_df(spark, FACTS, sales))
    assert index_by_key(outliers_df, "price", "round_no") == {10_000: 1, 100: 2}


def test_empty_input_returns_no_predictions(spark, tmp_path):
    empty_folder = write_folder(tmp_path, {FACTS: [], PRODUCTS: []})
    for query in (
        models.store_demand_forecast,
        models.store_segments,
        models.customer_return_model,
        models.product_recommendations,
    ):
        assert query(spark, empty_folder).collect() == []
