"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest

from tests.rows import index_by_key, make_fact, create_df, make_product, write_folder
from tillhouse.queries import estimates
from tillhouse.reports.estimates import (
    QUANTILES,
    estimate_amount_quantiles,
    classify_customers_by_cutoff,
    estimate_monthly_customers,
)
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import FACTS, PRODUCTS

# Product keys 3 and above are missing from the product dimension.
CATEGORIES = {0: "Books", 1: "Books", 2: "books"}


@pytest.fixture(scope="module")
def facts() -> list[dict]:
    """Generate enough customers to fill the sketches, with returns, empty months and a hot key."""
    rng = Random(5)
    days = [
        date(2022, 12, 31) + timedelta(offset)
        for offset in (0, 1, 330, 360, 370, 400, 900)
    ]
    return [
        make_fact(
            rng.choice(days),
            store_key=int(rng.expovariate(1.5)),
            product_key=int(rng.expovariate(0.7)),
            customer_id=rng.choice([-1, rng.randrange(50_000), rng.randrange(2**62)]),
            total_amount=rng.choice([0, -1, 1, 1, 1])
            * round(rng.lognormvariate(3, 1), 2),
        )
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def folder(facts, tmp_path_factory) -> str:
    products = [
        make_product(key, str(key), category) for key, category in CATEGORIES.items()
    ]
    return write_folder(
        tmp_path_factory.mktemp("estimates"), {FACTS: facts, PRODUCTS: products}
    )


def assert_customers_are_close(estimates_df, customers: dict[tuple, list[int]]) -> None:
    rows = {tuple(row[:2]): row[2:] for row in estimates_df.collect()}
    assert {key: row[0] for key, row in rows.items()} == {
        k: len(v) for k, v in customers.items()
    }
    for key, (_, estimate) in rows.items():
        assert 1 <= estimate == pytest.approx(len(set(customers[key])), rel=0.05, abs=2)


def test_monthly_customer_estimates_are_within_tolerance(spark, facts, folder):
    customers = defaultdict(list)
    for sale in facts:
        for store_key in (sale["store_key"], None):
            customers[sale["sales_date"].replace(day=1), store_key].append(
                sale["customer_id"]
            )
    assert_customers_are_close(
        estimates.approx_unique_customers(spark, folder), customers
    )


def test_duplicate_sales_do_not_change_customer_estimates(spark, folder):
    facts_df = read_table(spark, folder, FACTS)
    baseline, with_duplicates = (
        set(estimate_monthly_customers(sales_df).drop("transactions").collect())
        for sales_df in (facts_df, facts_df.union(facts_df).repartition(7))
    )
    assert baseline == with_duplicates


def test_rolling_12_month_customer_estimates_are_within_tolerance(spark, facts, folder):
    monthly_customers = defaultdict(list)
    rolling_customers = defaultdict(list)
    for sale in facts:
        monthly_customers[
            sale["product_key"], sale["sales_date"].replace(day=1)
        ].append(sale["customer_id"])
    for key, end_month in monthly_customers:
        for (other_key, month), customer_ids in monthly_customers.items():
            if (
                other_key == key
                and end_month.replace(year=end_month.year - 1) < month <= end_month
            ):
                rolling_customers[key, end_month] += customer_ids
    assert_customers_are_close(
        estimates.approx_rolling_customers(spark, folder), rolling_customers
    )


def test_amount_quantiles_are_within_rank_error(spark, facts, folder):
    groups = defaultdict(list)
    for sale in facts:
        group_key = CATEGORIES.get(sale["product_key"]), sale["sales_date"].year
        groups[group_key].append(Decimal(str(sale["total_amount"])))
    for row in estimates.approx_amount_quantiles(spark, folder).collect():
        amounts = sorted(groups.pop((row.product_category, row.year)))
        assert row.transactions == len(amounts)
        for name, quantile in QUANTILES.items():
            assert row[name] in amounts
            assert bisect_left(amounts, row[name]) / len(amounts) <= quantile + 0.002
            assert bisect_right(amounts, row[name]) / len(amounts) >= quantile - 0.002
    assert not groups


def test_quantiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    count = 3_000_000
    min_amount = Decimal("-9999999999.9999")
    step = Decimal("0.0001")
    sales_df = spark.range(count, numPartitions=40).selectExpr(
        "id AS sales_key",
        "0L AS product_key",
        "date '2024-01-01' AS sales_date",
        f"cast({min_amount} + id * {step} AS decimal(14,4)) AS total_amount",
    )
    (row,) = estimate_amount_quantiles(
        sales_df, create_df(spark, PRODUCTS, [make_product(0, "0", "Books")])
    ).collect()
    assert row.transactions == count
    for name, quantile in QUANTILES.items():
        assert float((row[name] - min_amount) / step / count) == pytest.approx(
            quantile, abs=0.002
        )


def test_heavy_hitter_counts_are_within_tolerance(spark, facts, folder):
    key_columns = ("store_key", "product_key", "customer_id")
    counts = Counter((name, sale[name]) for sale in facts for name in key_columns)
    heavy_hitters = {
        row[:2]: row[2:] for row in estimates.approx_heavy_keys(spark, folder).collect()
    }
    assert heavy_hitters.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(facts)
    }
    for key, (estimate, total_count) in heavy_hitters.items():
        assert total_count == len(facts) and counts[key] >= 0.005 * len(facts)
        assert abs(estimate - counts[key]) <= 0.002 * len(facts)


@pytest.mark.parametrize(
    "revenues",
    [
        [round(1.01**i - 50, 2) for i in range(900)],
        [10] * 300 + [20] * 100 + [5] * 300,
        [10**9 + Decimal(i) / 10_000 for i in range(1000)] + ["0.0001"],
        [7],
        [5, -5],
        [5, -9],
    ],
    ids=["spread", "ties", "nearly equal", "alone", "zero", "negative"],
)
def test_abc_classes_differ_from_exact_only_near_thresholds(spark, revenues):
    revenues = [Decimal(str(revenue)) for revenue in revenues]
    sales = [
        make_fact(customer_id=key, total_amount=amount)
        for key, amount in enumerate(revenues)
    ]
    classified_df = classify_customers_by_cutoff(create_df(spark, FACTS, sales))
    assert index_by_key(classified_df, "customer_id", "revenue") == dict(
        enumerate(revenues)
    )

    classes = index_by_key(
        classified_df.drop("customer_id").distinct(), "revenue", "abc_amount"
    )
    amounts = sorted(classes, reverse=True)
    assert [classes[amount] for amount in amounts] == sorted(classes.values())
    for amount, running_total in zip(
        amounts, accumulate(amount * revenues.count(amount) for amount in amounts)
    ):
        share = 100 * running_total / sum(revenues) if sum(revenues) > 0 else 100
        allowed = {"A": share < 51, "B": 49 < share < 71, "C": share > 69}
        assert allowed[classes[amount]]


def test_empty_input_returns_no_estimates(spark, tmp_path):
    empty_folder = write_folder(tmp_path, {FACTS: [], PRODUCTS: []})
    for query in (
        estimates.approx_unique_customers,
        estimates.approx_rolling_customers,
        estimates.approx_amount_quantiles,
        estimates.approx_heavy_keys,
        estimates.approx_abc_customers,
    ):
        assert query(spark, empty_folder).collect() == []
