"""Test the business rules against hand-calculated expected results."""

from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import format_string

from tests.rows import (
    BEFORE,
    NOW,
    index_by_key,
    make_fact,
    populate_warehouse,
    create_df,
    make_product,
    staged,
    make_store,
)
from tillhouse.functions.measures import percentage
from tillhouse.operators import abc, dimensions
from tillhouse.operators.like_for_like import compare_year, compute_store_flags
from tillhouse.plans.dimensions import upsert_stores
from tillhouse.reports.like_for_like import get_state_lfl_flags, get_store_lfl_history
from tillhouse.tables import FACTS, PRODUCTS, STAGING, STORES


def make_sales_df(spark, days_by_store: dict[int, list[str]]):
    sales = [
        make_fact(day, store_key=key)
        for key, days in days_by_store.items()
        for day in days
    ]
    return create_df(spark, FACTS, sales)


def test_percentage_avoids_double_rounding_at_any_magnitude(spark):
    rng = Random(3)
    pairs = [(Decimal(950_000_000_000), Decimal("0.0001"))]
    for _ in range(300):
        whole = Decimal(
            rng.choice([-2, 2]) * rng.randrange(1, 10 ** rng.randint(1, 19))
        )
        midpoint = whole * rng.randrange(-19_999, 20_000, 2) / 20_000
        pairs += [(midpoint + Decimal(offset) / 10_000, whole) for offset in (-1, 0, 1)]
    df = spark.createDataFrame(pairs, "part decimal(24,4), whole decimal(24,4)")
    with localcontext(prec=60):
        for part, whole, pct in df.select("*", percentage(df.part, df.whole)).collect():
            assert pct == (100 * part / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize(
    "totals, classes",
    [
        ([50, 20, 15, 15], "ABCC"),
        ([25, 25, 50], "CCA"),
        ([20, 20, 20, 20, 20], "AABCC"),
        ([7], "C"),
        ([0, 0], "CC"),
        ([5, -5], "CC"),
        ([5000499999, 4999500001], "AC"),
        ([5000500000, 4999500000], "BC"),
    ],
)
def test_abc_classes(spark, totals, classes):
    totals_df = spark.createDataFrame(enumerate(totals), "key long, total long")
    curve_df = abc.compute_pareto_curve(totals_df, "key", "total")
    assert index_by_key(curve_df, "key", "abc_class") == dict(enumerate(classes))


def test_abc_quantity_class_uses_selected_measure(spark):
    sales = [(1, 1), (1, 1), (2, 4), (3, 3)]
    facts_df = create_df(
        spark,
        FACTS,
        [make_fact(product_key=key, quantity=units) for key, units in sales],
    )
    for measure, classes in {"transactions": "ACC", "units": "CAC"}.items():
        classified_df = abc.classify_products(
            abc.aggregate_product_totals(facts_df), measure
        )
        assert index_by_key(classified_df, "product_key", "abc_quantity") == dict(
            enumerate(classes, 1)
        )


def test_apply_classes_updates_only_changed_products(spark):
    existing_classes = {1: ("A", "B"), 2: ("A", None), 3: ("B", "B")}
    products = [
        make_product(key, abc_amount=a, abc_quantity=q)
        for key, (a, q) in existing_classes.items()
    ]
    updates = [make_product(key, abc_amount="A", abc_quantity="B") for key in (1, 2, 9)]
    updated_df = abc.apply_classes(
        *(create_df(spark, PRODUCTS, rows) for rows in (products, updates)), NOW
    )
    assert index_by_key(
        updated_df, "product_key", "abc_amount", "abc_quantity", "updated_at"
    ) == {
        1: ("A", "B", BEFORE),
        2: ("A", "B", NOW),
        3: ("B", "B", BEFORE),
    }


def test_lfl_requires_equal_sales_day_count_in_prior_year_month(spark):
    days_by_store = {
        1: ["2023-03-05", "2023-03-31", "2024-03-01", "2024-03-01", "2024-03-02"],
        2: ["2023-03-01", "2023-03-02", "2024-03-01"],
        3: ["2024-03-01"],
        4: ["2023-03-01"],
        5: ["2022-03-01", "2024-03-01"],
    }
    flags_df = compute_store_flags(
        compare_year(make_sales_df(spark, days_by_store), 2024)
    )
    assert index_by_key(
        flags_df, "store_key", "is_lfl", "current_store_days", "previous_store_days"
    ) == {
        1: (True, 2, 2),
        2: (False, 1, 2),
        3: (False, 1, 0),
        5: (False, 1, 0),
    }


def test_state_can_be_lfl_with_different_stores_each_year(spark):
    days_by_store = {
        1: ["2023-03-09"],
        2: ["2024-03-01"],
        3: ["2024-03-01"],
        4: ["2024-03-02"],
    }
    stores = [
        *(make_store(key, f"{key} Main St, IL 62701") for key in (1, 2, 3)),
        make_store(4, "Web shop"),
    ]
    flags_df = get_state_lfl_flags(
        make_sales_df(spark, days_by_store), create_df(spark, STORES, stores)
    )
    assert index_by_key(
        flags_df, "store_key", "is_lfl", "is_lfl_by_state", "current_state_days"
    ) == {
        2: (False, True, 1),
        3: (False, True, 1),
        4: (False, False, None),
    }


def test_lfl_streak_spans_years_and_resets_after_month_without_sales(spark):
    months = "2022-11 2022-12 2023-01 2023-03 2023-11 2023-12 2024-01 2024-03".split()
    history_df = get_store_lfl_history(
        make_sales_df(spark, {1: [f"{month}-15" for month in months]})
    )
    streaks = [row.lfl_streak for row in history_df.orderBy("year", "month").collect()]
    assert streaks == [0, 0, 0, 0, 1, 2, 3, 1]


def test_store_names_pad_or_truncate_rank_to_three_digits(spark):
    sales_df = spark.range(1, 1235).select(
        format_string("Road %04d", "id").alias("store_location")
    )
    stores_df = dimensions.merge_stores(create_df(spark, STORES, []), sales_df, 0, NOW)
    names = index_by_key(stores_df, "store_key", "store_name")
    assert sorted(names) == list(range(1, 1235))
    assert [names[key] for key in (7, 999, 1234)] == [
        "Store 007",
        "Store 999",
        "Store 123",
    ]


def test_new_store_may_reuse_existing_name(warehouse):
    sales = [staged(store_location=location) for location in ("A Road", "B Road", None)]
    populate_warehouse(
        warehouse,
        {STORES: [make_store(8, "B Road"), make_store(9, "C Road")], STAGING: sales},
    )
    warehouse.apply(upsert_stores, NOW)
    merged_df = warehouse.read(STORES)
    assert index_by_key(
        merged_df, "store_key", "store_name", "created_at", "updated_at"
    ) == {
        8: ("Store 001", BEFORE, NOW),
        9: ("Store 002", BEFORE, BEFORE),
        10: ("Store 001", NOW, NOW),
    }


def test_colliding_product_codes_are_deduplicated_and_reported(spark):
    source_pairs = [("A-B", "C"), ("A", "B-C"), ("D", None), ("A", "Books")]
    sales = [
        staged(source_product_id=product_id, product_category=category)
        for product_id, category in source_pairs
    ]
    pairs_df = dimensions.get_staged_product_pairs(create_df(spark, STAGING, sales))
    empty_df = create_df(spark, PRODUCTS, [])
    products_df = dimensions.merge_products(empty_df, pairs_df, 5, NOW)
    assert index_by_key(
        products_df, "source_product_code", "product_key", "product_name"
    ) == {
        "A-B-C": (6, "B-C A"),
        "A-Books": (7, "Books A"),
    }
    assert index_by_key(
        dimensions.find_product_issues(pairs_df, empty_df), "source_product_id", "issue"
    ) == {
        "A-B": "shared_code",
        "A": "shared_code",
        "D": "no_category",
    }
