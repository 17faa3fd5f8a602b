"""Tests for the output schemas of queries that have no reference SQL."""

import pytest
from tillhouse.cli import QUERIES
from tillhouse.queries import estimates, models, runs

COLUMNS = {
    runs.warehouse_schema_init: (
        "table_name string, column_name string, data_type string, row_count bigint, created boolean"
    ),
    runs.warehouse_overlapping_runs: (
        "check_name string, row_count bigint, violations bigint, passed boolean"
    ),
    estimates.approx_unique_customers: (
        "sales_month date, store_key bigint, transactions bigint, approx_customers bigint"
    ),
    estimates.approx_rolling_customers: (
        "product_key bigint, sales_month date, transactions_12m bigint, approx_customers_12m bigint"
    ),
    estimates.approx_amount_quantiles: (
        "product_category string, year int, transactions bigint, "
        "p50 decimal(14,4), p90 decimal(14,4), p99 decimal(14,4)"
    ),
    estimates.approx_heavy_keys: (
        "key_name string, key_value bigint, approx_transactions bigint, all_transactions bigint"
    ),
    estimates.approx_abc_customers: "customer_id bigint, revenue decimal(24,4), abc_amount string",
    models.store_demand_forecast: (
        "store_key bigint, week_start date, forecast double, actual bigint"
    ),
    models.store_segments: "store_key bigint, transactions bigint, segment int, distance double",
    models.customer_return_model: "customer_id bigint, probability double, returned boolean",
    models.product_recommendations: (
        "customer_id bigint, list_rank int, product_key bigint, hit boolean"
    ),
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_result_matches_expected_schema(spark, data_root, query):
    result_df = query(spark, str(data_root / "sf0.001"))
    assert ", ".join(map(" ".join, result_df.dtypes)) == COLUMNS[query]
