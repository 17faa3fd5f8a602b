"""Expected results of the data quality queries, in DuckDB SQL."""

from tillhouse.queries.shared_sql import (
    PRODUCT_CODE,
    NUMERIC_FIELDS,
    SALES_MONTH,
    build_money_sql,
    build_trim_sql,
)
from tillhouse.tables import FACTS, REQUIRED_FACT_COLUMNS, PRODUCTS, STAGING, STORES

NULL_COUNTS = "\nUNION ALL".join(
    f"""
SELECT '{table.name}' table_name, '{column}' column_name, count(*) row_count,
    count(*) FILTER ({column} IS NULL) null_count,
    count(*) FILTER ({column}::VARCHAR = '') empty_count,
    {column in table.required or (table is STAGING and column in REQUIRED_FACT_COLUMNS)} required,
    NOT (required AND null_count > 0) passed
FROM {table.name}"""
    for table in (STAGING, STORES, PRODUCTS, FACTS)
    for column in table.columns
)

_KEYS = (
    "csv_files.csv_text",
    "stg_sales.row_hash",
    "dim_store.store_key",
    "dim_store.store_location",
    "dim_store.store_name",
    "dim_product.product_key",
    "dim_product.source_product_code",
    "fact_sales.sales_key",
    "fact_sales.row_hash",
    "raw_transactions.record",
)

DUPLICATE_KEYS = "\nUNION ALL".join(
    f"""
SELECT '{key}' check_name, coalesce(sum(n), 0)::BIGINT row_count,
    count(*) FILTER (n > 1) repeated_values, row_count - count(*) surplus_rows,
    coalesce(max(n), 0) max_copies, surplus_rows = 0 passed
FROM (
    SELECT count(*) n FROM {key.partition(".")[0]}
    GROUP BY {"source_file_name, record_no" if key.endswith(".record") else key})"""
    for key in _KEYS
)

ORPHANS = "\nUNION ALL".join(
    f"""
SELECT '{check_name}' check_name, count(*) row_count, count(*) FILTER (k IS NULL) null_rows,
    count(*) FILTER (orphan) orphan_rows, count(DISTINCT k) FILTER (orphan) orphan_keys,
    {build_money_sql("sum(total_amount) FILTER (orphan)")} orphan_amount, orphan_rows = 0 passed
FROM (
    SELECT *, k IS NOT NULL AND k NOT IN (SELECT {parent_keys_sql}) orphan
    FROM (SELECT total_amount, {foreign_key} k FROM {table}))"""
    for check_name, table, foreign_key, parent_keys_sql in (
        ("fact_store", "fact_sales", "store_key", "store_key FROM dim_store"),
        ("fact_product", "fact_sales", "product_key", "product_key FROM dim_product"),
        (
            "staged_store",
            "stg_sales",
            "store_location",
            "store_location FROM dim_store",
        ),
        (
            "staged_product",
            "stg_sales",
            PRODUCT_CODE,
            "source_product_code FROM dim_product",
        ),
    )
)

_NUMBER_WIDTHS = [
    f"""
SELECT '{name}' column_name, count(*) checked, count(*) - count(TRY_CAST(v AS {data_type})) too_wide,
    count(*) FILTER (TRY_CAST(v AS {data_type}) <> TRY_CAST(v AS DECIMAL(38,18))) rounded
FROM (SELECT {build_trim_sql(name)} v FROM raw_transactions) WHERE regexp_full_match(v, {pattern})"""
    for name, (pattern, data_type) in NUMERIC_FIELDS.items()
]

_CLASS_WIDTHS = [
    f" SELECT '{name}', count({name}), count(*) FILTER (length({name}) > 1), 0 FROM dim_product"
    for name in ("abc_quantity", "abc_amount")
]

TYPE_WIDTHS = "\nUNION ALL".join(_NUMBER_WIDTHS + _CLASS_WIDTHS)

VALUE_RANGE_VIOLATIONS = """
WITH judged AS (
    SELECT batch_id, quantity <= 0 q, price <= 0 p,
        discount_applied_pct < 0 OR discount_applied_pct > 100 d,
        abs(total_amount - quantity::DECIMAL(20,0) * price * (1 - discount_applied_pct * 0.01))
            > 0.01 t,
        transaction_date > loaded_at f
    FROM stg_sales)
SELECT batch_id, count(*) row_count, count(*) FILTER (q) bad_quantity,
    count(*) FILTER (p) bad_price, count(*) FILTER (d) bad_discount, count(*) FILTER (t) bad_total,
    count(*) FILTER (f) future_dated, count(*) FILTER (q OR p OR d OR t OR f) flagged_rows
FROM judged GROUP BY 1"""

NEAR_DUPLICATES = """
SELECT sales_key, min(sales_key) OVER sale original_key, total_amount, count(*) OVER sale copies
FROM fact_sales
WINDOW sale AS (PARTITION BY customer_id, product_key, store_key, transaction_date, payment_method,
    quantity, price, discount_applied_pct, total_amount)
QUALIFY sales_key > original_key"""

CODE_COLLISIONS = f"""
WITH pairs AS (
    SELECT source_product_id, product_category, false known FROM stg_sales
    UNION ALL SELECT source_product_id, product_category, true FROM dim_product)
SELECT source_product_id, product_category, {PRODUCT_CODE} source_product_code,
    count(*) OVER (PARTITION BY {PRODUCT_CODE}) pair_count, count(*) FILTER (NOT known) staged_rows,
    bool_or(known) in_dimension
FROM pairs WHERE {PRODUCT_CODE} IS NOT NULL GROUP BY 1, 2 QUALIFY pair_count > 1"""

RECONCILIATION = f"""
WITH compared AS (
    SELECT s.batch_id, s.total_amount staged, f.total_amount loaded,
        CASE WHEN f.row_hash IS NULL THEN 'not_loaded'
            WHEN s.quantity = f.quantity AND s.total_amount = f.total_amount THEN 'matched'
            ELSE 'differs' END status
    FROM stg_sales s LEFT JOIN fact_sales f USING (row_hash)
    UNION ALL
    SELECT batch_id, NULL, total_amount, 'not_staged'
    FROM fact_sales ANTI JOIN stg_sales USING (row_hash)
    WHERE batch_id IN (SELECT batch_id FROM stg_sales))
SELECT batch_id, status, count(*) row_count, {build_money_sql("sum(staged)")} staged_amount,
    {build_money_sql("sum(loaded)")} fact_amount
FROM compared GROUP BY 1, 2"""

TABLE_GRAIN = f"""
WITH daily AS (SELECT sales_date, store_key, product_key, count(*) n FROM fact_sales GROUP BY ALL),
stores AS (SELECT store_key, count(DISTINCT sales_date) days_ever FROM fact_sales GROUP BY 1)
SELECT {SALES_MONTH} sales_month, sum(n)::BIGINT transactions, count(*) daily_rows,
    count(*) FILTER (n = 1) one_sale_rows, count(DISTINCT store_key) stores,
    count(DISTINCT store_key) FILTER (days_ever = 1) one_day_stores, avg(n) facts_per_row
FROM daily JOIN stores USING (store_key) GROUP BY 1"""

BATCH_FRESHNESS = f"""
WITH lagged AS (
    SELECT *, (loaded_at::DATE - sales_date)::INTEGER lag_days
    FROM fact_sales WHERE loaded_at IS NOT NULL),
batches AS (
    SELECT batch_id, max(loaded_at) last_loaded_at, count(*) transactions,
        max(sales_date) newest_sale, count(*) FILTER (lag_days > 1) late_rows,
        {build_money_sql("sum(total_amount) FILTER (lag_days > 1)")} late_revenue,
        median(lag_days)::DOUBLE median_lag, max(lag_days) max_lag
    FROM lagged GROUP BY 1)
SELECT *, (last_loaded_at::DATE
    - lag(last_loaded_at::DATE) OVER (ORDER BY last_loaded_at, batch_id))::INTEGER
    days_since_previous
FROM batches"""
