"""Expected output of the streaming jobs once all rows have arrived, in DuckDB SQL.

Columns whose values depend on arrival order are excluded.
"""

from tillhouse.queries.shared_sql import (
    PRODUCT_CODE,
    IS_COMPLETE,
    REVENUE,
    SALE_COLUMNS,
    SALES_MEASURES,
    STATE,
    VALID_RAW_SALES,
    build_money_sql,
    build_store_flags_sql,
)
from tillhouse.tables import SALE_FIELDS

STAGED_SALES = f"""
SELECT DISTINCT row_hash, {SALE_COLUMNS} FROM {VALID_RAW_SALES} ANTI JOIN stg_sales USING (row_hash)"""

NEW_FACTS = f"""
SELECT row_hash, store_location, {PRODUCT_CODE} source_product_code, transaction_date::DATE sales_date,
    total_amount
FROM stg_sales ANTI JOIN fact_sales USING (row_hash) WHERE {IS_COMPLETE}"""

DAILY_AGGREGATE = f"""
SELECT sales_date, store_key, product_key, {SALES_MEASURES} FROM fact_sales GROUP BY 1, 2, 3"""

STORE_FLAGS = f"SELECT * FROM {build_store_flags_sql()}"

FILE_QUALITY = f"""
WITH valid AS (SELECT DISTINCT source_file_name, record_no, true is_valid FROM {VALID_RAW_SALES})
SELECT source_file_name, date_trunc('hour', received_at) hour_start, count(*) records,
    count(*) - count(is_valid) invalid,
    count(*) FILTER ({" || ".join(field.name for field in SALE_FIELDS)} IS NULL) missing,
    20 * invalid > records alert
FROM raw_transactions LEFT JOIN valid USING (source_file_name, record_no) GROUP BY 1, 2"""

SLIDING_REVENUE = f"""
WITH placed AS (
    SELECT date_trunc('hour', transaction_date) - to_hours(unnest([0, 1])) window_start,
        {STATE} state, quantity, total_amount
    FROM fact_sales LEFT JOIN dim_store USING (store_key))
SELECT window_start, state, count(*) transactions, sum(quantity)::BIGINT units, {REVENUE} revenue
FROM placed GROUP BY 1, 2"""

CUSTOMER_VISITS = f"""
WITH paused AS (
    SELECT *, coalesce(transaction_date > INTERVAL 30 MINUTE + lag(transaction_date) OVER (
        PARTITION BY customer_id, store_key ORDER BY transaction_date), true)::INTEGER opens
    FROM fact_sales),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY customer_id, store_key ORDER BY transaction_date) visit
    FROM paused)
SELECT customer_id, store_key, min(transaction_date) visit_start, max(transaction_date) visit_end,
    count(*) transactions, {REVENUE} revenue
FROM numbered GROUP BY customer_id, store_key, visit"""

DAY_CLOSE = f"""
SELECT sales_date, count(*) FILTER (NOT late) closed_transactions,
    {build_money_sql("sum(total_amount) FILTER (NOT late)")} closed_revenue,
    count(*) FILTER (late) late_transactions,
    {build_money_sql("sum(total_amount) FILTER (late)")} late_revenue,
    max(loaded_at) FILTER (late) last_restated_at
FROM (SELECT *, coalesce(loaded_at >= sales_date + INTERVAL 3 DAY, false) late FROM fact_sales)
GROUP BY 1"""
