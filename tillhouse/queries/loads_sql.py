"""DuckDB reference SQL for the load steps. Nondeterministic columns are omitted."""

from tillhouse.queries.models_sql import DUPLICATE_CLUSTERS
from tillhouse.queries.shared_sql import (
    PRODUCT_CODE,
    IS_COMPLETE,
    REVENUE,
    RUN_TIME,
    SALES_MEASURES,
    SALES_MONTH,
    build_money_sql,
)

INITIAL_STORES = """
SELECT store_location, row_number() OVER (ORDER BY encode(store_location)) store_key,
    'Store ' || left(printf('%03d', store_key), 3) store_name
FROM stg_sales WHERE store_location IS NOT NULL GROUP BY store_location"""

UPSERTED_STORES = f"""
SELECT store_location, store_key, store_name, created_at,
    if(store_location IN (SELECT store_location FROM stg_sales), {RUN_TIME}, updated_at) updated_at,
    false is_new
FROM dim_store
UNION ALL
SELECT store_location, store_key + (SELECT greatest(max(store_key), 0) FROM dim_store), store_name,
    {RUN_TIME}, {RUN_TIME}, true
FROM ({INITIAL_STORES}) ANTI JOIN dim_store USING (store_location)"""

UPSERTED_PRODUCTS = f"""
WITH staged AS (
    SELECT {PRODUCT_CODE} source_product_code, source_product_id, product_category
    FROM stg_sales WHERE {PRODUCT_CODE} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {PRODUCT_CODE} ORDER BY source_product_id) = 1)
SELECT source_product_code, product_key, source_product_id, product_category, product_name,
    abc_quantity, abc_amount, created_at,
    if(source_product_code IN (SELECT source_product_code FROM staged), {RUN_TIME}, updated_at)
        updated_at,
    false is_new
FROM dim_product
UNION ALL
SELECT source_product_code,
    (SELECT greatest(max(product_key), 0) FROM dim_product)
        + row_number() OVER (ORDER BY source_product_code),
    source_product_id, product_category, product_category || ' ' || source_product_id,
    NULL, NULL, {RUN_TIME}, {RUN_TIME}, true
FROM staged ANTI JOIN dim_product USING (source_product_code)"""

_MATCHED_SALES = f"""(
    SELECT s.*, store_key, product_key,
        CASE WHEN row_hash IN (SELECT row_hash FROM fact_sales) THEN 'already_loaded'
            WHEN NOT is_complete THEN 'incomplete'
            WHEN store_key IS NULL THEN 'unknown_store'
            WHEN product_key IS NULL THEN 'unknown_product'
            ELSE 'loaded' END outcome
    FROM (SELECT *, {PRODUCT_CODE} source_product_code, {IS_COMPLETE} is_complete FROM stg_sales) s
    LEFT JOIN dim_store USING (store_location) LEFT JOIN dim_product USING (source_product_code))"""

NEW_FACTS = f"""
SELECT row_hash, customer_id, product_key, store_key, transaction_date,
    transaction_date::DATE sales_date, payment_method, quantity, price, discount_applied_pct,
    total_amount, batch_id, {RUN_TIME} loaded_at
FROM {_MATCHED_SALES} s WHERE outcome = 'loaded' AND s.loaded_at > TIMESTAMP '2000-01-01'"""

OUTCOMES_SINCE_WATERMARK = f"""
SELECT row_hash, outcome, store_key, product_key FROM {_MATCHED_SALES}
WHERE loaded_at > (SELECT coalesce(max(loaded_at), TIMESTAMP '2000-01-01') FROM fact_sales)"""

FACT_MONTHS = f"""
SELECT {SALES_MONTH} sales_month, count(*) transactions, {REVENUE} revenue,
    count(DISTINCT store_key) stores, count(DISTINCT batch_id) batches,
    min(sales_date) first_date, max(sales_date) last_date
FROM fact_sales GROUP BY ALL"""

DAILY_AGGREGATE = f"""
SELECT sales_date, store_key, product_key, {SALES_MEASURES}, {RUN_TIME} calculated_at
FROM fact_sales WHERE loaded_at > TIMESTAMP '2000-01-01' GROUP BY 1, 2, 3"""

REFRESHED_DAILY_AGGREGATE = f"""
SELECT sales_date, store_key, product_key, {SALES_MEASURES},
    CASE count(*) FILTER (loaded_at > TIMESTAMP '2024-07-01')
        WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END "action"
FROM fact_sales GROUP BY 1, 2, 3"""

ROLLED_BACK_GROUPS = f"""
WITH marked AS (
    SELECT *, batch_id = (
        SELECT batch_id FROM fact_sales GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1) removed
    FROM fact_sales)
SELECT sales_date, store_key, product_key, if(bool_and(removed), 'deleted', 'updated') "action",
    count(*) FILTER (removed) removed_transactions,
    {build_money_sql("sum(total_amount) FILTER (removed)")} removed_revenue,
    count(*) FILTER (NOT removed) total_transactions,
    {build_money_sql("sum(total_amount) FILTER (NOT removed)")} total_revenue,
    count(DISTINCT customer_id) FILTER (NOT removed) unique_customers
FROM marked GROUP BY 1, 2, 3 HAVING bool_or(removed)"""

PURGED_BATCHES = f"""
SELECT batch_id, count(*) FILTER (loaded) purged, count(*) FILTER (NOT loaded) held_back,
    {build_money_sql("sum(total_amount) FILTER (NOT loaded)")} held_amount
FROM (SELECT *, row_hash IN (SELECT row_hash FROM fact_sales) loaded FROM stg_sales)
WHERE loaded_at < {RUN_TIME} - INTERVAL 28 DAY GROUP BY 1"""

RETRIED_FACTS = f"""
SELECT row_hash,
    CASE WHEN store_key IS NOT NULL THEN 'product' WHEN product_key IS NOT NULL THEN 'store'
        ELSE 'both' END waited_for,
    store_location, source_product_code, transaction_date::DATE sales_date, total_amount, batch_id,
    TIMESTAMP '2025-01-02' loaded_at
FROM (
    SELECT *, {PRODUCT_CODE} source_product_code FROM stg_sales ANTI JOIN fact_sales USING (row_hash)
    WHERE {IS_COMPLETE} AND loaded_at > TIMESTAMP '2000-01-01')
LEFT JOIN dim_store USING (store_location) LEFT JOIN dim_product USING (source_product_code)
WHERE store_key IS NULL OR product_key IS NULL"""

MERGED_STORE_DAYS = f"""
SELECT sales_date, cluster_key store_key, product_key,
    sum(total_amount)::DECIMAL(24,4) total_revenue, sum(quantity)::BIGINT total_quantity,
    count(*) total_transactions, count(*) FILTER (f.store_key <> cluster_key) moved_transactions,
    count(DISTINCT customer_id) unique_customers
FROM fact_sales f JOIN ({DUPLICATE_CLUSTERS}) USING (store_key)
WHERE cluster_size > 1 GROUP BY 1, 2, 3"""
