"""Expected results of the end-to-end runs, in DuckDB SQL."""

from tillhouse.queries.shared_sql import (
    ACCEPTED_CSV_SALES,
    PRODUCT_CODE,
    CSV_RECORDS,
    IS_COMPLETE,
    SALE_COLUMNS,
    SALES_MEASURES,
    VALID_RAW_SALES,
    build_abc_class_sql,
    build_money_sql,
    parsed,
    build_store_flags_sql,
)


def _build_last_key_sql(key: str, dimension: str) -> str:
    max_key_queries = (
        f"(SELECT max({key}) FROM {table})" for table in (dimension, "fact_sales")
    )
    return f"greatest({', '.join(max_key_queries)}, 0)"


def build_post_run_ctes(incoming_sales: str) -> str:
    """Build the post-load `staged`, `stores`, `products` and `facts` CTEs for `incoming_sales`."""
    return f"""
WITH staged AS (
    SELECT *, {PRODUCT_CODE} source_product_code FROM (
        SELECT row_hash, {SALE_COLUMNS} FROM stg_sales
        UNION ALL
        SELECT DISTINCT ON (row_hash) row_hash, {SALE_COLUMNS}
        FROM {incoming_sales} d ANTI JOIN stg_sales USING (row_hash))),
stores AS (
    SELECT store_location, store_key FROM dim_store
    UNION ALL
    SELECT store_location, {_build_last_key_sql("store_key", "dim_store")}
        + row_number() OVER (ORDER BY store_location)
    FROM staged ANTI JOIN dim_store USING (store_location)
    WHERE store_location IS NOT NULL GROUP BY 1),
products AS (
    SELECT source_product_code, product_key, abc_amount, abc_quantity FROM dim_product
    UNION ALL
    SELECT source_product_code, {_build_last_key_sql("product_key", "dim_product")}
        + row_number() OVER (ORDER BY source_product_code), NULL, NULL
    FROM staged ANTI JOIN dim_product USING (source_product_code)
    WHERE source_product_code IS NOT NULL GROUP BY 1),
facts AS (
    SELECT sales_date, store_key, product_key, total_amount, customer_id, row_hash FROM fact_sales
    UNION ALL
    SELECT transaction_date::DATE, store_key, product_key, total_amount, customer_id, row_hash
    FROM staged JOIN stores USING (store_location) JOIN products USING (source_product_code)
    WHERE {IS_COMPLETE} AND row_hash NOT IN (SELECT row_hash FROM fact_sales))"""


PRODUCTS_AFTER_REFRESH = f"""{build_post_run_ctes(ACCEPTED_CSV_SALES)},
totals AS (SELECT product_key, sum(total_amount) revenue, count(*) n FROM facts GROUP BY 1),
classed AS (SELECT *, {build_abc_class_sql("revenue")} by_amount, {build_abc_class_sql("n")} by_count FROM totals)
SELECT source_product_code, product_key, {build_money_sql("revenue")} total_revenue,
    coalesce(n, 0) total_transactions, coalesce(by_amount, abc_amount) abc_amount,
    coalesce(by_count, abc_quantity) abc_quantity
FROM products LEFT JOIN classed USING (product_key)"""

_IS_EARLY = "received_at::DATE < (SELECT max(received_at)::DATE FROM csv_files)"

TWO_NIGHT_REPORT = f"""
WITH accepted AS {ACCEPTED_CSV_SALES},
files AS (
    SELECT if({_IS_EARLY}, 1, 2) night, file_name IN (
        SELECT source_file_name FROM {parsed(CSV_RECORDS)} WHERE row_hash IS NULL) rejected
    FROM csv_files),
unseen AS (
    SELECT min(if({_IS_EARLY}, 1, 2)) night
    FROM accepted ANTI JOIN stg_sales USING (row_hash) GROUP BY row_hash),
first_facts AS ({build_post_run_ctes(f"(FROM accepted WHERE {_IS_EARLY})")} FROM facts),
second_facts AS ({build_post_run_ctes("accepted")} FROM facts),
days AS (
    SELECT night, sales_date, store_key, product_key, count(*) n, sum(total_amount) revenue,
        count(DISTINCT customer_id) customers
    FROM (SELECT 1 night, * FROM first_facts UNION ALL SELECT 2, * FROM second_facts) GROUP BY ALL),
grown AS (
    SELECT b.night FROM days a JOIN days b USING (sales_date, store_key, product_key)
    WHERE b.n > a.n),
sizes AS (SELECT night, n FROM days UNION ALL SELECT 0, count(*) FROM fact_sales),
flags AS (
    SELECT 1 night, * FROM {build_store_flags_sql("first_facts")}
    UNION ALL SELECT 2, * FROM {build_store_flags_sql("second_facts")})
SELECT run night, (SELECT count(*) FROM files WHERE night < run) files_skipped,
    (SELECT count(*) FROM files WHERE night = run) files_read,
    (SELECT count(*) FROM files WHERE night = run AND rejected) files_rejected,
    (SELECT count(*) FROM unseen WHERE night = run) staged,
    (SELECT sum(n * ((night = run)::INT - (night = run - 1)::INT)) FROM sizes)::BIGINT new_facts,
    (SELECT count(*) FROM grown WHERE night = run) groups_updated,
    (SELECT count(*) FROM days WHERE night = run) total_groups,
    {build_money_sql("(SELECT sum(revenue) FROM days WHERE night = run)")} total_revenue,
    coalesce((SELECT sum(customers) FROM days WHERE night = run), 0)::BIGINT group_customers,
    coalesce((SELECT sum(current_store_days) FROM flags WHERE night = run), 0)::BIGINT selling_days,
    (SELECT count(*) FROM flags WHERE night = run AND is_lfl) lfl_rows
FROM (VALUES (1), (2)) runs(run)"""

INITIAL_DAILY_AGGREGATE = f"""
SELECT transaction_date::DATE sales_date, store_location, {PRODUCT_CODE} source_product_code,
    'Store ' || left(printf('%03d', dense_rank() OVER (ORDER BY store_location)), 3) store_name,
    {SALES_MEASURES}
FROM (SELECT DISTINCT ON (row_hash) * FROM {VALID_RAW_SALES}) GROUP BY 1, 2, 3"""

TABLE_SIZES_AFTER_RERUN = f"""{build_post_run_ctes(VALID_RAW_SALES)},
sizes(table_name, n) AS (
    SELECT 'stg_sales', count(*) FROM staged
    UNION ALL SELECT 'dim_store', count(*) FROM stores
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'fact_sales', count(*) FROM facts
    UNION ALL SELECT 'agg_sales_daily_store_product',
        count(DISTINCT (sales_date, store_key, product_key)) FROM facts
    UNION ALL SELECT 'dim_lfl_store', count(*) FROM {build_store_flags_sql("facts")})
SELECT table_name, n rows_first, n rows_second, 0::BIGINT changed_rows FROM sizes"""

FLAGS_AFTER_RESTART = f"""{build_post_run_ctes("stg_sales")},
sales AS (
    SELECT year(sales_date) "year", month(sales_date) "month", store_key, count(*) transactions
    FROM facts GROUP BY ALL)
SELECT f.year, f.month, store_location, is_lfl, current_store_days, previous_store_days,
    transactions
FROM {build_store_flags_sql("facts")} f
JOIN sales USING ("year", "month", store_key) JOIN stores USING (store_key)"""

BACKFILL_LOG = f"""
WITH nights AS (
    SELECT received_at::DATE run_date, count(*) processed FROM raw_transactions GROUP BY 1),
sales AS (
    SELECT DISTINCT ON (row_hash) received_at::DATE night, transaction_date::DATE sales_date,
        store_location, {PRODUCT_CODE} code, total_amount
    FROM {VALID_RAW_SALES} ORDER BY received_at),
firsts AS (
    SELECT *, min(night) OVER (PARTITION BY store_location) store_night,
        min(night) OVER (PARTITION BY code) product_night
    FROM sales)
SELECT run_date, processed, count(*) FILTER (night = run_date) new_facts,
    count(DISTINCT store_location) FILTER (store_night = run_date) new_stores,
    count(DISTINCT code) FILTER (product_night = run_date) new_products,
    count(DISTINCT (sales_date, store_location, code)) FILTER (night = run_date) groups_refreshed,
    {build_money_sql("sum(total_amount)")} total_revenue, count(night) total_transactions
FROM nights LEFT JOIN firsts ON night <= run_date GROUP BY 1, 2"""
