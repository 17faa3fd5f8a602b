"""DuckDB reference SQL for the ABC queries."""

from tillhouse.queries.shared_sql import (
    REVENUE,
    RUN_TIME,
    SALES_MONTH,
    build_abc_class_sql,
    build_cumulative_pct_sql,
    build_money_sql,
)

_TOTALS = f"""(
    SELECT product_key, {REVENUE} revenue, count(*) transactions, sum(quantity)::BIGINT units
    FROM fact_sales GROUP BY 1)"""

_PRODUCT_MONTH_GRID = f"""(
    WITH sold AS (
        SELECT product_key, {SALES_MONTH} m, sum(total_amount) revenue, sum(quantity) units
        FROM fact_sales GROUP BY ALL),
    grid AS (
        SELECT product_key,
            unnest((SELECT generate_series(min(m), max(m), INTERVAL 1 MONTH) FROM sold))::DATE m
        FROM {_TOTALS})
    SELECT * FROM grid LEFT JOIN sold USING (product_key, m))"""

PRODUCT_CLASSES = f"""
SELECT product_key, revenue, transactions, {build_abc_class_sql("revenue")} abc_amount,
    {build_abc_class_sql("transactions")} abc_quantity
FROM {_TOTALS}"""

UPDATED_CLASSES = f"""
WITH compared AS (
    SELECT product_key, source_product_code, coalesce(c.abc_amount, d.abc_amount) abc_amount,
        coalesce(c.abc_quantity, d.abc_quantity) abc_quantity, updated_at,
        c.abc_amount IS NOT NULL AND (c.abc_amount IS DISTINCT FROM d.abc_amount
            OR c.abc_quantity IS DISTINCT FROM d.abc_quantity) changed
    FROM dim_product d LEFT JOIN ({PRODUCT_CLASSES}) c USING (product_key))
SELECT * REPLACE (if(changed, {RUN_TIME}, updated_at) AS updated_at) FROM compared"""

CUMULATIVE_SHARES = f"""
SELECT product_key, revenue, row_number() OVER by_revenue amount_rank,
    {build_money_sql("sum(revenue) OVER by_revenue")} running_revenue,
    {build_cumulative_pct_sql("revenue", "product_key")} amount_pct,
    transactions, row_number() OVER by_count transaction_rank,
    (sum(transactions) OVER by_count)::BIGINT running_transactions,
    {build_cumulative_pct_sql("transactions", "product_key")} transaction_pct
FROM {_TOTALS}
WINDOW by_revenue AS (ORDER BY revenue DESC, product_key),
    by_count AS (ORDER BY transactions DESC, product_key)"""

CLASSES_BY_UNITS = f"""
SELECT product_key, units, transactions, {build_cumulative_pct_sql("units", "product_key")} units_pct,
    {build_abc_class_sql("units")} abc_units, {build_abc_class_sql("transactions")} abc_transactions,
    abc_units <> abc_transactions differs
FROM {_TOTALS}"""

CLASS_MATRIX = f"""
SELECT product_category, c.abc_amount, c.abc_quantity, count(*) products,
    {build_money_sql("sum(c.revenue)")} revenue, sum(transactions)::BIGINT transactions,
    sum(c.revenue) / nullif(sum(sum(c.revenue)) OVER (PARTITION BY product_category), 0)
        revenue_share
FROM ({PRODUCT_CLASSES}) c LEFT JOIN dim_product USING (product_key) GROUP BY 1, 2, 3"""

CLASSES_PER_STORE = f"""
WITH sold AS (SELECT store_key, product_key, {REVENUE} revenue FROM fact_sales GROUP BY ALL)
SELECT store_key, product_key, s.revenue,
    {build_cumulative_pct_sql("s.revenue", "product_key", "PARTITION BY store_key")} cumulative_pct,
    {build_abc_class_sql("s.revenue", "product_key", "PARTITION BY store_key")} store_class,
    abc_amount chain_class
FROM sold s JOIN ({PRODUCT_CLASSES}) USING (product_key)"""

CUSTOMER_CLASSES = f"""
SELECT customer_id, revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) revenue_rank,
    {build_cumulative_pct_sql("revenue", "customer_id")} cumulative_pct,
    {build_abc_class_sql("revenue", "customer_id")} abc_amount
FROM (SELECT customer_id, {REVENUE} revenue FROM fact_sales GROUP BY 1)"""

CLASS_HISTORY = f"""
WITH to_date AS (
    SELECT product_key, m, sum(revenue) OVER (PARTITION BY product_key ORDER BY m) so_far
    FROM {_PRODUCT_MONTH_GRID} QUALIFY so_far IS NOT NULL),
classed AS (
    SELECT product_key, m, {build_abc_class_sql("so_far", within="PARTITION BY m")} abc_amount FROM to_date),
changes AS (
    SELECT *, lag(abc_amount) OVER (PARTITION BY product_key ORDER BY m) previous_class
    FROM classed QUALIFY abc_amount IS DISTINCT FROM previous_class)
SELECT product_key, m valid_from, lead(m) OVER (PARTITION BY product_key ORDER BY m) valid_to,
    abc_amount, previous_class
FROM changes"""

ABC_XYZ_CLASSES = f"""
SELECT product_key, abc_amount, avg(coalesce(units, 0)) mean_units,
    CASE WHEN mean_units > 0 THEN stddev_pop(coalesce(units, 0)) / mean_units END variation,
    CASE WHEN round(variation, 6) <= 0.5 THEN 'X' WHEN round(variation, 6) <= 1 THEN 'Y'
        ELSE 'Z' END xyz_class
FROM {_PRODUCT_MONTH_GRID} JOIN ({PRODUCT_CLASSES}) USING (product_key) GROUP BY 1, 2"""
