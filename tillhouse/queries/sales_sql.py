"""Expected results of the sales, store, customer and basket reports, in DuckDB SQL."""

from tillhouse.queries.shared_sql import (
    REVENUE,
    SALES_MEASURES,
    SALES_MONTH,
    STATE,
    build_money_sql,
    build_store_flags_sql,
)

_ENRICHED_FACTS = f"""(
    SELECT f.*, {SALES_MONTH} sales_month, store_name, {STATE} state, product_name, product_category
    FROM fact_sales f LEFT JOIN dim_store USING (store_key)
    LEFT JOIN dim_product USING (product_key))"""

WIDE_SALES = f"""
SELECT sales_key, sales_date, customer_id, store_name, state, product_name, product_category,
    quantity, total_amount, is_lfl
FROM {_ENRICHED_FACTS} s JOIN {build_store_flags_sql(all_years=True)} f
    ON f.store_key = s.store_key AND make_date(f.year, f.month, 1) = sales_month"""

SALES_ROLLUP = f"""
SELECT (3 - grouping(sales_month) - grouping(state) - grouping(product_category))::INTEGER depth,
    sales_month, state, product_category, {SALES_MEASURES}
FROM {_ENRICHED_FACTS} GROUP BY ROLLUP (sales_month, state, product_category)
HAVING count(*) > 0"""

PAYMENT_MIX = f"""
WITH methods AS (
    SELECT {SALES_MONTH} sales_month, nullif(payment_method, '') payment_method,
        count(*) transactions, {REVENUE} revenue, count(DISTINCT customer_id) unique_customers
    FROM fact_sales GROUP BY 1, 2)
SELECT *, transactions / sum(transactions) OVER m transaction_share,
    revenue / nullif(sum(revenue) OVER m, 0) revenue_share
FROM methods WINDOW m AS (PARTITION BY sales_month)"""

DISCOUNT_BANDS = f"""
SELECT product_category,
    CASE WHEN discount_applied_pct IS NULL THEN 'unknown'
        WHEN discount_applied_pct NOT BETWEEN 0 AND 100 THEN 'invalid'
        WHEN discount_applied_pct = 0 THEN 'none' WHEN discount_applied_pct <= 10 THEN 'low'
        WHEN discount_applied_pct <= 20 THEN 'medium' ELSE 'high' END discount_band,
    count(*) transactions, sum(quantity)::BIGINT units,
    sum(quantity::DECIMAL(20,0) * price)::DECIMAL(32,4) list_revenue, {REVENUE} revenue,
    (list_revenue - revenue)::DECIMAL(32,4) markdown
FROM {_ENRICHED_FACTS} GROUP BY 1, 2"""

TOP_PRODUCTS = f"""
WITH sold AS (
    SELECT store_key, year(sales_date)::INTEGER "year", product_key, product_name,
        {REVENUE} revenue, sum(quantity)::BIGINT units
    FROM {_ENRICHED_FACTS} GROUP BY ALL)
SELECT store_key, "year",
    (row_number() OVER (y ORDER BY revenue DESC, product_key))::INTEGER revenue_rank,
    product_key, product_name, revenue, units,
    CASE WHEN sum(revenue) OVER y > 0 THEN revenue / sum(revenue) OVER y END revenue_share
FROM sold WINDOW y AS (PARTITION BY store_key, "year") QUALIFY revenue_rank <= 3"""

ROLLING_REVENUE = f"""
WITH days AS (SELECT store_key, sales_date, {REVENUE} revenue FROM fact_sales GROUP BY ALL)
SELECT d.store_key, d.sales_date, d.revenue,
    {build_money_sql("sum(e.revenue) FILTER (d.sales_date - e.sales_date < 7)")} revenue_7d,
    {build_money_sql("sum(e.revenue) FILTER (d.sales_date - e.sales_date < 28)")} revenue_28d,
    {build_money_sql("sum(e.revenue) FILTER (year(d.sales_date) = year(e.sales_date))")} revenue_ytd,
    max(e.revenue) FILTER (d.sales_date - e.sales_date = 364) revenue_364d_ago
FROM days d
JOIN days e ON e.store_key = d.store_key AND d.sales_date - e.sales_date BETWEEN 0 AND 366
GROUP BY 1, 2, 3"""

SELLING_GAPS = """
WITH days AS (
    SELECT store_key, sales_date,
        lead(sales_date) OVER (PARTITION BY store_key ORDER BY sales_date) next_sale
    FROM fact_sales GROUP BY 1, 2),
gaps AS (
    SELECT store_key, sales_date + 1 gap_start,
        coalesce(next_sale - 1, max(sales_date) OVER ()) gap_end,
        (gap_end - gap_start + 1)::INTEGER gap_days, next_sale IS NULL ongoing
    FROM days)
SELECT * FROM gaps WHERE gap_days >= 7"""

COHORT_RETENTION = f"""
WITH customers AS (
    SELECT customer_id, min({SALES_MONTH}) cohort_month,
        count(*) OVER (PARTITION BY cohort_month) cohort_size
    FROM fact_sales GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, {SALES_MONTH})::INTEGER months_since,
    cohort_size, count(DISTINCT customer_id) active_customers, {REVENUE} revenue,
    active_customers / cohort_size retention
FROM fact_sales JOIN customers USING (customer_id) GROUP BY 1, 2, 3"""

RFM_SCORES = f"""
WITH customers AS (
    SELECT customer_id, (max(max(sales_date)) OVER () - max(sales_date))::INTEGER recency_days,
        count(DISTINCT sales_date)::INTEGER shopping_days, {REVENUE} revenue, count(*) OVER () n
    FROM fact_sales GROUP BY 1)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER recency_score,
    (1 + 5 * (rank() OVER (ORDER BY shopping_days) - 1) // n)::INTEGER frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INTEGER monetary_score
FROM customers"""

PAIR_LIFT = """
WITH items AS (
    SELECT (customer_id, store_key, sales_date)::VARCHAR basket, product_key,
        count(*) OVER (PARTITION BY product_key) baskets
    FROM fact_sales WHERE quantity > 0 GROUP BY 1, 2)
SELECT a.product_key product_a, b.product_key product_b, count(*) pair_baskets,
    a.baskets baskets_a, b.baskets baskets_b, count(*) / a.baskets confidence,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_key < b.product_key
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""
