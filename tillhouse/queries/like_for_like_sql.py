"""The results of the like-for-like queries, in DuckDB SQL."""

from tillhouse.queries.models_sql import DUPLICATE_CLUSTERS
from tillhouse.queries.shared_sql import (
    RUN_TIME,
    STATE,
    build_abc_class_sql,
    build_money_sql,
    build_store_flags_sql,
)

STORE_FLAGS = f"SELECT *, {RUN_TIME} calculated_at FROM {build_store_flags_sql()}"

FLAGS_AFTER_THREE_RUNS = f"""
WITH first_seen AS (SELECT * FROM fact_sales WHERE loaded_at IS NULL OR loaded_at <= '2023-12-15'),
second_seen AS (SELECT * FROM fact_sales WHERE loaded_at IS NULL OR loaded_at <= '2024-07-01'),
written AS (
    SELECT *, 1 run_no FROM {build_store_flags_sql("first_seen")}
    UNION ALL SELECT *, 2 FROM {build_store_flags_sql("second_seen")}
    UNION ALL SELECT *, 3 FROM {build_store_flags_sql()})
SELECT * FROM written QUALIFY run_no = max(run_no) OVER (PARTITION BY "year", "month", store_key)"""

STATE_FLAGS = f"""
WITH states AS (SELECT store_key, {STATE} state FROM dim_store),
state_days AS (
    SELECT year(sales_date) y, month(sales_date) m, state, count(DISTINCT sales_date)::INTEGER n
    FROM fact_sales JOIN states USING (store_key) GROUP BY ALL)
SELECT f.*, s.state, coalesce(c.n = p.n, false) is_lfl_by_state, c.n current_state_days,
    CASE WHEN s.state IS NOT NULL THEN coalesce(p.n, 0) END previous_state_days
FROM {build_store_flags_sql()} f LEFT JOIN states s USING (store_key)
LEFT JOIN state_days c ON c.state = s.state AND c.m = f.month AND c.y = f.year
LEFT JOIN state_days p ON p.state = s.state AND p.m = f.month AND p.y = f.year - 1"""

MERGED_STORE_FLAGS = f"""
WITH merged AS (
    SELECT sales_date, f.store_key spelling, coalesce(cluster_key, f.store_key) store_key
    FROM fact_sales f LEFT JOIN ({DUPLICATE_CLUSTERS}) c ON c.store_key = f.store_key)
SELECT f.*, count(DISTINCT spelling) spellings, coalesce(bool_or(own.is_lfl), false) was_lfl
FROM {build_store_flags_sql("merged")} f
JOIN merged m ON m.store_key = f.store_key AND month(sales_date) = f.month
    AND year(sales_date) >= f.year - 1
LEFT JOIN {build_store_flags_sql()} own ON own.store_key = spelling AND own.month = f.month
GROUP BY ALL"""

FLAG_HISTORY = f"""
WITH islands AS (
    SELECT *, "year" * 12 + "month"
        - row_number() OVER (PARTITION BY store_key, is_lfl ORDER BY "year", "month") island
    FROM {build_store_flags_sql(all_years=True)})
SELECT * EXCLUDE (island), if(is_lfl, row_number() OVER (
    PARTITION BY store_key, is_lfl, island ORDER BY "year", "month"), 0)::INTEGER lfl_streak
FROM islands"""

_COMPARABLE_SALES = f"""(
    SELECT f.year, f.month, s.* FROM {build_store_flags_sql()} f
    JOIN fact_sales s ON s.store_key = f.store_key AND month(sales_date) = f.month
    WHERE is_lfl AND year(sales_date) >= f.year - 1)"""

_GROWTH = f"""
    {build_money_sql('sum(total_amount) FILTER (year(sales_date) = "year")')} current_revenue,
    {build_money_sql('sum(total_amount) FILTER (year(sales_date) < "year")')} previous_revenue,
    CASE WHEN previous_revenue > 0
        THEN 100 * (current_revenue - previous_revenue) / previous_revenue END growth_pct"""

GROWTH_BY_STATE = f"""
SELECT "year", "month", {STATE} state, count(DISTINCT store_key) lfl_stores, {_GROWTH}
FROM {_COMPARABLE_SALES} LEFT JOIN dim_store USING (store_key) GROUP BY 1, 2, 3"""

GROWTH_BY_CLASS = f"""
WITH totals AS (SELECT product_key, sum(total_amount) revenue FROM fact_sales GROUP BY 1),
classes AS (SELECT product_key, {build_abc_class_sql("revenue")} abc_amount FROM totals)
SELECT "year", "month", abc_amount, {_GROWTH}
FROM {_COMPARABLE_SALES} JOIN classes USING (product_key) GROUP BY 1, 2, 3"""

REVENUE_BRIDGE = f"""
WITH months AS (
    SELECT year(sales_date)::INTEGER y, month(sales_date)::INTEGER m, store_key,
        count(DISTINCT sales_date) n, sum(total_amount) revenue
    FROM fact_sales GROUP BY ALL),
c AS (SELECT * FROM months WHERE y = (SELECT max(y) FROM months)),
p AS (SELECT * FROM months WHERE y = (SELECT max(y) - 1 FROM months) AND m IN (SELECT m FROM c))
SELECT (SELECT max(y) FROM months) "year", m "month",
    CASE WHEN p.n IS NULL THEN 'new' WHEN c.n IS NULL THEN 'lost'
        WHEN c.n = p.n THEN 'comparable' ELSE 'days_changed' END store_status,
    count(*) stores, {build_money_sql("sum(c.revenue)")} current_revenue,
    {build_money_sql("sum(p.revenue)")} previous_revenue,
    {build_money_sql("current_revenue - previous_revenue")} revenue_change
FROM c FULL JOIN p USING (m, store_key) GROUP BY 2, 3"""
