"""DuckDB reference SQL for the model queries that have an exact result."""

from tillhouse.queries.shared_sql import REVENUE, SALES_MONTH, build_money_sql

# DuckDB's levenshtein counts bytes, so first map each non-ASCII character in an address pair to
# an unused single-byte character.
DUPLICATE_CLUSTERS = r"""
WITH RECURSIVE addresses AS (
    SELECT store_key, nullif(regexp_extract(store_location, '[0-9]{5}$'), '') postal_code,
        translate(store_location, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') t
    FROM dim_store),
pairs AS (
    SELECT a.store_key a, b.store_key b, a.t ta, b.t tb, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' spare,
        coalesce(array_to_string(list_distinct(regexp_extract_all(a.t || b.t, '[^\x00-\x7f]')), ''),
            '') wide
    FROM addresses a JOIN addresses b USING (postal_code)),
links AS (
    SELECT a, b FROM pairs
    WHERE levenshtein(translate(ta, wide, spare), translate(tb, wide, spare)) <= 2),
reached(store_key, other) AS (
    SELECT store_key, store_key FROM dim_store
    UNION SELECT store_key, b FROM reached JOIN links ON a = other)
SELECT store_key, min(other) cluster_key, count(*) cluster_size FROM reached GROUP BY 1"""

_INDEX_PASSES = "".join(f""",
index_{iteration} AS (
    SELECT sales_month, sum(revenue) / sum(store_level) i FROM cells JOIN (
        SELECT store_key, sum(revenue) / sum(i) store_level
        FROM cells JOIN index_{iteration - 1} USING (sales_month) GROUP BY 1) USING (store_key)
    GROUP BY 1)""" for iteration in range(1, 11))

SAME_STORE_INDEX = f"""
WITH cells AS (
    SELECT store_key, {SALES_MONTH} sales_month, {REVENUE} revenue
    FROM fact_sales GROUP BY 1, 2 HAVING revenue > 0),
index_0 AS (SELECT DISTINCT sales_month, 1::DOUBLE i FROM cells){_INDEX_PASSES}
SELECT sales_month, count(*) stores, {build_money_sql("sum(revenue)")} revenue,
    100 * i / avg(i) OVER () sales_index
FROM cells JOIN index_10 USING (sales_month) GROUP BY sales_month, i"""

_CLIPPING_PASSES = "".join(f""",
pass_{iteration} AS (
    SELECT sales_key, product_key, price, {iteration} round_no, avg(price) OVER g mean_price, y,
        coalesce(min(price) OVER g < max(price) OVER g
            AND abs(price - avg(price) OVER g) > 3.000000001 * stddev_samp(price) OVER g,
            false) removed
    FROM pass_{iteration - 1} WHERE NOT pass_{iteration - 1}.removed
    WINDOW g AS (PARTITION BY product_key, y))""" for iteration in range(1, 6))

PRICE_OUTLIERS = f"""
WITH pass_0 AS (SELECT *, year(sales_date) y, false removed FROM fact_sales){_CLIPPING_PASSES}
SELECT * EXCLUDE (y, removed)
FROM ({" UNION ALL ".join(f"FROM pass_{iteration}" for iteration in range(1, 6))}) WHERE removed"""

DISCOUNT_RESPONSE = """
WITH sales AS (
    SELECT product_category, quantity y, discount_applied_pct x
    FROM fact_sales LEFT JOIN dim_product USING (product_key)
    WHERE y > 0 AND x >= 0 AND x < 100)
SELECT product_category, count(*) observations,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) intercept,
    if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) slope,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) r_squared
FROM sales GROUP BY 1"""
