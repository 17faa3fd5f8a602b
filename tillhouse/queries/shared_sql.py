"""DuckDB SQL fragments shared by the `_sql` modules.

The reference SQL is deliberately simple, using global windows and self-joins, and shares no logic
with the Spark code. It expects each table to be registered as a view of the same name.
"""

RUN_TIME = "TIMESTAMP '2025-01-01 00:00:00'"
SALES_MONTH = "date_trunc('month', sales_date)::DATE"
STATE = "nullif(regexp_extract(store_location, ' ([A-Z]{2}) [0-9]{5}$', 1), '')"
PRODUCT_CODE = "source_product_id || '-' || product_category"
REVENUE = "sum(total_amount)::DECIMAL(24,4)"
IS_COMPLETE = """(customer_id IS NOT NULL AND source_product_id IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND transaction_date IS NOT NULL AND store_location IS NOT NULL
    AND product_category IS NOT NULL AND total_amount IS NOT NULL)"""
SALE_COLUMNS = """customer_id, source_product_id, quantity, price, transaction_date, payment_method,
    store_location, product_category, discount_applied_pct, total_amount"""

INTEGER_PATTERN = "'[+-]?[0-9]+'"
NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
NUMERIC_FIELDS = {
    "customer_id": (INTEGER_PATTERN, "BIGINT"),
    "quantity": (INTEGER_PATTERN, "INTEGER"),
    "price": (NUMBER_PATTERN, "DECIMAL(12,4)"),
    "discount_applied_pct": (NUMBER_PATTERN, "DECIMAL(8,4)"),
    "total_amount": (NUMBER_PATTERN, "DECIMAL(14,4)"),
}


def build_money_sql(total: str) -> str:
    """Build SQL that casts a monetary total to DECIMAL(24,4), replacing null with 0."""
    return f"coalesce({total}, 0)::DECIMAL(24,4)"


def build_rounded_division_sql(numerator: str, denominator: str) -> str:
    """Build SQL for round-to-nearest integer division. DuckDB's `/` would use doubles."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    abs_quotient = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({abs_quotient}))"


def build_cumulative_pct_sql(measure: str, key: str, within: str = "") -> str:
    """Build SQL for the cumulative percentage of `measure`, in descending order."""
    running_total = f"sum({measure}) OVER ({within} ORDER BY {measure} DESC, {key})"
    basis_points = build_rounded_division_sql(
        f"{running_total} * 100000000", f"sum({measure}) OVER ({within}) * 10000"
    )
    return f"({basis_points}::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"


def build_abc_class_sql(
    measure: str, key: str = "product_key", within: str = ""
) -> str:
    """Build SQL that assigns an ABC class by `measure`."""
    pct = build_cumulative_pct_sql(measure, key, within)
    return f"CASE WHEN {pct} <= 50 THEN 'A' WHEN {pct} <= 70 THEN 'B' ELSE 'C' END"


def build_trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace."""
    whitespace = r"[\p{Z}\x09-\x0d\x1c-\x1f\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def parsed(records: str) -> str:
    """Build a subquery that parses raw records into typed columns; valid rows get a `row_hash`."""
    numeric_casts = ", ".join(
        f"if(regexp_full_match(t.{name}, {pattern}), TRY_CAST(t.{name} AS {data_type}), NULL) {name}"
        for name, (pattern, data_type) in NUMERIC_FIELDS.items()
    )
    return f"""(
    SELECT * EXCLUDE (spelled),
        CASE WHEN {IS_COMPLETE} AND discount_applied_pct IS NOT NULL THEN md5(spelled) END row_hash
    FROM (
        SELECT source_file_name, record_no, received_at, {numeric_casts},
            t.product_id source_product_id, t.payment_method, t.store_location, t.product_category,
            sold_at transaction_date,
            t.customer_id || '||' || t.product_id || '||' || t.quantity || '||' || t.price || '||'
                || strftime(sold_at, '%Y-%m-%d %H:%M:%S') || '||' || t.payment_method || '||'
                || t.store_location || '||' || t.product_category || '||'
                || t.discount_applied_pct || '||' || t.total_amount spelled
        FROM (
            SELECT *, CASE WHEN transaction_date NOT LIKE '%/0000 %' AND regexp_full_match(
                    transaction_date, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}} [0-9][0-9]?:[0-9][0-9]?')
                THEN try_strptime(transaction_date, '%m/%d/%Y %H:%M') END sold_at
            FROM (
                SELECT source_file_name, record_no, received_at,
                    {build_trim_sql("COLUMNS(* EXCLUDE (source_file_name, record_no, received_at))")}
                FROM {records})) t))"""


def build_store_flags_sql(
    fact_table: str = "fact_sales", all_years: bool = False
) -> str:
    """The like-for-like rows of a table of facts, by default of its latest year."""
    return f"""(
    WITH days AS (
        SELECT year(sales_date)::INTEGER "year", month(sales_date)::INTEGER "month", store_key,
            count(DISTINCT sales_date)::INTEGER n
        FROM {fact_table} GROUP BY ALL)
    SELECT c.year, c.month, c.store_key, c.n = coalesce(p.n, 0) is_lfl,
        c.n current_store_days, coalesce(p.n, 0) previous_store_days
    FROM days c
    LEFT JOIN days p ON (p.store_key, p.month, p.year + 1) = (c.store_key, c.month, c.year)
    WHERE {all_years} OR c.year = (SELECT max("year") FROM days))"""


WEIGHTED_DISCOUNT = build_rounded_division_sql(
    "sum(discount_applied_pct::DECIMAL(20,4) * total_amount) * 100000000",
    "sum(total_amount) * 10000",
)

SALES_MEASURES = f"""{REVENUE} total_revenue, sum(quantity)::BIGINT total_quantity,
    count(*) total_transactions, count(DISTINCT customer_id) unique_customers,
    (CASE WHEN sum(total_amount) > 0 THEN {WEIGHTED_DISCOUNT}::DECIMAL(30,0) * 0.0001 ELSE 0
        END)::DECIMAL(18,4) weighted_discount_pct"""

CSV_RECORDS = r"""(
    WITH files AS (
        SELECT file_name, received_at, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') records
        FROM csv_files),
    split AS (
        SELECT file_name, received_at, generate_subscripts(records, 1) - 1 record_no,
            list_transform(
                regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) f
        FROM files)
    SELECT r.file_name source_file_name, r.record_no, r.received_at,
        r.f[list_position(h.f, 'CustomerID')] customer_id,
        r.f[list_position(h.f, 'ProductID')] product_id,
        r.f[list_position(h.f, 'Quantity')] quantity,
        r.f[list_position(h.f, 'Price')] price,
        r.f[list_position(h.f, 'TransactionDate')] transaction_date,
        r.f[list_position(h.f, 'PaymentMethod')] payment_method,
        r.f[list_position(h.f, 'StoreLocation')] store_location,
        r.f[list_position(h.f, 'ProductCategory')] product_category,
        r.f[list_position(h.f, 'DiscountApplied(%)')] discount_applied_pct,
        r.f[list_position(h.f, 'TotalAmount')] total_amount
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.record_no = 0
    WHERE r.record_no > 0)"""

VALID_RAW_SALES = (
    f"(SELECT * FROM {parsed('raw_transactions')} WHERE row_hash IS NOT NULL)"
)

ACCEPTED_CSV_SALES = f"""(
    SELECT * FROM {parsed(CSV_RECORDS)}
    QUALIFY bool_and(row_hash IS NOT NULL) OVER (PARTITION BY source_file_name))"""
