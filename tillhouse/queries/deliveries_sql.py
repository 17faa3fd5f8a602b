"""DuckDB reference SQL for the delivery queries."""

from tillhouse.queries.shared_sql import (
    ACCEPTED_CSV_SALES,
    CSV_RECORDS,
    NUMERIC_FIELDS,
    RUN_TIME,
    SALE_COLUMNS,
    VALID_RAW_SALES,
    parsed,
    build_trim_sql,
)
from tillhouse.tables import SALE_FIELDS, SaleField

RECORDS_BY_HEADER = f"""
SELECT source_file_name file_name, * EXCLUDE (source_file_name, record_no, received_at)
FROM {CSV_RECORDS}"""

TYPED_RECORDS = f"""
SELECT source_file_name, record_no, {SALE_COLUMNS}, strftime(received_at, 'batch_%Y%m%d_%H%M%S') batch_id
FROM {VALID_RAW_SALES}"""

ROW_HASHES = f"SELECT source_file_name, record_no, row_hash FROM {VALID_RAW_SALES}"


def _build_field_errors_sql(position: int, field: SaleField) -> str:
    pattern, _ = NUMERIC_FIELDS.get(field.name, ("NULL", None))
    return f"""
    SELECT source_file_name, record_no, {position} "position", '{field.name}' field_name,
        r.{field.name} raw_value,
        CASE WHEN raw_value IS NULL THEN 'missing'
            WHEN regexp_full_match({build_trim_sql("raw_value")}, {pattern}) THEN 'overflow'
            ELSE 'malformed' END reason
    FROM records r JOIN typed t USING (source_file_name, record_no)
    WHERE t.{field.column} IS NULL"""


QUARANTINED_RECORDS = f"""
WITH records AS (SELECT DISTINCT * FROM raw_transactions),
typed AS {parsed("records")},
faults AS ({" UNION ALL ".join(_build_field_errors_sql(*indexed_field) for indexed_field in enumerate(SALE_FIELDS))})
SELECT source_file_name, record_no, field_name, raw_value, reason,
    (count(*) OVER record)::INTEGER faulty_fields
FROM faults WINDOW record AS (PARTITION BY source_file_name, record_no)
QUALIFY "position" = min("position") OVER record"""

NEW_RAW_SALES = f"""
SELECT row_hash, source_file_name, record_no, transaction_date, total_amount,
    count(*) OVER (PARTITION BY row_hash) copies
FROM {VALID_RAW_SALES} ANTI JOIN stg_sales USING (row_hash)
QUALIFY row_number() OVER (
    PARTITION BY row_hash ORDER BY received_at, source_file_name, record_no) = 1"""

STAGED_CSV_SALES = f"""
SELECT row_hash, {SALE_COLUMNS}, 'batch_20250101_000000' batch_id, {RUN_TIME} loaded_at, source_file_name
FROM {ACCEPTED_CSV_SALES} ANTI JOIN stg_sales USING (row_hash)
QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY received_at, source_file_name) = 1"""

FILE_REPORT = f"""
WITH counts AS (
    SELECT file_name, count(record_no) processed, count(record_no) - count(row_hash) invalid
    FROM csv_files LEFT JOIN {parsed(CSV_RECORDS)} ON source_file_name = file_name GROUP BY ALL),
added AS (SELECT source_file_name file_name, count(*) n FROM ({STAGED_CSV_SALES}) GROUP BY ALL)
SELECT file_name, if(invalid > 0, 'rejected', 'loaded') status, processed, invalid,
    coalesce(n, 0) inserted, if(invalid > 0, 0, processed - coalesce(n, 0)) skipped
FROM counts LEFT JOIN added USING (file_name)"""
