"""Data quality checks. Parquet enforces no key or width constraints, so jobs validate them."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType, NumericType

from tillhouse.errors import FailedCheck
from tillhouse.functions.conditions import any_of
from tillhouse.functions.measures import revenue, sum_or_zero
from tillhouse.functions.parsing import has_more_decimals, is_number, parse, strip
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sieve import (
    split_by_bloom_filter,
    find_duplicate_fingerprints,
    build_bloom_filter,
)
from tillhouse.session import is_broadcastable
from tillhouse.tables import BIGINT, SALE_FIELDS, TEXT

MAX_FAILURES_SHOWN = 100
TOTAL_TOLERANCE = Decimal("0.01")
CLASS_WIDTH = 1

SALE_DEDUP_COLUMNS = (
    "customer_id",
    "product_key",
    "store_key",
    "transaction_date",
    "payment_method",
    "quantity",
    "price",
    "discount_applied_pct",
    "total_amount",
)


def union_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union reports that have the same columns."""
    return reduce(DataFrame.unionByName, reports)


def create_counts_report(spark: SparkSession, **counts: int) -> DataFrame:
    """Create a single-row report from precomputed counts."""
    columns = (lit(count).cast(BIGINT).alias(name) for name, count in counts.items())
    return spark.sql("SELECT 1").select(*columns)


def enforce_checks(report_df: DataFrame) -> None:
    """Raise `FailedCheck` if `passed` is false for any row of the report."""
    if failures := report_df.filter(~col("passed")).take(MAX_FAILURES_SHOWN):
        raise FailedCheck("; ".join(str(failure.asDict()) for failure in failures))


def check_nulls(
    df: DataFrame, table_name: str, required_cols: Collection[str]
) -> DataFrame:
    """Count nulls and empty strings per column in one pass. Required columns fail on any null."""
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            count_if(
                col(field.name) == "" if field.dataType == TEXT else lit(False)
            ).alias("empty_count"),
            lit(field.name in required_cols).alias("required"),
        )
        for field in df.schema
    )
    return (
        df.agg(array(*column_stats).alias("columns"))
        .select(lit(table_name).alias("table_name"), inline("columns"))
        .withColumn("passed", ~col("required") | (col("null_count") == 0))
    )


def check_uniqueness(
    df: DataFrame,
    check_name: str,
    key_cols: Sequence[Column | str],
    row_count: int | None = None,
) -> DataFrame:
    """Return a single-row report of duplicate counts for `key_cols`.

    String keys of a large table are shuffled as fingerprints, and candidate duplicates are then
    counted exactly. Passing a known `row_count` saves one scan in that case.
    """
    keys_df = df.select(*key_cols).toDF(
        *(f"key_{index}" for index in range(len(key_cols)))
    )
    occurrences = col("count")
    if "string" in dict(keys_df.dtypes).values() and not is_broadcastable(df):
        bloom_filter = build_bloom_filter(
            find_duplicate_fingerprints(keys_df, keys_df.columns)
        )
        candidates_df, _ = split_by_bloom_filter(keys_df, bloom_filter, keys_df.columns)
        counts_df = (
            candidates_df.groupBy(keys_df.columns)
            .count()
            .select(lit(0).alias("rows"), occurrences)
        )
        row_count_df = keys_df.selectExpr("count(*) AS rows")
        if row_count is not None:
            row_count_df = create_counts_report(df.sparkSession, rows=row_count)
        counts_df = counts_df.union(row_count_df.selectExpr("rows", "least(rows, 1)"))
    else:
        counts_df = (
            keys_df.groupBy(keys_df.columns)
            .count()
            .select(occurrences.alias("rows"), occurrences)
        )
    return counts_df.agg(
        lit(check_name).alias("check_name"),
        sum_or_zero("rows").alias("row_count"),
        count_if(occurrences > 1).alias("repeated_values"),
        sum_or_zero(when(occurrences > 1, occurrences - 1)).alias("surplus_rows"),
        coalesce(F.max(occurrences), lit(0)).alias("max_copies"),
    ).withColumn("passed", col("surplus_rows") == 0)


def check_referential_integrity(
    child_df: DataFrame,
    check_name: str,
    foreign_key: str,
    parent_df: DataFrame,
    amount_col: Column | str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return a single-row report of `foreign_key` values missing from the parent, and their amount.

    Rows are aggregated by key before the join, so a hot key contributes only one row to it. For
    pre-aggregated input, `weight_col` holds the number of rows each input row represents.
    """
    row_count = F.count("*") if weight_col is None else F.sum(weight_col)
    key_totals_df = child_df.groupBy(foreign_key).agg(
        row_count.alias("rows"), F.sum(amount_col).alias("amount")
    )
    parent_keys_df = (
        parent_df.select(foreign_key).distinct().withColumn("found", lit(True))
    )
    is_orphan = col(foreign_key).isNotNull() & col("found").isNull()
    return (
        key_totals_df.join(parent_keys_df, foreign_key, "left")
        .agg(
            lit(check_name).alias("check_name"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(col(foreign_key).isNull(), col("rows"))).alias(
                "null_rows"
            ),
            sum_or_zero(when(is_orphan, col("rows"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            revenue(when(is_orphan, col("amount"))).alias("orphan_amount"),
        )
        .withColumn("passed", col("orphan_rows") == 0)
    )


def check_numeric_widths(raw_df: DataFrame) -> DataFrame:
    """Count well-formed values per raw numeric field, and those that overflow or get rounded."""
    numeric_fields = [
        field for field in SALE_FIELDS if isinstance(field.kind, NumericType)
    ]
    status_exprs = {}
    for field in numeric_fields:
        text = col(field.name)
        status = when(parse(text, field.kind).isNull(), "too_wide")
        if isinstance(field.kind, DecimalType):
            status = status.when(has_more_decimals(text, field.kind.scale), "rounded")
        status_exprs[field.name] = when(
            is_number(text, field.kind), status.otherwise("fits")
        )
    stripped_df = raw_df.select(
        *(strip(col(field.name)).alias(field.name) for field in numeric_fields)
    )
    return _count_check_results(stripped_df, status_exprs)


def check_class_widths(products_df: DataFrame) -> DataFrame:
    """Check that stored ABC classes fit in one character, reporting as `check_numeric_widths` does."""
    status_exprs = {
        name: when(length(name) > CLASS_WIDTH, "too_wide").when(
            col(name).isNotNull(), "fits"
        )
        for name in ("abc_quantity", "abc_amount")
    }
    return _count_check_results(products_df, status_exprs)


def _count_check_results(
    df: DataFrame, status_exprs: Mapping[str, Column]
) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count_where(isnotnull(name)).alias("checked"),
            *(
                count_where(col(name) == violation).alias(violation)
                for violation in ("too_wide", "rounded")
            ),
        )
        for name in status_exprs
    )
    status_counts_df = df.groupBy(
        *(status.alias(name) for name, status in status_exprs.items())
    ).count()
    return status_counts_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def check_value_ranges(staged_df: DataFrame) -> DataFrame:
    """Count the staged rows that violate each validation rule, per batch. Nulls violate no rule."""
    quantity, price, discount = map(col, ("quantity", "price", "discount_applied_pct"))
    # Scale both sides by 100 to avoid rounding errors from division.
    scaled_error = F.abs(
        col("total_amount") * 100 - quantity * price * (100 - discount)
    )
    rules = {
        "bad_quantity": quantity <= 0,
        "bad_price": price <= 0,
        "bad_discount": ~discount.between(0, 100),
        "bad_total": scaled_error > TOTAL_TOLERANCE * 100,
        "future_dated": col("transaction_date") > col("loaded_at"),
    }
    return staged_df.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        count_if(any_of(rules.values())).alias("flagged_rows"),
    )


def find_near_duplicates(facts_df: DataFrame) -> DataFrame:
    """Return facts that match an earlier fact on every sale column, with the original's key.

    The row hash misses these duplicates when a later delivery formats a number differently.
    """
    # Joining on a struct makes the comparison null-safe.
    sales_df = facts_df.select("sales_key", struct(*SALE_DEDUP_COLUMNS).alias("sale"))
    duplicates_df = (
        facts_df.groupBy(*SALE_DEDUP_COLUMNS)
        .agg(F.min("sales_key").alias("original_key"), F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select(struct(*SALE_DEDUP_COLUMNS).alias("sale"), "original_key", "copies")
    )
    return (
        join_lookup(
            sales_df, duplicates_df, ["sale"], spread_by=["sales_key"], how="inner"
        )
        .filter(col("sales_key") != col("original_key"))
        .select("sales_key", "original_key", "sale.total_amount", "copies")
    )


def reconcile(staged_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Reconcile staging with the facts, reporting row counts and amounts by batch and match status.

    A batch's unstaged facts are computed as all its facts minus those that join, so the join yields
    no more rows than are staged. Batches no longer in staging have been purged and are excluded.
    """

    def select_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "row_hash", struct("batch_id", "quantity", "total_amount").alias(alias)
        )

    def build_entry(side: str, status: Column, sign: int) -> Column:
        staged_amount = col("staged.total_amount") if side == "staged" else lit(None)
        return struct(
            col(f"{side}.batch_id").alias("batch_id"),
            status.alias("status"),
            lit(sign).alias("sign"),
            staged_amount.alias("staged_amount"),
            col("fact.total_amount").alias("fact_amount"),
        )

    values_match = (col("staged.quantity") == col("fact.quantity")) & (
        col("staged.total_amount") == col("fact.total_amount")
    )
    status = (
        when(isnull("fact"), "not_loaded")
        .when(values_match, "matched")
        .otherwise("differs")
    )
    unstaged_status = lit("not_staged")
    reversal_entry = when(isnotnull("fact"), build_entry("fact", unstaged_status, -1))
    is_in_staging = F.max(col("status") != unstaged_status).over(
        Window.partitionBy("batch_id")
    )
    return (
        select_as_struct(staged_df, "staged")
        .join(select_as_struct(facts_df, "fact"), "row_hash", "left")
        .select(
            explode(array(build_entry("staged", status, 1), reversal_entry)).alias(
                "entry"
            )
        )
        .union(
            select_as_struct(facts_df, "fact").select(
                build_entry("fact", unstaged_status, 1)
            )
        )
        .select("entry.*")
        .groupBy("batch_id", "status")
        .agg(
            F.sum("sign").alias("row_count"),
            revenue("staged_amount").alias("staged_amount"),
            revenue(col("sign") * col("fact_amount")).alias("fact_amount"),
        )
        .withColumn("is_in_staging", is_in_staging)
        .filter(col("is_in_staging") & (col("row_count") > 0))
        .drop("is_in_staging")
    )


def reconcile_daily_totals(facts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return each day's fact totals and how much of them the stored daily aggregate is missing."""
    measures = ("transactions", "units", "revenue")
    fact_entries_df = facts_df.select(
        "sales_date", lit(1), lit(1), "quantity", "total_amount"
    )
    daily_entries_df = daily_df.select(
        "sales_date", lit(-1), "total_transactions", "total_quantity", "total_revenue"
    )
    sign = col("sign")
    return (
        fact_entries_df.union(daily_entries_df)
        .toDF("sales_date", "sign", *measures)
        .groupBy("sales_date")
        .agg(
            count_if(sign > 0).alias("transactions"),
            revenue(when(sign > 0, col("revenue"))).alias("revenue"),
            F.sum(sign * col("transactions")).alias("missing_transactions"),
            F.sum(sign * col("units")).alias("missing_units"),
            revenue(sign * col("revenue")).alias("missing_revenue"),
        )
        .withColumn("passed", ~any_of(col(f"missing_{name}") != 0 for name in measures))
    )
