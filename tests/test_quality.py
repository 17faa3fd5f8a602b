"""Tests for strict-mode data quality checks and reconciliation of daily totals."""

import pytest
from pyspark.sql.functions import expr

from tests.rows import (
    NOW,
    make_fact,
    populate_warehouse,
    make_product,
    staged,
    make_store,
    write_folder,
)
from tillhouse.errors import FailedCheck
from tillhouse.operators import sieve
from tillhouse.operators.quality import (
    enforce_checks,
    reconcile_daily_totals,
    check_uniqueness,
)
from tillhouse.plans.summaries import refresh_daily
from tillhouse.queries import quality
from tillhouse.tables import (
    CSV_FILES,
    DAILY,
    FACTS,
    PRODUCTS,
    RAW_RECORDS,
    STAGING,
    STORES,
)

# The two stores share a name; name uniqueness is assumed but not enforced.
VALID_TABLES = {
    CSV_FILES: [],
    RAW_RECORDS: [],
    STAGING: [staged()],
    STORES: [make_store(1), make_store(8, "2 Oak Rd")],
    PRODUCTS: [make_product(1)],
    FACTS: [make_fact(payment_method=None)],
}


@pytest.mark.parametrize(
    "check, damage, message",
    [
        (quality.dq_not_null, {STAGING: [staged(price=None)]}, "price"),
        (
            quality.dq_unique_keys,
            {STORES: [make_store(1), make_store(2)]},
            "dim_store.store_location",
        ),
        (quality.dq_foreign_keys, {FACTS: [make_fact(product_key=9)]}, "fact_product"),
    ],
)
def test_checks_raise_only_on_invalid_data_in_strict_mode(
    spark, tmp_path, check, damage, message
):
    check(spark, write_folder(tmp_path / "sound", VALID_TABLES), strict=True)
    invalid_folder = write_folder(tmp_path / "broken", VALID_TABLES | damage)
    assert message in str(check(spark, invalid_folder).filter("NOT passed").collect())
    with pytest.raises(FailedCheck, match=message):
        check(spark, invalid_folder, strict=True)


def test_reconciliation_detects_aggregate_rows_without_facts(warehouse):
    populate_warehouse(
        warehouse,
        {FACTS: [make_fact("2024-03-05"), make_fact("2024-03-06", quantity=2)]},
    )
    warehouse.apply(refresh_daily, NOW)
    facts_df = warehouse.read(FACTS)
    daily_df = warehouse.read(DAILY)
    enforce_checks(reconcile_daily_totals(facts_df, daily_df))
    with pytest.raises(FailedCheck, match="'missing_units': -2"):
        enforce_checks(
            reconcile_daily_totals(facts_df.filter("quantity = 1"), daily_df)
        )


@pytest.mark.parametrize("all_collide", [False, True])
@pytest.mark.parametrize(
    "key, expected",
    [
        ("md5(string(id))", (500, 0, 0, 1, True)),
        (
            "CASE WHEN id < 3 THEN 'same' WHEN id > 4 THEN string(id) END",
            (500, 2, 3, 3, False),
        ),
    ],
    ids=["unique", "repeated"],
)
def test_large_string_keys_are_prefiltered_by_hash_and_counted_exactly(
    large_spark, monkeypatch, capsys, key, expected, all_collide
):
    if all_collide:
        monkeypatch.setattr(
            sieve, "fingerprint", lambda key: expr("7L").alias("_fingerprint")
        )
    report_df = check_uniqueness(large_spark.range(500), "check", [expr(key)])
    report_df.explain()
    assert (
        "BroadcastExchange"
        in capsys.readouterr().out.partition("hashpartitioning(key_0")[2]
    )
    assert report_df.collect() == [("check", *expected)]
