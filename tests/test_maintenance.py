"""Tests that compaction, purging and rollback leave the warehouse consistent."""

from datetime import date

import pytest

from tests.rows import LATER, NOW, index_by_key, make_fact, populate_warehouse, staged
from tillhouse import Warehouse
from tillhouse.errors import FailedCheck
from tillhouse.operators.quality import enforce_checks
from tillhouse.plans import summaries
from tillhouse.plans.catalogue import audit
from tillhouse.plans.maintenance import (
    fingerprint,
    purge_staging,
    rewrite_by_month,
    roll_back_batch,
)
from tillhouse.sources.warehouse import Draft
from tillhouse.tables import DAILY, FACTS

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def test_refresh_after_compaction_aggregates_only_pending_facts(large_spark, tmp_path):
    warehouse = Warehouse(large_spark, str(tmp_path))
    for _ in range(2):
        populate_warehouse(warehouse, {FACTS: [make_fact(MARCH), make_fact(APRIL)]})
    warehouse.apply(summaries.refresh_daily, NOW)
    populate_warehouse(warehouse, {FACTS: [make_fact(APRIL)]})
    for month in (MARCH, APRIL):
        warehouse.apply(rewrite_by_month, FACTS, [month])
    assert len(warehouse.draft().paths(FACTS)) == 2

    warehouse.apply(summaries.refresh_daily, LATER)
    daily_totals = index_by_key(
        warehouse.read(DAILY), "sales_date", "total_transactions", "calculated_at"
    )
    assert daily_totals == {MARCH: (2, NOW), APRIL: (3, LATER)}


def test_rewrite_that_loses_rows_is_not_committed(warehouse, monkeypatch):
    def lossy_overwrite(draft, table, df, *args, **kwargs):
        return original_overwrite(draft, table, df.limit(1), *args, **kwargs)

    populate_warehouse(warehouse, {FACTS: [make_fact(), make_fact()]})
    original_overwrite = Draft.overwrite
    monkeypatch.setattr(Draft, "overwrite", lossy_overwrite)
    with pytest.raises(FailedCheck):
        warehouse.apply(rewrite_by_month, FACTS)
    assert warehouse.read(FACTS).count() == 2


def test_fingerprint_changes_when_value_moves_to_another_column(spark):
    dfs = (
        spark.createDataFrame([row], "a int, b int") for row in [(1, None), (None, 1)]
    )
    assert len(set(map(fingerprint, dfs))) == 2
