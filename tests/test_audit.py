"""Test that audit rules share table scans and that audit counts are reused, not recomputed."""

import re

import pytest

from tests.rows import index_by_key, make_fact, make_product, make_store, write_file
from tillhouse import Warehouse
from tillhouse.plans.catalogue import audit, check_key_integrity
from tillhouse.tables import FACTS, PRODUCTS, STORES


@pytest.fixture
def draft_with(large_spark, tmp_path):
    def create_draft(facts):
        draft = Warehouse(large_spark, str(tmp_path / "warehouse")).draft()
        for table, rows in {
            FACTS: facts,
            STORES: [make_store(1)],
            PRODUCTS: [make_product(1)],
        }.items():
            draft.adopt(table, [write_file(tmp_path / table.name, table, rows)])
        return draft

    return create_draft


def test_only_uniqueness_and_daily_total_checks_need_separate_fact_scans(
    draft_with, capsys
):
    audit(draft_with([make_fact()])).explain("formatted")
    assert (
        len(re.findall(rf"Location: .*/{FACTS.name}\]", capsys.readouterr().out)) == 4
    )


def test_key_integrity_reuses_audit_counts_when_one_dimension_has_missing_keys(
    draft_with,
):
    duplicate_fact = make_fact(store_key=9)
    draft = draft_with([make_fact(), duplicate_fact, duplicate_fact])
    integrity_df = check_key_integrity(draft, FACTS, audit(draft).collect())
    assert integrity_df.collect() == [(FACTS.name, 3, 1, 2)]
    assert not integrity_df.inputFiles()


@pytest.mark.parametrize(
    "keys, violations, orphans",
    [
        ([(1, 1), (9, 9), (9, 1), (1, 9)], (0, 2, 2), 3),
        ([(1, 1), (None, 1), (None, None), (9, 1)], (2, 1, 0), 3),
        ([], (0, 0, 0), 0),
    ],
    ids=["both unknown", "null", "empty"],
)
def test_counts_each_orphan_row_once(draft_with, keys, violations, orphans):
    draft = draft_with(
        [
            make_fact(store_key=store_key, product_key=product_key)
            for store_key, product_key in keys
        ]
    )
    checks_df = audit(draft).checkpoint()
    counts_by_check = index_by_key(checks_df, "check_name", "row_count", "violations")
    rules = (
        "has its required values",
        "store_key in dim_store",
        "product_key in dim_product",
    )
    assert [counts_by_check[f"fact_sales {rule}"] for rule in rules] == [
        (len(keys), n) for n in violations
    ]
    assert counts_by_check["fact_sales unique row_hash"] == (len(keys), 0)
    integrity_df = check_key_integrity(draft, FACTS, checks_df.collect())
    assert integrity_df.collect() == [(FACTS.name, len(keys), 0, orphans)]
