"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from tests.rows import NOW, csv_text, populate_warehouse, create_df, make_record
from tillhouse.operators.like_for_like import compare_year
from tillhouse.operators.records import parse_records
from tillhouse.plans.staging import find_new_files
from tillhouse.queries import abc, estimates, like_for_like, quality, sales
from tillhouse.queries.inputs import create_scratch_warehouse
from tillhouse.reports.attributes import add_state
from tillhouse.sources.csv_deliveries import read_records
from tillhouse.sources.data_folder import read_table, read_tables
from tillhouse.sources.landing import land_files
from tillhouse.tables import CSV_FILES, FACTS, FILE_LOADS, RAW_RECORDS, STORES

MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_like_for_like_reads_two_years_and_shuffles_once(spark, folder, plan):
    plan_text = plan(compare_year(read_table(spark, folder, FACTS), 2024))
    assert f"GreaterThanOrEqual(sales_date,{date(2023, 1, 1)})" in plan_text
    assert plan_text.count("hashpartitioning") == 1


def test_stores_are_broadcast_only_within_threshold(spark, large_spark, folder, plan):
    assert "Broadcast" in plan(add_state(*read_tables(spark, folder, FACTS, STORES)))
    assert "Broadcast" not in plan(
        add_state(*read_tables(large_spark, folder, FACTS, STORES))
    )


def test_month_filter_is_pushed_down_to_external_table_scan(spark, folder, plan):
    months = [date(2024, 2, 1), date(2024, 1, 1)]
    plan_text = plan(create_scratch_warehouse(spark, folder, FACTS).read(FACTS, months))
    assert "GreaterThanOrEqual(sales_date,2024-01-01)" in plan_text
    assert "LessThanOrEqual(sales_date,2024-02-29)" in plan_text


def test_state_flags_do_not_rescan_fact_table(spark, folder, plan):
    assert "fact_sales" not in plan(like_for_like.lfl_state(spark, folder))


def test_quantile_sketches_are_built_before_shuffle_and_merged_in_two_stages(
    spark, folder, plan
):
    plan_text = plan(estimates.approx_amount_quantiles(spark, folder))
    assert "Coalesce" not in plan_text and plan_text.count("hashpartitioning") == 2
    assert plan_text.index("partial_kll_sketch_agg") < plan_text.index(
        "hashpartitioning"
    )


def test_store_and_chain_customer_estimates_reuse_sketch_exchange(spark, folder, plan):
    estimates_df = estimates.approx_unique_customers(spark, folder)
    estimates_df.collect()
    final_plan = plan(estimates_df, "simple").partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("ReusedExchange") == 1


def test_top_products_apply_group_limit_before_shuffle(spark, folder, plan):
    assert "row_number(), 4, Partial" in plan(
        sales.top_products_per_store(spark, folder)
    )


@pytest.mark.parametrize(
    "query",
    [
        abc.abc_customers,
        like_for_like.lfl_state,
        quality.load_freshness,
        sales.customer_rfm,
    ],
    ids=lambda query: query.__name__,
)
def test_global_queries_avoid_single_partition_and_cross_join(
    large_spark, folder, plan, query
):
    plan_text = plan(query(large_spark, folder))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_text)


def test_parsing_codegen_fits_jit_limit_without_python_udfs(spark, folder, plan):
    parsed_df = parse_records(read_table(spark, folder, RAW_RECORDS))
    (method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", plan(parsed_df, "codegen"))
    assert int(method_size) < MAX_JIT_METHOD_BYTES
    assert "Python" not in plan(parsed_df)


def test_processed_files_are_not_reopened(spark, warehouse, tmp_path):
    old_file, new_file = (
        {
            "file_name": name,
            "received_at": NOW.replace(day=day),
            "csv_text": csv_text([make_record()]),
        }
        for day, name in enumerate(["old.csv", "new.csv"], 1)
    )
    land_files(
        create_df(spark, CSV_FILES, [old_file, new_file]),
        str(landing_dir := tmp_path / "inbox"),
    )
    populate_warehouse(warehouse, {FILE_LOADS: [old_file]})
    files = find_new_files(warehouse.draft(), str(landing_dir))
    next(landing_dir.glob("*old*")).unlink()
    assert read_records(files).select("source_file_name").collect() == [("new.csv",)]
