"""Test the physical plan properties that determine how the jobs scale to very large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, every, lit, md5, spark_partition_id

from wattledger.catalog import find_queries
from wattledger.layout import FIELDS
from wattledger.ledger import Ledger
from wattledger.operators.contracts import drop_footer, number_contracts, scan_filter
from wattledger.operators.lines import order_lines
from wattledger.operators.ordered import with_range_block
from wattledger.sources.tables import read_table
from wattledger.sources.workbooks import scan_sheets


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def find_plan_operators(plan_text: str, name: str) -> list[str]:
    """Return the detail sections of a formatted plan for all operators whose name starts with `name`."""
    return [
        node for node in re.split(r"\n\(\d+\) ", plan_text)[1:] if node.startswith(name)
    ]


def test_import_shuffles_and_sorts_rows_once(spark, data_dir, book, plan):
    plan_text = plan(order_lines(Ledger(spark, data_dir).numbered_contracts(), book))
    (shuffle,) = (
        node
        for node in find_plan_operators(plan_text, "Exchange")
        if "account_name" in node
    )
    assert re.search(r"hashpartitioning\(source_id#\w+, row_block#", shuffle)
    assert (
        sum("account_name" in node for node in find_plan_operators(plan_text, "Sort\n"))
        == 1
    )
    assert len(find_plan_operators(plan_text, "ArrowEvalPython")) == 1
    assert not any(
        "source_id" in node
        for node in find_plan_operators(plan_text, "BroadcastExchange")
    )


def test_source_id_filter_is_pushed_down_to_scans(spark, data_dir, book, plan):
    plan_text = plan(
        order_lines(Ledger(spark, data_dir).numbered_contracts(), book).filter(
            col("source_id") == 7
        )
    )
    assert [
        "EqualTo(source_id,7)" in scan
        for scan in find_plan_operators(plan_text, "Scan parquet")
    ] == [True, True]


def test_import_codegen_stays_under_jit_method_size_limit(spark, data_dir, book, plan):
    lines_df = order_lines(Ledger(spark, data_dir).numbered_contracts(), book)
    lines_df.toArrow()
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", plan(lines_df, "codegen"))
    ]
    assert method_sizes and max(method_sizes) < 8000


def test_report_prunes_unused_columns_before_shuffle(spark, data_dir, plan):
    plan_text = plan(find_queries()["top_sellers"](spark, data_dir))
    assert not any(
        "ends_on" in node or "annual_mwh" in node
        for node in find_plan_operators(plan_text, "Scan parquet")
    )
    assert not any(
        "account_name" in node or "client" in node
        for node in find_plan_operators(plan_text, "Exchange")
    )
    assert len(
        find_plan_operators(plan_text, "ArrowEvalPython")
    ) == 1 and find_plan_operators(plan_text, "WindowGroupLimit")


@pytest.mark.parametrize(
    "name", ["analytic_codes", "partner_statements", "zeroed_amounts"]
)
def test_order_independent_report_does_not_sort_or_shuffle_contracts(
    spark, data_dir, plan, name
):
    plan_text = plan(find_queries()[name](spark, data_dir))
    assert not any(
        "row_no" in node or "unit_price" in node
        for node in find_plan_operators(plan_text, "Sort\n")
        + find_plan_operators(plan_text, "Exchange")
    )
    assert (
        sum(
            "contract_rows" in scan
            for scan in find_plan_operators(plan_text, "Scan parquet")
        )
        == 1
    )


def test_footer_cutoffs_over_broadcast_threshold_add_no_extra_scan(
    spark, data_dir, plan, as_if_large
):
    plan_text = plan(drop_footer(read_table(spark, data_dir, "contract_rows")))
    assert (
        sum(
            "contract_rows" in scan
            for scan in find_plan_operators(plan_text, "Scan parquet")
        )
        == 1
    )
    (shuffle,) = (
        node
        for node in find_plan_operators(plan_text, "Exchange")
        if "account_name" in node
    )
    assert re.search(
        r"hashpartitioning\(source_id#\w+, _salt#", shuffle
    ) and not find_plan_operators(plan_text, "BroadcastExchange")


def test_uploads_are_decoded_without_shuffle(spark, data_dir, plan):
    assert not find_plan_operators(
        plan(scan_sheets(read_table(spark, data_dir, "export_files"), "Import ERP")),
        "Exchange",
    )


def test_grid_import_scans_sheet_rows_three_times(spark, data_dir, plan, monkeypatch):
    scans = []
    original_init = DataFrameWriter.__init__

    def record_scans_and_init(self, df) -> None:
        scans.extend(find_plan_operators(plan(df), "Scan parquet"))
        original_init(self, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_scans_and_init)
    find_queries()["order_import_grids"](spark, data_dir)
    assert sum("sheet_rows" in scan for scan in scans) == 3


def test_rows_with_same_timestamp_are_split_into_balanced_blocks(spark):
    skewed_df = spark.range(6000).selectExpr(
        "'same' AS digest", "TIMESTAMP_NTZ'2025-01-01' AS received_at", "id"
    )
    block_counts = (
        with_range_block(skewed_df, ["digest"], ["received_at", "id"])
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(block_counts) > 2 and all(
        block["count"] < 2 * 6000 / len(block_counts) for block in block_counts
    )


def test_single_late_export_does_not_widen_scan_range(spark, tmp_path, plan):
    spark.range(10_000).selectExpr("id AS source_id", "17L AS row_no").write.parquet(
        f"{tmp_path}/rows"
    )
    batch_df = spark.createDataFrame(zip([12, *range(9_900, 10_000)]), "source_id long")
    filtered_df = spark.read.parquet(f"{tmp_path}/rows").filter(scan_filter(batch_df))
    assert filtered_df.count() == 101
    assert "LessThanOrEqual(source_id,12)" in plan(filtered_df)


def test_header_row_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    (scan,) = find_plan_operators(
        plan(find_queries()["header_drift"](spark, data_dir)), "Scan parquet"
    )
    assert "EqualTo(row_no,16)" in scan


def test_numbering_of_large_export_is_distributed_across_partitions(spark):
    row_count = 200_000
    fields = {field: lit(None).cast("string") for field in FIELDS} | {
        "client": md5(col("id").cast("string"))
    }
    rows_df = spark.range(row_count).withColumns(
        {"source_id": col("id") * 0, "row_no": col("id") + 17, **fields}
    )
    partition_stats_df = (
        number_contracts(rows_df)
        .groupBy(spark_partition_id())
        .agg(
            count("*").alias("rows"),
            every(col("contract_no") == col("id") + 1).alias("numbered"),
            every(col("previous_client") == md5((col("id") - 1).cast("string"))).alias(
                "linked"
            ),
        )
    )
    partition_stats = partition_stats_df.collect()
    assert sum(stats.rows for stats in partition_stats) == row_count - 4
    assert all(
        stats.numbered and stats.linked and stats.rows < row_count / 2
        for stats in partition_stats
    )
