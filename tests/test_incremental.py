"""Test incremental merges and streaming queries with late data, duplicates, failures and restarts."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import samples
from tests.comparing import (
    connect_duckdb,
    read_rows_and_check_readers,
    to_sorted_tuples,
)
from tests.samples import export, make_input_df
from wattledger.crosscheck import prepend_ctes
from wattledger.jobs.merges import CurrentOrderLines, DealRegister, StoredChart
from wattledger.operators import contracts
from wattledger.operators.chart import chart_index
from wattledger.operators.contracts import number_contracts
from wattledger.operators.lines import order_lines
from wattledger.sources.stored import UpsertTable
from wattledger.streaming import monitors
from wattledger.streaming.feeds import read_table_stream
from wattledger.streaming.queries import stream_new_deals
from wattledger.streaming.row_import import IncrementalOrderLines
from wattledger.streaming.sinks import (
    STATE_STORE_CONFIG,
    append_to_parquet,
    upsert_aggregates,
)

METER = "1" * 14


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def make_log_entry(
    source_id: int, path: str, exported_day: int, received_day: int = 28
) -> tuple:
    return source_id, path, "nord", day(exported_day), day(received_day)


def make_deal(price: str, **fields: str) -> dict:
    return {
        "meter_id": METER,
        "starts_on": "1/2/2025",
        "product": "Gaz",
        "unit_price": price,
        **fields,
    }


@contextmanager
def stopping_after_write(table: UpsertTable) -> Iterator[None]:
    """Simulate a crash right after an upsert to the table, before the job can record its progress elsewhere."""
    original_upsert = table.upsert

    def upsert_and_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(table, "upsert", upsert_and_fail)
        yield


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that adds a Parquet file to a table and returns a stream over all of its files."""

    def append_file(table_name: str, rows: list[tuple]):
        table_dir = tmp_path / table_name
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            samples.arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return read_table_stream(spark, str(table_dir), table_name)

    return append_file


@pytest.fixture
def set_aside(monkeypatch) -> set[str]:
    """Record the names of all columns materialized to scratch storage."""
    columns = set()
    original_parquet = DataFrameWriter.parquet

    def record_columns_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        if path.endswith("/rows"):
            columns.update(writer._df.columns)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_columns_and_write)
    return columns


def test_delivery_does_not_materialize_rows_or_lines_to_scratch(
    spark, tmp_path, book, set_aside
):
    table = CurrentOrderLines(spark, str(tmp_path), book)
    rows_df = make_input_df(spark, "contract_rows", export(1, [make_deal("5")]))
    table.apply(
        1, make_input_df(spark, "export_log", [make_log_entry(1, "a", 5)]), rows_df
    )
    assert to_sorted_tuples(table.read(), "line_pos", "unit_price") == [
        (1, 5.0),
        (2, None),
    ]
    assert "file_path" in set_aside and "unit_price" not in set_aside


def test_only_newer_version_replaces_lines_for_file_path(spark, tmp_path, book):
    rows_df = make_input_df(
        spark,
        "contract_rows",
        [
            row
            for source_id in (1, 2, 3, 4)
            for row in export(source_id, [make_deal("5")])
        ],
    )
    table = CurrentOrderLines(spark, str(tmp_path), book)
    table.apply(
        1,
        make_input_df(
            spark,
            "export_log",
            [
                make_log_entry(1, "a", 5),
                make_log_entry(2, "b", 5),
                make_log_entry(3, "c", 5),
            ],
        ),
        rows_df,
    )

    late_and_empty_log_df = make_input_df(
        spark,
        "export_log",
        [
            make_log_entry(4, "a", 1),
            make_log_entry(5, "b", 9),
            make_log_entry(3, "c", 5),
        ],
    )
    with stopping_after_write(table.lines):
        table.apply(2, late_and_empty_log_df, rows_df)
    for _ in range(2):
        table.apply(2, late_and_empty_log_df, rows_df)

    assert read_rows_and_check_readers(
        table.lines, "file_path", "source_id", "line_no"
    ) == [("a", 1, 0), ("a", 1, 1), ("c", 3, 0), ("c", 3, 1)]
    assert to_sorted_tuples(table.versions.read(), "file_path", "source_id") == [
        ("a", 1),
        ("b", 5),
        ("c", 3),
    ]


def test_deal_register_counts_each_export_once(spark, tmp_path):
    rows_df = make_input_df(
        spark,
        "contract_rows",
        export(1, [make_deal("5"), make_deal("6")])
        + export(2, [make_deal("7", account_name="Ancien")]),
    )
    register = DealRegister(spark, str(tmp_path))
    register.apply(
        1, make_input_df(spark, "export_log", [make_log_entry(1, "a", 5)]), rows_df
    )

    duplicate_and_late_log_df = make_input_df(
        spark, "export_log", [make_log_entry(1, "a", 5), make_log_entry(2, "b", 1)]
    )
    with stopping_after_write(register.deals):
        register.apply(2, duplicate_and_late_log_df, rows_df)
    for batch_id in (2, 2, 3):
        register.apply(batch_id, duplicate_and_late_log_df, rows_df)

    assert to_sorted_tuples(register.read()) == [
        (METER, date(2025, 2, 1), 1, 18, "", None, 6.0, day(1), 3)
    ]
    assert read_rows_and_check_readers(register.deals, "times_seen") == [(3,)]


def test_late_edit_does_not_restore_deleted_label(spark, tmp_path):
    chart = StoredChart(spark, str(tmp_path))
    chart.start_from(
        chart_index(
            make_input_df(
                spark,
                "chart_accounts",
                [(2, "P", "a", "1"), (3, "P", "b", "2"), (4, "P", "c", "3")],
            )
        )
    )
    chart.apply(
        1,
        make_input_df(
            spark,
            "chart_edits",
            [(1, day(9), "P", "A", None, True), (2, day(9), "P", "B", "20", False)],
        ),
    )
    chart.apply(
        2,
        make_input_df(
            spark,
            "chart_edits",
            [(3, day(1), "P", "a", "10", False), (4, day(1), "P", "d", None, False)],
        ),
    )
    assert read_rows_and_check_readers(chart.index) == [
        ("P", "B", "20", 2),
        ("P", "C", "3", None),
        ("P", "D", "nan", 4),
    ]


def test_late_rows_shift_footer_and_restart_adds_no_duplicates(
    spark, tmp_path, book, feed
):
    rows = export(1, [{"client": client} for client in "AABBBB"])
    job = IncrementalOrderLines(spark, f"{tmp_path}/live", book)

    def read_product_lines() -> list[tuple]:
        return read_rows_and_check_readers(job.lines, "row_no", "line_pos", "client")[
            ::2
        ]

    job.follow(feed("contract_rows", rows[1:4])).awaitTermination()
    assert read_product_lines() == [(18, 1, "A"), (19, 3, "B"), (20, 5, "")]
    with stopping_after_write(job.lines):
        job.follow(feed("contract_rows", rows[4:5])).awaitTermination()
    assert read_product_lines() == []
    job.follow(feed("contract_rows", [rows[5], rows[0]])).awaitTermination()
    assert read_product_lines() == [(17, 1, "A"), (18, 3, "")]


def test_updated_lines_are_not_materialized_to_scratch(
    spark, tmp_path, book, set_aside
):
    job = IncrementalOrderLines(spark, str(tmp_path), book)
    job.apply(make_input_df(spark, "contract_rows", export(1, [make_deal("5")])), 0)
    assert to_sorted_tuples(job.read(), "line_pos", "unit_price") == [
        (1, 5.0),
        (2, None),
    ]
    assert "row_block" in set_aside and "unit_price" not in set_aside


def test_in_order_batches_rewrite_only_tail_of_export(
    spark, tmp_path, book, as_if_large
):
    rows = export(1, [{"client": client} for client in "AAB" * 13 + "C   CA    ADD"])
    job = IncrementalOrderLines(spark, str(tmp_path), book, partitions=200)
    for batch_id, batch in enumerate([rows[:47], rows[47:]]):
        job.apply(make_input_df(spark, "contract_rows", batch), batch_id)

    expected = to_sorted_tuples(
        order_lines(number_contracts(make_input_df(spark, "contract_rows", rows)), book)
    )
    assert to_sorted_tuples(job.read()) == expected
    total_rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("lines/**/*.parquet")
    )
    assert total_rows_written < 1.5 * len(expected)


def test_appending_to_large_export_scans_only_last_blocks(
    spark, tmp_path, book, monkeypatch
):
    filters = []
    original_scan_filter = contracts.scan_filter
    monkeypatch.setattr(contracts, "ROW_BLOCK_BITS", 4)
    monkeypatch.setattr(
        contracts,
        "scan_filter",
        lambda exports: filters.append(original_scan_filter(exports)) or filters[-1],
    )
    rows = export(1, [{"client": "A"}] * 1000)
    job = IncrementalOrderLines(spark, str(tmp_path), book)
    job.apply(make_input_df(spark, "contract_rows", rows[:990]), 0)
    job.apply(
        make_input_df(
            spark, "contract_rows", rows[990:] + export(2, [{"client": "B"}])
        ),
        1,
    )
    assert job.rows.read().filter(filters[-1]).count() < 50
    assert job.read().count() == 2 * (996 + 1)


def test_failure_between_sink_write_and_checkpoint_does_not_double_count(
    spark, tmp_path, book, feed
):
    table = UpsertTable(spark, f"{tmp_path}/totals", ["partner_id"])

    def process_export(source_id: int) -> None:
        rows_df = feed(
            "contract_rows",
            export(
                source_id,
                [make_deal("10", introducer="Alpha", share="50"), {"client": "Total"}],
            ),
        )
        upsert_aggregates(
            monitors.aggregate_partner_totals(rows_df, book),
            table,
            f"{tmp_path}/checkpoint",
        ).awaitTermination()

    with stopping_after_write(table):
        process_export(1)
    process_export(2)
    assert read_rows_and_check_readers(table) == [("31", 2, 20.0, 10.0)]


def test_weekly_aggregates_include_late_deliveries_and_ignore_duplicates(
    spark, tmp_path, feed
):
    table = UpsertTable(spark, f"{tmp_path}/weeks", ["week_start", "agency"])
    for batch in (
        [make_log_entry(1, "a", 6, 7), make_log_entry(2, "b", 27)],
        [make_log_entry(1, "a", 6, 7), make_log_entry(3, "c", 12, 31)],
    ):
        query = upsert_aggregates(
            monitors.aggregate_weekly_deliveries(feed("export_log", batch)),
            table,
            f"{tmp_path}/checkpoint",
        )
        query.awaitTermination()
    assert read_rows_and_check_readers(table) == [
        (date(2025, 1, 6), "nord", 2, 1, 19 * 86_400),
        (date(2025, 1, 27), "nord", 1, 0, 86_400),
    ]
    assert "rocksdb" in query.lastProgress.json
    assert [spark.conf.get(key, None) for key in STATE_STORE_CONFIG] == [None, None]


def test_export_is_matched_once_rows_and_log_entry_both_arrive(spark, tmp_path, feed):
    table = UpsertTable(spark, f"{tmp_path}/matches", ["source_id"])

    def run_reconciliation(rows_source_id: int, log_source_id: int) -> list[tuple]:
        rows_df = feed("contract_rows", export(rows_source_id, [{}, {}]))
        log_df = feed("export_log", [make_log_entry(log_source_id, "a", 1)] * 2)
        upsert_aggregates(
            monitors.reconcile_deliveries(rows_df, log_df),
            table,
            f"{tmp_path}/checkpoint",
        ).awaitTermination()
        return read_rows_and_check_readers(table, "source_id", "state", "row_count")

    assert run_reconciliation(rows_source_id=1, log_source_id=2) == [
        (1, "no_log", 2),
        (2, "no_rows", 0),
    ]
    assert run_reconciliation(rows_source_id=2, log_source_id=1) == [
        (1, "matched", 2),
        (2, "matched", 2),
    ]


def test_deals_are_deduplicated_across_restarts(spark, tmp_path, feed):
    batches = [
        [make_deal("5")],
        [
            make_deal("6", meter_id=f" {METER}", starts_on="2025-02-01"),
            make_deal("7", starts_on="1/2/26"),
        ],
    ]
    for source_id, rows in enumerate(batches):
        deals_df = monitors.deduplicate_deals(
            feed("contract_rows", export(source_id, rows))
        )
        append_to_parquet(
            deals_df, f"{tmp_path}/deals", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/deals"), "amount") == [
        (5.0,),
        (7.0,),
    ]


def test_replay_emits_one_source_row_per_deal(spark, awkward_dir):
    deal_rows_sql = """
        SELECT meter, start_date, source_id, row_no, amount
        FROM read_rows WHERE meter NOTNULL AND start_date NOTNULL"""
    expected = set(
        connect_duckdb(awkward_dir).sql(prepend_ctes(deal_rows_sql)).fetchall()
    )
    emitted_rows = to_sorted_tuples(stream_new_deals(spark, awkward_dir))
    assert set(emitted_rows) <= expected
    assert [row[:2] for row in emitted_rows] == sorted({row[:2] for row in expected})
