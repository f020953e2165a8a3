"""Compare the workbook queries on the sample uploads with reference SQL run on independently decoded sheets."""

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import assert_same_rows, connect_duckdb, running_ahead
from tests.spreadsheets import read_sample_sheet
from wattledger.crosscheck import prepend_ctes
from wattledger.layout import CHART_HEADERS
from wattledger.sources.tables import table_path
from wattledger.sources.workbooks import NA_VALUES

OUTPUT_NAME = "parse_filename(file_name, true) || '_transforme.xlsx'"
WRITTEN_LINES_SQL = f"""
    SELECT source_id, {OUTPUT_NAME} AS output_name, order_lines.* EXCLUDE (source_id, row_no, line_no)
    FROM order_lines JOIN export_files USING (source_id)"""
EXPECTED_SQL = {
    "scan_workbooks": "SELECT * FROM sheet_rows",
    "order_import_workbooks": WRITTEN_LINES_SQL,
    "order_import_stream": WRITTEN_LINES_SQL,
    "order_import_copy_sheet": f"""
        SELECT source_id, {OUTPUT_NAME} AS output_name, count(line_pos) AS line_count,
               coalesce(sum(unit_price), 0) AS price_total
        FROM header_verdicts JOIN export_files USING (source_id) LEFT JOIN order_lines USING (source_id)
        WHERE status = 'ok' GROUP BY ALL""",
    "upload_receipts": f"""
        SELECT source_id, CASE WHEN status = 'ok' THEN 200 WHEN content = '' THEN 400 ELSE 500 END AS code,
               if(code = 200, 2 * coalesce(kept, 0), NULL) AS line_count, if(code = 200, 13, NULL) AS column_count,
               if(code = 200, {OUTPUT_NAME}, NULL) AS output_name
        FROM export_files LEFT JOIN header_verdicts USING (source_id)
        LEFT JOIN (SELECT source_id, count(*) AS kept FROM contracts GROUP BY ALL) USING (source_id)""",
    "validate_workbooks": """
        SELECT source_id,
               CASE WHEN content = '' THEN 'empty_file' WHEN tabs IS NULL THEN 'unreadable'
                    WHEN NOT list_contains(tabs, 'Import ERP') THEN 'no_sheet'
                    ELSE coalesce(status, 'no_header') END AS status,
               coalesce(bad_fields, '') AS bad_fields, len(tabs) AS sheet_count
        FROM export_files JOIN upload_tabs USING (source_id) LEFT JOIN header_verdicts USING (source_id)""",
}


def read_archive_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


@pytest.fixture(scope="module")
def editions(data_dir) -> dict[int, tuple[str, list[str], list[tuple]]]:
    """Return the validation status, missing headers and rows of each chart workbook, keyed by chart ID."""
    charts_by_id = {}
    for file in read_archive_rows(data_dir, "chart_files"):
        sheet_names, rows = read_sample_sheet(file["content"], None, NA_VALUES)
        header = [(cell or "").strip() for cell in rows[0]] if rows else []
        missing_headers = (
            [name for name in CHART_HEADERS.values() if name not in header]
            if sheet_names
            else []
        )
        status = (
            "missing_columns"
            if missing_headers
            else (
                "ok"
                if sheet_names
                else "unreadable" if file["content"] else "empty_file"
            )
        )
        data_rows = enumerate(rows[1:] if status == "ok" else [], 2)
        chart_rows = [
            (
                row_no,
                *(
                    dict(enumerate(cells)).get(header.index(name))
                    for name in CHART_HEADERS.values()
                ),
            )
            for row_no, cells in data_rows
        ]
        charts_by_id[file["chart_id"]] = status, missing_headers, chart_rows
    return charts_by_id


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with running_ahead(
        spark, data_dir, [*EXPECTED_SQL, "validate_chart_files", "chart_load"]
    ) as results:
        yield results


def replace_view(connection, table_name: str, rows: list[tuple]) -> None:
    connection.from_arrow(samples.arrow_table(table_name, rows)).create_view(table_name)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_upload_query_matches_reference_sql(name, results, editions, data_dir):
    sheet_name = (
        "Copie de Import ERP" if name == "order_import_copy_sheet" else "Import ERP"
    )
    decoded_sheets = {
        file["source_id"]: read_sample_sheet(file["content"], sheet_name, NA_VALUES)
        for file in read_archive_rows(data_dir, "export_files")
    }
    connection = connect_duckdb(data_dir)
    replace_view(
        connection,
        "sheet_rows",
        [
            row
            for source_id, (_, rows) in decoded_sheets.items()
            for row in samples.make_sheet_rows(source_id, rows)
        ],
    )
    replace_view(
        connection,
        "chart_accounts",
        editions[
            max(chart_id for chart_id in editions if editions[chart_id][0] == "ok")
        ][2],
    )
    query_params = [
        list(decoded_sheets),
        [sheet_names for sheet_names, _ in decoded_sheets.values()],
    ]
    connection.execute(
        "CREATE TABLE upload_tabs AS SELECT unnest(?) AS source_id, unnest(?) AS tabs",
        query_params,
    )
    expected = connection.sql(
        prepend_ctes(EXPECTED_SQL[name], rows="bound_rows")
    ).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results[name].result().select(expected.column_names), expected)


def test_chart_validation_reports_status_and_missing_headers(results, editions):
    actual = {
        tuple(row.values())
        for row in results["validate_chart_files"].result().to_pylist()
    }
    assert actual == {
        (chart_id, status, ",".join(missing_headers))
        for chart_id, (status, missing_headers, _) in editions.items()
    }
    assert {status for _, status, _ in actual} == {
        "ok",
        "missing_columns",
        "unreadable",
        "empty_file",
    }


def test_chart_load_matches_reference_sql_for_each_version(results, editions, data_dir):
    connection = connect_duckdb(data_dir)
    expected = []
    for chart_id, (_, _, rows) in editions.items():
        replace_view(connection, "chart_accounts", rows)
        expected += connection.sql(
            prepend_ctes(
                f"SELECT {chart_id}, plan_key, label_key, account_id, row_no FROM chart"
            )
        ).fetchall()
    assert sorted(
        tuple(row.values()) for row in results["chart_load"].result().to_pylist()
    ) == sorted(expected)
