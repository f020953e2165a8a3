"""Tests for the workbook jobs and their CLI, using small folders. The corrupt uploads are synthetic."""

import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests import samples
from tests.comparing import to_sorted_tuples
from tests.samples import FOOTER, EXAMPLE_EXPORT, sheet, expected_example_lines
from tests.spreadsheets import (
    list_current_files,
    write_files,
    padded,
    rows_xml,
    workbook,
    read_written_rows,
)
from wattledger.cli import main
from wattledger.errors import MissingColumnsError, UnusableInputError
from wattledger.jobs import audit, queries, salvage, uploads, workbook_import
from wattledger.jobs.charts import read_chart_workbook
from wattledger.layout import FIELDS, IMPORT_COLUMNS, IMPORT_HEADERS
from wattledger.operators.contracts import number_contracts
from wattledger.sources import outbox as delivering
from wattledger.sources.folders import Folder
from wattledger.sources.outbox import Outbox
from wattledger.sources.stored import AppendOnlyTable
from wattledger.streaming.inbox import Inbox, get_report_table, watch_inbox

HEADER = list(IMPORT_HEADERS.values())


def make_upload(
    rows: list[dict], sheet_name: str = "Import ERP", fields=FIELDS
) -> bytes:
    return workbook({sheet_name: rows_xml(sheet(rows, fields))})


@pytest.fixture
def chart(tmp_path) -> str:
    cells = [
        [" ID ", "Plan", "Note", "Compte analytique", "ID"],
        *([id_, plan, None, label, "x"] for _, plan, label, id_ in samples.CHART),
    ]
    return f"{write_files(tmp_path, {'chart.xlsx': workbook({'Comptes': rows_xml(cells), 'Archives': ''})})}/chart.xlsx"


@pytest.fixture
def aliases(tmp_path) -> str:
    csv_text = "\n".join(map(",".join, [("plan", "alias", "target"), *samples.ALIASES]))
    return f"{write_files(tmp_path, {'aliases.csv': csv_text.encode()})}/aliases.csv"


def test_import_processes_folder_and_replaces_stale_output(
    spark, tmp_path, chart, aliases
):
    files = {
        "nord/Contrats.xlsx": make_upload(EXAMPLE_EXPORT),
        "nord/Contrats.XLSX": make_upload(FOOTER),
        "sud é/Contrats.xlsx": make_upload(EXAMPLE_EXPORT),
        "vide.xlsx": b"",
        "sans type.xlsx": make_upload(EXAMPLE_EXPORT, fields=FIELDS[:4]),
    }
    inbox = write_files(tmp_path / "in", files)
    outbox = tmp_path / "in" / "out"
    expected_paths = [
        f"{path}.import/Contrats_transforme.xlsx"
        for path in sorted(files)
        if "Contrats" in path
    ]
    write_files(outbox, {expected_paths[1]: b"left by an earlier run"})

    report_df = workbook_import.import_workbooks(
        spark, inbox, chart, str(outbox), "Import ERP", aliases
    )

    assert list_current_files(outbox) == expected_paths
    assert [
        path.read_bytes() for path in outbox.glob(f"_superseded/*/{expected_paths[1]}")
    ] == [b"left by an earlier run"]
    assert read_written_rows(outbox / expected_paths[0]) == [HEADER]
    assert to_sorted_tuples(
        report_df, "source_id", "status", "bad_fields", "line_count", "price_total"
    ) == [
        ("nord/Contrats.XLSX", "ok", "", 0, 0.0),
        ("nord/Contrats.xlsx", "ok", "", 12, 1319.5),
        ("sans type.xlsx", "missing_columns", "deal_type,introducer", None, None),
        ("sud é/Contrats.xlsx", "ok", "", 12, 1319.5),
        ("vide.xlsx", "empty_file", "", None, None),
    ]
    example_report_df = report_df.filter(col("source_id") == "nord/Contrats.xlsx")
    lines_df = workbook_import.read_import_workbooks(
        example_report_df, Folder.at(spark, outbox)
    )
    assert [
        line[1:] for line in to_sorted_tuples(lines_df, "line_pos", *IMPORT_COLUMNS)
    ] == expected_example_lines()
    write_files(outbox, {expected_paths[1]: b"damaged since"})
    with pytest.raises(PySparkException, match="cannot be read back"):
        workbook_import.read_import_workbooks(
            example_report_df, Folder.at(spark, outbox)
        ).count()


def reported_output_paths(spark, outbox: Path) -> list[str]:
    paths = to_sorted_tuples(
        spark.read.parquet(f"{outbox}/_report/uploads").select("output_path").dropna()
    )
    return [path.removeprefix(f"file:{outbox}/") for (path,) in paths]


@pytest.mark.parametrize("output", ["out", "in"])
def test_output_workbooks_match_report_after_rerun(spark, tmp_path, chart, output):
    inbox, outbox = tmp_path / "in", tmp_path / output

    def run_import() -> list[str]:
        workbook_import.import_workbooks(
            spark, str(inbox), chart, str(outbox), "Import ERP"
        )
        return [
            path
            for path in list_current_files(outbox)
            if path.endswith("_transforme.xlsx")
        ]

    write_files(
        inbox,
        dict.fromkeys(
            ["broken.xlsx", "changed.xlsx", "same.xlsx", "withdrawn.xlsx"],
            make_upload(EXAMPLE_EXPORT),
        ),
    )
    _, changed_path, unchanged_path, _ = run_import()
    write_files(inbox, {"broken.xlsx": b"a;b", "changed.xlsx": make_upload(FOOTER)})
    (inbox / "withdrawn.xlsx").rename(tmp_path / "withdrawn.xlsx")

    assert (
        run_import()
        == reported_output_paths(spark, outbox)
        == [changed_path, unchanged_path]
    )
    assert read_written_rows(outbox / changed_path) == [HEADER]
    superseded_names = sorted(
        path.name for path in (outbox / "_superseded").rglob("*.xlsx") if path.is_file()
    )
    assert superseded_names == [
        f"{stem}_transforme.xlsx" for stem in ("broken", "changed", "withdrawn")
    ]


def test_single_workbook_import_preserves_other_outputs(spark, tmp_path, chart):
    def run_import(source: str, output: str) -> list[tuple]:
        source = f"{tmp_path}/{source}"
        output = f"{tmp_path}/out/{output}"
        return to_sorted_tuples(
            workbook_import.import_workbooks(
                spark, source, chart, output, "Import ERP"
            ),
            "status",
        )

    write_files(
        tmp_path,
        {"nord/a.xlsx": make_upload(EXAMPLE_EXPORT), "sud/a.xlsx": make_upload(FOOTER)},
    )
    assert (
        run_import("nord/a.xlsx", "nord.xlsx")
        == run_import("sud/a.xlsx", "sud.xlsx")
        == [("ok",)]
    )
    write_files(tmp_path, {"sud/a.xlsx": b""})
    assert run_import("sud/a.xlsx", "sud.xlsx") == [("empty_file",)]
    assert (
        list_current_files(tmp_path / "out")
        == reported_output_paths(spark, tmp_path / "out")
        == ["nord.xlsx"]
    )


def test_failed_staging_changes_no_workbook_and_interrupted_commit_recovers_on_next_run(
    spark, tmp_path, monkeypatch
):
    def deliver(names: str, cell_expr: str) -> dict[str, str]:
        targets_df = spark.createDataFrame(
            zip(names, names), "source_id string, path string"
        )
        lines_df = targets_df.selectExpr(
            "source_id", "1L AS line_pos", "1 AS line_count", f"{cell_expr} AS n"
        )
        Outbox(Folder.at(spark, tmp_path)).deliver(lines_df, targets_df, {"n": "N"})
        return read_current_values()

    def read_current_values() -> dict[str, str]:
        return {
            path: read_written_rows(tmp_path / path)[1][0]
            for path in list_current_files(tmp_path)
        }

    def inject_failure(failing_path: str, step):
        def wrapper(delivery, path: str, content) -> None:
            step(delivery, path, content)
            assert path != failing_path, "stopped by the test"

        return wrapper

    assert deliver("abcd", "'first'") == dict.fromkeys("abcd", "first")
    write_files(
        tmp_path, {"d": workbook({"Sheet1": rows_xml([["N"], ["edited by hand"]])})}
    )
    values_before = read_current_values()
    for step in ("draft", "place"):
        with monkeypatch.context() as patch, pytest.raises(
            PySparkException, match="stopped by the test"
        ):
            patch.setattr(
                delivering._DeliveryTasks,
                step,
                inject_failure("e", getattr(delivering._DeliveryTasks, step)),
            )
            deliver("e", "'second'")
        assert read_current_values() == (
            values_before if step == "draft" else {"d": "edited by hand", "e": "second"}
        )
    assert deliver("af", "'third'") == {
        "a": "third",
        "d": "edited by hand",
        "f": "third",
    }


def test_audit_reports_edited_missing_and_unrecorded_workbooks(spark, tmp_path, capsys):
    with pytest.raises(UnusableInputError, match="No import"):
        audit.audit_workbooks(spark, str(tmp_path))
    targets_df = spark.createDataFrame(
        [(n, f"{n}_transforme.xlsx") for n in "abc"], "source_id string, path string"
    )
    lines_df = targets_df.selectExpr(
        "source_id", "1L AS line_pos", "1 AS line_count", "path AS n"
    )
    Outbox(Folder.at(spark, tmp_path)).deliver(lines_df, targets_df, {"n": "N"})
    assert main(["audit", str(tmp_path)]) == 0

    write_files(
        tmp_path, {"b_transforme.xlsx": b"edited by hand", "an export.xlsx": b""}
    )
    (tmp_path / "c_transforme.xlsx").rename(tmp_path / "d_transforme.xlsx")
    assert main(["audit", str(tmp_path)]) == 1
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/_report/audit")) == [
        ("a_transforme.xlsx", "intact", "a"),
        ("b_transforme.xlsx", "edited", "b"),
        ("c_transforme.xlsx", "missing", "c"),
        ("d_transforme.xlsx", "unrecorded", None),
    ]


def test_import_handles_hidden_and_long_file_names(spark, tmp_path, chart):
    names = sorted(
        ["a.xlsx", "_mars.xlsx", "_nord/b.xlsx", ".c.xlsx", "x" * 250 + ".xlsx"]
    )
    inbox = write_files(
        tmp_path / "in", dict.fromkeys(names, make_upload(EXAMPLE_EXPORT))
    )
    report_df = workbook_import.import_workbooks(
        spark, inbox, chart, f"{tmp_path}/out", "Import ERP"
    )
    assert to_sorted_tuples(report_df, "source_id", "line_count") == [
        (name, 12) for name in names
    ]
    assert all(
        len(read_written_rows(Path(row.output_path.removeprefix("file:")))) == 13
        for row in report_df.collect()
    )


def test_archived_upload_is_written_under_reported_output_name(spark, tmp_path, chart):
    archive_rows = [(7, "Contrats d'avril.xlsx", None, make_upload(EXAMPLE_EXPORT))]
    tables = {
        "export_files": archive_rows,
        "chart_files": [(1, "plan.xlsx", Path(chart).read_bytes())],
    }
    lines_df = queries.order_import_workbooks(
        spark, samples.write_tables(tmp_path, tables)
    )
    assert (
        to_sorted_tuples(lines_df, "source_id", "output_name")
        == [(7, "Contrats d'avril_transforme.xlsx")] * 12
    )
    assert list(
        Path(spark.conf.get("spark.checkpoint.dir")).rglob(
            "Contrats d'avril_transforme.xlsx"
        )
    )


def test_cli_import_defaults_to_working_copy_sheet_and_input_folder(
    spark, tmp_path, chart, capsys
):
    working_copy = make_upload(EXAMPLE_EXPORT, "Copie de Import ERP")
    files = {
        "a.v2.xlsx": working_copy,
        "b.xlsx": working_copy,
        "b.xlsm": working_copy,
        "c.xlsx": make_upload(FOOTER),
    }
    previous_output = workbook({"Sheet1": rows_xml([HEADER])})
    inbox = write_files(
        tmp_path / "in", files | {"a.v2_transforme.xlsx": previous_output}
    )

    assert main(["import", inbox, "--chart", chart]) == 0

    assert sorted(capsys.readouterr().out.splitlines()) == [
        f"a.v2.xlsx -> {inbox}/a.v2_transforme.xlsx (12 lines)",
        f"b.xlsm -> {inbox}/b.xlsm.import/b_transforme.xlsx (12 lines)",
        f"b.xlsx -> {inbox}/b.xlsx.import/b_transforme.xlsx (12 lines)",
        "c.xlsx rejected (no_sheet): No sheet is named 'Copie de Import ERP'; found ['Import ERP'].",
    ]
    assert len(read_written_rows(tmp_path / "in/a.v2_transforme.xlsx")) == 13


def test_export_named_like_output_is_imported_and_not_overwritten(
    spark, tmp_path, chart
):
    files = {
        "a.xlsx": make_upload(EXAMPLE_EXPORT),
        "a_transforme.xlsx": make_upload(EXAMPLE_EXPORT[1:]),
        "b.xlsx": make_upload([]),
    }
    files |= {
        "b_transforme.xlsx": b"notes",
        "b.xlsx.import/b_transforme.xlsx": b"more notes",
    }
    inbox = write_files(tmp_path / "in", files)
    for _ in range(2):
        report_df = workbook_import.import_workbooks(
            spark, inbox, chart, sheet="Import ERP"
        )
        assert to_sorted_tuples(report_df, "source_id", "status", "output_path") == [
            ("a.xlsx", "ok", f"file:{inbox}/a.xlsx.import/a_transforme.xlsx"),
            ("a_transforme.xlsx", "ok", f"file:{inbox}/a_transforme_transforme.xlsx"),
            ("b.xlsx", "name_taken", None),
            ("b.xlsx.import/b_transforme.xlsx", "unreadable", None),
            ("b_transforme.xlsx", "unreadable", None),
        ]
    assert {path: Path(inbox, path).read_bytes() for path in files} == files
    with pytest.raises(UnusableInputError, match="overwrite"):
        workbook_import.import_workbooks(
            spark, f"{inbox}/a.xlsx", chart, f"{inbox}/a.xlsx"
        )


def test_cli_imports_single_workbook_to_named_file_with_custom_rules(
    spark, tmp_path, chart
):
    write_files(
        tmp_path,
        {"a.xlsx": make_upload(EXAMPLE_EXPORT), "rules.json": b'{"footer_rows": 9}'},
    )
    options = [
        "--chart",
        chart,
        "--sheet",
        "Import ERP",
        "--rules",
        f"{tmp_path}/rules.json",
    ]
    assert (
        main(
            [
                "import",
                f"{tmp_path}/a.xlsx",
                "--output",
                f"{tmp_path}/out/orders.xlsx",
                *options,
            ]
        )
        == 0
    )
    assert list_current_files(tmp_path / "out") == ["orders.xlsx"]
    assert len(read_written_rows(tmp_path / "out/orders.xlsx")) == 3


def test_import_reads_inbox_nested_in_output_folder(spark, tmp_path, chart):
    inbox = write_files(tmp_path / "in", {"vide.xlsx": b""})
    assert to_sorted_tuples(
        workbook_import.import_workbooks(spark, inbox, chart, str(tmp_path)), "status"
    ) == [("empty_file",)]
    with pytest.raises(UnusableInputError, match="outside"):
        watch_inbox(spark, inbox, chart, f"{inbox}/out")


def test_import_fails_on_invalid_or_missing_chart(spark, tmp_path, capsys):
    invalid_charts = {
        "narrow.xlsx": workbook({"S": rows_xml([["Plan", "id"]])}),
        "empty.xlsx": b"",
    }
    folder = write_files(
        tmp_path, {"in/a.xlsx": make_upload(EXAMPLE_EXPORT), **invalid_charts}
    )
    with pytest.raises(MissingColumnsError, match="Compte analytique, ID"):
        watch_inbox(spark, f"{folder}/in", f"{folder}/narrow.xlsx", f"{folder}/out")
    with pytest.raises(UnusableInputError, match="empty_file"):
        read_chart_workbook(spark, f"{folder}/empty.xlsx")
    assert main(["import", f"{folder}/in", "--chart", f"{folder}/absent.xlsx"]) == 1
    assert "does not exist" in capsys.readouterr().err
    assert list_current_files(tmp_path) == ["empty.xlsx", "in/a.xlsx", "narrow.xlsx"]


def test_export_over_sheet_row_limit_is_rejected_without_affecting_others(
    spark, tmp_path, book
):
    rows = samples.export(1, EXAMPLE_EXPORT) + samples.export(2, EXAMPLE_EXPORT[1:])
    targets_df = spark.createDataFrame(
        [(1, "1.xlsx"), (2, "2.xlsx"), (3, "3.xlsx")], "source_id long, path string"
    )
    contracts_df = number_contracts(samples.make_input_df(spark, "contract_rows", rows))
    results_df = workbook_import.write_import_workbooks(
        contracts_df, book, targets_df, Outbox(Folder.at(spark, tmp_path)), max_lines=10
    )
    assert to_sorted_tuples(results_df) == [
        (1, "too_large", None, 12, None, None),
        (2, "written", f"file:{tmp_path}/2.xlsx", 10, HEADER, 85.0),
        (3, "written", f"file:{tmp_path}/3.xlsx", 0, HEADER, 0.0),
    ]
    assert list_current_files(tmp_path) == ["2.xlsx", "3.xlsx"]


def test_rejected_uploads_are_copied_to_quarantine(spark, tmp_path):
    files = {
        "ok.xlsx": make_upload([]),
        "a/vide.xlsx": b"",
        "texte.xlsx": b"a;b",
        "court.xlsx": workbook({"Import ERP": ""}),
    }
    assert (
        main(
            [
                "validate",
                write_files(tmp_path / "in", files),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert list_current_files(tmp_path / "out") == [
        "empty_file/a/vide.xlsx",
        "no_header/court.xlsx",
        "unreadable/texte.xlsx",
    ]
    assert (tmp_path / "out/unreadable/texte.xlsx").read_bytes() == b"a;b"
    assert list_current_files(tmp_path / "in") == sorted(files)


def test_rerun_syncs_quarantine_with_report_and_keeps_edited_copies(spark, tmp_path):
    files = {
        "mended.xlsx": b"",
        "worse.xlsx": b"",
        "same.xlsx": b"a;b",
        "gone.xlsx": b"c;d",
        "edited.xlsx": b"e;f",
    }
    inbox = write_files(tmp_path / "in", files)
    quarantine = tmp_path / "in" / "out"
    uploads.quarantine_uploads(spark, inbox, str(quarantine))
    write_files(
        tmp_path / "in",
        {
            "mended.xlsx": make_upload([]),
            "worse.xlsx": b"g;h",
            "edited.xlsx": make_upload([]),
        },
    )
    write_files(quarantine, {"unreadable/edited.xlsx": b"someone is working on this"})
    (tmp_path / "in/gone.xlsx").unlink()

    report_df = uploads.quarantine_uploads(spark, inbox, str(quarantine))
    assert to_sorted_tuples(report_df.filter("status != 'ok'"), "source_id") == [
        ("same.xlsx",),
        ("worse.xlsx",),
    ]
    assert list_current_files(quarantine) == [
        "unreadable/edited.xlsx",
        "unreadable/same.xlsx",
        "unreadable/worse.xlsx",
    ]
    assert [
        path.read_bytes() for path in quarantine.glob("_superseded/*/unreadable/*")
    ] == [b"c;d"]

    write_files(tmp_path / "in", {"worse.xlsx": make_upload([])})
    single_file_report_df = uploads.quarantine_uploads(
        spark, f"{inbox}/worse.xlsx", str(quarantine)
    )
    assert to_sorted_tuples(single_file_report_df, "source_id", "status") == [
        ("worse.xlsx", "ok")
    ]
    assert list_current_files(quarantine) == [
        "unreadable/edited.xlsx",
        "unreadable/same.xlsx",
    ]
    assert sorted(
        pq.read_table(quarantine / "_report/uploads")["status"].to_pylist()
    ) == [*["ok"] * 3, "unreadable"]


def test_quarantine_tolerates_upload_deleted_after_listing(
    spark, tmp_path, monkeypatch
):
    inbox = write_files(tmp_path / "in", {"leaves.xlsx": b"a;b", "stays.xlsx": b""})
    original_list_files = uploads.list_files

    def list_then_delete_upload(*args):
        listing_df = original_list_files(*args)
        (tmp_path / "in/leaves.xlsx").unlink()
        return listing_df

    monkeypatch.setattr(uploads, "list_files", list_then_delete_upload)
    report_df = uploads.quarantine_uploads(spark, inbox, f"{tmp_path}/out")
    assert to_sorted_tuples(report_df, "source_id", "status") == [
        ("leaves.xlsx", "no_file"),
        ("stays.xlsx", "empty_file"),
    ]
    assert list_current_files(tmp_path / "out") == ["empty_file/stays.xlsx"]


def test_named_pipes_and_invalid_symlinks_are_reported_without_blocking_uploads(
    spark, tmp_path
):
    inbox = Path(write_files(tmp_path / "in", {"ok é.xlsx": make_upload([])}))
    os.mkfifo(inbox / "pipe")
    for link, target in {
        "here": ".",
        "linked.xlsx": "ok é.xlsx",
        "nowhere": "absent",
        "self": "self",
    }.items():
        (inbox / link).symlink_to(target)
    statuses = dict(
        to_sorted_tuples(
            uploads.quarantine_uploads(spark, str(inbox), f"{tmp_path}/out"),
            "source_id",
            "status",
        )
    )
    non_file_statuses = dict.fromkeys(["here", "nowhere", "pipe", "self"], "no_file")
    assert statuses == non_file_statuses | {"linked.xlsx": "ok", "ok é.xlsx": "ok"}


def test_quarantine_folder_must_differ_from_inbox(spark, tmp_path):
    inbox = write_files(tmp_path, {"vide.xlsx": b""})
    with pytest.raises(UnusableInputError, match="folder of its own"):
        uploads.quarantine_uploads(spark, inbox, inbox)


def test_upload_exceeding_decoder_limits_is_rejected_without_affecting_others(
    spark, tmp_path
):
    valid_upload = make_upload(EXAMPLE_EXPORT)
    megabyte = b" " * (1 << 20)
    files = {
        "good.xlsx": valid_upload,
        "padded.xlsx": padded(
            valid_upload,
            "xl/workbook.xml",
            "<sheets>",
            [b"<a/>" * 250_000, *[megabyte] * 300],
        ),
        "endless tag.xlsx": padded(
            valid_upload,
            "xl/workbook.xml",
            "<sheets>",
            [b'<a b="', *[megabyte] * 80, b'"/>'],
        ),
        "film.mp4": megabyte * 20,
        "vide.xlsx": b"",
    }
    report_df = uploads.quarantine_uploads(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/out"
    )
    assert to_sorted_tuples(
        report_df.select("source_id", "status", col("detail").contains("exhausts"))
    ) == [
        ("endless tag.xlsx", "unreadable", True),
        ("film.mp4", "unreadable", False),
        ("good.xlsx", "ok", None),
        ("padded.xlsx", "ok", None),
        ("vide.xlsx", "empty_file", False),
    ]
    assert (tmp_path / "out/unreadable/film.mp4").read_bytes() == files["film.mp4"]


def test_salvage_recovers_rejected_uploads_from_first_usable_header(spark, tmp_path):
    header = [
        " ÉNERGIE",
        "type",
        "Gestionnaire",
        "previsionnel  commision",
        "Prévisionnel commision",
    ]
    body = [
        ["Gaz", None, None, "10,5", "99"],
        [],
        ["Gaz", None, None, "n.c."],
        *[["Total"]] * 4,
    ]
    sheets = {
        "Notes": rows_xml([header[:2]]),
        "Feuil 2": rows_xml([["Titre"], header, *body]),
        "3": rows_xml([header]),
    }
    files = {
        "moved.xlsx": workbook(sheets),
        "doubled.xlsx": make_upload([], fields=[*FIELDS, "Client"]),
        "narrow.xlsx": make_upload(EXAMPLE_EXPORT, fields=FIELDS[:4]),
        "ok.xlsx": make_upload(EXAMPLE_EXPORT),
        "texte.xlsx": b"a;b",
        "vide.xlsx": b"",
    }
    inbox = write_files(tmp_path / "in", files)
    output = f"{tmp_path}/out"
    assert main(["salvage", inbox, "--output", output]) == 0
    report_df = salvage.salvage_uploads(spark, inbox, output)

    missing_fields = ",".join(
        sorted(set(FIELDS) - {"product", "deal_type", "introducer", "unit_price"})
    )
    assert to_sorted_tuples(report_df) == [
        ("doubled.xlsx", "duplicate_columns", True, "Import ERP", 16, "", 0, 0.0),
        ("moved.xlsx", "no_sheet", True, "Feuil 2", 2, missing_fields, 2, 10.5),
        ("narrow.xlsx", "missing_columns", False, *[None] * 5),
        ("texte.xlsx", "unreadable", False, *[None] * 5),
        ("vide.xlsx", "empty_file", False, *[None] * 5),
    ]
    contracts_df = spark.read.parquet(f"{output}/contracts")
    assert contracts_df.columns == ["source_id", "row_no", *FIELDS]
    assert to_sorted_tuples(contracts_df, "row_no", "unit_price", "seller") == [
        (3, "10,5", ""),
        (5, "n.c.", ""),
    ]
    assert {
        path: Path(inbox, path).read_bytes() for path in list_current_files(Path(inbox))
    } == files


def test_issues_json_receipt_for_every_upload(spark, tmp_path):
    rows = [
        (1, "a.b.xlsx", make_upload(EXAMPLE_EXPORT)),
        (2, "nom", make_upload([])),
        (3, "c", b""),
        (4, "d", make_upload([], fields=["Type"])),
    ]
    receipts_df = uploads.issue_receipts(
        spark.createDataFrame(rows, "source_id long, file_name string, content binary"),
        str(tmp_path),
    )
    assert to_sorted_tuples(receipts_df) == [
        (1, 200, 12, 13, "a.b_transforme.xlsx", None),
        (2, 200, 0, 13, "nom_transforme.xlsx", None),
        (3, 400, None, None, None, "The file is empty."),
        (4, 500, None, None, None, "No column for: introducer,product."),
    ]
    records = [
        json.loads(line)
        for part in tmp_path.rglob("part-*.json")
        for line in part.read_text().splitlines()
    ]
    assert sorted(record["code"] for record in records) == [200, 200, 400, 500]


def test_inbox_stream_resumes_without_reprocessing_uploads(
    spark, tmp_path, chart, aliases
):
    inbox, outbox = tmp_path / "in", tmp_path / "out"

    def run_stream(**options) -> int:
        """Run the stream to completion and return the number of uploads newly added to its state."""
        query = watch_inbox(
            spark, str(inbox), chart, str(outbox), aliases=aliases, **options
        )
        query.awaitTermination()
        return sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )

    write_files(
        inbox,
        {"1/Relevé [1] 50%.xlsx": make_upload(EXAMPLE_EXPORT), "2/vide.xlsx": b""},
    )
    assert run_stream() == 2
    (first_output_path,) = list_current_files(outbox)
    original_mtime = (outbox / first_output_path).stat().st_mtime_ns

    write_files(
        inbox,
        {
            "3/ancien.xlsx": make_upload(EXAMPLE_EXPORT),
            "4/vide.xlsx": b"",
            "5/texte.xlsx": b"a;b",
        },
    )
    os.utime(inbox / "3/ancien.xlsx", (1e9, 1e9))
    assert run_stream(files_per_batch=2) == 3

    write_files(inbox, {"6/neuf.xlsx": make_upload(FOOTER)})
    run_stream(checkpoint=f"{tmp_path}/new checkpoint")

    assert (outbox / first_output_path).stat().st_mtime_ns == original_mtime
    report_df = spark.read.parquet(f"{outbox}/_report/arrivals")
    assert pq.read_table(outbox / "_report/arrivals").num_rows == 6
    assert to_sorted_tuples(report_df, "source_id", "status", "line_count") == [
        ("1/Relevé [1] 50%.xlsx", "ok", 12),
        ("2/vide.xlsx", "empty_file", None),
        ("3/ancien.xlsx", "ok", 12),
        ("4/vide.xlsx", "empty_file", None),
        ("5/texte.xlsx", "unreadable", None),
        ("6/neuf.xlsx", "ok", 0),
    ]


def test_stream_limits_arrow_batch_size_when_writing_sheets(
    spark, tmp_path, book, monkeypatch
):
    def write_sheets_spy(lines_df, *args):
        # Micro-batches run in a separate SparkSession, and only that session's config applies.
        batch_size_limits.append(lines_df.sparkSession.conf.get(conf_key, None))
        return original_write_sheets(lines_df, *args)

    original_write_sheets = delivering.write_sheets
    batch_size_limits = []
    monkeypatch.setattr(delivering, "write_sheets", write_sheets_spy)
    spark.conf.unset(conf_key := "spark.sql.execution.arrow.maxBytesPerBatch")
    inbox = write_files(tmp_path / "in", {"a.xlsx": make_upload(EXAMPLE_EXPORT)})
    Inbox(spark, inbox, f"{tmp_path}/out", book).watch().awaitTermination()
    assert list_current_files(tmp_path / "out") == ["a.xlsx.import/a_transforme.xlsx"]
    assert batch_size_limits == [str(2 << 20)]


def test_sheet_rendering_task_needs_only_one_python_worker(
    spark, tmp_path, book, monkeypatch
):
    def write_sheets_spy(lines_df, *args):
        plans.append(lines_df._jdf.queryExecution().executedPlan().toString())
        input_files.extend(lines_df.inputFiles())
        return original_write_sheets(lines_df, *args)

    original_write_sheets = delivering.write_sheets
    plans = []
    input_files = []
    monkeypatch.setattr(delivering, "write_sheets", write_sheets_spy)
    inbox = write_files(tmp_path / "in", {"a.xlsx": make_upload(EXAMPLE_EXPORT)})
    Inbox(spark, inbox, f"{tmp_path}/out", book).watch().awaitTermination()
    assert (
        len(read_written_rows(tmp_path / "out/a.xlsx.import/a_transforme.xlsx")) == 13
    )
    assert ["Python" in plan or "Arrow" in plan for plan in plans] == [False]
    assert input_files and not any(
        os.path.exists(uri.removeprefix("file:")) for uri in input_files
    )


def test_polling_stream_processes_empty_and_hidden_files_arriving_individually(
    spark, tmp_path, chart
):
    (inbox := tmp_path / "in").mkdir()
    report_table = get_report_table(spark, Folder.at(spark, tmp_path / "out"))
    files = {
        ".c.xlsx": make_upload(EXAMPLE_EXPORT),
        "_nord/_b.xlsx": make_upload(EXAMPLE_EXPORT),
        "vide.xlsx": b"",
    }
    query = watch_inbox(spark, str(inbox), chart, f"{tmp_path}/out", every="1 second")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_scratch_paths = set(checkpoint_dir.glob("*/*"))
    try:
        for batch_no, (path, content) in enumerate(files.items()):
            Folder.at(spark, tmp_path).write(f"in/{path}", content)
            deadline = time.monotonic() + 120
            while not report_table.has_batch(batch_no):
                assert not query.awaitTermination(0.2) and time.monotonic() < deadline
        query.processAllAvailable()
        assert not query.awaitTermination(3)
    finally:
        query.stop()
    assert to_sorted_tuples(report_table.read(), "source_id", "line_count") == list(
        zip(files, [12, 12, None])
    )
    # Micro-batches clean up their scratch files, and idle polls do not trigger new batches.
    assert set(checkpoint_dir.glob("*/*")) == initial_scratch_paths
    assert (
        report_table.next_batch_no() == 3
        and len(list(tmp_path.glob("out/_checkpoint/commits/[0-9]*"))) <= 4
    )


def test_stream_interrupted_after_report_append_processes_only_new_uploads(
    spark, tmp_path, chart, monkeypatch
):
    def append_then_interrupt(*args) -> None:
        original_append(*args)
        raise InterruptedError("stopped by the test")

    inbox = write_files(tmp_path / "in", {"a.xlsx": make_upload(EXAMPLE_EXPORT)})
    original_append = AppendOnlyTable.append
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped by the test"
    ):
        patch.setattr(AppendOnlyTable, "append", append_then_interrupt)
        watch_inbox(spark, inbox, chart, f"{tmp_path}/out").awaitTermination()
    watch_inbox(
        spark, write_files(tmp_path / "in", {"b.xlsx": b""}), chart, f"{tmp_path}/out"
    ).awaitTermination()
    report_df = spark.read.parquet(f"{tmp_path}/out/_report/arrivals")
    assert to_sorted_tuples(report_df, "source_id", "status", "batch_no") == [
        ("a.xlsx", "ok", 0),
        ("b.xlsx", "empty_file", 1),
    ]


def test_resent_upload_replaces_or_removes_workbook_across_restart(
    spark, tmp_path, chart, monkeypatch
):
    def interrupt_before_report_append(table: AppendOnlyTable, *args) -> None:
        if table.folder.uri.endswith("/arrivals"):
            raise InterruptedError("stopped by the test")
        original_append(table, *args)

    names = ["broken.xlsx", "changed.xlsx", "same.xlsx"]
    outbox = tmp_path / "out"
    original_append = AppendOnlyTable.append
    inbox = write_files(
        tmp_path / "in", dict.fromkeys(names, make_upload(EXAMPLE_EXPORT))
    )
    watch_inbox(spark, inbox, chart, str(outbox)).awaitTermination()
    _, changed_path, unchanged_path = list_current_files(outbox)
    original_mtime = (outbox / unchanged_path).stat().st_mtime_ns

    write_files(
        tmp_path / "in", {"broken.xlsx": b"a;b", "changed.xlsx": make_upload(FOOTER)}
    )
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped by the test"
    ):
        patch.setattr(AppendOnlyTable, "append", interrupt_before_report_append)
        watch_inbox(spark, inbox, chart, str(outbox), resends=True).awaitTermination()
    assert (
        main(["watch", inbox, "--chart", chart, "--output", str(outbox), "--resends"])
        == 0
    )

    assert (
        list_current_files(outbox) == [changed_path, unchanged_path]
        and (outbox / unchanged_path).stat().st_mtime_ns == original_mtime
    )
    assert read_written_rows(outbox / changed_path) == [HEADER]
    superseded_names = sorted(
        path.name for path in (outbox / "_superseded").rglob("*.xlsx") if path.is_file()
    )
    assert superseded_names == ["broken_transforme.xlsx", "changed_transforme.xlsx"]
    assert to_sorted_tuples(
        spark.read.parquet(f"{outbox}/_report/arrivals"),
        "batch_no",
        "source_id",
        "line_count",
    ) == [
        *((0, name, 12) for name in names),
        (1, "broken.xlsx", None),
        (1, "changed.xlsx", 0),
    ]
    audit_states = to_sorted_tuples(
        audit.audit_workbooks(spark, str(outbox)), "path", "state"
    )
    assert audit_states == [(changed_path, "intact"), (unchanged_path, "intact")]
