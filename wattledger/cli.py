"""Command-line interface. Run `python -m wattledger --help` for usage."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wattledger.catalog import find_queries
from wattledger.errors import UnusableInputError
from wattledger.jobs import (
    audit,
    corrections,
    recovery,
    repairs,
    salvage,
    table_import,
    uploads,
    workbook_import,
)
from wattledger.jobs.charts import load_account_book
from wattledger.rules import DEFAULT_RULES, ImportRules
from wattledger.session import build_session
from wattledger.streaming.inbox import watch_inbox


def _read_rules(path: str) -> ImportRules:
    try:
        return ImportRules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _import_workbooks(spark: SparkSession, **options) -> None:
    for export in workbook_import.import_workbooks(spark, **options).toLocalIterator():
        if export.status == "ok":
            print(
                f"{export.source_id} -> {export.output_path.removeprefix('file:')} ({export.line_count} lines)"
            )
        else:
            print(f"{export.source_id} rejected ({export.status}): {export.detail}")


def _import_rows(spark: SparkSession, **options) -> None:
    print(
        f"{table_import.import_rows(spark, **options).count()} lines stored in {options['output']}/lines"
    )


def _import_grids(spark: SparkSession, **options) -> None:
    print(
        f"{table_import.import_grids(spark, **options).count()} lines stored in {options['output']}/lines"
    )


def _watch(spark: SparkSession, **options) -> None:
    watch_inbox(spark, **options).awaitTermination()


def _validate(spark: SparkSession, **options) -> None:
    uploads.quarantine_uploads(spark, **options).groupBy("status").count().orderBy(
        "status"
    ).show()


def _salvage(spark: SparkSession, **options) -> None:
    group_cols = ["rejected_as", "salvaged"]
    salvage.salvage_uploads(spark, **options).groupBy(*group_cols).count().orderBy(
        *group_cols
    ).show()


def _rebuild_ledger(spark: SparkSession, source: str, output: str) -> None:
    print(
        f"{recovery.rebuild_ledger(spark, source, output).count()} entries stored in {output}/ledger"
    )


def _audit(spark: SparkSession, output: str) -> int:
    failure_count = 0
    for workbook in (
        audit.audit_workbooks(spark, output)
        .filter("state != 'intact'")
        .orderBy("path")
        .toLocalIterator()
    ):
        print(f"{workbook.path} is {workbook.state}")
        failure_count += 1
    return min(failure_count, 1)


def _repair(spark: SparkSession, source: str, output: str, rules: ImportRules) -> None:
    repaired_df = repairs.store_repaired_contracts(
        table_import.read_export_rows(spark, source), output, rules
    )
    repaired_df.groupBy("filled_fields").count().orderBy("filled_fields").show(
        truncate=False
    )


def _send_corrections(
    spark: SparkSession, source: str, log: str, output: str, **chart
) -> None:
    rows_df = table_import.read_export_rows(spark, source)
    account_book = load_account_book(spark, **chart)
    corrections_df = corrections.write_correction_sheets(
        rows_df, spark.read.parquet(log), account_book, output
    )
    for path, count in (
        corrections_df.groupBy("path").count().orderBy("path").toLocalIterator()
    ):
        print(f"{output}/{path} ({count} contracts)")


def _query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    result_df = find_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Turn CRM exports into sales-order lines."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_job(
        name: str,
        handler: Callable,
        summary: str,
        source: str,
        needs_chart: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("source", help=source)
        subparser.add_argument(
            "--rules",
            type=_read_rules,
            default=DEFAULT_RULES,
            help="JSON file of changed settings",
        )
        if needs_chart:
            subparser.add_argument(
                "--chart", required=True, help="chart of accounts, as .xlsx or Parquet"
            )
            subparser.add_argument(
                "--aliases", help="plan, alias and target, as .csv or Parquet"
            )
        return subparser

    import_cmd = add_job(
        "import",
        _import_workbooks,
        "Write an import workbook per export.",
        "workbook or folder",
    )
    import_cmd.add_argument(
        "--output", help="output folder (default: beside each input)"
    )
    import_cmd.add_argument("--sheet", help=f"default: {DEFAULT_RULES.working_sheet}")

    watch_cmd = add_job(
        "watch", _watch, "Import each upload as it lands.", "folder to watch"
    )
    watch_cmd.add_argument(
        "--every",
        help="polling interval, such as '30 seconds' (default: catch up and stop)",
    )
    watch_cmd.add_argument(
        "--resends",
        action="store_true",
        help="import a file again whenever it is replaced",
    )
    validate_cmd = add_job(
        "validate",
        _validate,
        "Quarantine uploads that cannot be imported.",
        "folder",
        needs_chart=False,
    )
    for subparser in (watch_cmd, validate_cmd):
        subparser.add_argument("--sheet", help=f"default: {DEFAULT_RULES.upload_sheet}")

    salvage_cmd = add_job(
        "salvage",
        _salvage,
        "Recover the contracts of rejected uploads.",
        "folder",
        needs_chart=False,
    )
    rows_cmd = add_job(
        "import-rows",
        _import_rows,
        "Import a table of export rows.",
        "Parquet table with named columns",
    )
    grids_cmd = add_job(
        "import-grids",
        _import_grids,
        "Import a table of raw sheet rows.",
        "Parquet table with cell arrays",
    )
    repair_cmd = add_job(
        "repair",
        _repair,
        "Fill the gaps in contracts.",
        "Parquet table of export rows",
        needs_chart=False,
    )
    corrections_cmd = add_job(
        "corrections",
        _send_corrections,
        "Write each agency its faults.",
        "Parquet table of export rows",
    )
    corrections_cmd.add_argument(
        "--log",
        required=True,
        help="Parquet table of deliveries, which names the agencies",
    )

    summary = "Rebuild a ledger from finished import workbooks."
    ledger_cmd = subparsers.add_parser("ledger", help=summary, description=summary)
    ledger_cmd.set_defaults(run=_rebuild_ledger)
    ledger_cmd.add_argument("source", help="workbook or folder")
    for subparser in (
        watch_cmd,
        validate_cmd,
        salvage_cmd,
        rows_cmd,
        grids_cmd,
        repair_cmd,
        corrections_cmd,
        ledger_cmd,
    ):
        subparser.add_argument("--output", required=True, help="output folder")

    summary = "Name the import workbooks that are edited, missing or unrecorded, and fail if there are any."
    audit_cmd = subparsers.add_parser("audit", help=summary, description=summary)
    audit_cmd.set_defaults(run=_audit)
    audit_cmd.add_argument("output", help="output folder of 'import' or 'watch'")

    queries = find_queries()
    query_cmd = subparsers.add_parser(
        "query",
        help="Run a query on a folder of input tables.",
        epilog="queries:\n"
        + "\n".join(f"  {name:28}{func.__doc__}" for name, func in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_cmd.set_defaults(run=_query)
    query_cmd.add_argument("name", choices=queries, metavar="name")
    query_cmd.add_argument("data_dir", help="folder of <table>.parquet")
    query_cmd.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show its first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected subcommand and return its exit code."""
    options = vars(build_parser().parse_args(argv))
    try:
        return (
            options.pop("run")(
                SparkSession.getActiveSession() or build_session(), **options
            )
            or 0
        )
    except (UnusableInputError, AnalysisException) as error:
        print(f"wattledger: {error}", file=sys.stderr)
        return 1
