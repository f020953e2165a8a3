"""The broker's input tables, stored as `<name>.parquet` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.layout import FIELDS

_EXPORT_ROWS_SCHEMA = "source_id bigint, row_no bigint, " + ", ".join(
    f"{field} string" for field in FIELDS
)
SCHEMAS = {
    "contract_rows": _EXPORT_ROWS_SCHEMA,
    "manual_rows": _EXPORT_ROWS_SCHEMA,
    "sheet_rows": "source_id bigint, row_no bigint, cells array<string>",
    "export_files": "source_id bigint, file_name string, received_at timestamp_ntz, content binary",
    "export_log": (
        "source_id bigint, file_path string, agency string, exported_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "chart_accounts": "row_no bigint, plan string, label string, account_id string",
    "chart_files": "chart_id bigint, file_name string, content binary",
    "chart_edits": (
        "edit_id bigint, edited_at timestamp_ntz, plan string, label string, account_id string, removed boolean"
    ),
    "label_aliases": "plan string, alias string, target string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
