"""Read many workbooks into one DataFrame of sheet rows, and write rows back to workbooks.

A workbook is a single compressed stream, so one task must decode it or assemble its chunks. The file format
bounds that work: a sheet has at most 1,048,576 rows.
"""

import hashlib
import io
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, nullcontext
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.errors import StorageError
from wattledger.partitions import spread
from wattledger.sources.folders import Folder, repartition_files
from wattledger.sources.xlsx_reader import DECODER_MEMORY_BYTES, MAX_ROWS, Workbook
from wattledger.sources.xlsx_writer import deflate, header_xml, pack_workbook, rows_xml

# Strings treated as null in an export.
NA_VALUES = frozenset(
    "#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN|None|n/a|nan|null".split(
        "|"
    )
)
MAX_SHEET_LINES = MAX_ROWS - 1
# A small file can expand to a huge sheet by repeating one long string, so rows are emitted in batches of
# about this size and a task buffers at most `HELD_BATCHES` of them.
BATCH_BYTES, HELD_BATCHES = 2 << 20, 32

_SCAN_SCHEMA = pa.schema(
    [
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("fault", pa.string()),
        ("fault_detail", pa.string()),
        ("sheet_names", pa.list_(pa.string())),
    ]
)
_CHUNK_SCHEMA = pa.schema(
    [("piece", pa.binary()), ("piece_lines", pa.int64()), ("piece_total", pa.float64())]
)
_WRITE_RESULT_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("digest", pa.string()),
        ("written", pa.bool_()),
        ("line_count", pa.int64()),
        ("control_total", pa.float64()),
    ]
)


def _build_status_batch(
    fault: str | None, detail: str | None = None, sheet_names: list[str] | None = None
) -> pa.RecordBatch:
    return pa.record_batch(
        [[0], [None], [fault], [detail], [sheet_names]], _SCAN_SCHEMA
    )


def _iter_row_batches(
    workbook: Workbook, sheet: str, missing: Collection[str], last_row: int
) -> Iterator[pa.RecordBatch]:
    """Read the entire sheet and yield its rows up to `last_row` in batches of bounded size."""
    rows, buffered_bytes, previous_row_no = [], 0, 0
    for data_row_no, cells in workbook.rows(sheet, missing):
        text_length = sum(map(len, filter(None, cells)))
        for row_no in range(previous_row_no + 1, min(data_row_no, last_row) + 1):
            rows.append(
                {"row_no": row_no, "cells": cells if row_no == data_row_no else []}
            )
            buffered_bytes += 64 + (text_length + 8 * len(cells)) * (
                row_no == data_row_no
            )
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                rows, buffered_bytes = [], 0
        previous_row_no = data_row_no
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def decode_sheet(
    content: bytes | BinaryIO | None,
    sheet: str | None,
    missing: Collection[str],
    last_row: int = MAX_ROWS,
    memory_limit: int = DECODER_MEMORY_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Return a file's status batch, followed by its row batches if decoding succeeds.

    Corruption may only be detected at the end of a sheet, so a sheet too large to buffer is read twice:
    once to validate it and once to emit its rows.
    """
    if content is None:
        return iter(
            [
                _build_status_batch(
                    "no_file", "The file is no longer there, or is no regular file."
                )
            ]
        )
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    if not file.seek(0, io.SEEK_END):
        return iter([_build_status_batch("empty_file", "The file is empty.")])
    try:
        workbook = Workbook(file, memory_limit)
        names = workbook.sheet_names
        if (sheet := names[0] if sheet is None else sheet) not in names:
            return iter(
                [
                    _build_status_batch(
                        "no_sheet",
                        f"No sheet is named {sheet!r}; found {names}.",
                        names,
                    )
                ]
            )
        batches = _iter_row_batches(workbook, sheet, missing, last_row)
        row_batches = list(islice(batches, HELD_BATCHES))
        if sum(1 for _ in batches):
            row_batches = _iter_row_batches(workbook, sheet, missing, last_row)
        return chain([_build_status_batch(None, sheet_names=names)], row_batches)
    except StorageError:
        raise
    except MemoryError as error:
        return iter(
            [
                _build_status_batch(
                    "unreadable",
                    f"The file exhausts its decoder: {str(error) or 'no memory is left'}.",
                )
            ]
        )
    except Exception as error:
        # Corrupt archives and XML raise too many exception types to list, and none of them should fail the job.
        return iter(
            [
                _build_status_batch(
                    "unreadable", f"Not a readable .xlsx workbook: {error!r}."
                )
            ]
        )


def scan_sheets(
    files: DataFrame,
    sheet: Column | str | None,
    folder: Folder | None = None,
    missing: Collection[str] = NA_VALUES,
    last_row: int = MAX_ROWS,
    memory_limit: int = DECODER_MEMORY_BYTES,
) -> DataFrame:
    """Decode one sheet from every file. `sheet` is a name, a column of per-file names, or None for the first sheet.

    `files` has a `source_id` and either `content`, which is decoded without a shuffle, or a `path` within `folder`.
    Each file produces a status row 0 and then its sheet rows; `get_file_statuses` and `get_sheet_grid` separate them.
    Set `last_row` to return only the header; the remaining rows are still checked for corruption.
    Files and sheets may be of any size, but are unreadable if a single tag or row needs more than `memory_limit`.
    """
    files, source_column = (
        (repartition_files(files), "path") if folder else (files, "content")
    )
    inputs = files.select(
        "source_id", source_column, lit(sheet).cast("string").alias("sheet")
    )

    def open_source(
        source: bytes | str,
    ) -> AbstractContextManager[bytes | BinaryIO | None]:
        try:
            return folder.open(source) if folder else nullcontext(source)
        except (FileNotFoundError, NotADirectoryError):
            return nullcontext()

    def decode_source(
        source: bytes | str, sheet_name: str | None
    ) -> Iterator[pa.RecordBatch]:
        with open_source(source) as content:
            yield from decode_sheet(
                content, sheet_name, missing, last_row, memory_limit
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for source_id, source, sheet_name in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            for row_batch in decode_source(source.as_py(), sheet_name.as_py()):
                buffer.append(
                    row_batch.append_column(
                        "source_id", pa.repeat(source_id, len(row_batch))
                    )
                )
                buffered_bytes += buffer[-1].get_total_buffer_size()
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return inputs.mapInArrow(
        scan_partition,
        from_arrow_schema(_SCAN_SCHEMA).add(
            "source_id", inputs.schema["source_id"].dataType
        ),
    )


def get_file_statuses(scan_results: DataFrame, header_row: int) -> DataFrame:
    """Return each file's `sheet_names`, header `cells` and any `fault`: no_file, empty_file, unreadable or no_sheet."""
    columns = ("fault", "fault_detail", "sheet_names", "cells")
    return (
        scan_results.where(col("row_no").isin(0, header_row))
        .groupBy("source_id")
        .agg(*(F.max(name).alias(name) for name in columns))
    )


def get_sheet_grid(scan_results: DataFrame) -> DataFrame:
    """Return the sheet rows, from row 1 to the last non-empty row."""
    return scan_results.where(col("row_no") > 0).select("source_id", "row_no", "cells")


def _compress_chunks(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Render each run of consecutive lines as one compressed sheet chunk (`piece`), without a shuffle."""
    schema = lines.select("source_id", "line_pos", "line_count").schema
    schema = StructType([*schema, *from_arrow_schema(_CHUNK_SCHEMA)])

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, cells = (
                batch["line_pos"].to_numpy(),
                batch.select(columns).columns,
            )
            source_indices = batch["source_id"].dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(
                np.r_[True, (np.diff(source_indices) != 0) | (np.diff(positions) != 1)]
            )
            lengths = np.diff(starts, append=len(batch))
            xml_rows = rows_xml(cells, pa.array(positions + 1)).to_pylist()
            chunks = [
                deflate(b"".join(xml_rows[start : start + length]))
                for start, length in zip(starts, lengths)
            ]
            float_columns = (
                column.fill_null(0).to_numpy()
                for column in cells
                if pa.types.is_floating(column.type)
            )
            totals = np.add.reduceat(sum(float_columns, np.zeros(len(batch))), starts)
            first_lines = batch.drop_columns(columns).take(starts)
            yield pa.record_batch(
                [*first_lines.columns, chunks, lengths, totals], names=schema.names
            )

    return lines.select("source_id", "line_pos", "line_count", *columns).mapInArrow(
        compress_partition, schema
    )


def write_sheets(
    lines: DataFrame,
    targets: DataFrame,
    headers: dict[str, str],
    store: Callable[[str, bytes], None],
    max_lines: int = MAX_SHEET_LINES,
) -> DataFrame:
    """Lazily write one workbook per row of `targets` (`source_id`, `path`) by calling `store` on the executors.

    `lines` has a `source_id`, a 1-based `line_pos`, the export's `line_count` and the columns that
    `headers` maps to header labels. A target with no lines gets only the header. Only compressed chunks
    are shuffled, never the lines themselves, so many tasks can render a long sheet in parallel.

    The result has one row per target with its `written` flag, `digest`, `line_count`, `header` and
    the `control_total` of its numeric cells. An export that exceeds `max_lines` is rejected, and only
    its first line is kept through the shuffle, to report its line count.
    """
    filtered_lines = lines.where(
        (col("line_count") <= max_lines) | (col("line_pos") == 1)
    )
    parts = _compress_chunks(filtered_lines, list(headers)).unionByName(
        targets.select("source_id", "path"), allowMissingColumns=True
    )
    header = list(headers.values())
    header_chunk = deflate(header_xml(header))

    def write_workbook(target: dict, *chunks: dict) -> dict:
        if chunks and chunks[0]["line_count"] > max_lines:
            return {"written": False, "line_count": chunks[0]["line_count"]}
        content = pack_workbook([header_chunk, *(chunk["piece"] for chunk in chunks)])
        store(target["path"], content)
        return {
            "path": target["path"],
            "digest": hashlib.sha256(content).hexdigest(),
            "written": True,
            "line_count": sum(chunk["piece_lines"] for chunk in chunks),
            "control_total": sum(chunk["piece_total"] for chunk in chunks),
        }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for source_id, (first_row, *chunks) in groupby(
            rows, key=itemgetter("source_id")
        ):
            if first_row["path"] is not None:
                yield pa.RecordBatch.from_pylist(
                    [{"source_id": source_id, **write_workbook(first_row, *chunks)}],
                    arrow_schema,
                )

    schema = from_arrow_schema(_WRITE_RESULT_SCHEMA).add(
        "source_id", parts.schema["source_id"].dataType
    )
    arrow_schema = to_arrow_schema(schema)
    sorted_parts = spread(parts, "source_id").sortWithinPartitions(
        "source_id", asc_nulls_first("line_pos")
    )
    return sorted_parts.mapInArrow(write_partition, schema).withColumn(
        "header", when(col("written"), lit(header))
    )
