"""Parse file drops delivered as ``.xlsx`` workbooks.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million
rows, so a large drop consists of many files, which Spark distributes across tasks. Python only
extracts the raw cell text; type casting is done in Spark.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nightledger.functions.times import MICROSECOND, interval_literal, timestamp_literal
from nightledger.functions.values import any_of
from nightledger.schemas import DATE, DELIVERED_FIELDS, TIMESTAMP, STRING
from nightledger.sources import sheet_cells

# Serialize the helper module with the tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sheet_cells)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maps each input field to its column header in the sheet.
SHEET_HEADERS = {
    name: "date" if name == "trans_date" else name for name in DELIVERED_FIELDS
}

_MILLISECONDS_PER_DAY = 86_400_000
_DAYS_TO_YEAR_10000 = 2_958_466
# A numeric cell is a valid key only if it is an integer of up to 15 digits, the most that a sheet preserves.
_INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"


def parse_workbooks(files_df: DataFrame) -> DataFrame:
    """Parse workbooks, given as ``file_name`` and ``content``, into typed rows with a ``row_no``.

    Columns are matched by header, in any order. A cell that cannot be cast to its column's type
    becomes null and flags the row as ``malformed``. Each file also yields one status record with a
    null ``row_no``, whose ``problem`` is set if the file is not a workbook, is truncated or is
    missing a column.
    """
    headers = list(SHEET_HEADERS.values())
    schema = "file_name string, from_1904 boolean, problem string, row_no long"
    schema = ", ".join([schema, *(f"`{header}` string" for header in headers)])
    decode = partial(sheet_cells.decode_workbooks, headers=headers)
    cells_df = files_df.select("file_name", "content").mapInArrow(decode, schema)
    fields = {
        name: _cast_cell(F.col(SHEET_HEADERS[name]), data_type)
        for name, data_type in DELIVERED_FIELDS.items()
    }
    is_malformed = any_of(
        (F.length(SHEET_HEADERS[name]) > 1) & value.isNull()
        for name, value in fields.items()
    )
    typed_columns = [value.alias(name) for name, value in fields.items()]
    return cells_df.select(
        *typed_columns,
        "file_name",
        "row_no",
        is_malformed.eqNullSafe(True).alias("malformed"),
        "problem",
    )


def parse_workbooks_strict(files_df: DataFrame) -> DataFrame:
    """Return the data rows from ``parse_workbooks``. An invalid file fails the job with an error naming it."""
    error_message = F.concat(
        "file_name", F.lit(" is not a readable transaction workbook: "), "problem"
    )
    is_data_row = F.when(F.isnull("problem"), F.isnotnull("row_no")).otherwise(
        F.raise_error(error_message)
    )
    return (
        parse_workbooks(files_df)
        .filter(is_data_row)
        .select(*DELIVERED_FIELDS, "file_name")
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    text, number = (
        F.when(cell.startswith(type_prefix), F.substr(cell, F.lit(2)))
        for type_prefix in (sheet_cells.TEXT_MARK, sheet_cells.NUMBER_MARK)
    )
    if data_type == STRING:
        return F.coalesce(text, F.when(number.rlike(_INTEGER_PATTERN), number))
    if data_type not in (DATE, TIMESTAMP):
        return F.coalesce(text, number).try_cast(data_type)
    # A date cell holds either an ISO string or an Excel serial date (days since the epoch, millisecond precision).
    serial_days = number.try_cast("double")
    epoch = F.when(F.col("from_1904"), timestamp_literal("1904-01-01")).otherwise(
        timestamp_literal("1899-12-30")
    )
    microseconds = F.round(serial_days * _MILLISECONDS_PER_DAY).try_cast("long") * 1000
    serial_timestamp = F.when(
        serial_days.between(0, _DAYS_TO_YEAR_10000 - 1),
        epoch + interval_literal(MICROSECOND) * microseconds,
    )
    return F.coalesce(text.try_cast(TIMESTAMP), serial_timestamp).cast(data_type)
