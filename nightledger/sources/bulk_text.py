"""Tab-separated bulk-load text: one line per row, no header, no quotes, backslash escapes.

Database bulk loaders accept this format, so it is used to transfer tables to and from a database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nightledger.functions.times import format_timestamp_micros
from nightledger.schemas import TIMESTAMP, STRING, Table
from nightledger.sources.files import escape_glob

_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_NULL_MARKER = r"\N"
_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_TASK = 2**33


def write_bulk_text(df: DataFrame, table: Table, path: str) -> None:
    """Write the table's columns as UTF-8 text files to a new folder."""
    line = F.concat_ws(
        "\t",
        *(_encode(F.col(name), data_type) for name, data_type in table.types.items()),
    )
    # Readers strip a leading U+FEFF as a byte order mark, so prepend a real BOM if a file's data starts with one.
    is_first_line = F.monotonically_increasing_id() % _IDS_PER_TASK == 0
    bom = F.when(
        is_first_line & F.col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df = df.select(line.alias("line")).select(F.concat(bom, "line"))
    lines_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def read_bulk_text(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read each ``line_text`` and parse the table's columns by position. A wrong field count fails the query."""
    lines_df = spark.read.text(escape_glob(path), lineSep="\n").withColumnRenamed(
        "value", "line_text"
    )
    fields = F.split("line_text", "\t")
    error = F.raise_error(
        f"a line of {table.name} does not have {len(table.types)} fields"
    )
    fields_df = lines_df.withColumn(
        "fields", F.when(F.size(fields) == len(table.types), fields).otherwise(error)
    )
    columns = [
        _decode(F.col("fields")[index], data_type).alias(name)
        for index, (name, data_type) in enumerate(table.types.items())
    ]
    return fields_df.select("line_text", *columns)


def _encode(value: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        for char, escaped in {"\\": "\\\\", **_ESCAPES}.items():
            value = F.replace(value, F.lit(char), F.lit(escaped))
    else:
        value = (
            format_timestamp_micros(value)
            if data_type == TIMESTAMP
            else value.cast("string")
        )
    return F.coalesce(value, F.lit(_NULL_MARKER))


def _decode(field: Column, data_type: DataType) -> Column:
    value = F.when(field != _NULL_MARKER, field)
    if data_type != STRING:
        return value.cast(data_type)
    # Split on escaped backslashes first so the second backslash of a pair cannot start an escape sequence.
    return F.array_join(F.transform(F.split(value, r"\\\\"), _unescape), "\\")


def _unescape(piece: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        piece = F.replace(piece, F.lit(escaped), F.lit(char))
    return piece
