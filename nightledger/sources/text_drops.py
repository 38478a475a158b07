"""Parse and validate CSV file drops with one record per line.

Spark's CSV reader silently repairs stray quotes, drops extra decimal places and cannot report why
a line is malformed. The sender needs that feedback, so the format is validated here with regular
expressions, all of which run in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nightledger.schemas import (
    LONG,
    DATE,
    DELIVERED_FIELDS,
    DROP_LINES,
    TIMESTAMP,
    MONEY,
    STRING,
    Partitioning,
    Table,
)
from nightledger.sources.scratch import materialize

TEXT_ROWS = Table(
    "text_drop_rows",
    {"file_name": STRING, "line_no": LONG, **DELIVERED_FIELDS},
    Partitioning("status", "'parsed'", STRING),
    nullable=True,
)
REJECTED_LINES = Table(
    "text_drop_rejects",
    {**DROP_LINES.types, "reason": STRING, "bad_column": STRING},
    nullable=True,
)

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack depth on any line.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    MONEY: r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?",
}


def line_columns() -> list[Column]:
    """Return the ``file_name`` and ``line_text`` columns of a text source, decoding the percent-encoded name."""
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return [file_name.alias("file_name"), F.col("value").alias("line_text")]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files into ``file_name``, ``line_no`` and ``line_text`` columns.

    A large file is read by multiple tasks. Each task numbers the lines in its split consecutively,
    and a per-split offset converts those positions to line numbers within the file.
    """
    lines_df = spark.read.text(list(paths)).select(
        *line_columns(),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    # Materialize to scan only once, since a second scan could split the files differently.
    lines_df = materialize(lines_df)
    split_keys = ["file_path", "file_block_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    offsets_df = splits_df.select(
        *split_keys,
        (F.sum("lines").over(cumulative_window) - F.col("last_position")).alias(
            "offset"
        ),
    )
    return lines_df.join(materialize(offsets_df), split_keys).selectExpr(
        "file_name", "position + offset as line_no", "line_text"
    )


def skip_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line_no") > 1)


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns, adding ``reason`` and ``bad_column`` for malformed lines.

    The reason is the first that applies of ``blank``, ``quoting``, ``field_count`` and
    ``bad_value``. Empty fields are valid and parse as null.
    """
    line_text = F.col("line_text")
    fields = F.regexp_extract_all(
        F.concat(line_text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    tokenized_df = lines_df.withColumn(
        "_fields",
        F.when(line_text.rlike(_RECORD_PATTERN), F.transform(fields, _unquote)),
    )

    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(DELIVERED_FIELDS)
    }
    typed_df = tokenized_df.withColumns(
        {
            name: _cast_field(raw_fields[name], data_type)
            for name, data_type in DELIVERED_FIELDS.items()
        }
    )

    non_string_columns = [
        name for name, data_type in DELIVERED_FIELDS.items() if data_type != STRING
    ]
    first_invalid_column = F.coalesce(
        *(
            F.when(raw_fields[name].isNotNull() & F.isnull(name), name)
            for name in non_string_columns
        )
    )
    has_expected_field_count = F.array_size("_fields") == len(DELIVERED_FIELDS)
    reason = (
        F.when(line_text == "", "blank")
        .when(F.isnull("_fields"), "quoting")
        .when(~has_expected_field_count, "field_count")
        .when(F.isnotnull("bad_column"), "bad_value")
    )
    validated_df = typed_df.withColumn(
        "bad_column", F.when(has_expected_field_count, first_invalid_column)
    ).withColumn("reason", reason)
    return validated_df.drop("_fields")


def get_valid_records(lines_df: DataFrame) -> DataFrame:
    """Return the well-formed lines as typed records."""
    return _parse_and_filter(
        lines_df, F.isnull("reason"), [*DELIVERED_FIELDS, "file_name"]
    )


def get_malformed_records(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection reasons."""
    return _parse_and_filter(lines_df, F.isnotnull("reason"), REJECTED_LINES.columns)


def _parse_and_filter(
    lines_df: DataFrame, condition: Column, columns: list[str]
) -> DataFrame:
    # Filter with inline() to avoid predicate pushdown, which would repeat the parsing for each referenced field.
    return parse_records(lines_df).select(
        F.inline(F.when(condition, F.array(F.struct(*columns))))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _cast_field(value: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        return value
    return F.when(
        value.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), value.try_cast(data_type)
    )
