"""Validate delivered rows against their drop date and map them to the target tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.drop_names import WORKBOOK_SUFFIX, drop_date
from nightledger.functions.times import date_literal, day_of
from nightledger.functions.values import has_null, null_column_names
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DELIVERED_FIELDS,
    FACTS,
    TERMINALS,
    Table,
)


@dataclass(frozen=True, eq=False)
class Target:
    """A target table of the load. ``renamed`` maps its columns to source fields where the names differ."""

    table: Table
    renamed: Mapping[str, str]

    @property
    def sources(self) -> dict[str, str]:
        """Map each target column to its source field, except ``start_dt``, which the load supplies."""
        return {
            name: self.renamed.get(name, name)
            for name in self.table.columns
            if name != "start_dt"
        }

    def projection(self) -> list[Column]:
        return [F.col(source).alias(name) for name, source in self.sources.items()]


ACCOUNT_TARGET = Target(
    ACCOUNTS.staging, {"account_num": "account", "valid_to": "account_valid_to"}
)
CARD_TARGET = Target(CARDS.staging, {"card_num": "card", "account_num": "account"})
CLIENT_TARGET = Target(
    CLIENTS.staging, {"client_id": "client", "passport_num": "passport"}
)
TERMINAL_TARGET = Target(
    TERMINALS.staging,
    {"terminal_id": "terminal", "terminal_city": "city", "terminal_adress": "address"},
)
FACT_TARGET = Target(FACTS, {"card_num": "card", "amt": "amount"})
TARGETS = (ACCOUNT_TARGET, CARD_TARGET, CLIENT_TARGET, TERMINAL_TARGET, FACT_TARGET)


def with_drop_date(df: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Keep rows from dated drop files, regardless of transaction date, and add ``drop_date``."""
    matching_files_df = df.filter(F.col("file_name").endswith(suffix))
    return matching_files_df.withColumn("drop_date", drop_date()).filter(
        F.isnotnull("drop_date")
    )


def filter_on_date_rows(df: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Keep rows dated on their file's drop date and add ``drop_date``. Only these rows are loaded."""
    is_on_date = F.col("file_name").endswith(suffix) & (
        drop_date() == day_of("trans_date")
    )
    return df.filter(is_on_date).withColumn("drop_date", day_of("trans_date"))


def build_target_rows(on_date_df: DataFrame, target: Target) -> DataFrame:
    """Deduplicate a target's rows per drop, adding ``copies``, the first ``file_name`` and any rejection ``reason``."""
    return (
        on_date_df.groupBy("drop_date", *target.projection())
        .agg(F.count("*").alias("copies"), F.min("file_name").alias("file_name"))
        .withColumn("reason", F.when(has_null(target.sources), "missing_value"))
    )


def rejection_reason(
    required_columns: list[str], max_days_late: int = 0, suffix: str = WORKBOOK_SUFFIX
) -> Column:
    """Return a row's rejection reason, or null if valid. Rows may predate their drop by up to ``max_days_late``."""
    days_late = F.datediff(drop_date(), day_of("trans_date"))
    return (
        F.when(~F.col("file_name").endswith(suffix), "not_a_drop")
        .when(
            days_late.isin(*range(max_days_late + 1)),
            F.when(has_null(required_columns), "missing_value"),
        )
        .when(drop_date().isNull(), "no_drop_date")
        .when(F.isnull("trans_date"), "no_trans_date")
        .otherwise("other_day")
    )


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return rows rejected by at least one of the five target tables, with ``reason`` and ``missing_columns``."""
    validated_df = df.withColumn("reason", rejection_reason(list(DELIVERED_FIELDS)))
    return validated_df.filter(F.isnotnull("reason")).withColumn(
        "missing_columns", null_column_names(DELIVERED_FIELDS)
    )


def build_file_inventory(df: DataFrame, last_loaded_date: date) -> DataFrame:
    """Return each file's drop date, status for the next run, and row counts before, on and after that date."""
    # Aggregate by day first so the file name is parsed for only a few rows per file.
    daily_counts_df = (
        df.groupBy("file_name", day_of("trans_date").alias("day"))
        .count()
        .withColumn("drop_date", drop_date())
    )
    day_offset = F.datediff("day", "drop_date")
    count_conditions = {
        "rows_total": F.lit(True),
        "rows_same_day": day_offset == 0,
        "rows_earlier": day_offset < 0,
        "rows_later": day_offset > 0,
        "rows_unplaced": day_offset.isNull(),
    }
    status = (
        F.when(~F.col("file_name").endswith(WORKBOOK_SUFFIX), "ignored")
        .when(F.isnull("drop_date"), "undated")
        .when(F.col("drop_date") <= date_literal(last_loaded_date), "stale")
        .otherwise("waiting")
    )
    return daily_counts_df.groupBy(
        "file_name", "drop_date", status.alias("status")
    ).agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        )
    )
