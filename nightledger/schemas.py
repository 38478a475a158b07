"""Warehouse table definitions: columns, types, partitioning and tracked attributes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

# Raw codes from the card processor: two operation results and the operation type for a cash withdrawal.
SUCCESS = "Успешно"
DECLINED = "Отказ"
WITHDRAWAL = "Снятие"

# Sentinel date: a history row is open (current) while its end_dt falls on this day.
OPEN_END_DATE = "9999-12-31"


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that computes its value."""

    name: str
    expression: str
    type: DataType = DATE


BY_TRANS_DAY = Partitioning("trans_day", "cast(trans_date as date)")
BY_LOAD_DAY = Partitioning("load_day", "cast(start_dt as date)")
BY_RUN_DAY = Partitioning("run_day", "run_date")
BY_STATE = Partitioning(
    "state",
    f"if(cast(end_dt as date) = date'{OPEN_END_DATE}', 'open', 'closed')",
    STRING,
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout. All columns are non-nullable unless ``nullable`` is set."""

    name: str
    types: Mapping[str, DataType]
    partitioning: Partitioning | None = None
    distributed_by: str | None = None
    nullable: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, data_type, self.nullable)
                for name, data_type in self.types.items()
            ]
        )

    def annotated(self, **types: DataType) -> Table:
        """Return a copy of this table with extra stored columns, which readers using the base schema ignore."""
        return replace(self, types={**self.types, **types})

    @cached_property
    def quarantine(self) -> Table:
        """The quarantine table for this table's rejected rows, each with its rejection reason."""
        return Table(
            f"{self.name}_quarantine", {**self.types, "reason": STRING}, nullable=True
        )


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension with a staging table and an SCD Type 2 history table. Its first column is the business key.

    ``untracked`` attributes are carried into new versions, but changes to them never create a new version.
    """

    name: str
    types: Mapping[str, DataType]
    untracked: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.types))

    @property
    def attributes(self) -> list[str]:
        return list(self.types)[1:]

    @property
    def compared(self) -> list[str]:
        """The columns used for change detection: the business key and the tracked attributes."""
        return [name for name in self.types if name not in self.untracked]

    @cached_property
    def staging(self) -> Table:
        return Table(
            f"stg_{self.name}",
            {**self.types, "start_dt": TIMESTAMP},
            BY_LOAD_DAY,
            self.key,
        )

    @cached_property
    def history(self) -> Table:
        return Table(
            f"dim_{self.name}_hist",
            {**self.staging.types, "end_dt": TIMESTAMP},
            BY_STATE,
            self.key,
        )


TERMINALS = Dimension(
    "terminals",
    {
        "terminal_id": STRING,
        "terminal_type": STRING,
        "terminal_city": STRING,
        "terminal_adress": STRING,
    },
)
CARDS = Dimension("cards", {"card_num": STRING, "account_num": STRING})
ACCOUNTS = Dimension(
    "accounts",
    {"account_num": STRING, "valid_to": DATE, "client": STRING},
    untracked=("client",),
)
CLIENTS = Dimension(
    "clients",
    {
        "client_id": STRING,
        "last_name": STRING,
        "first_name": STRING,
        "patronymic": STRING,
        "date_of_birth": DATE,
        "passport_num": STRING,
        "passport_valid_to": DATE,
        "phone": STRING,
    },
    untracked=("phone",),
)
DIMENSIONS = (TERMINALS, CARDS, ACCOUNTS, CLIENTS)

FACTS = Table(
    "fact_transactions",
    {
        "trans_id": STRING,
        "trans_date": TIMESTAMP,
        "card_num": STRING,
        "oper_type": STRING,
        "amt": MONEY,
        "oper_result": STRING,
        "terminal": STRING,
    },
    BY_TRANS_DAY,
    distributed_by="trans_id",
)

# Sort by time, with every other column as a tiebreaker, so that the order is deterministic.
FACT_ORDER = ("trans_date", *(name for name in FACTS.columns if name != "trans_date"))

REPORT = Table(
    "report",
    {
        "fraud_dt": TIMESTAMP,
        "passport": STRING,
        "fio": STRING,
        "phone": STRING,
        "fraud_type": STRING,
        "report_dt": TIMESTAMP,
    },
    BY_RUN_DAY,
)

DATA_TABLES = (
    *(dimension.staging for dimension in DIMENSIONS),
    FACTS,
    *(dimension.history for dimension in DIMENSIONS),
)
WAREHOUSE_TABLES = (*DATA_TABLES, REPORT)

# A delivered transaction, denormalized with its card, account, client and terminal attributes.
DELIVERED_FIELDS = {
    "trans_id": STRING,
    "trans_date": TIMESTAMP,
    "card": STRING,
    "account": STRING,
    "account_valid_to": DATE,
    "client": STRING,
    "last_name": STRING,
    "first_name": STRING,
    "patronymic": STRING,
    "date_of_birth": DATE,
    "passport": STRING,
    "passport_valid_to": DATE,
    "phone": STRING,
    "oper_type": STRING,
    "amount": MONEY,
    "oper_result": STRING,
    "terminal": STRING,
    "terminal_type": STRING,
    "city": STRING,
    "address": STRING,
}
DROP_ROWS = Table("drop_rows", {**DELIVERED_FIELDS, "file_name": STRING}, nullable=True)
DROP_LINES = Table(
    "drop_lines", {"file_name": STRING, "line_no": LONG, "line_text": STRING}
)
DROP_WORKBOOKS = Table("drop_workbooks", {"file_name": STRING, "content": BinaryType()})

CASE_REVIEWS = Table(
    "case_reviews",
    {
        "review_id": LONG,
        "trans_id": STRING,
        "reviewed_at": TIMESTAMP,
        "is_fraud": BOOLEAN,
    },
    nullable=True,
)
