"""Builders for small test inputs. All people, documents and numbers are fictitious."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CASE_REVIEWS,
    CLIENTS,
    DATA_TABLES,
    DROP_LINES,
    DROP_ROWS,
    DROP_WORKBOOKS,
    SUCCESS,
    TERMINALS,
)

OPEN_END_TIME = datetime(9999, 12, 31)
DISTANT_PAST = datetime(2019, 1, 1)
DISTANT_FUTURE = date(2030, 1, 1)


def parse_timestamp(text):
    """Parse a string such as ``05-02 10:30`` as a timestamp in 2020."""
    return datetime.fromisoformat(f"2020-{text}")


def fact(
    time,
    amt=100,
    result=SUCCESS,
    card="card",
    terminal="north",
    trans_id="t",
    oper_type="Оплата",
):
    timestamp = parse_timestamp(time) if isinstance(time, str) else time
    return (trans_id, timestamp, card, oper_type, Decimal(amt), result, terminal)


def terminal(terminal_id, city=None, start=DISTANT_PAST, end=OPEN_END_TIME):
    return (
        terminal_id,
        "POS",
        terminal_id.title() if city is None else city,
        "Main St",
        start,
        end,
    )


def card(card_num="card", account="account", start=DISTANT_PAST, end=OPEN_END_TIME):
    return (card_num, account, start, end)


def account(
    account_num="account",
    valid_to=DISTANT_FUTURE,
    owner="client",
    start=DISTANT_PAST,
    end=OPEN_END_TIME,
):
    return (account_num, valid_to, owner, start, end)


def client(
    client_id="client",
    passport="P1",
    valid_to=DISTANT_FUTURE,
    phone="+1",
    start=DISTANT_PAST,
    end=OPEN_END_TIME,
):
    return (
        client_id,
        "Last",
        "First",
        "Middle",
        date(1980, 1, 1),
        passport,
        valid_to,
        phone,
        start,
        end,
    )


def staged(history_row):
    """Return the staging row that corresponds to a history row."""
    return history_row[:-1]


def delivered(time, file_name=None, **fields):
    """Build a raw input row. The file name defaults to the workbook for the transaction date."""
    timestamp = parse_timestamp(time) if isinstance(time, str) else time
    defaults = {
        "trans_id": "t",
        "trans_date": timestamp,
        "card": "card",
        "account": "account",
        "account_valid_to": DISTANT_FUTURE,
        "client": "client",
        "last_name": "Last",
        "first_name": "First",
        "patronymic": "Middle",
        "date_of_birth": date(1980, 1, 1),
        "passport": "P1",
        "passport_valid_to": DISTANT_FUTURE,
        "phone": "+1",
        "oper_type": "Оплата",
        "amount": Decimal(100),
        "oper_result": SUCCESS,
        "terminal": "north",
        "terminal_type": "POS",
        "city": "North",
        "address": "Main St",
        "file_name": file_name or f"transactions_{timestamp:%d%m%Y}.xlsx",
    }
    return tuple({**defaults, **fields}.values())


def create_arrow_table(table, rows):
    schema = pa.schema(
        [(name, to_arrow_type(data_type)) for name, data_type in table.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(
        create_arrow_table(table, rows), table.schema.toNullable()
    )


def histories(spark, **rows):
    """Build histories with one card, account and client and two terminals. Override rows by dimension name."""
    defaults = {
        TERMINALS: [terminal("north"), terminal("south")],
        CARDS: [card()],
        ACCOUNTS: [account()],
        CLIENTS: [client()],
    }
    return DimensionHistories(
        lambda dimension: create_dataframe(
            spark, dimension.history, rows.get(dimension.name, defaults[dimension])
        )
    )


def write_export(folder, rows_by_table):
    """Write a Parquet file for each table missing from the folder. Tables with no given rows are written empty."""
    folder.mkdir(exist_ok=True)
    for table in (*DATA_TABLES, DROP_ROWS, DROP_LINES, DROP_WORKBOOKS, CASE_REVIEWS):
        if not (path := folder / f"{table.name}.parquet").exists():
            pq.write_table(
                create_arrow_table(table, rows_by_table.get(table, [])), path
            )
    return str(folder)
