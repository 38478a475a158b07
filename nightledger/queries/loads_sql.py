"""DuckDB SQL equivalents of the queries in ``loads``."""

from nightledger.queries.common_sql import (
    DIMENSION_COLUMNS,
    DELIVERED_ROWS,
    FACT_COLUMNS,
    ON_DATE_ROWS,
)

FIELDS = (
    "trans_id trans_date card account account_valid_to client last_name first_name patronymic date_of_birth "
    "passport passport_valid_to phone oper_type amount oper_result terminal terminal_type city address"
).split()
SOURCE_FIELDS_BY_TABLE = {
    "stg_terminals": "terminal, terminal_type, city, address",
    "stg_cards": "card, account",
    "stg_accounts": "account, account_valid_to, client",
    "stg_clients": "client, last_name, first_name, patronymic, date_of_birth, passport, passport_valid_to, phone",
    "fact_transactions": "trans_id, trans_date, card, oper_type, amount, oper_result, terminal",
}


def not_null_condition(table):
    return " AND ".join(
        f"{name} IS NOT NULL" for name in SOURCE_FIELDS_BY_TABLE[table].split(", ")
    )


def staged(dimension, source=ON_DATE_ROWS):
    table = f"stg_{dimension}"
    return f"""
        SELECT * FROM (
            SELECT DISTINCT {SOURCE_FIELDS_BY_TABLE[table]}, drop_date + INTERVAL 27 HOUR FROM {source} WHERE {not_null_condition(table)}
        ) AS staged({", ".join(DIMENSION_COLUMNS[dimension])}, start_dt)"""


def loaded_facts(source=ON_DATE_ROWS):
    return f"""
        SELECT * FROM (
            SELECT DISTINCT {SOURCE_FIELDS_BY_TABLE["fact_transactions"]} FROM {source} WHERE {not_null_condition("fact_transactions")}
        ) AS loaded({FACT_COLUMNS})"""


def accounts(source):
    return " UNION ALL ".join(f"""
        SELECT drop_date, '{table}' AS target, sum(copies)::BIGINT AS rows_read,
            count(*) FILTER ({not_null_condition(table)}) AS rows_loaded, count(*) - rows_loaded AS rows_rejected
        FROM (SELECT drop_date, {fields}, count(*) AS copies FROM {source} GROUP BY ALL)
        GROUP BY drop_date""" for table, fields in SOURCE_FIELDS_BY_TABLE.items())


LOAD_FACT_TRANSACTIONS = loaded_facts()
LOAD_STG_TERMINALS = staged("terminals")
LOAD_STG_CARDS = staged("cards")
LOAD_STG_ACCOUNTS = staged("accounts")
LOAD_STG_CLIENTS = staged("clients")

LOAD_DROPS = accounts(ON_DATE_ROWS)
ON_DATE_DROP_ROWS = (
    f"SELECT {', '.join(FIELDS)}, file_name, drop_date FROM {ON_DATE_ROWS}"
)

DROP_FILE_INVENTORY = f"""
    SELECT file_name, drop_date,
        CASE WHEN NOT is_workbook THEN 'ignored' WHEN drop_date IS NULL THEN 'undated'
             WHEN drop_date <= DATE '2020-05-02' THEN 'stale' ELSE 'waiting' END AS status,
        count(*) AS rows_total,
        count(*) FILTER (trans_date::DATE = drop_date) AS rows_same_day,
        count(*) FILTER (trans_date::DATE < drop_date) AS rows_earlier,
        count(*) FILTER (trans_date::DATE > drop_date) AS rows_later,
        count(*) FILTER (trans_date IS NULL OR drop_date IS NULL) AS rows_unplaced
    FROM {DELIVERED_ROWS} GROUP BY file_name, drop_date, is_workbook"""

_MISSING_FIELD_CASES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in FIELDS
)
DROP_ROW_QUARANTINE = f"""
    SELECT file_name, trans_id, trans_date,
        CASE WHEN NOT is_workbook THEN 'not_a_drop' WHEN drop_date IS NULL THEN 'no_drop_date'
             WHEN trans_date IS NULL THEN 'no_trans_date' WHEN trans_date::DATE <> drop_date THEN 'other_day'
             WHEN missing_columns <> '' THEN 'missing_value' END AS reason,
        missing_columns
    FROM (SELECT *, concat_ws(',', {_MISSING_FIELD_CASES}) AS missing_columns FROM {DELIVERED_ROWS})
    WHERE reason IS NOT NULL"""

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_DATE_SPEC = ("DATE", r"\d{4}-\d\d-\d\d")
_FIELD_TYPE_SPECS = {
    "trans_date": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
    "account_valid_to": _DATE_SPEC,
    "date_of_birth": _DATE_SPEC,
    "passport_valid_to": _DATE_SPEC,
    "amount": ("DECIMAL(18, 2)", r"-?\d{1,16}(\.\d\d?)?"),
}


def _parse_field_sql(name):
    raw_value = f"fields[{FIELDS.index(name) + 1}]"
    if name not in _FIELD_TYPE_SPECS:
        return raw_value
    sql_type, pattern = _FIELD_TYPE_SPECS[name]
    has_valid_format = (
        f"regexp_full_match({raw_value}, '{pattern}') AND {raw_value} NOT LIKE '0000-%'"
    )
    return f"CASE WHEN {has_valid_format} THEN try_cast({raw_value} AS {sql_type}) END"


_FIRST_INVALID_FIELD = " ".join(
    f"WHEN fields[{FIELDS.index(name) + 1}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
    for name in _FIELD_TYPE_SPECS
)
_RECORDS_CTE = f"""
    WITH split AS (
        SELECT *, [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)
        ] AS fields
        FROM drop_lines WHERE line_no > 1
    ), typed AS (
        SELECT *, {", ".join(f"{_parse_field_sql(name)} AS {name}" for name in FIELDS)} FROM split
    ), records AS (
        SELECT *, CASE {_FIRST_INVALID_FIELD} END AS invalid,
            CASE WHEN line_text = '' THEN 'blank'
                 WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'quoting'
                 WHEN len(fields) <> 20 THEN 'field_count' WHEN invalid IS NOT NULL THEN 'bad_value' END AS reason
        FROM typed
    )"""
PARSE_TEXT_DROPS = f"{_RECORDS_CTE} SELECT file_name, line_no, {', '.join(FIELDS)} FROM records WHERE reason IS NULL"
TEXT_DROP_REJECTS = f"""{_RECORDS_CTE}
    SELECT file_name, line_no, line_text, reason, CASE WHEN reason = 'bad_value' THEN invalid END AS bad_column
    FROM records WHERE reason IS NOT NULL"""
LOAD_TEXT_DROPS = f"""{_RECORDS_CTE}, on_date AS (
    SELECT *, trans_date::DATE AS drop_date FROM records
    WHERE reason IS NULL AND file_name LIKE '%.csv'
        AND regexp_extract(file_name, '[0-9]{{8}}') = strftime(trans_date, '%d%m%Y')
    ) {accounts("on_date")}"""

_ESCAPED_COLUMNS = ", ".join(
    rf"replace(replace(replace(replace({name}, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r')"
    for name in DIMENSION_COLUMNS["terminals"]
)
BULK_TEXT_TRANSFER = f"""
    SELECT concat_ws(chr(9), {_ESCAPED_COLUMNS}, strftime(start_dt, '%Y-%m-%d %H:%M:%S.%f')) AS line_text, *
    FROM stg_terminals"""
