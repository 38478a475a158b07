"""Shared fragments of the DuckDB reference SQL that the tests compare the queries against.

The reference SQL shares no code or constants with the Spark jobs and favors simplicity over
scalability: windows over entire keys, all-pairs joins and recursive CTEs.
"""

DIMENSION_COLUMNS = {
    "terminals": ["terminal_id", "terminal_type", "terminal_city", "terminal_adress"],
    "cards": ["card_num", "account_num"],
    "accounts": ["account_num", "valid_to", "client"],
    "clients": [
        "client_id",
        "last_name",
        "first_name",
        "patronymic",
        "date_of_birth",
        "passport_num",
        "passport_valid_to",
        "phone",
    ],
}
UNTRACKED_COLUMNS = {"client", "phone"}

FACT_COLUMNS = "trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal"
FACT_ORDER = "trans_date, trans_id, card_num, oper_type, amt, oper_result, terminal"
DISTINCT_FACTS = "(SELECT DISTINCT * FROM fact_transactions)"

OPEN_END_DT = "TIMESTAMP '9999-12-31'"
FULL_NAME = "concat_ws(' ', last_name, first_name, patronymic)"

DELIVERED_ROWS = """(
    SELECT *, file_name LIKE '%.xlsx' AS is_workbook,
        CASE WHEN digits NOT LIKE '%0000' THEN try_strptime(digits, '%d%m%Y')::DATE END AS drop_date
    FROM (SELECT *, regexp_extract(file_name, '[0-9]{8}') AS digits FROM drop_rows)
)"""
ON_DATE_ROWS = f"(SELECT * FROM {DELIVERED_ROWS} WHERE is_workbook AND trans_date::DATE = drop_date)"

LATEST_VERDICTS = """(
    SELECT trans_id, is_fraud FROM case_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""


def columns_equal(columns, left, right):
    return " AND ".join(f"{left}.{name} = {right}.{name}" for name in columns)


def tracked_columns(dimension):
    return [
        name for name in DIMENSION_COLUMNS[dimension] if name not in UNTRACKED_COLUMNS
    ]


def open_rows(history):
    return f"(SELECT * FROM {history} WHERE end_dt::DATE = {OPEN_END_DT})"


def latest(dimension, relation):
    key, *attributes = DIMENSION_COLUMNS[dimension]
    order_by = ", ".join(f"{name} DESC" for name in ["start_dt", *attributes])
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def current(dimension):
    return f"(SELECT {', '.join(DIMENSION_COLUMNS[dimension])} FROM {latest(dimension, open_rows(f'dim_{dimension}_hist'))})"


def union_all_dimensions(build_sql):
    return " UNION ALL ".join(
        f"({build_sql(dimension)})" for dimension in DIMENSION_COLUMNS
    )


def with_ctes(ctes, statement):
    return (
        "WITH "
        + ", ".join(f"{name} AS MATERIALIZED ({body})" for name, body in ctes.items())
        + " "
        + statement
    )
