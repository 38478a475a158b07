"""DuckDB reference SQL for the queries in ``facts``."""

from nightledger.queries.common_sql import (
    DIMENSION_COLUMNS,
    DELIVERED_ROWS,
    FACT_COLUMNS,
    current,
    open_rows,
)
from nightledger.queries.histories_sql import CURRENT_CARD_HOLDERS
from nightledger.queries.loads_sql import not_null_condition

FACT_PARTITION_LOAD = """
    SELECT *, 'p' || day(trans_date) AS partition_name FROM fact_transactions
    WHERE trans_date::DATE BETWEEN DATE '2020-05-01' AND DATE '2020-05-03'"""

FACT_RETENTION = """
    SELECT trans_day, row_number() OVER (ORDER BY trans_day) <= 2 AS dropped, rows_before,
        if(dropped, 0, rows_before) AS rows_after, if(dropped, 0, total)::DECIMAL(28, 2) AS amt_after
    FROM (
        SELECT trans_date::DATE AS trans_day, count(*) AS rows_before, sum(amt) AS total
        FROM fact_transactions GROUP BY ALL
    )"""

_VALID_DROP_ROWS = (
    f"(FROM {DELIVERED_ROWS} WHERE is_workbook AND drop_date IS NOT NULL)"
)

FACT_UPSERT_LATE_ROWS = f"""
    WITH candidates AS (
        SELECT *, card AS card_num, amount AS amt FROM {_VALID_DROP_ROWS} WHERE {not_null_condition("fact_transactions")}
    ), winners AS (
        SELECT {FACT_COLUMNS} FROM candidates
        QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY (drop_date, file_name, {FACT_COLUMNS}) DESC) = 1
    )
    SELECT *, if(trans_id IN (SELECT trans_id FROM fact_transactions), 'replaced', 'inserted') AS outcome FROM winners
    UNION ALL SELECT *, 'kept' FROM fact_transactions WHERE trans_id NOT IN (SELECT trans_id FROM winners)"""

LOST_LATE_ROWS = f"""
    SELECT trans_id, min(trans_date) AS first_trans_date, min(drop_date) AS first_drop_date, count(*) AS deliveries,
        (first_drop_date - first_trans_date::DATE)::INTEGER AS days_late
    FROM {_VALID_DROP_ROWS}
    WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL AND trans_id NOT IN (SELECT trans_id FROM fact_transactions)
    GROUP BY trans_id HAVING count(*) FILTER (trans_date::DATE = drop_date) = 0"""

FACT_DEDUPLICATE = f"""
    SELECT *, count(*) AS copies, count(*) OVER (PARTITION BY trans_id) > 1 AS id_conflict
    FROM fact_transactions GROUP BY {FACT_COLUMNS}"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link, missing_key, referring_rows,
        if(missing_key IN (SELECT {DIMENSION_COLUMNS[target][0]} FROM dim_{target}_hist), 'closed', 'absent') AS key_state
    FROM (SELECT {foreign_key} AS missing_key, count(*) AS referring_rows FROM {source} GROUP BY ALL)
    WHERE missing_key NOT IN (SELECT {DIMENSION_COLUMNS[target][0]} FROM {open_rows(f"dim_{target}_hist")})"""
    for link, source, foreign_key, target in [
        ("fact_card", "fact_transactions", "card_num", "cards"),
        ("fact_terminal", "fact_transactions", "terminal", "terminals"),
        ("card_account", open_rows("dim_cards_hist"), "account_num", "accounts"),
        ("account_client", open_rows("dim_accounts_hist"), "client", "clients"),
    ]
)

TRANSACTION_MART = f"""
    SELECT * EXCLUDE (terminal_id) FROM fact_transactions
    LEFT JOIN ({CURRENT_CARD_HOLDERS}) USING (card_num)
    LEFT JOIN {current("terminals")} ON terminal = terminal_id"""


def _as_of_join(relation, dimension, select_list):
    key, *attributes = DIMENSION_COLUMNS[dimension]
    order_by = ", ".join(f"h.{name} DESC" for name in ["start_dt", *attributes])
    return f"""(
        SELECT r.*, {select_list} FROM {relation} r LEFT JOIN dim_{dimension}_hist h
            ON r.{key} = h.{key} AND h.start_dt <= r.trans_date AND r.trans_date < h.end_dt
        QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY {order_by}) = 1
    )"""


TRANSACTIONS_AS_OF = f"""
    WITH numbered AS (SELECT row_number() OVER () AS row_no, trans_id, trans_date, card_num FROM fact_transactions),
    with_card AS {_as_of_join("numbered", "cards", "account_num")},
    with_account AS {_as_of_join("with_card", "accounts", "valid_to, client AS client_id")}
    SELECT * EXCLUDE (row_no),
        valid_to < trans_date AS contract_expired, passport_valid_to < trans_date AS passport_expired
    FROM {_as_of_join("with_account", "clients", "passport_num, passport_valid_to")}"""
