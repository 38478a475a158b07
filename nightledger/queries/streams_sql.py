"""DuckDB SQL equivalents of the final output of the queries in ``streams``."""

from nightledger.queries.common_sql import (
    DIMENSION_COLUMNS,
    DELIVERED_ROWS,
    DISTINCT_FACTS,
    FACT_ORDER,
    OPEN_END_DT,
)
from nightledger.queries.histories_sql import CURRENT_CARD_HOLDERS, changed_rows
from nightledger.queries.investigations_sql import CITY_CHANGES
from nightledger.queries.loads_sql import loaded_facts
from nightledger.queries.rules_sql import PROBING_CONDITION, LAST_FOUR_COLUMNS
from nightledger.queries.runs_sql import union_pending_days


def _row_count_delta(tables, night):
    return " + ".join(
        f"(SELECT count(*) FROM {table}_{night}) - (SELECT count(*) FROM {table}_{night - 1})"
        for table in tables
    )


def _run_record_sql(night):
    return f"""
        SELECT {_row_count_delta(["facts"], night)} AS facts_loaded,
            {_row_count_delta([f"staged_{dimension}" for dimension in DIMENSION_COLUMNS], night)} AS rows_staged,
            {_row_count_delta(DIMENSION_COLUMNS, night)} AS versions_added, (SELECT count(*) FROM report_{night}) AS report_rows"""


STREAM_DROP_FOLDER = (
    f"FROM ({union_pending_days(_run_record_sql)}) WHERE run_date > DATE '2020-05-02'"
)

STREAM_FACT_INGEST = loaded_facts(
    f"(FROM {DELIVERED_ROWS} WHERE is_workbook AND drop_date - trans_date::DATE IN (0, 1))"
)

STREAM_TERMINAL_HISTORY = f"""
    WITH added AS (
        SELECT {", ".join(DIMENSION_COLUMNS["terminals"])}, min(start_dt) AS start_dt FROM {changed_rows("terminals")} GROUP BY ALL
    )
    SELECT * REPLACE (
        coalesce((SELECT min(start_dt) FROM added WHERE terminal_id = h.terminal_id AND h.end_dt = {OPEN_END_DT}), end_dt)
        AS end_dt
    ) FROM dim_terminals_hist h
    UNION ALL
    SELECT *, coalesce(
        (SELECT min(start_dt) FROM added WHERE terminal_id = a.terminal_id AND start_dt > a.start_dt), {OPEN_END_DT}
    ) FROM added a"""

STREAM_EXPIRY_ALERTS = " UNION ALL ".join(
    f"""
    SELECT trans_id, trans_date, card_num, client_id, '{fraud_type}' AS fraud_type, {expiry_column} AS expired_on
    FROM fact_transactions JOIN ({CURRENT_CARD_HOLDERS}) USING (card_num) WHERE {expiry_column} < trans_date"""
    for fraud_type, expiry_column in [("1", "passport_valid_to"), ("2", "valid_to")]
)

STREAM_TWO_CITIES = (
    f"SELECT * FROM {CITY_CHANGES} WHERE previous_date > trans_date - INTERVAL 1 HOUR"
)

STREAM_AMOUNT_PROBING = f"""
    SELECT card_num, trans_id, trans_date, amt, times[1] AS first_date, amounts[1] AS first_amt
    FROM (
        SELECT *, {LAST_FOUR_COLUMNS} FROM {DISTINCT_FACTS}
        WINDOW four AS (PARTITION BY card_num ORDER BY {FACT_ORDER} ROWS 3 PRECEDING)
    ) WHERE {PROBING_CONDITION}"""

STREAM_TERMINAL_DECLINES = f"""
    SELECT terminal, window_start, count(*) AS transactions, count(*) FILTER (is_declined) AS declined,
        count(DISTINCT card_num) FILTER (is_declined) AS declined_cards,
        (sum(amt) FILTER (is_declined))::DECIMAL(28, 2) AS declined_amt
    FROM (
        SELECT *, oper_result = 'Отказ' AS is_declined,
            time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10])) AS window_start
        FROM {DISTINCT_FACTS}
    ) GROUP BY terminal, window_start HAVING declined >= 3"""
