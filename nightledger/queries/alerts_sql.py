"""DuckDB reference SQL for the queries in ``alerts``."""

from nightledger.queries.common_sql import (
    DISTINCT_FACTS,
    FACT_COLUMNS,
    FACT_ORDER,
    LATEST_VERDICTS,
    current,
)
from nightledger.queries.histories_sql import CURRENT_CARD_HOLDERS
from nightledger.queries.rules_sql import PROBING_CONDITION, LAST_FOUR_COLUMNS

FRAUD_ALERTS_BACKFILL = f"""
    WITH known AS (
        SELECT *, {LAST_FOUR_COLUMNS},
            lag(terminal_city) OVER in_time AS previous_city, lag(trans_date) OVER in_time AS previous_date
        FROM {DISTINCT_FACTS} JOIN ({CURRENT_CARD_HOLDERS}) USING (card_num)
        LEFT JOIN {current("terminals")} ON terminal = terminal_id
        WINDOW in_time AS (PARTITION BY account_num ORDER BY {FACT_ORDER}),
            four AS (PARTITION BY card_num ORDER BY {FACT_ORDER} ROWS 3 PRECEDING)
    )
    SELECT {FACT_COLUMNS}, fraud_type, account_num, client_id FROM (
        SELECT *, '1' AS fraud_type FROM known WHERE passport_valid_to < trans_date
        UNION ALL SELECT *, '2' FROM known WHERE valid_to < trans_date
        UNION ALL SELECT *, '3' FROM known
            WHERE previous_city <> terminal_city AND previous_date > trans_date - INTERVAL 1 HOUR
        UNION ALL SELECT *, '4' FROM known WHERE {PROBING_CONDITION}
    )"""

_WITH_ALERTS = f"""
    WITH alerts AS ({FRAUD_ALERTS_BACKFILL}),
    flagged_once AS (SELECT DISTINCT * REPLACE ('any' AS fraud_type) FROM alerts),
    alerts_and_any AS (FROM alerts UNION ALL FROM flagged_once)"""
_UNNEST_FRAUD_TYPES = "unnest(['1', '2', '3', '4', 'any']) AS fraud_type"

FRAUD_DAILY_SUMMARY = f"""{_WITH_ALERTS},
    days AS (SELECT trans_date::DATE AS trans_day, count(*) AS transactions FROM {DISTINCT_FACTS} GROUP BY ALL)
    SELECT trans_day, d.fraud_type, count(trans_id) AS flagged, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_flagged,
        count(DISTINCT client_id) AS clients_flagged, transactions
    FROM (SELECT *, {_UNNEST_FRAUD_TYPES} FROM days) d
    LEFT JOIN alerts_and_any a ON trans_date::DATE = trans_day AND a.fraud_type = d.fraud_type
    GROUP BY ALL"""

FRAUD_TOP_CLIENTS = f"""{_WITH_ALERTS},
    rules AS (
        SELECT trans_date::DATE AS trans_day, client_id, count(DISTINCT fraud_type)::INTEGER AS rules_met
        FROM alerts GROUP BY ALL
    ), money AS (
        SELECT trans_date::DATE AS trans_day, client_id, count(*) AS flagged, sum(amt)::DECIMAL(28, 2) AS amt_flagged
        FROM flagged_once GROUP BY ALL
    )
    SELECT trans_day, (row_number() OVER ranking)::INTEGER AS place, client_id, rules_met, flagged, amt_flagged
    FROM rules JOIN money USING (trans_day, client_id)
    WINDOW ranking AS (PARTITION BY trans_day ORDER BY rules_met DESC, amt_flagged DESC, client_id)
    QUALIFY place <= 10"""

FRAUD_TERMINAL_RATES = f"""{_WITH_ALERTS},
    terminals AS (
        SELECT terminal, count(*) AS transactions, count(fraud_type) AS flagged
        FROM {DISTINCT_FACTS} LEFT JOIN flagged_once USING ({FACT_COLUMNS}) GROUP BY terminal
    )
    SELECT terminal, terminal_city, transactions, flagged, flagged / transactions AS flagged_rate,
        if(terminal_city IS NULL, NULL, sum(flagged) OVER city / sum(transactions) OVER city) AS city_rate
    FROM terminals LEFT JOIN {current("terminals")} ON terminal = terminal_id
    WINDOW city AS (PARTITION BY terminal_city)"""

FRAUD_CASES = f"""{_WITH_ALERTS},
    openings AS (
        SELECT account_num, trans_date AS opened_at FROM (SELECT DISTINCT account_num, trans_date FROM alerts)
        QUALIFY coalesce(
            lag(trans_date) OVER (PARTITION BY account_num ORDER BY trans_date) < trans_date - INTERVAL 24 HOUR, true
        )
    )
    SELECT a.account_num, opened_at, max(trans_date) AS last_alert_at, count(*) AS alerts,
        count(DISTINCT card_num) AS cards, (sum(amt) FILTER (nth_alert = 1))::DECIMAL(28, 2) AS amt_flagged,
        string_agg(DISTINCT fraud_type, ',' ORDER BY fraud_type) AS fraud_types
    FROM (SELECT *, row_number() OVER (PARTITION BY {FACT_COLUMNS}) AS nth_alert FROM alerts) a
    ASOF JOIN openings o ON a.account_num = o.account_num AND a.trans_date >= o.opened_at
    GROUP BY ALL"""

RULE_QUALITY = f"""{_WITH_ALERTS},
    judged_ids AS (FROM {LATEST_VERDICTS} WHERE trans_id IN (SELECT trans_id FROM fact_transactions)),
    counts AS (
        SELECT fraud_type, count(trans_id) AS flagged, count(is_fraud) AS judged,
            count(*) FILTER (is_fraud) AS confirmed
        FROM (SELECT {_UNNEST_FRAUD_TYPES})
        LEFT JOIN (SELECT DISTINCT fraud_type, trans_id FROM alerts_and_any) USING (fraud_type)
        LEFT JOIN judged_ids USING (trans_id)
        GROUP BY fraud_type
    )
    SELECT *, confirmed / nullif(judged, 0) AS precision_rate, confirmed / nullif(confirmed + missed, 0) AS recall_rate
    FROM (SELECT *, (SELECT count(*) FROM judged_ids WHERE is_fraud) - confirmed AS missed FROM counts)"""
