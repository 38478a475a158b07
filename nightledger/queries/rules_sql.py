"""DuckDB SQL equivalents of the queries in ``rules``."""

from nightledger.queries.common_sql import (
    DIMENSION_COLUMNS,
    FACT_COLUMNS,
    FULL_NAME,
    open_rows,
    with_ctes,
)
from nightledger.queries.facts_sql import FACT_UPSERT_LATE_ROWS
from nightledger.queries.histories_sql import merged

INPUT_TABLES = {
    "facts": "fact_transactions",
    **{dimension: f"dim_{dimension}_hist" for dimension in DIMENSION_COLUMNS},
}

# Matches the last row of an amount-probing sequence, given its card's last four ``results``, ``amounts`` and ``times``.
PROBING_CONDITION = """
    results = ['Отказ', 'Отказ', 'Отказ', 'Успешно']
    AND amounts = list_reverse_sort(list_distinct(amounts))
    AND times[4] <= times[1] + INTERVAL 20 MINUTE"""
LAST_FOUR_COLUMNS = """
    list(oper_result) OVER four AS results, list(amt) OVER four AS amounts, list(trans_date) OVER four AS times"""


def findings_sql(run_date="2020-05-02", tables=INPUT_TABLES, further="", midnight=None):
    """Build a subquery that applies all four rules and joins the flagged transactions to their clients by account."""
    midnight = midnight or f"TIMESTAMP '{run_date}'"
    return f"""(
        WITH holders AS (
            SELECT account_num, valid_to, passport_valid_to, passport_num AS passport, fio, phone
            FROM {open_rows(tables["accounts"])}
            LEFT JOIN (SELECT *, {FULL_NAME} AS fio FROM {open_rows(tables["clients"])}) ON client = client_id
        ), uses AS (
            SELECT used.*, card.card_num AS known_card, account_num
            FROM {tables["facts"]} used LEFT JOIN {open_rows(tables["cards"])} card ON used.card_num = card.card_num
        ), hops AS (
            SELECT trans_date, trans_id, card_num, account_num, '3' AS fraud_type
            FROM uses LEFT JOIN {open_rows(tables["terminals"])} ON terminal = terminal_id
            WHERE trans_date > {midnight} - INTERVAL 1 HOUR
            WINDOW in_time AS (
                PARTITION BY account_num ORDER BY trans_date, trans_id, terminal_city NULLS FIRST, card_num
            )
            QUALIFY lag(terminal_city) OVER in_time <> terminal_city
                AND lag(trans_date) OVER in_time > trans_date - INTERVAL 1 HOUR
        ), probes AS (
            SELECT trans_date, trans_id, card_num, account_num, '4' AS fraud_type, {LAST_FOUR_COLUMNS}
            FROM uses WHERE trans_date > {midnight} - INTERVAL 20 MINUTE
            WINDOW four AS (
                PARTITION BY known_card ORDER BY trans_date, trans_id, amt, oper_result, card_num ROWS 3 PRECEDING
            )
            QUALIFY {PROBING_CONDITION}
        ), of_the_day AS (
            SELECT trans_date, trans_id, card_num, holders.*
            FROM uses JOIN holders USING (account_num) WHERE trans_date::DATE = {midnight}
        )
        SELECT trans_date AS fraud_dt, passport, fio, phone, fraud_type, {midnight} + INTERVAL 27 HOUR AS report_dt,
            {further}
        FROM (
            SELECT *, '1' AS fraud_type FROM of_the_day WHERE passport_valid_to < trans_date
            UNION ALL BY NAME SELECT *, '2' AS fraud_type FROM of_the_day WHERE valid_to < trans_date
            UNION ALL BY NAME SELECT * FROM hops LEFT JOIN holders USING (account_num)
            UNION ALL BY NAME SELECT * FROM probes LEFT JOIN holders USING (account_num)
        )
    )"""


def report(run_date="2020-05-02", tables=INPUT_TABLES):
    return f"SELECT * FROM {findings_sql(run_date, tables)} WHERE passport IS NOT NULL"


FRAUD_EXPIRED_PASSPORT = f"SELECT * FROM {findings_sql()} WHERE fraud_type = '1'"
FRAUD_EXPIRED_CONTRACT = f"SELECT * FROM {findings_sql()} WHERE fraud_type = '2'"
FRAUD_TWO_CITIES = f"SELECT * FROM {findings_sql()} WHERE fraud_type = '3'"
FRAUD_AMOUNT_PROBING = f"SELECT * FROM {findings_sql()} WHERE fraud_type = '4'"
FRAUD_REPORT = report()
FRAUD_REPORT_OWN_DAY = (
    f"SELECT * FROM ({FRAUD_REPORT}) WHERE fraud_dt::DATE = DATE '2020-05-02'"
)
UNNAMED_FINDINGS = f"""
    SELECT fraud_dt, fraud_type, trans_id, card_num, account_num
    FROM {findings_sql(further="trans_id, card_num, account_num")} WHERE passport IS NULL"""

MERGED_HISTORIES = {
    f"merged_{dimension}": merged(dimension) for dimension in DIMENSION_COLUMNS
}
REPORT_AFTER_MERGE = report(
    tables={
        **INPUT_TABLES,
        **{dimension: f"merged_{dimension}" for dimension in DIMENSION_COLUMNS},
    }
)

REPORT_RESTATEMENT = with_ctes(
    MERGED_HISTORIES,
    f"""
    SELECT fraud_dt, passport, fio, phone, fraud_type,
        count(*) FILTER (side = 'before') AS rows_before, count(*) FILTER (side = 'after') AS rows_after
    FROM (SELECT *, 'before' AS side FROM ({FRAUD_REPORT}) UNION ALL SELECT *, 'after' FROM ({REPORT_AFTER_MERGE}))
    GROUP BY ALL HAVING rows_before <> rows_after""",
)

_INPUTS_BY_DAY_TEMPLATE = """
    FROM days JOIN {} ON trans_date > run_date - INTERVAL 1 HOUR AND trans_date < run_date + INTERVAL 1 DAY"""
_PER_DAY_INPUT_TABLES = {
    **INPUT_TABLES,
    "facts": f"(SELECT {FACT_COLUMNS} FROM later WHERE later.run_date = days.run_date)",
}

REISSUE_OUTDATED_REPORTS = with_ctes(
    {
        "days": "SELECT DISTINCT trans_date::DATE AS run_date FROM fact_transactions",
        "changed": f"SELECT {FACT_COLUMNS} FROM ({FACT_UPSERT_LATE_ROWS})",
        "earlier": _INPUTS_BY_DAY_TEMPLATE.format("fact_transactions"),
        "later": _INPUTS_BY_DAY_TEMPLATE.format("changed"),
        "different": "(FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier)",
    },
    f"""
    SELECT * REPLACE (
        if(run_date IN (SELECT run_date FROM different), TIMESTAMP '2020-05-06 12:00:00', report_dt) AS report_dt
    )
    FROM days, LATERAL {findings_sql(tables=_PER_DAY_INPUT_TABLES, midnight="days.run_date::TIMESTAMP")}
    WHERE passport IS NOT NULL""",
)
