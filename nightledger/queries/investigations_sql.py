"""DuckDB reference SQL for the queries in ``investigations``."""

from nightledger.queries.common_sql import (
    DISTINCT_FACTS,
    FACT_ORDER,
    LATEST_VERDICTS,
    current,
    with_ctes,
)
from nightledger.queries.histories_sql import CURRENT_CARD_HOLDERS

CITY_CHANGES = f"""(
    SELECT account_num, trans_id, trans_date, terminal_city,
        lag(trans_date) OVER in_time AS previous_date, lag(terminal_city) OVER in_time AS previous_city
    FROM {DISTINCT_FACTS} JOIN {current("cards")} USING (card_num)
    LEFT JOIN {current("terminals")} ON terminal = terminal_id
    WINDOW in_time AS (PARTITION BY account_num ORDER BY {FACT_ORDER})
    QUALIFY previous_city <> terminal_city
)"""

TWO_CITIES_ANY_PAIR = f"""
    WITH visits AS (
        SELECT DISTINCT account_num, trans_date, terminal_city FROM fact_transactions
        JOIN {current("cards")} USING (card_num) JOIN {current("terminals")} ON terminal = terminal_id
    )
    SELECT v.*, o.trans_date AS other_date, o.terminal_city AS other_city
    FROM visits v JOIN visits o ON v.account_num = o.account_num AND v.terminal_city <> o.terminal_city
        AND o.trans_date <= v.trans_date AND o.trans_date > v.trans_date - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY v ORDER BY other_date DESC, other_city) = 1"""

TWO_CITIES_WINDOW_SWEEP = f"""
    SELECT window_minutes, count(account_num) AS alerts, count(DISTINCT account_num) AS accounts
    FROM (SELECT unnest([5, 15, 30, 60, 120, 240]) AS window_minutes)
    LEFT JOIN {CITY_CHANGES} ON trans_date < previous_date + to_minutes(window_minutes)
    GROUP BY window_minutes"""

PROBING_CHAINS = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY card_num ORDER BY {FACT_ORDER}) AS place FROM {DISTINCT_FACTS}
    ), walk AS (
        SELECT trans_id, card_num, trans_date, amt, place, place AS reached,
            trans_date AS reached_date, amt AS reached_amt, terminal
        FROM numbered WHERE oper_result = 'Успешно'
        UNION ALL
        SELECT w.trans_id, w.card_num, w.trans_date, w.amt, w.place, n.place, n.trans_date, n.amt, n.terminal
        FROM walk w JOIN numbered n ON n.card_num = w.card_num AND n.place = w.reached - 1
        WHERE n.oper_result = 'Отказ' AND n.amt > w.reached_amt AND n.trans_date >= w.trans_date - INTERVAL 20 MINUTE
    )
    SELECT trans_id, card_num, trans_date, amt, count(*) - 1 AS declines, arg_min(reached_date, reached) AS first_date,
        arg_min(reached_amt, reached) AS first_amt, count(DISTINCT terminal) AS terminals
    FROM walk GROUP BY trans_id, card_num, trans_date, amt, place HAVING declines >= 3"""

CARD_VELOCITY = f"""
    SELECT DISTINCT card_num, trans_date, count(*) OVER span AS trans_count,
        count(*) FILTER (oper_result = 'Отказ') OVER span AS declined_count,
        (sum(amt) OVER span)::DECIMAL(28, 2) AS amt_sum
    FROM {DISTINCT_FACTS}
    WINDOW span AS (PARTITION BY card_num ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING)
    QUALIFY trans_count > 3"""

EXPIRY_WATCHLIST = " UNION ALL ".join(
    f"""
    SELECT '{document_kind}' AS document_kind, {key} AS entity_key, d.{expiry_column} AS valid_to,
        (d.{expiry_column} - DATE '2020-05-02')::INTEGER AS days_left,
        count(DISTINCT card_num) AS cards, max(trans_date) AS last_used
    FROM {current(dimension)} d
    LEFT JOIN ({CURRENT_CARD_HOLDERS}) USING ({key}) LEFT JOIN fact_transactions USING (card_num)
    WHERE d.{expiry_column} BETWEEN DATE '2020-05-02' AND DATE '2020-06-01' GROUP BY {key}, d.{expiry_column}"""
    for document_kind, dimension, key, expiry_column in [
        ("passport", "clients", "client_id", "passport_valid_to"),
        ("contract", "accounts", "account_num", "valid_to"),
    ]
)

LINKED_CLIENT_GROUPS = """
    WITH RECURSIVE holdings(client_id, kind, held) AS (
        SELECT client_id, 1, passport_num FROM dim_clients_hist
        UNION ALL SELECT client_id, 2, phone FROM dim_clients_hist
        UNION ALL SELECT client_id, 3, account_num FROM dim_clients_hist JOIN dim_accounts_hist ON client = client_id
    ), pairs AS MATERIALIZED (
        SELECT DISTINCT a.client_id AS one, b.client_id AS other
        FROM holdings a JOIN holdings b USING (kind, held) WHERE held <> ''
    ), reach(client_id, reached) AS (
        SELECT client_id, client_id FROM dim_clients_hist
        UNION SELECT client_id, other FROM reach JOIN pairs ON reached = one
    )
    SELECT client_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY client_id"""

_SOURCE_CARDS = f"SELECT DISTINCT card_num FROM fact_transactions JOIN {LATEST_VERDICTS} USING (trans_id) WHERE is_fraud"

FRAUD_EXPOSURE_HOPS = f"""
    WITH RECURSIVE links(one, other) AS (
        SELECT 'c' || card_num, 'a' || account_num FROM dim_cards_hist
        UNION ALL SELECT 'o' || client, 'a' || account_num FROM dim_accounts_hist
    ), both_ways AS MATERIALIZED (
        SELECT DISTINCT * FROM (FROM links UNION ALL SELECT other, one FROM links)
    ), reach(node, hops, source_card) USING KEY (node) AS (
        SELECT 'c' || card_num, 0, card_num FROM ({_SOURCE_CARDS})
        UNION ALL
        SELECT other, min(hops) + 1, min(source_card) FROM reach JOIN both_ways ON node = one
        WHERE other NOT IN (SELECT node FROM recurring.reach) GROUP BY other
    )
    SELECT node[2:] AS card_num, hops, source_card FROM reach WHERE node LIKE 'c%'"""


def _risk_ctes(iterations):
    ctes = {
        "sources": _SOURCE_CARDS,
        "uses": """
            SELECT *, count(*) OVER (PARTITION BY card_num) AS terminals, count(*) OVER (PARTITION BY terminal) AS cards
            FROM (SELECT DISTINCT card_num, terminal FROM fact_transactions)""",
        "scores_0": """
            SELECT DISTINCT card_num, if(card_num IN (FROM sources), 1 / (SELECT count(*) FROM sources), 0) AS score
            FROM uses""",
    }
    for step in range(1, iterations + 1):
        ctes[f"risks_{step}"] = f"""
            SELECT terminal, cards, sum(score / terminals) AS risk
            FROM uses JOIN scores_{step - 1} USING (card_num) GROUP BY ALL"""
        ctes[
            f"scores_{step}"
        ] = f"""
            SELECT card_num, 0.15 * any_value(score) + 0.85 * sum(risk / cards) AS score
            FROM uses JOIN risks_{step} USING (terminal, cards) JOIN scores_0 USING (card_num) GROUP BY card_num"""
    return ctes


TERMINAL_RISK_SPREAD = with_ctes(_risk_ctes(10), "FROM risks_10")
