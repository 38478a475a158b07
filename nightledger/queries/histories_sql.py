"""DuckDB reference SQL for the queries in ``histories``."""

from nightledger.queries.common_sql import (
    DIMENSION_COLUMNS,
    FULL_NAME,
    OPEN_END_DT,
    current,
    union_all_dimensions,
    latest,
    open_rows,
    columns_equal,
    tracked_columns,
)


def changed_rows(dimension, staging=None, history=None):
    return f"""(
        SELECT * FROM {staging or f"stg_{dimension}"} s
        WHERE NOT EXISTS (FROM {history or f"dim_{dimension}_hist"} h WHERE {columns_equal(tracked_columns(dimension), "s", "h")})
    )"""


def merged(dimension, staging=None, history=None):
    key = DIMENSION_COLUMNS[dimension][0]
    changed = changed_rows(dimension, staging, history)
    return f"""
        SELECT old.* REPLACE (coalesce(CASE WHEN end_dt = {OPEN_END_DT} THEN first_change END, end_dt) AS end_dt)
        FROM {history or f"dim_{dimension}_hist"} old
        LEFT JOIN (SELECT {key}, min(start_dt) AS first_change FROM {changed} GROUP BY {key}) USING ({key})
        UNION ALL SELECT *, {OPEN_END_DT} FROM {changed}"""


HISTORY_MERGE_TERMINALS = merged("terminals")
HISTORY_MERGE_CARDS = merged("cards")
HISTORY_MERGE_ACCOUNTS = merged("accounts")
HISTORY_MERGE_CLIENTS = merged("clients")

HISTORY_UPSERT_CLIENTS_STRICT = f"""
    WITH changed AS (
        SELECT * FROM {latest("clients", "stg_clients")} s
        WHERE NOT EXISTS (FROM {open_rows("dim_clients_hist")} h WHERE {columns_equal(DIMENSION_COLUMNS["clients"], "s", "h")})
          AND NOT EXISTS (FROM dim_clients_hist h WHERE h.client_id = s.client_id AND h.start_dt >= s.start_dt)
    )
    SELECT old.* REPLACE (coalesce(CASE WHEN end_dt::DATE = {OPEN_END_DT} THEN changed.start_dt END, end_dt) AS end_dt)
    FROM dim_clients_hist old LEFT JOIN changed USING (client_id)
    UNION ALL SELECT *, {OPEN_END_DT} FROM changed"""


def _pending_changes_sql(dimension):
    key, *attributes = DIMENSION_COLUMNS[dimension]
    history_for_key = f"FROM dim_{dimension}_hist h WHERE h.{key} = c.{key}"
    return f"""
        SELECT '{dimension}' AS dimension, {key} AS entity_key, start_dt,
            concat_ws('|', {", ".join(attributes)}) AS new_values, NOT EXISTS ({history_for_key}) AS is_new_key,
            (SELECT count(*) {history_for_key} AND end_dt = {OPEN_END_DT}) AS closes_rows
        FROM {changed_rows(dimension)} c"""


def _pending_closings_sql(dimension):
    key, *attributes = DIMENSION_COLUMNS[dimension]
    return f"""
        SELECT *, closed_at <= start_dt AS is_voided FROM (
            SELECT '{dimension}' AS dimension, {key} AS entity_key, start_dt,
                concat_ws('|', {", ".join(attributes)}) AS old_values,
                (SELECT min(c.start_dt) FROM {changed_rows(dimension)} c WHERE c.{key} = old.{key}) AS closed_at
            FROM dim_{dimension}_hist old WHERE end_dt = {OPEN_END_DT}
        ) WHERE closed_at IS NOT NULL"""


def _open(dimension):
    key, *attributes = DIMENSION_COLUMNS[dimension]
    return f"""
        SELECT '{dimension}' AS dimension, {key} AS entity_key, start_dt,
            concat_ws('|', {", ".join(attributes)}) AS open_values
        FROM {open_rows(f"dim_{dimension}_hist")}"""


def _missed_changes_sql(dimension):
    history = f"dim_{dimension}_hist"
    tracked_columns_match = columns_equal(tracked_columns(dimension), "s", "h")
    return f"""
        SELECT '{dimension}' AS dimension, {DIMENSION_COLUMNS[dimension][0]} AS entity_key, start_dt,
            if(EXISTS (FROM {open_rows(history)} h WHERE {tracked_columns_match}), 'untracked', 'closed_version') AS reason
        FROM {latest(dimension, f"stg_{dimension}")} s
        WHERE EXISTS (FROM {history} h WHERE {tracked_columns_match})
          AND NOT EXISTS (FROM {open_rows(history)} h WHERE {columns_equal(DIMENSION_COLUMNS[dimension], "s", "h")})"""


def _integrity_audit_sql(dimension):
    key = DIMENSION_COLUMNS[dimension][0]
    return f"""
        WITH versions AS (SELECT {key} AS entity_key, start_dt, end_dt, h AS whole FROM dim_{dimension}_hist h),
        covering AS (SELECT DISTINCT * FROM versions WHERE start_dt < end_dt),
        keys AS (
            SELECT entity_key, count(*) AS history_rows, count(*) FILTER (end_dt::DATE = {OPEN_END_DT}) AS open_rows
            FROM versions GROUP BY entity_key
        ),
        problems(entity_key, problem) AS (
            SELECT entity_key, 'no_open_row' FROM keys WHERE open_rows = 0
            UNION SELECT entity_key, 'several_open_rows' FROM keys WHERE open_rows > 1
            UNION SELECT entity_key, 'repeated_row' FROM versions GROUP BY entity_key, whole HAVING count(*) > 1
            UNION SELECT entity_key, 'empty_interval' FROM versions WHERE end_dt <= start_dt
            UNION SELECT entity_key, 'overlap' FROM covering a JOIN covering b USING (entity_key)
                WHERE a.whole <> b.whole AND a.start_dt < b.end_dt AND b.start_dt < a.end_dt
            UNION SELECT entity_key, 'gap' FROM covering a JOIN covering b USING (entity_key)
                WHERE b.end_dt > a.end_dt GROUP BY entity_key, a.end_dt HAVING min(b.start_dt) > a.end_dt
        )
        SELECT '{dimension}' AS dimension, entity_key, problem, history_rows
        FROM problems JOIN keys USING (entity_key)"""


PENDING_CHANGES = union_all_dimensions(_pending_changes_sql)
PENDING_CLOSINGS = union_all_dimensions(_pending_closings_sql)
OPEN_VERSIONS = union_all_dimensions(_open)
MISSED_CHANGES = union_all_dimensions(_missed_changes_sql)
HISTORY_INTEGRITY_AUDIT = union_all_dimensions(_integrity_audit_sql)

HISTORY_REBUILD_ACCOUNTS = f"""
    WITH kept AS (
        SELECT * FROM stg_accounts
        QUALIFY row_number() OVER (PARTITION BY account_num, start_dt ORDER BY valid_to DESC, client DESC) = 1
    ), starts AS (
        SELECT * FROM kept
        QUALIFY (valid_to, client) IS DISTINCT FROM
            lag((valid_to, client)) OVER (PARTITION BY account_num ORDER BY start_dt)
    )
    SELECT *, lead(start_dt, 1, {OPEN_END_DT}) OVER in_time AS end_dt, row_number() OVER in_time AS version_no
    FROM starts WINDOW in_time AS (PARTITION BY account_num ORDER BY start_dt)"""

HISTORY_REPAIR_TERMINALS = """
    WITH kept AS (
        SELECT *, (terminal_type, terminal_city, terminal_adress) AS attributes FROM dim_terminals_hist
        QUALIFY row_number() OVER (PARTITION BY terminal_id, start_dt ORDER BY end_dt DESC, attributes DESC) = 1
    ), starts AS (
        SELECT *, arg_max(end_dt, start_dt) OVER (PARTITION BY terminal_id) AS last_end FROM kept
        QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY terminal_id ORDER BY start_dt)
    )
    SELECT terminal_id, terminal_type, terminal_city, terminal_adress, start_dt,
        coalesce(lead(start_dt) OVER (PARTITION BY terminal_id ORDER BY start_dt), last_end) AS end_dt
    FROM starts"""

CURRENT_CARD_HOLDERS = f"""
    SELECT card_num, account_num, valid_to, client AS client_id, fio, passport_num, passport_valid_to, phone
    FROM {current("cards")}
    LEFT JOIN {current("accounts")} USING (account_num)
    LEFT JOIN (SELECT *, {FULL_NAME} AS fio FROM {current("clients")}) holder ON holder.client_id = client"""

CLIENT_CHANGE_LOG = " UNION ALL ".join(f"""(
    SELECT client_id, row_number() OVER in_time AS version_no, '{name}' AS attribute_name,
        lag({name}::VARCHAR) OVER in_time AS old_value, {name}::VARCHAR AS new_value, start_dt AS changed_at
    FROM (SELECT DISTINCT * FROM dim_clients_hist)
    WINDOW in_time AS (PARTITION BY client_id ORDER BY start_dt, end_dt, {", ".join(DIMENSION_COLUMNS["clients"][1:])})
    QUALIFY old_value <> new_value)""" for name in DIMENSION_COLUMNS["clients"][1:])
