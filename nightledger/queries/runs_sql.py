"""DuckDB SQL equivalents of the queries in ``runs``."""

from nightledger.queries.common_sql import (
    DIMENSION_COLUMNS,
    FACT_COLUMNS,
    ON_DATE_ROWS,
    OPEN_END_DT,
    with_ctes,
)
from nightledger.queries.histories_sql import changed_rows, merged
from nightledger.queries.loads_sql import loaded_facts, staged
from nightledger.queries.rules_sql import MERGED_HISTORIES, REPORT_AFTER_MERGE, report

# SQL has no loops, so multi-run queries are unrolled and cover only these drop dates.
PENDING_DAYS = ["2020-05-02", "2020-05-03", "2020-05-04", "2020-05-05", "2020-05-06"]


def nightly_run_ctes(run_dates, initial_history_template):
    """Build CTEs for the tables after each run, numbered from 1; the template is formatted with the dimension name."""
    ctes = {"facts_0": "FROM fact_transactions"}
    for dimension in DIMENSION_COLUMNS:
        ctes[f"staged_{dimension}_0"] = f"FROM stg_{dimension}"
        ctes[f"{dimension}_0"] = f"FROM {initial_history_template.format(dimension)}"
    for night, run_date in enumerate(run_dates, 1):
        drop_cte = f"drop_{night}"
        ctes[drop_cte] = f"FROM {ON_DATE_ROWS} WHERE drop_date = DATE '{run_date}'"
        ctes[f"facts_{night}"] = (
            f"FROM facts_{night - 1} UNION ALL {loaded_facts(drop_cte)}"
        )
        for dimension in DIMENSION_COLUMNS:
            staging_cte = f"staged_{dimension}_{night}"
            ctes[staging_cte] = (
                f"FROM staged_{dimension}_{night - 1} UNION ALL {staged(dimension, drop_cte)}"
            )
            ctes[f"{dimension}_{night}"] = merged(
                dimension, staging_cte, f"{dimension}_{night - 1}"
            )
        ctes[f"report_{night}"] = report(
            run_date,
            {name: f"{name}_{night}" for name in ["facts", *DIMENSION_COLUMNS]},
        )
    return ctes


def union_pending_days(build_query):
    """Union ``build_query(night)`` over every night that has a drop, after merging the initial staging rows."""
    run_queries = [
        f"SELECT DATE '{run_date}' AS run_date, * FROM ({build_query(night)}) WHERE EXISTS (FROM drop_{night})"
        for night, run_date in enumerate(PENDING_DAYS, 1)
    ]
    return with_ctes(
        {**MERGED_HISTORIES, **nightly_run_ctes(PENDING_DAYS, "merged_{}")},
        " UNION ALL ".join(run_queries),
    )


NEXT_RUN_CTES = nightly_run_ctes(["2020-05-03"], "dim_{}_hist")
DAILY_RUN = with_ctes(NEXT_RUN_CTES, "FROM report_1")
CATCH_UP_RUNS = union_pending_days("FROM report_{}".format)
RESUME_STOPPED_RUN = with_ctes(MERGED_HISTORIES, REPORT_AFTER_MERGE)


def _catalog_objects():
    yield "fact_transactions", "table", FACT_COLUMNS.replace(
        " ", ""
    ), "fact_transactions"
    yield "report", "table", "fraud_dt,passport,fio,phone,fraud_type,report_dt", "range(0)"
    for dimension, columns in DIMENSION_COLUMNS.items():
        column_names = ",".join([*columns, "start_dt"])
        yield f"stg_{dimension}", "table", column_names, f"stg_{dimension}"
        yield f"dim_{dimension}_hist", "table", f"{column_names},end_dt", f"dim_{dimension}_hist"
        yield f"{dimension}_update_view", "view", column_names, changed_rows(dimension)


CREATE_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS kind, '{column_names}' AS column_names, count(*) AS row_count FROM {source}"
    for name, kind, column_names, source in _catalog_objects()
)


def _catalog_objects_by_stage():
    """Yield the stage, object name, source relation, timestamp column and open-row count expression."""
    oldest_days = "SELECT DISTINCT trans_date::DATE FROM facts_1 ORDER BY 1 LIMIT 2"
    for stage_index, stage in enumerate(
        ["created", "loaded", "merged", "reported", "pruned"]
    ):
        is_loaded, is_merged, is_reported, is_pruned = (
            int(stage_index >= step) for step in (1, 2, 3, 4)
        )
        facts = (
            f"(FROM facts_1 WHERE trans_date::DATE NOT IN ({oldest_days}))"
            if is_pruned
            else f"facts_{is_loaded}"
        )
        yield stage, "fact_transactions", facts, "trans_date", "NULL"
        yield stage, "report", f"(FROM report_1 WHERE {is_reported} = 1)", "fraud_dt", "NULL"
        for dimension in DIMENSION_COLUMNS:
            staging_cte = f"staged_{dimension}_{is_loaded}"
            history_cte = f"{dimension}_{is_merged}"
            yield stage, f"stg_{dimension}", staging_cte, "start_dt", "NULL"
            yield stage, f"dim_{dimension}_hist", history_cte, "start_dt", f"count(*) FILTER (end_dt::DATE = {OPEN_END_DT})"
            yield stage, f"{dimension}_update_view", changed_rows(
                dimension, staging_cte, history_cte
            ), "start_dt", "NULL"


LIVE_SQL_CATALOG = with_ctes(
    NEXT_RUN_CTES,
    " UNION ALL ".join(
        f"""
        SELECT '{stage}' AS stage, '{name}' AS object_name, count(*) AS row_count, ({open_count_expr})::BIGINT AS open_rows,
            min({timestamp_column}) AS earliest_dt, max({timestamp_column}) AS latest_dt
        FROM {source}"""
        for stage, name, source, timestamp_column, open_count_expr in _catalog_objects_by_stage()
    ),
)
