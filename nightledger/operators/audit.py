"""Data quality checks for the key and referential constraints that the warehouse does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.values import matching_condition_names
from nightledger.operators.joins import union_all
from nightledger.operators.sequences import (
    VERSION_SPREAD,
    SequenceSpec,
    with_running_sum,
)
from nightledger.operators.versions import DimensionHistories, is_open
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    Dimension,
)

_ENTITY_KEY = ["dimension", "entity_key"]


def audit_histories(histories: DimensionHistories) -> DataFrame:
    """Return one row per key and history defect that would drop or duplicate the key's report findings.

    Overlaps and gaps are detected with a sweep line over interval boundaries, which avoids a
    self-join. The number of active rows exceeds one in an overlap, and falls to zero before the
    last boundary in a gap.
    """
    intervals_df = union_all(
        _get_distinct_intervals(histories.all(dimension), dimension)
        for dimension in DIMENSIONS
    )
    is_non_empty = F.col("end_dt") > F.col("start_dt")
    # Row-level metrics are attributed to the interval's start boundary.
    is_start = F.col("side") == 0
    boundaries_df = (
        intervals_df.select(
            "*", F.posexplode(F.array("start_dt", "end_dt")).alias("side", "instant")
        )
        .filter(is_start | is_non_empty)
        .groupBy(*_ENTITY_KEY, "instant")
        .agg(
            F.sum(F.when(~is_non_empty, 0).when(is_start, 1).otherwise(-1)).alias(
                "step"
            ),
            F.sum(F.when(is_start, F.col("copies"))).alias("rows"),
            F.sum(F.when(is_start & is_open(), F.col("copies")).otherwise(0)).alias(
                "open_rows"
            ),
            F.bool_or(F.col("copies") > 1).alias("is_repeated"),
            F.bool_or(~is_non_empty).alias("is_empty"),
        )
    )
    spec = SequenceSpec(_ENTITY_KEY, ["instant"], spread=VERSION_SPREAD)
    active_counts_df = with_running_sum(boundaries_df, spec, "in_force", F.col("step"))
    problems = {
        "no_open_row": F.sum("open_rows") == 0,
        "several_open_rows": F.sum("open_rows") > 1,
        "repeated_row": F.bool_or("is_repeated"),
        "empty_interval": F.bool_or("is_empty"),
        "overlap": F.max("in_force") > 1,
        "gap": F.count_if((F.col("in_force") == 0) & (F.col("step") < 0)) > 1,
    }
    return (
        active_counts_df.groupBy(*_ENTITY_KEY)
        .agg(
            matching_condition_names(problems).alias("problems"),
            F.sum("rows").alias("history_rows"),
        )
        .select(*_ENTITY_KEY, F.explode("problems").alias("problem"), "history_rows")
    )


def find_orphan_keys(facts: DataFrame, histories: DimensionHistories) -> DataFrame:
    """Return foreign keys in facts or open rows that have no open row in the referenced dimension."""
    foreign_keys = {
        "fact_card": (facts, "card_num", CARDS),
        "fact_terminal": (facts, "terminal", TERMINALS),
        "card_account": (histories.open(CARDS), "account_num", ACCOUNTS),
        "account_client": (histories.open(ACCOUNTS), "client", CLIENTS),
    }
    return union_all(
        _find_unmatched_keys(df, column, histories.all(target), target).select(
            F.lit(name).alias("link"), "*"
        )
        for name, (df, column, target) in foreign_keys.items()
    )


def _get_distinct_intervals(history: DataFrame, dimension: Dimension) -> DataFrame:
    return (
        history.groupBy(*dimension.history.columns)
        .agg(F.count("*").alias("copies"))
        .select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("entity_key"),
            "start_dt",
            "end_dt",
            "copies",
        )
    )


def _find_unmatched_keys(
    df: DataFrame, column: str, history: DataFrame, dimension: Dimension
) -> DataFrame:
    referenced_keys_df = df.groupBy(F.col(column).alias("missing_key")).agg(
        F.count("*").alias("referring_rows")
    )
    dimension_keys_df = history.groupBy(F.col(dimension.key).alias("missing_key")).agg(
        F.bool_or(is_open()).alias("is_open")
    )
    key_state = F.when(F.isnull("is_open"), "absent").otherwise("closed")
    return (
        referenced_keys_df.join(dimension_keys_df, "missing_key", "left")
        .filter(F.isnull("is_open") | ~F.col("is_open"))
        .select("missing_key", "referring_rows", key_state.alias("key_state"))
    )
