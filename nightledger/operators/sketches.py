"""Profile the fact table with mergeable sketches, so tasks shuffle summaries instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import day_of
from nightledger.operators.joins import salted_lookup
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import MONEY

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000
# At or above this amount, a double may lose cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13
# Number of intermediate merge tasks, so that no single task has to merge every partial sketch.
_NUM_MERGE_TASKS = 256


def estimate_active_cards(
    facts: DataFrame, histories: DimensionHistories, trailing_days: int = 7
) -> DataFrame:
    """Return transaction counts and approximate daily and trailing-window distinct card counts per city and day."""
    daily_df = (
        salted_lookup(
            facts, histories.terminal_cities(), "terminal", "trans_date", "inner"
        )
        .groupBy("terminal_city", day_of("trans_date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("card_num"), _HLL_PRECISION).alias("cards"),
        )
    )
    window_end_day = F.explode(
        F.array(*(F.date_add("day", offset) for offset in range(trailing_days)))
    )
    is_same_day = F.col("day") == F.col("trans_day")
    return (
        daily_df.withColumn("trans_day", window_end_day)
        .groupBy("terminal_city", "trans_day")
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("transactions"),
            F.sum(F.when(is_same_day, F.hll_sketch_estimate("cards"))).alias(
                "cards_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_week"),
        )
        .filter(F.isnotnull("transactions"))
    )


def estimate_amount_quantiles(facts: DataFrame) -> DataFrame:
    """Return the row count and approximate p50, p95 and p99 amounts per operation type and result.

    Each quantile is an amount present in the data. The sketch uses doubles, so an estimate too large
    to be exact is joined back to its original amount. The scan for these large amounts skips nearly
    all files based on their statistics.
    """
    group_columns = ["oper_type", "oper_result"]
    amount_as_double = F.col("amt").cast("double")
    estimates_df = facts.groupBy(*group_columns).agg(
        F.count("*").alias("transactions"),
        F.percentile_approx(
            amount_as_double, list(QUANTILES.values()), _RANK_ACCURACY
        ).alias("estimates"),
    )
    large_amounts_df = facts.filter(
        ~F.col("amt").between(-_MAX_EXACT_DOUBLE_AMOUNT, _MAX_EXACT_DOUBLE_AMOUNT)
    )
    exact_amounts_df = large_amounts_df.groupBy(
        *group_columns, amount_as_double.alias("estimate")
    ).agg(F.min("amt").alias("original"))
    amount = F.coalesce("original", F.col("estimate").try_cast(MONEY))
    return (
        estimates_df.select(
            *group_columns,
            "transactions",
            F.posexplode("estimates").alias("position", "estimate"),
        )
        .join(exact_amounts_df, [*group_columns, "estimate"], "left")
        .groupBy(*group_columns, "transactions")
        .agg(
            *(
                F.min(F.when(F.col("position") == index, amount)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def find_heavy_hitters(
    facts: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return cards and terminals with at least ``min_share`` of all rows; those up to ``tolerance`` below may also appear.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of all rows, regardless of
    row order. It is sized for half the tolerance, and the threshold is ``min_share - tolerance / 2``.
    """
    key_columns = {"card": "card_num", "terminal": "terminal"}
    num_counters = round(8 / tolerance)
    top_k = round(1 / (min_share - tolerance))
    partial_sketches_df = facts.groupBy(
        (F.spark_partition_id() % _NUM_MERGE_TASKS).alias("merger")
    ).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate({column}, {num_counters})").alias(kind)
            for kind, column in key_columns.items()
        ),
    )
    # Group by a constant because Spark fails to combine sketches on empty input.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        *(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine({kind}, {num_counters}), {top_k})"
            ).alias(kind)
            for kind in key_columns
        ),
    )
    return (
        merged_df.unpivot("rows", list(key_columns), "key_kind", "top")
        .select(
            "rows", "key_kind", F.inline("top").alias("entity_key", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= (min_share - tolerance / 2) * F.col("rows"))
        .drop("rows")
    )
