import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightledger.operators.sequences import (
    LagSpec,
    SequenceSpec,
    with_forward_fill,
    with_lags,
    with_running_sum,
)
from nightledger.schemas import LONG, TIMESTAMP, STRING, Table
from tests.building import create_dataframe
from tests.comparing import collect_row_counts

EVENTS = Table(
    "events",
    {"key": STRING, "part": STRING, "time": TIMESTAMP, "number": LONG, "value": LONG},
)

parametrize_orderings = pytest.mark.parametrize(
    "ordering",
    [
        SequenceSpec(["key"], ["time", "number"]),
        SequenceSpec(["key"], ["time", "number"], spread=timedelta(minutes=96)),
        SequenceSpec(
            ["key"], ["time", "number"], spread=timedelta(minutes=96), backwards=True
        ),
        SequenceSpec(["key"], ["time", "number"], spread=timedelta(minutes=11)),
    ],
)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events with a hot key, a null key, rare keys and tied timestamps around the Unix epoch."""
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, "warm", f"rare{rng.randrange(40)}"]),
            rng.choice("ab"),
            datetime(1970, 1, 1) + timedelta(seconds=round(rng.gauss(0, 400))),
            number,
            rng.choice([None] * 9 + [number]),
        )
        for number in range(900)
    ]
    return create_dataframe(spark, EVENTS, rows)


@parametrize_orderings
def test_lags_match_native_window(events, ordering):
    lag_specs = LagSpec("near", F.col("number")), LagSpec(
        "far", F.col("value"), depth=3, within=["part"]
    )
    expected_df = events.select(
        "*",
        F.lag("number").over(ordering.window()),
        *(F.lag("value", offset).over(ordering.window("part")) for offset in (1, 2, 3)),
    )
    assert collect_row_counts(
        with_lags(events, ordering, *lag_specs)
    ) == collect_row_counts(expected_df)


@parametrize_orderings
def test_running_aggregates_match_native_window(events, ordering):
    running_window = ordering.window().rowsBetween(Window.unboundedPreceding, 0)
    expected_df = events.select(
        "*",
        F.sum("number").over(running_window),
        F.last("value", True).over(running_window),
    )
    summed_df = with_running_sum(events, ordering, "total", F.col("number"))
    assert collect_row_counts(
        with_forward_fill(summed_df, ordering, "known", F.col("value"))
    ) == collect_row_counts(expected_df)


def test_lags_treat_duplicates_as_consecutive_rows(events):
    duplicates_df = events.select("key", "time")
    ordering = SequenceSpec(["key"], ["time"], spread=timedelta(minutes=96))
    expected_df = duplicates_df.select(
        "*", *(F.lag("time", offset).over(ordering.window()) for offset in (1, 2))
    )
    assert collect_row_counts(
        with_lags(duplicates_df, ordering, LagSpec("time", F.col("time"), depth=2))
    ) == collect_row_counts(expected_df)


def test_hot_key_in_single_input_partition_is_distributed_across_tasks(spark, settings):
    start = F.expr("timestamp_ntz'2020-05-02'")
    skewed_df = spark.range(20_000).select(
        F.lit("hot").alias("key"), (start + F.make_dt_interval(secs="id")).alias("time")
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged_df = with_lags(
            skewed_df.repartition("key"),
            SequenceSpec(["key"], ["time"]),
            LagSpec("before", F.col("time")),
        )
        partition_counts = (
            lagged_df.groupBy(F.spark_partition_id()).agg(F.count("before_1")).collect()
        )
    assert sum(count for _, count in partition_counts) == 19_999
    assert max(count for _, count in partition_counts) < 20_000 / 4
