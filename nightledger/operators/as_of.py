"""As-of join of events with an SCD type 2 history whose validity intervals may overlap or have gaps.

A version is valid at a given time if ``start_dt <= time < end_dt``. If several are valid, the latest start
wins, with ties broken by the greatest attribute values. Joining on the key and filtering on time would
pair every event with every version of its key. Instead:

* For keys with few versions (nearly all keys), the versions are joined to the events as one short array.
* For keys with many versions, they are flattened into a timeline and merged with the events in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.times import to_ticks
from nightledger.operators.joins import count_by_key, lookup, salted_lookup
from nightledger.operators.sequences import SequenceSpec, with_forward_fill
from nightledger.schemas import Dimension
from nightledger.sources.scratch import materialize

MAX_ARRAY_VERSIONS = 64

# 2**59 microseconds exceeds the supported timestamp range.
_BUCKET_LEVELS = 59


def join_as_of(
    events: DataFrame,
    time_col: str,
    history: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add to each event the ``attributes`` of its key's version valid at ``time_col``, or nulls if there is none.

    Eagerly runs one aggregation over the history to check whether any key has many versions. Keys
    with many events are salted; pass per-key ``counts`` to avoid scanning the events to find them.
    """
    key = dimension.key
    counts = count_by_key(events, key) if counts is None else counts
    version = F.struct("start_dt", *dimension.attributes, "end_dt").alias("version")
    versions = history.filter(F.col("start_dt") < F.col("end_dt")).select(key, version)
    long_history_keys = (
        versions.groupBy(key)
        .count()
        .filter(F.col("count") > MAX_ARRAY_VERSIONS)
        .select(key)
    )

    if long_history_keys.isEmpty():
        matched_df = _match_in_arrays(events, versions, key, time_col, counts)
    else:
        # Materialize because the events are read several times below.
        events, long_history_keys = materialize(events), materialize(long_history_keys)
        array_inputs, timeline_inputs = (
            [lookup(df, long_history_keys, key, how) for df in (events, versions)]
            for how in ("left_anti", "left_semi")
        )
        matched_df = _match_in_arrays(*array_inputs, key, time_col, counts).unionByName(
            _match_on_timeline(*timeline_inputs, key, time_col)
        )
    return matched_df.select(
        *events.columns, *(F.col("version")[name].alias(name) for name in attributes)
    )


def _match_in_arrays(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, counts: DataFrame
) -> DataFrame:
    sorted_versions = versions.groupBy(key).agg(
        F.sort_array(F.collect_list("version"), asc=False).alias("versions")
    )
    valid_versions = F.filter(
        "versions",
        lambda row: (row.start_dt <= F.col(time_col)) & (F.col(time_col) < row.end_dt),
    )
    joined_df = salted_lookup(events, sorted_versions, key, time_col, counts=counts)
    return joined_df.withColumn("version", F.get(valid_versions, 0)).drop("versions")


def _match_on_timeline(
    events: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    # Wrap the version in a struct so that a null version (a gap in the history) is forward-filled too.
    change_points = _build_timeline(versions, key).select(
        key,
        F.col("instant").alias(time_col),
        F.lit(False).alias("_is_event"),
        F.struct("version").alias("_turn"),
    )
    event_times = (
        events.select(key, time_col).distinct().withColumn("_is_event", F.lit(True))
    )
    merged_df = change_points.unionByName(event_times, allowMissingColumns=True)
    filled_df = with_forward_fill(
        merged_df,
        SequenceSpec([key], [time_col, "_is_event"]),
        "_last_turn",
        F.col("_turn"),
    )
    return lookup(
        events,
        filled_df.filter("_is_event").select(key, time_col, "_last_turn.version"),
        [key, time_col],
    )


def _build_timeline(versions: DataFrame, key: str) -> DataFrame:
    """Return the valid version, or null, as of each instant at which one of the key's versions starts or ends.

    As in a segment tree, time is divided into buckets of 1, 2, 4, ... microseconds. Each version is indexed
    under the few buckets that exactly cover its interval, and each instant probes the one bucket per level
    that contains it. This bounds the work per version, however many other versions it overlaps.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_BUCKET_LEVELS - 1))).alias("level")
    first_bucket = _time_bucket(to_ticks(F.col("version.start_dt")) - 1) + 1
    last_bucket = _time_bucket(to_ticks(F.col("version.end_dt"))) - 1
    # An edge bucket is needed unless it merges with its sibling into a bucket at the next level.
    edge_buckets = F.array_compact(
        F.array(
            F.when(first_bucket % 2 == 1, first_bucket),
            F.when(last_bucket % 2 == 0, last_bucket),
        )
    )
    buckets = (
        versions.distinct()
        .select("*", level)
        .filter(first_bucket <= last_bucket)
        .select("*", F.explode(edge_buckets).alias("cell"))
        .groupBy(key, "level", "cell")
        .agg(F.max("version").alias("version"))
    )
    instants = versions.select(
        key, F.explode(F.array("version.start_dt", "version.end_dt")).alias("instant")
    )
    probes = (
        instants.distinct()
        .select("*", level)
        .withColumn("cell", _time_bucket(to_ticks(F.col("instant"))))
    )
    return (
        lookup(probes, buckets, [key, "level", "cell"])
        .groupBy(key, "instant")
        .agg(F.max("version").alias("version"))
    )


def _time_bucket(microseconds: Column) -> Column:
    return F.call_function("shiftright", microseconds, F.col("level"))
