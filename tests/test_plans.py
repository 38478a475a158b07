"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from nightledger.operators import joins
from nightledger.operators.history import merge
from nightledger.operators.joins import lookup
from nightledger.plans import catalog, loading, reporting, warehouse
from nightledger.plans.merging import merge_staging
from nightledger.queries import (
    alerts,
    estimates,
    facts,
    histories,
    investigations,
    rules,
)
from nightledger.schemas import CARDS, DROP_ROWS, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.landing import IngestBatch
from nightledger.sources.store import Store, Write
from nightledger.sources.views import change_view
from tests.building import (
    parse_timestamp,
    card,
    delivered,
    fact,
    create_dataframe,
    staged,
)


@pytest.fixture
def plan_of(capsys, settings):
    def explain(df):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        rules.fraud_expired_passport,
        rules.fraud_two_cities,
        rules.fraud_amount_probing,
        histories.history_integrity_audit,
        histories.client_change_log,
        histories.pending_changes,
        facts.transactions_as_of,
        alerts.fraud_daily_summary,
        alerts.rule_quality,
        investigations.two_cities_any_pair,
        investigations.two_cities_window_sweep,
        investigations.probing_chains,
        investigations.card_velocity,
        estimates.approx_active_cards,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_unbounded_broadcasts_and_skewed_windows(
    spark, sample_export, settings, plan_of, query
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, sample_export))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    # Only hot keys are broadcast; there are at most four of them per shuffle partition.
    assert all(
        "BroadcastHashJoin [_hot#" in line
        for line in plan.splitlines()
        if "BroadcastHashJoin" in line
    )
    assert all(
        re.search("_slice|_lane|bucket", line)
        for line in plan.splitlines()
        if "- Window " in line
    )


def test_rule_pushes_down_date_filter_and_prunes_columns(spark, sample_export, plan_of):
    plan = plan_of(rules.fraud_expired_contract(spark, sample_export))
    (scan,) = (
        line
        for line in plan.splitlines()
        if "FileScan" in line and "trans_date" in line
    )
    assert (
        "GreaterThanOrEqual(trans_date,2020-05-02T00:00)" in scan
        and "LessThan(trans_date,2020-05-03T00:00)" in scan
    )
    assert "ReadSchema: struct<trans_date:timestamp_ntz,card_num:string>" in scan


def test_merge_does_not_broadcast_history(spark, awkward_export, plan_of):
    export = Export(spark, awkward_export)
    assert "Broadcast" not in plan_of(
        merge(export.read(CARDS.staging), export.read(CARDS.history), CARDS)
    )


@pytest.mark.parametrize("rule", [rules.fraud_two_cities, rules.fraud_amount_probing])
def test_report_does_not_broadcast_history(spark, awkward_export, plan_of, rule):
    assert "Broadcast" not in plan_of(rule(spark, awkward_export))


def test_change_view_does_not_broadcast_history(spark, store, awkward_export, plan_of):
    warehouse.create_from_external(
        store, Export(spark, awkward_export), tables=[CARDS.staging, CARDS.history]
    )
    try:
        catalog.publish(store, "planned")
        plan = plan_of(spark.table(f"planned.{change_view(CARDS)}"))
    finally:
        spark.sql("drop database if exists planned cascade")
    assert "LeftAnti" in plan and "Broadcast" not in plan


def test_incremental_load_does_not_broadcast_existing_rows(spark, store, plan_of):
    batch = IngestBatch.of(
        create_dataframe(spark, DROP_ROWS, [delivered("05-03 10:00")])
    )
    loading.load(store, batch)
    plans = "".join(
        plan_of(write.rows) for write in loading.build_load_writes(store, batch, None)
    )
    assert "LeftAnti" in plans and "Broadcast" not in plans


def test_top_clients_applies_group_limit_before_shuffle(spark, sample_export, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(alerts.fraud_top_clients(spark, sample_export)),
    )


def test_lookup_enables_skew_join_where_plain_join_does_not(spark, settings, plan_of):
    ids_df = spark.range(60_000, numPartitions=12)
    df = ids_df.select(
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("key"),
        "id",
    )
    df, lookup_df = (
        side.withColumn("key", F.nullif("key", F.lit("")))
        for side in (df, df.drop("id"))
    )
    lookup_df = lookup_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    with settings(skew_join_conf):
        assert uses_skew_join(lookup(df, lookup_df, "key"))
        assert not uses_skew_join(df.join(lookup_df, "key", "left"))


def test_load_plan_size_is_independent_of_date_count(spark, store, tmp_path, plan_of):
    def measure_plan_sizes(num_days):
        df = create_dataframe(
            spark,
            DROP_ROWS,
            [
                delivered(parse_timestamp("01-01 10:00") + timedelta(day))
                for day in range(num_days)
            ],
        )
        df.write.parquet(str(tmp_path / str(num_days)))
        writes = loading.build_load_writes(
            store,
            IngestBatch.of(spark.read.parquet(str(tmp_path / str(num_days)))),
            None,
        )
        return [
            (len(re.sub(r"\d", "", plan_of(write.rows))), len(write.tallies))
            for write in writes
        ]

    assert measure_plan_sizes(3) == measure_plan_sizes(730)


class RecordingStore(Store):
    """A table store that records which partitions of each table are read."""

    def __init__(self, spark, root):
        super().__init__(spark, root)
        self.partitions_read = set()

    def read(self, table, parts=None):
        self.partitions_read |= {
            (table, part.partition)
            for part in (self.parts(table) if parts is None else parts)
        }
        return super().read(table, parts)


def test_nightly_run_reads_and_rewrites_only_required_partitions(spark, tmp_path):
    store = RecordingStore(spark, str(tmp_path))
    rows_by_table = {
        FACTS: [fact(f"05-0{day} 10:00") for day in (1, 2, 3)],
        CARDS.history: [
            card(account="old", end=parse_timestamp("04-01 03:00")),
            card(start=parse_timestamp("04-01 03:00")),
        ],
        CARDS.staging: [staged(card(start=parse_timestamp("05-03 03:00")))],
    }
    warehouse.create(
        store,
        {
            table: create_dataframe(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    merge_staging(store, "first night")
    updates_df = create_dataframe(
        spark,
        CARDS.staging,
        [staged(card(account="new", start=parse_timestamp("05-04 03:00")))],
    )
    store.commit("stage", writes=[Write(CARDS.staging, updates_df)])

    store.partitions_read.clear()
    merge_commit = merge_staging(store, "second night")
    assert {day for table, day in store.partitions_read if table is CARDS.staging} == {
        "2020-05-04"
    }
    assert [part.partition for part in merge_commit.released] == ["open"]

    store.partitions_read.clear()
    reporting.write_report(store, date(2020, 5, 3), parse_timestamp("05-04 03:00"))
    assert store.partitions_read == {
        (FACTS, "2020-05-02"),
        (FACTS, "2020-05-03"),
        (CARDS.history, "open"),
    }


def test_flagging_large_input_broadcasts_only_hot_keys(
    spark, awkward_export, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    plan = plan_of(alerts.fraud_top_clients(spark, awkward_export))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {"_hot"}


def test_case_sessionization_does_not_broadcast_account_days(
    spark, awkward_export, plan_of
):
    plan = plan_of(alerts.fraud_cases(spark, awkward_export))
    assert "Join" in plan and "Broadcast" not in plan
