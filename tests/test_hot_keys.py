"""Data skew tests: with a third of the facts on one card, no task gets them all, even with AQE skew joins disabled."""

import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from nightledger.fraud import alerts, probing, report, summaries, travel
from nightledger.fraud.patterns import FRAUD_TYPES
from nightledger.operators import facts as fact_operators
from nightledger.operators import joins
from nightledger.operators.joins import count_by_key, salted_lookup
from nightledger.plans import fact_upkeep, warehouse
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DECLINED,
    DROP_ROWS,
    FACTS,
    SUCCESS,
    TERMINALS,
)
from nightledger.sources.exports import Export
from nightledger.sources.scratch import materialize
from nightledger.streaming import detectors
from tests.building import (
    account,
    parse_timestamp,
    card,
    client,
    delivered,
    fact,
    terminal,
    write_export,
)
from tests.comparing import collect_row_counts

ROWS, KEYS = 36_000, 3_000
UNOPTIMIZED_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "64k",
}

JOBS = {
    "mart": lambda export, _: fact_operators.with_current_details(
        export.read(FACTS), export.histories
    ),
    "as of": lambda export, _: fact_operators.check_expiry_as_of(
        export.read(FACTS), export.histories
    ),
    "velocity": lambda export, _: probing.find_bursts(export.read(FACTS)),
    "any pair": lambda export, _: travel.find_cross_city_visits(
        export.read(FACTS), export.histories
    ),
    "backfill": lambda export, _: alerts.flag_transactions(
        export.read(FACTS), export.histories
    ),
    "upsert": lambda export, store: fact_upkeep.upsert_deliveries(
        store, export.read(DROP_ROWS)
    ),
    "expiry stream": lambda export, store: detectors.stream_expired_document_alerts(
        store, export.stream(FACTS), export.histories
    ),
}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Build an export with two hot cards that each have a third of the rows.

    One card's rows have distinct timestamps within a single day; the other's are exact duplicates.
    """
    tables = {
        TERMINALS.history: [terminal(f"t{key}") for key in range(KEYS)],
        CARDS.history: [card(f"c{key}", f"a{key}") for key in range(KEYS)],
        ACCOUNTS.history: [account(f"a{key}", owner=f"o{key}") for key in range(KEYS)],
        CLIENTS.history: [client(f"o{key}") for key in range(KEYS)],
        DROP_ROWS: [delivered("05-03 10:00", trans_id="5")],
    }
    export_dir = tmp_path_factory.mktemp("hot")
    ids_df = spark.range(ROWS, numPartitions=48).selectExpr(
        "if(id % 3 = 1, 1, id) as id"
    )
    ids_df.select(
        F.col("id").cast("string").alias("trans_id"),
        F.expr(
            f"timestamp_ntz'{parse_timestamp('05-02 00:00')}' + id * interval 2.3 seconds"
        ).alias("trans_date"),
        F.expr(f"concat('c', if(id % 3 = 0, 0, id % {KEYS}))").alias("card_num"),
        *(
            F.lit(value).cast(FACTS.types[name]).alias(name)
            for name, value in zip(FACTS.columns[3:], fact(None)[3:6])
        ),
        F.expr(f"concat('t', id % {KEYS})").alias("terminal"),
    ).write.parquet(Export(spark, str(export_dir)).path(FACTS))
    return Export(spark, write_export(export_dir, tables))


def collect_stage_metrics(spark, job):
    """Run the job and return the metrics of its stages from Spark's status store."""
    sc = spark.sparkContext

    def list_stages_newest_first():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        return (stages.apply(index) for index in range(stages.size()))

    previous_stage_id = next(list_stages_newest_first()).stageId()
    if (result_df := job()) is not None:
        result_df.write.format("noop").mode("append").save()
    return takewhile(
        lambda stage: stage.stageId() > previous_stage_id, list_stages_newest_first()
    )


def measure_shuffle_reads(spark, job):
    """Run the job and yield each stage's shuffle records read as (total, maximum per task)."""
    sc = spark.sparkContext
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage in collect_stage_metrics(spark, job):
        # Skip table writes: Spark splits their partitions by byte size, which needs far more data to trigger.
        if stage.shuffleReadRecords() and not stage.outputRecords():
            task_summary = status_store.taskSummary(
                stage.stageId(), stage.attemptId(), quantiles
            ).get()
            yield stage.shuffleReadRecords(), task_summary.shuffleReadMetrics().readRecords().head()


@pytest.mark.parametrize("job", JOBS)
def test_max_task_size_decreases_with_more_partitions(
    spark, settings, export, store, job
):
    def measure_max_task_rows(num_partitions):
        warehouse.create_from_external(store, export)
        with settings(
            {
                **UNOPTIMIZED_SPARK_CONF,
                "spark.sql.shuffle.partitions": str(num_partitions),
            }
        ):
            stage_totals, stage_maxima = zip(
                *measure_shuffle_reads(spark, lambda: JOBS[job](export, store))
            )
        assert max(stage_totals) >= ROWS / 2
        return max(stage_maxima)

    assert measure_max_task_rows(32) < min(measure_max_task_rows(4) / 2, ROWS / 10)


def test_backfill_needs_three_full_shuffles_and_summary_adds_one(
    spark, settings, export
):
    unskewed_df = materialize(
        export.read(FACTS).filter(~F.col("card_num").isin("c0", "c1"))
    )
    row_count = unskewed_df.count()

    def count_full_shuffles(job):
        with settings(UNOPTIMIZED_SPARK_CONF):
            return sum(
                stage.shuffleWriteRecords() >= row_count
                for stage in collect_stage_metrics(spark, job)
            )

    def flag_facts():
        return alerts.flag_transactions(unskewed_df, export.histories)

    assert count_full_shuffles(flag_facts) == 3
    assert (
        count_full_shuffles(
            lambda: summaries.build_daily_summary(flag_facts(), unskewed_df)
        )
        == 4
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    df = spark.range(3000).selectExpr(
        "id", "case id % 4 when 0 then 0 when 1 then null else id % 500 end as key"
    )
    lookup_df = spark.range(600).selectExpr("nullif(id % 300, 7) as key", "id as value")
    expected = collect_row_counts(df.join(lookup_df, "key", how))
    for key_counts in (
        None,
        count_by_key(df.filter("key = 2"), "key"),
        count_by_key(df.filter("false"), "key"),
    ):
        assert (
            collect_row_counts(
                salted_lookup(df, lookup_df, "key", "id", how, key_counts)
            )
            == expected
        )


@pytest.fixture
def sorting_partitions(settings, monkeypatch, capsys):
    """Run a job with ``ROWS_PER_TASK`` at 1/12 of the facts; return the partition counts of its account shuffles."""

    def run(job, summarize=lambda df: df):
        expected = collect_row_counts(summarize(job()))
        monkeypatch.setattr(joins, "ROWS_PER_TASK", ROWS // 12)
        with settings({"spark.sql.shuffle.partitions": "2"}):
            df = job()
            df.explain()
            assert collect_row_counts(summarize(df)) == expected
        return set(
            re.findall(
                r"hashpartitioning\(account_num.*, (\d+)\), REPARTITION",
                capsys.readouterr().out,
            )
        )

    return run


def test_visit_sort_partitions_scale_with_fact_count(export, sorting_partitions):
    assert sorting_partitions(lambda: JOBS["any pair"](export, None)) == {"12"}


def test_daily_summary_partitions_scale_with_fact_count(export, sorting_partitions):
    def summarize(flagged_df):
        return summaries.build_daily_summary(flagged_df, export.read(FACTS))

    assert sorting_partitions(lambda: JOBS["backfill"](export, None), summarize) == {
        "12"
    }


def test_multi_day_report_needs_at_most_five_full_shuffles_without_broadcasts(
    spark, settings, export
):
    unskewed_df = materialize(
        export.read(FACTS).filter(~F.col("card_num").isin("c0", "c1"))
    )
    day = parse_timestamp("05-02 00:00").date()
    row_count = unskewed_df.count()
    inputs = report.build_inputs_by_day(unskewed_df, [day])
    with settings(UNOPTIMIZED_SPARK_CONF):
        stages = collect_stage_metrics(
            spark, lambda: report.build_findings_by_day(inputs, export.histories, day)
        )
        assert sum(stage.shuffleWriteRecords() >= row_count for stage in stages) <= 5


def assert_same_result_with_many_tasks(spark, export, monkeypatch, summarize):
    facts_df, results = export.read(FACTS), []

    def job():
        results.append(
            collect_row_counts(
                summarize(alerts.flag_transactions(facts_df, export.histories))
            )
        )

    job()
    monkeypatch.setattr(joins, "ROWS_PER_TASK", facts_df.count() // 20)
    assert max(stage.numTasks() for stage in collect_stage_metrics(spark, job)) >= 20
    assert results[0] and results[0] == results[1]


def test_top_clients_tasks_scale_with_fact_count(spark, awkward_export, monkeypatch):
    assert_same_result_with_many_tasks(
        spark, Export(spark, awkward_export), monkeypatch, summaries.top_clients
    )


def test_cases_tasks_scale_with_fact_count(spark, awkward_export, monkeypatch):
    assert_same_result_with_many_tasks(
        spark, Export(spark, awkward_export), monkeypatch, summaries.cases
    )


def create_skewed_export(spark, export_dir, num_hot_cards):
    """Create an export where one account has a ninth of 12,000 facts, under a quarter of one of two partitions."""

    def make_fact(index):
        cycle, is_hot = index // 9, index % 9 == 0
        card_num = f"busy{cycle // 4 % num_hot_cards}" if is_hot else f"c{index % 301}"
        timestamp = parse_timestamp("05-02 00:00") + timedelta(seconds=2 * index)
        result = SUCCESS if cycle % 4 == 3 else DECLINED
        return fact(
            timestamp, 100 - cycle % 4, result, card_num, f"t{index % 301}", str(index)
        )

    tables = {
        FACTS: [make_fact(index) for index in range(12_000)],
        TERMINALS.history: [terminal(f"t{key}") for key in range(301)],
        CARDS.history: [
            *(card(f"c{key}", f"a{key}") for key in range(301)),
            *(card(f"busy{key}") for key in range(num_hot_cards)),
        ],
        ACCOUNTS.history: [account()],
        CLIENTS.history: [client()],
    }
    return Export(spark, write_export(export_dir, tables))


@pytest.fixture
def in_small_tasks(spark, settings, monkeypatch):
    """Run a job with two shuffle partitions and 400 rows per task; return its rows and largest task's shuffle read."""

    def run(job):
        expected, results = collect_row_counts(job()), []
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 400)
        with settings({**UNOPTIMIZED_SPARK_CONF, "spark.sql.shuffle.partitions": "2"}):
            _, stage_maxima = zip(
                *measure_shuffle_reads(
                    spark, lambda: results.append(collect_row_counts(job()))
                )
            )
        assert results == [expected]
        return expected, max(stage_maxima)

    return run


@pytest.mark.parametrize("busy_cards", [1, 100])
def test_account_exceeding_task_size_is_split_regardless_of_share(
    spark, tmp_path, in_small_tasks, busy_cards
):
    skewed_export = create_skewed_export(spark, tmp_path, busy_cards)
    top_clients, max_task_rows = in_small_tasks(
        lambda: summaries.top_clients(JOBS["backfill"](skewed_export, None))
    )
    assert [row[2:5] for row in top_clients] == [("client", 2, 1333)]
    assert max_task_rows < 1000


def test_deduplication_does_not_shuffle_all_duplicates_to_one_task(
    spark, in_small_tasks
):
    df = spark.range(6000, numPartitions=6000 // 400).selectExpr(
        "if(id % 3 = 0, null, id % 5000) as value"
    )
    actual, max_task_rows = in_small_tasks(
        lambda: joins.deduplicate_rows(df, joins.estimate_partitions(df))
    )
    assert actual == collect_row_counts(df.distinct())
    assert max_task_rows < 1000


def test_grouping_alerts_into_cases_keeps_task_size_bounded(spark, in_small_tasks):
    """Each case has tied timestamps and a gap of exactly one day; the gap to the next case is a microsecond longer."""
    day = timedelta(days=1)
    case_starts = [
        parse_timestamp("03-01 23:00") + index * (2 * day + timedelta(microseconds=1))
        for index in range(20)
    ]
    weights = {"busy": 50, **{f"a{key}": 1 for key in range(150)}}
    rows = [
        (
            account_num,
            card_num,
            opened_at + delay,
            Decimal(100),
            True,
            False,
            is_cross_city,
            False,
        )
        for account_num, weight in {**weights, None: 1}.items()
        for opened_at in case_starts
        for card_num, delay, is_cross_city in [
            ("c1", 0 * day, False),
            ("c2", 0 * day, True),
            ("c1", day, False),
        ]
        * weight
    ]
    flag_columns = ", ".join(f"rule_{rule} boolean" for rule in FRAUD_TYPES)
    schema = f"account_num string, card_num string, trans_date timestamp_ntz, amt decimal(18,2), {flag_columns}"
    flagged_df = materialize(spark.createDataFrame(rows, schema))

    actual, max_task_rows = in_small_tasks(lambda: summaries.cases(flagged_df))
    assert actual == Counter(
        (account_num, opened_at, opened_at + day, 4 * weight, 2, 300 * weight, "1,3")
        for account_num, weight in weights.items()
        for opened_at in case_starts
    )
    assert max_task_rows < 1000
