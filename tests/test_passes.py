"""Tests for how many times each job scans its large inputs."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest

from nightledger.plans import fact_upkeep, nightly, reporting, warehouse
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
from nightledger.sources.landing import ParquetLanding
from nightledger.streaming import ingest
from tests.building import (
    account,
    parse_timestamp,
    card,
    client,
    delivered,
    fact,
    create_dataframe,
    terminal,
    write_export,
)
from tests.comparing import collect_row_counts
from tests.test_hot_keys import collect_stage_metrics

ROWS = 10_000


def seed_facts(store, export_dir, *recent_facts):
    """Seed the warehouse with ``ROWS`` facts dated 1 April plus ``recent_facts``; the card's contract ends on 1 May."""
    start = parse_timestamp("04-01 00:00")
    results = (SUCCESS, DECLINED)
    old_facts = [
        fact(start + timedelta(seconds=i), result=results[i % 2], trans_id=str(i))
        for i in range(ROWS)
    ]
    tables = {
        FACTS: [*old_facts, *recent_facts],
        TERMINALS.history: [terminal("north"), terminal("south")],
        CARDS.history: [card()],
        ACCOUNTS.history: [account(valid_to=date(2020, 5, 1))],
        CLIENTS.history: [client()],
    }
    warehouse.create_from_external(
        store, Export(store.spark, write_export(export_dir, tables)), date(2020, 5, 2)
    )
    assert store.read(FACTS).count() == ROWS + len(recent_facts)


def count_scans(spark, job, *args):
    """Run the job and return its number of full scans: input records divided by ``ROWS``, rounded."""

    def run():
        job(*args)

    return round(
        sum(stage.inputRecords() for stage in collect_stage_metrics(spark, run)) / ROWS
    )


def test_reissue_counts_and_checksums_need_no_extra_scans(spark, store, tmp_path):
    seed_facts(store, tmp_path / "export", fact("05-02 10:00"))
    late_df = create_dataframe(
        spark,
        DROP_ROWS,
        [
            delivered("04-01 10:00", trans_id="1"),
            delivered("05-02 11:00", trans_id="new"),
        ],
    )
    report_scans = count_scans(spark, reporting.report_unreported_days, store)
    upsert_scans = count_scans(spark, fact_upkeep.upsert_deliveries, store, late_df)
    reissue_scans = count_scans(
        spark, reporting.reissue, store, parse_timestamp("05-09 12:00")
    )
    # A report needs one scan for checksums, two for hot key detection and five for the rules.
    assert (report_scans, upsert_scans, reissue_scans) == (8, 2, 8)
    assert [row.report_dt for row in reporting.read_all_reports(store).collect()] == [
        parse_timestamp("05-09 12:00")
    ] * 2


@pytest.mark.parametrize("work_off", [nightly.catch_up, ingest.watch_landing])
def test_multi_day_run_scans_external_facts_once(
    spark, store, tmp_path, scratch_in_use, work_off
):
    seed_facts(
        store,
        tmp_path / "export",
        fact("05-02 23:00:00.000001", terminal="south"),
        fact("05-04 15:00"),
    )
    landing = ParquetLanding(spark, str(tmp_path / "landing"))
    landing.deliver(
        create_dataframe(
            spark,
            DROP_ROWS,
            [delivered(f"05-0{day} 00:00", account_valid_to=None) for day in (3, 4)],
        )
    )
    assert count_scans(spark, work_off, store, landing) == 1
    assert collect_row_counts(
        reporting.read_all_reports(store).select("fraud_dt", "fraud_type")
    ) == Counter(
        [
            (parse_timestamp("05-03 00:00"), "2"),
            (parse_timestamp("05-03 00:00"), "3"),
            (parse_timestamp("05-04 00:00"), "2"),
            (parse_timestamp("05-04 15:00"), "2"),
        ]
    )
    assert not scratch_in_use()


def test_external_facts_cache_preserves_nulls_and_duplicates_regardless_of_date_order(
    store, tmp_path
):
    def write_and_collect_report(facts_cache):
        reporting.write_report(
            store, date(2020, 5, 2), parse_timestamp("05-03 03:00"), adopted=facts_cache
        )
        tables = (
            reporting.DATED_REPORT,
            reporting.UNMATCHED_FINDINGS,
            reporting.REPORT_INPUTS,
        )
        return [collect_row_counts(store.read(table)) for table in tables]

    null_card_facts = [
        fact("05-01 23:50", card=None),
        fact("05-02 00:10", card=None, terminal="south", trans_id=None),
    ]
    seed_facts(
        store,
        tmp_path / "export",
        *null_card_facts,
        *[fact("05-02 10:00", terminal=None)] * 2,
        fact(None),
    )
    facts_cache = reporting.ExternalFactsCache(store)
    assert store.read(FACTS, facts_cache.recent(date(2020, 5, 9))).isEmpty()
    cached_results = write_and_collect_report(facts_cache)
    assert cached_results == write_and_collect_report(None)
    assert [row_counts.total() for row_counts in cached_results] == [2, 1, 1]


def test_stream_selects_daily_batches_by_cached_drop_date(
    spark, store, tmp_path, monkeypatch, capsys
):
    def record_batch(_store, batch):
        batch.rows.explain()
        batches.append(collect_row_counts(batch.rows.drop("row_no", "malformed")))

    batches = []
    landing = ParquetLanding(spark, str(tmp_path / "landing"))
    first_day_rows = [
        *[delivered("05-03 10:00", card=None)] * 2,
        delivered(None, "more_03052020.xlsx", trans_id=None),
    ]
    second_day_rows = [delivered("05-03 11:00", "transactions_04052020.xlsx")]
    landing.deliver(
        create_dataframe(
            spark,
            DROP_ROWS,
            [
                *first_day_rows,
                *second_day_rows,
                delivered("05-03 12:00", "undated.xlsx"),
            ],
        )
    )
    warehouse.create(store)
    monkeypatch.setattr(ingest, "load", record_batch)
    ingest.watch_landing(store, landing)
    assert batches == [Counter(first_day_rows), Counter(second_day_rows)]
    filter_dates = re.findall(
        r"InMemoryTableScan.*\(drop_date#\d+ = ([\d-]+)\)", capsys.readouterr().out
    )
    assert filter_dates == ["2020-05-03", "2020-05-04"]
