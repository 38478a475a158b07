"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

import os
import time
from collections import Counter
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from nightledger.plans import warehouse
from nightledger.plans.loading import REJECTED_ROWS
from nightledger.queries import streams_sql
from nightledger.schemas import DECLINED, DROP_ROWS, FACTS, TERMINALS
from nightledger.sources.exports import Export
from nightledger.sources.landing import ParquetLanding
from nightledger.sources.store import Store
from nightledger.streaming import declines, detectors, ingest
from nightledger.streaming.batches import append_to_table
from tests.awkward_tables import generate_edge_case_tables
from tests.building import (
    account,
    create_arrow_table,
    parse_timestamp,
    delivered,
    fact,
    create_dataframe,
    histories,
    write_export,
)
from tests.comparing import assert_matches_sql, collect_row_counts
from tests.stopping import run_with_injected_failures

TABLES = generate_edge_case_tables(seed=3)


class FileStreamSource:
    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = spark.readStream.schema(table.schema).parquet(str(folder))

    def send(self, rows):
        pq.write_table(
            create_arrow_table(self.table, rows), self.folder / f"{uuid4()}.parquet"
        )
        return self.stream


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return Export(spark, write_export(tmp_path_factory.mktemp("streamed"), TABLES))


@pytest.fixture
def fact_feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed", FACTS)


@pytest.fixture
def in_stopped_batches(spark, store, tmp_path):
    """Provide a runner that sends rows in three batches, injects failures around each commit and returns the final store."""

    def run(table, rows, job):
        source = FileStreamSource(spark, tmp_path / "batches", table)
        batch_size = len(rows) // 3 + 1
        for start in range(0, len(rows), batch_size):
            source.send(rows[start : start + batch_size])
            assert (
                run_with_injected_failures(
                    lambda: job(Store(spark, store.root), source.stream)
                )
                >= 2
            )
        return Store(spark, store.root)

    return run


def sort_by_day(rows):
    """Sort rows by date, preserving the shuffled order within each day."""
    return sorted(rows, key=lambda row: row[1].date())


def test_fact_ingest_matches_sql(export, in_stopped_batches):
    store = in_stopped_batches(DROP_ROWS, TABLES[DROP_ROWS] * 2, ingest.ingest_facts)
    assert assert_matches_sql(
        store.read(FACTS), streams_sql.STREAM_FACT_INGEST, export.folder
    )
    quarantined_counts = collect_row_counts(
        store.read(DROP_ROWS.quarantine).drop("reason")
    )
    assert quarantined_counts and all(
        count == 2 * TABLES[DROP_ROWS].count(row)
        for row, count in quarantined_counts.items()
    )


def test_expired_document_alerts_match_sql(export, in_stopped_batches):
    store = in_stopped_batches(
        FACTS,
        TABLES[FACTS],
        lambda *args: detectors.stream_expired_document_alerts(*args, export.histories),
    )
    assert assert_matches_sql(
        store.read(detectors.EXPIRED_DOCUMENT_ALERTS),
        streams_sql.STREAM_EXPIRY_ALERTS,
        export.folder,
    )


@pytest.mark.parametrize(
    "table", [DROP_ROWS, FACTS], ids=["fact ingest", "expiry alerts"]
)
def test_restarted_stream_processes_files_of_any_age(spark, store, tmp_path, table):
    export = Export(spark, str(tmp_path))
    expired_histories = histories(spark, accounts=[account(valid_to=date(2020, 1, 1))])
    os.mkdir(export.path(table))
    for i, mtime in enumerate([time.time(), time.time() - 8 * 86_400, 0]):
        row = (delivered if table is DROP_ROWS else fact)(
            "05-03 10:00", trans_id=str(i)
        )
        path = export.path(table)
        pq.write_table(create_arrow_table(table, [row]), f"{path}/{i}.parquet")
        os.utime(f"{path}/{i}.parquet", (mtime, mtime))
        if table is DROP_ROWS:
            ingest.ingest_facts(store, export.stream(table))
        else:
            detectors.stream_expired_document_alerts(
                store, export.stream(table), expired_histories
            )
    assert (
        store.read(
            FACTS if table is DROP_ROWS else detectors.EXPIRED_DOCUMENT_ALERTS
        ).count()
        == 3
    )


def test_card_testing_alerts_match_sql(export, in_stopped_batches):
    def process_stream(store, stream):
        detectors.create_card_testing_detector(store).follow(stream)

    detector = detectors.create_card_testing_detector(
        in_stopped_batches(FACTS, sort_by_day(TABLES[FACTS]), process_stream)
    )
    detector.close_last_day()
    assert assert_matches_sql(
        detector.store.read(detector.alerts),
        streams_sql.STREAM_AMOUNT_PROBING,
        export.folder,
    )
    assert len({part.partition for part in detector.store.parts(detector.buffer)}) == 2


def test_terminal_declines_match_sql(export, in_stopped_batches):
    rows, streams = sort_by_day(TABLES[FACTS]), []

    def process_stream(store, stream):
        streams.append(stream)
        declines.process_decline_stream(store, stream)

    store = in_stopped_batches(FACTS, rows, process_stream)
    declines.mark_end_of_feed(store, rows[-1][1].date())
    declines.process_decline_stream(store, streams[-1])
    assert assert_matches_sql(
        store.read(declines.DECLINE_BURSTS),
        streams_sql.STREAM_TERMINAL_DECLINES,
        export.folder,
    )


def test_terminal_history_matches_sql(spark, store, export, tmp_path):
    warehouse.create_from_external(store, export)
    source = FileStreamSource(spark, tmp_path / "loads", TERMINALS.staging)
    rows = TABLES[TERMINALS.staging]
    load_times = sorted({row[-1] for row in rows})
    for batch in (load_times[:1], load_times[1:4], load_times[4:]):
        source.send([row for row in rows if row[-1] in batch])
        run_with_injected_failures(
            lambda: ingest.stream_staging_to_history(
                Store(spark, store.root), source.stream, TERMINALS
            )
        )
    history_df = Store(spark, store.root).read(TERMINALS.history)
    assert assert_matches_sql(
        history_df, streams_sql.STREAM_TERMINAL_HISTORY, export.folder
    )


def test_day_is_evaluated_when_next_day_starts(spark, store, fact_feed):
    detector = detectors.create_city_change_detector(store, histories(spark))

    def get_alert_times():
        return sorted(row.trans_date for row in store.read(detector.alerts).collect())

    detector.follow(
        fact_feed.send([fact("05-01 23:10"), fact("05-01 23:50", terminal="south")])
    )
    assert get_alert_times() == []
    detector.follow(
        fact_feed.send([fact("05-01 23:30", terminal="south"), fact("05-02 00:20")])
    )
    assert get_alert_times() == [parse_timestamp("05-01 23:30")]
    detector.close_last_day()
    assert get_alert_times() == [
        parse_timestamp("05-01 23:30"),
        parse_timestamp("05-02 00:20"),
    ]

    detector.follow(fact_feed.send([fact("05-02 00:10"), fact("05-01 23:40")]))
    detector.close_last_day()
    assert get_alert_times() == [
        parse_timestamp("05-01 23:30"),
        parse_timestamp("05-02 00:10"),
    ]
    assert collect_row_counts(store.read(detector.buffer.quarantine)) == Counter(
        [(*fact("05-01 23:40"), "day_completed")]
    )


def test_accepts_out_of_order_rows_within_same_day(store, fact_feed):
    for timestamp in ("05-01 23:59:59.999999", "05-01 00:00"):
        declines.process_decline_stream(
            store,
            fact_feed.send([fact(timestamp, amt, DECLINED) for amt in (1, 2, 3, 3)]),
        )
    declines.mark_end_of_feed(store, date(2020, 5, 1))
    declines.process_decline_stream(store, fact_feed.stream)
    window_starts = ("04-30 23:50", "05-01 00:00", "05-01 23:40", "05-01 23:50")
    assert collect_row_counts(store.read(declines.DECLINE_BURSTS)) == Counter(
        ("north", parse_timestamp(start), 3, 3, 1, 6) for start in window_starts
    )


def test_rows_are_buffered_only_until_their_windows_close(store, fact_feed):
    for timestamps in (
        ["05-01 23:55"],
        ["05-02 00:01", "05-02 00:02"],
        ["05-03 00:09"],
        ["05-03 00:10"],
    ):
        assert store.read(declines.DECLINE_BURSTS).count() == 0
        declines.process_decline_stream(
            store,
            fact_feed.send([fact(timestamp, 1, DECLINED) for timestamp in timestamps]),
        )
    assert collect_row_counts(store.read(declines.DECLINE_BURSTS)) == Counter(
        [("north", parse_timestamp("05-01 23:50"), 3, 3, 1, 3)]
    )
    assert {part.partition for part in store.parts(declines.BUFFER)} == {
        "2020-05-02",
        "2020-05-03",
    }


@pytest.mark.parametrize(
    ("folder", "second_file"), [("export [1]", "b.parquet"), ("export", "b[1].parquet")]
)
def test_export_stream_rejects_glob_paths_that_would_duplicate_rows(
    spark, store, tmp_path, folder, second_file
):
    export = Export(spark, str(tmp_path / folder))
    table_dir = tmp_path / folder / f"{FACTS.name}.parquet"
    table_dir.mkdir(parents=True)
    pq.write_table(
        create_arrow_table(FACTS, [fact("05-01 10:00")]), table_dir / "a.parquet"
    )
    append_to_table(export.stream(FACTS), store, FACTS)
    assert store.read(FACTS).count() == 1

    pq.write_table(
        create_arrow_table(FACTS, [fact("05-02 10:00")]), table_dir / second_file
    )
    with pytest.raises(ValueError, match="glob characters"):
        export.stream(FACTS)


def test_glob_characters_in_landing_path_do_not_duplicate_rows(spark, store, tmp_path):
    landing = ParquetLanding(spark, str(tmp_path / "landing [1]"))
    landing.deliver(
        create_dataframe(
            spark,
            DROP_ROWS,
            [delivered("05-01 10:00", f"{name}_03052020.xlsx") for name in "ab"],
        )
    )
    warehouse.create(store, {})
    ingest.watch_landing(store, landing)
    assert store.read(REJECTED_ROWS).count() == 2
