"""Nightly pipeline tests on two small file drops: impossible travel, then a payment with an expired passport."""

import csv
import os
import time
from collections import Counter
from datetime import date
from itertools import groupby

import pytest

from nightledger import cli
from nightledger.operators.deliveries import CARD_TARGET
from nightledger.plans import loading, nightly, reporting
from nightledger.schemas import (
    CARDS,
    CLIENTS,
    DELIVERED_FIELDS,
    DROP_ROWS,
    FACTS,
    TERMINALS,
    WAREHOUSE_TABLES,
)
from nightledger.sources.landing import ARCHIVE_FOLDER, LANDING_FORMATS, IngestBatch
from nightledger.sources.store import Store
from nightledger.sources.text_drops import REJECTED_LINES
from nightledger.streaming.ingest import watch_landing
from tests.building import parse_timestamp, client, delivered, create_dataframe
from tests.comparing import collect_row_counts
from tests.stopping import (
    INJECTED_FAILURE_MESSAGE,
    run_with_injected_failures,
    stops_at_every_rename,
)
from tests.workbook_files import workbook

MAY_3, MAY_4 = date(2020, 5, 3), date(2020, 5, 4)
FIRST_NIGHT = parse_timestamp("05-04 03:00")
SECOND_NIGHT = parse_timestamp("05-05 03:00")

FIRST_DELIVERY = [
    delivered("05-03 10:00", trans_id="t1"),
    delivered("05-03 10:00", "copy [2] 50%+ копия_03052020.xlsx", trans_id="t1"),
    delivered("05-03 10:30", trans_id="t2", terminal="south", city="South"),
    delivered("05-03 15:00", trans_id="t3", address=None),
    delivered("05-02 09:00", "transactions_03052020.xlsx", trans_id="other day"),
]
SECOND_DELIVERY = [
    delivered("05-04 09:00", trans_id="t4", passport="P2", passport_valid_to=MAY_3)
]
FIRST_REPORT = (
    parse_timestamp("05-03 10:30"),
    "P1",
    "Last First Middle",
    "+1",
    "3",
    FIRST_NIGHT,
)
SECOND_REPORT = (
    parse_timestamp("05-04 09:00"),
    "P2",
    "Last First Middle",
    "+1",
    "1",
    SECOND_NIGHT,
)


def deliver(spark, landing_dir, rows, file_format="parquet"):
    landing_dir.mkdir(exist_ok=True)
    landing = LANDING_FORMATS[file_format](spark, str(landing_dir))
    if file_format == "parquet":
        landing.deliver(create_dataframe(spark, DROP_ROWS, rows))
        return landing
    for file_name, file_rows in groupby(
        sorted(rows, key=lambda row: row[-1]), key=lambda row: row[-1]
    ):
        records = [row[:-1] for row in file_rows]
        if file_format == "xlsx":
            (landing_dir / file_name).write_bytes(workbook(records))
        else:
            with (landing_dir / file_name).with_suffix(".csv").open(
                "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file).writerows(
                    [DELIVERED_FIELDS, *records, ["a line cut on purpose"]]
                )
    return landing


def assert_both_runs_completed(store, landing_dir):
    store = Store(store.spark, store.root)
    assert collect_row_counts(reporting.read_all_reports(store)) == Counter(
        [(MAY_3, *FIRST_REPORT), (MAY_4, *SECOND_REPORT)]
    )
    assert sorted(row.trans_id for row in store.read(FACTS).collect()) == [
        "t1",
        "t2",
        "t3",
        "t4",
    ]
    assert collect_row_counts(store.read(CLIENTS.history)) == Counter(
        [
            client(start=FIRST_NIGHT, end=SECOND_NIGHT),
            client(passport="P2", valid_to=MAY_3, start=SECOND_NIGHT),
        ]
    )
    assert collect_row_counts(store.read(TERMINALS.staging.quarantine)) == Counter(
        [("north", "POS", "North", None, FIRST_NIGHT, "missing_value")]
    )
    assert store.read(loading.REJECTED_ROWS).select("trans_id", "reason").collect() == [
        ("other day", "other_day")
    ]
    assert nightly.get_run_log(store) == [(MAY_3, 3, 5, 5, 1), (MAY_4, 1, 4, 1, 1)]
    assert [path.name for path in landing_dir.glob("[!._]*")] == [ARCHIVE_FOLDER]
    assert len(list((landing_dir / ARCHIVE_FOLDER).glob("[!._]*"))) == 3


@pytest.mark.parametrize("file_format", LANDING_FORMATS)
@pytest.mark.parametrize("work_off", [nightly.catch_up, watch_landing])
def test_pending_drops_are_processed_in_order_exactly_once(
    spark, store, tmp_path, work_off, file_format
):
    landing = deliver(
        spark, tmp_path / "landing", SECOND_DELIVERY + FIRST_DELIVERY, file_format
    )
    for _ in range(2):
        work_off(store, landing)
    assert_both_runs_completed(store, tmp_path / "landing")
    rejected_lines = sorted(
        (row.line_no, row.reason) for row in store.read(REJECTED_LINES).collect()
    )
    assert rejected_lines == (
        [(2 + row_count, "field_count") for row_count in (1, 1, 4)]
        if file_format == "csv"
        else []
    )


@pytest.mark.parametrize("work_off", [nightly.catch_up, watch_landing])
def test_failure_at_any_step_causes_no_data_loss_or_duplicates(
    spark, store, tmp_path, work_off
):
    landing = deliver(spark, tmp_path / "landing", FIRST_DELIVERY + SECOND_DELIVERY)
    assert (
        run_with_injected_failures(lambda: work_off(Store(spark, store.root), landing))
        >= 16
    )
    assert_both_runs_completed(store, tmp_path / "landing")


def test_stream_ingests_drops_incrementally(spark, store, tmp_path):
    for rows in ([], FIRST_DELIVERY, SECOND_DELIVERY):
        watch_landing(store, deliver(spark, tmp_path / "landing", rows))
    assert_both_runs_completed(store, tmp_path / "landing")


@pytest.mark.parametrize("file_format", ["xlsx", "parquet"])
def test_failed_stream_resumes_after_another_job_archives_its_files(
    spark, store, tmp_path, file_format
):
    landing = deliver(spark, tmp_path / "landing", FIRST_DELIVERY, file_format)
    nightly.recover_pending_work(store, landing)
    with stops_at_every_rename(), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        watch_landing(store, landing)
    nightly.catch_up(store, landing)
    watch_landing(
        store, deliver(spark, tmp_path / "landing", SECOND_DELIVERY, file_format)
    )
    assert_both_runs_completed(store, tmp_path / "landing")


def test_run_day_can_be_retried_after_failure(spark, store, tmp_path):
    landing = deliver(spark, tmp_path / "landing", FIRST_DELIVERY + SECOND_DELIVERY)
    run_with_injected_failures(
        lambda: nightly.run_day(Store(spark, store.root), landing, MAY_3, FIRST_NIGHT)
    )
    assert collect_row_counts(
        nightly.run_day(Store(spark, store.root), landing, MAY_3, FIRST_NIGHT)
    ) == Counter([FIRST_REPORT])
    assert list(landing.drops()) == [MAY_4]


def test_run_day_completes_unfinished_previous_run_first(spark, store, tmp_path):
    landing = deliver(spark, tmp_path / "landing", FIRST_DELIVERY + SECOND_DELIVERY)
    loading.load_files(store, landing, landing.drops()[MAY_3])
    nightly.run_day(store, landing, MAY_4, SECOND_NIGHT)
    assert_both_runs_completed(store, tmp_path / "landing")


def test_out_of_order_and_missing_drops_are_rejected(spark, store, tmp_path, caplog):
    landing = deliver(spark, tmp_path / "landing", FIRST_DELIVERY + SECOND_DELIVERY)
    nightly.run_day(store, landing, MAY_4, SECOND_NIGHT)
    with pytest.raises(nightly.DropRefused, match="older than the last"):
        nightly.run_day(store, landing, MAY_3, FIRST_NIGHT)
    with pytest.raises(nightly.DropRefused, match="holds no drop"):
        nightly.run_day(store, landing, date(2020, 5, 5), SECOND_NIGHT)

    nightly.catch_up(store, landing)
    assert "Refused 2 file(s) of 2020-05-03" in caplog.text
    assert list(landing.drops()) == [MAY_3] and store.read(FACTS).count() == 1


def test_misdated_files_log_no_run_and_do_not_block_valid_drops(spark, store, tmp_path):
    misdated_rows = [
        delivered("05-01 10:00", f"typo_{date_suffix}.xlsx")
        for date_suffix in ("03052020", "31129999")
    ]
    nightly.catch_up(store, deliver(spark, tmp_path / "landing", misdated_rows))
    assert nightly.get_run_log(store) == []
    nightly.catch_up(store, deliver(spark, tmp_path / "landing", FIRST_DELIVERY))
    assert collect_row_counts(reporting.read_report(store, MAY_3)) == Counter(
        [FIRST_REPORT]
    )


def test_load_is_idempotent_per_table(spark, store):
    df = create_dataframe(spark, DROP_ROWS, FIRST_DELIVERY + SECOND_DELIVERY)
    loading.load(
        store,
        IngestBatch.of(create_dataframe(spark, DROP_ROWS, FIRST_DELIVERY)),
        targets=[CARD_TARGET],
    )
    for _ in range(2):
        loading.load(store, IngestBatch.of(df))
    assert sorted(row.start_dt for row in store.read(CARDS.staging).collect()) == [
        FIRST_NIGHT,
        SECOND_NIGHT,
    ]
    assert store.read(FACTS).count() == 4


def by_run_day(store, landing):
    nightly.run_day(store, landing, MAY_3, FIRST_NIGHT)


def snapshot_tables(store):
    store = Store(store.spark, store.root)
    quarantine_tables = [
        loading.REJECTED_ROWS,
        REJECTED_LINES,
        TERMINALS.staging.quarantine,
    ]
    return {
        table.name: collect_row_counts(store.read(table))
        for table in [*WAREHOUSE_TABLES, *quarantine_tables]
    }


@pytest.mark.parametrize(
    ("work_off", "file_format"),
    [(by_run_day, "parquet"), (nightly.catch_up, "csv"), (watch_landing, "xlsx")],
)
def test_additional_files_for_latest_date_match_single_delivery(
    spark, store, tmp_path, work_off, file_format
):
    initial_rows = FIRST_DELIVERY[1:2]
    additional_rows = [FIRST_DELIVERY[0], *FIRST_DELIVERY[2:]]
    work_off(store, deliver(spark, tmp_path / "landing", initial_rows, file_format))
    assert reporting.read_all_reports(store).isEmpty()

    landing = deliver(spark, tmp_path / "landing", additional_rows, file_format)
    run_with_injected_failures(lambda: work_off(Store(spark, store.root), landing))
    snapshot = snapshot_tables(store)
    nightly.catch_up(
        Store(spark, store.root),
        deliver(spark, tmp_path / "again", FIRST_DELIVERY, file_format),
    )
    assert snapshot_tables(store) == snapshot

    nightly.catch_up(
        Store(spark, store.root),
        deliver(spark, tmp_path / "landing", SECOND_DELIVERY, file_format),
    )
    assert_both_runs_completed(store, tmp_path / "landing")


def test_replaying_earlier_delivery_does_not_restore_old_report(spark, store, tmp_path):
    later_run_time = parse_timestamp("05-04 05:00")
    for rows, run_time in [
        (FIRST_DELIVERY, FIRST_NIGHT),
        ([], later_run_time),
        (FIRST_DELIVERY, FIRST_NIGHT),
    ]:
        report_df = nightly.run_day(
            store,
            deliver(spark, tmp_path / "landing", rows),
            MAY_3,
            run_time,
            allow_empty=True,
        )
    assert collect_row_counts(report_df) == Counter(
        [(*FIRST_REPORT[:-1], later_run_time)]
    )


@pytest.mark.parametrize(
    "modified", [time.time() - 8 * 86_400, 0], ids=["eight days ago", "1970"]
)
def test_stream_ingests_files_regardless_of_modification_time(
    spark, store, tmp_path, modified
):
    watch_landing(store, deliver(spark, tmp_path / "landing", FIRST_DELIVERY, "xlsx"))
    landing = deliver(spark, tmp_path / "landing", SECOND_DELIVERY, "xlsx")
    os.utime(tmp_path / "landing" / SECOND_DELIVERY[0][-1], (modified, modified))
    watch_landing(store, landing)
    assert_both_runs_completed(store, tmp_path / "landing")


@pytest.mark.parametrize("work_off", [nightly.catch_up, watch_landing])
def test_lock_files_and_corrupt_workbooks_do_not_block_backlog(
    spark, store, tmp_path, caplog, work_off
):
    landing = deliver(
        spark, tmp_path / "landing", FIRST_DELIVERY + SECOND_DELIVERY, "xlsx"
    )
    invalid_files = ["cut_04052020.xlsx", "~$transactions_03052020.xlsx"]
    for file_name in invalid_files:
        (tmp_path / "landing" / file_name).write_bytes(
            b"damaged on purpose for the test"
        )
    work_off(store, landing)
    assert [record.run_date for record in nightly.get_run_log(store)] == [MAY_3, MAY_4]
    assert landing.file_names() == invalid_files
    assert invalid_files[0] in caplog.text and invalid_files[1] not in caplog.text
    with pytest.raises(nightly.DropRefused, match=invalid_files[0]):
        nightly.run_day(store, landing, MAY_4, SECOND_NIGHT)


@pytest.mark.parametrize(
    ("options", "reported_on"), [([], [MAY_3, MAY_4]), (["--own-day"], [MAY_3])]
)
def test_own_day_option_reports_late_evening_finding_once(
    spark, store, tmp_path, options, reported_on
):
    evening_rows = [
        delivered("05-03 23:10"),
        delivered("05-03 23:30", terminal="south", city="South"),
    ]
    deliver(spark, tmp_path / "landing", [*evening_rows, delivered("05-04 09:00")])
    assert (
        cli.main(
            [
                "catch-up",
                store.root,
                str(tmp_path / "landing"),
                "--format",
                "parquet",
                *options,
            ]
        )
        == 0
    )
    assert (
        sorted(
            row.run_date
            for row in reporting.read_all_reports(Store(spark, store.root)).collect()
        )
        == reported_on
    )


def test_cli_end_to_end(spark, tmp_path, capsys):
    root = str(tmp_path / "bank")
    landing_dir = tmp_path / "landing"
    deliver(spark, landing_dir, FIRST_DELIVERY + SECOND_DELIVERY, "xlsx")
    assert cli.main(["create", root]) == 0
    assert cli.main(["report", root, "2020-05-03"]) == 1
    assert cli.main(["run-day", root, str(landing_dir), "2020-05-03"]) == 0
    assert (
        cli.main(["catch-up", root, str(landing_dir), "--publish", "from_command_line"])
        == 0
    )
    assert_both_runs_completed(Store(spark, root), landing_dir)
    assert spark.table("from_command_line.report").count() == 2

    deliver(spark, landing_dir, [delivered("05-01 12:00", trans_id="late")], "xlsx")
    assert cli.main(["run-day", root, str(landing_dir), "2020-05-01"]) == 1
    assert cli.main(["upsert-late", root, str(landing_dir)]) == 0
    assert Store(spark, root).read(FACTS).count() == 5

    cli.main(["status", root])
    assert capsys.readouterr().out.splitlines()[1:] == [
        "2020-05-03\t3\t5\t5\t1",
        "2020-05-04\t1\t4\t1\t1",
    ]
