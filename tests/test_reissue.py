"""Tests for reissuing reports made stale by late-arriving or corrected transactions."""

from collections import Counter
from datetime import date

import pytest

from nightledger import cli
from nightledger.plans import fact_upkeep, reporting, warehouse
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, DROP_ROWS, FACTS
from nightledger.sources.store import Store
from tests.building import (
    account,
    parse_timestamp,
    card,
    client,
    delivered,
    fact,
    create_dataframe,
)
from tests.comparing import collect_row_counts
from tests.stopping import run_with_injected_failures

REISSUE_TIME = parse_timestamp("05-09 12:00")


def date_in_may(day):
    return date(2020, 5, day)


@pytest.fixture
def reported(spark, store):
    """Return a store with five reported days, each with one payment on an expired contract.

    The second day has an extra payment whose client is unknown.
    """
    expiry_date = date(2020, 1, 1)
    payments = [fact(f"05-0{day} 10:00", trans_id=f"t{day}") for day in range(1, 6)]
    rows_by_table = {
        FACTS: [*payments, fact("05-02 11:00", card="stray")],
        CARDS.history: [card(), card("stray", "orphan")],
        ACCOUNTS.history: [
            account(valid_to=expiry_date),
            account("orphan", expiry_date, "nobody"),
        ],
        CLIENTS.history: [client()],
    }
    warehouse.create(
        store,
        {
            table: create_dataframe(spark, table, rows)
            for table, rows in rows_by_table.items()
        },
    )
    reporting.write_report(store, date_in_may(5), parse_timestamp("05-06 03:00"))
    reporting.report_unreported_days(store)
    return store


def upsert(store, *rows):
    fact_upkeep.upsert_deliveries(store, create_dataframe(store.spark, DROP_ROWS, rows))


def test_reissues_only_days_with_changed_input(spark, reported):
    unchanged_parts = reported.parts(reporting.DATED_REPORT, "2020-05-01".__eq__)
    upsert(
        reported,
        delivered("05-01 10:00", trans_id="t1"),
        delivered("05-02 23:00", trans_id="too early for the next day"),
        delivered("05-04 23:00:00.000001", trans_id="t5"),
        delivered("05-08 10:00", trans_id="never reported"),
    )
    assert reporting.find_stale_report_dates(reported) == [
        date_in_may(2),
        date_in_may(4),
        date_in_may(5),
    ]

    run_with_injected_failures(
        lambda: reporting.reissue(Store(spark, reported.root), REISSUE_TIME)
    )
    store = Store(spark, reported.root)
    assert reporting.reissue(store, parse_timestamp("05-10 12:00")) == []
    assert collect_row_counts(
        reporting.read_all_reports(store).select("run_date", "report_dt")
    ) == Counter(
        {
            (date_in_may(1), parse_timestamp("05-02 03:00")): 1,
            (date_in_may(2), REISSUE_TIME): 2,
            (date_in_may(3), parse_timestamp("05-04 03:00")): 1,
            (date_in_may(4), REISSUE_TIME): 2,
        }
    )
    assert set(unchanged_parts) <= set(store.parts())
    unmatched_df = store.read(reporting.UNMATCHED_FINDINGS).select(
        "report_dt", "trans_id", "card_num", "account_num"
    )
    assert unmatched_df.collect() == [(REISSUE_TIME, "t", "stray", "orphan")]


def test_retention_and_table_rewrite_do_not_invalidate_reports(reported, capsys):
    fact_upkeep.drop_oldest_partitions(reported, 2)
    fact_upkeep.deduplicate(reported)
    upsert(reported, delivered("05-04 12:00", trans_id="late"))
    assert cli.main(["reissue", reported.root]) == 0
    assert capsys.readouterr().out.split() == ["2020-05-04"]


def test_empty_warehouse_produces_no_report(store):
    warehouse.create(store)
    reporting.report_unreported_days(store)
    upsert(store)
    assert reporting.reissue(store, REISSUE_TIME) == []
    assert not store.steps("report")


def test_input_counts_include_duplicates_and_handle_emptied_days(spark, store):
    def get_input_counts():
        return dict(
            store.read(reporting.REPORT_INPUTS).select("run_date", "facts").collect()
        )

    duplicated_facts = [
        fact("05-01 23:30", trans_id="stays"),
        fact("05-02 23:30", trans_id="resent"),
    ] * 2
    warehouse.create(
        store,
        {
            FACTS: create_dataframe(
                spark, FACTS, [*duplicated_facts, fact("05-05 10:00", trans_id="")]
            )
        },
    )
    reporting.write_report(store, date_in_may(1), parse_timestamp("05-02 03:00"))
    reporting.report_unreported_days(store)
    assert get_input_counts() == {
        date_in_may(1): 2,
        date_in_may(2): 4,
        date_in_may(5): 1,
    }

    incomplete_rows = [
        delivered("05-02 10:00", trans_id=None),
        delivered("05-02 10:00", trans_id="stays", card=None),
    ]
    upsert(store, *incomplete_rows, delivered("05-08 10:00", trans_id=""))
    assert reporting.reissue(store, REISSUE_TIME) == [date_in_may(5)]
    assert get_input_counts() == {date_in_may(1): 2, date_in_may(2): 4}

    upsert(store, delivered("05-02 23:30", trans_id="resent"))
    assert collect_row_counts(store.read(FACTS).select("trans_id")) == Counter(
        {("stays",): 2, ("resent",): 1, ("",): 1}
    )
    assert reporting.find_stale_report_dates(store) == [date_in_may(2)]
