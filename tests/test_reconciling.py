"""Tests for reconciling every file and row in a landing directory. All corrupt input here is synthetic."""

from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from nightledger.plans import reconciling
from nightledger.plans.loading import REJECTED_ROWS
from nightledger.queries.loads import reconcile_deliveries
from nightledger.schemas import DROP_WORKBOOKS, FACTS
from nightledger.sources.landing import WorkbookLanding
from nightledger.sources.sheet_cells import ROWS_PER_BATCH
from nightledger.sources.store import Store
from tests.building import delivered, create_dataframe
from tests.comparing import collect_row_counts
from tests.stopping import run_with_injected_failures
from tests.workbook_files import HEADERS, RawCell, workbook

MAY_3, MAY_4 = date(2020, 5, 3), date(2020, 5, 4)
NULL_COUNTS = (None,) * 7


def row(timestamp="05-03 10:00", **fields):
    return delivered(timestamp, "unused", **fields)[:-1]


SHEET_ROWS = [
    row(),
    row(phone="differs outside the facts"),
    row(card=RawCell("<c><v>9.90000270000781E+19</v></c>")),
    row(amount="1,50"),
    row(None),
    row("05-02 10:00"),
    row(amount=None),
    row(trans_id="loads without its address", address=None),
]
ROWS_WITH_MALFORMED_TAIL = [
    row(trans_id=str(i)) for i in range(ROWS_PER_BATCH + 900)
] + [row(card=RawCell("<c><v>"))]
FILE_CASES = {
    "b_03052020.xlsx": (workbook(SHEET_ROWS), (MAY_3, "loaded", 8, 2, 1, 1, 1, 2, 1)),
    "_a/:%41+_03052020.xlsx": (
        workbook([row()]),
        (MAY_3, "loaded", 1, 0, 0, 0, 0, 0, 1),
    ),
    "header [only] 50%_04052020.xlsx": (
        workbook([]),
        (MAY_4, "loaded", 0, 0, 0, 0, 0, 0, 0),
    ),
    "broken_03052020.xlsx": (
        workbook(ROWS_WITH_MALFORMED_TAIL),
        (MAY_3, "refused", *NULL_COUNTS),
    ),
    "no column_03052020.xlsx": (
        workbook([], HEADERS[1:]),
        (MAY_3, "refused", *NULL_COUNTS),
    ),
    "no bytes_03052020.xlsx": (b"", (MAY_3, "refused", *NULL_COUNTS)),
    "b_31042020.xlsx": (workbook(SHEET_ROWS), (None, "undated", *NULL_COUNTS)),
    "~$b_03052020.xlsx": (b"locked", (MAY_3, "ignored", *NULL_COUNTS)),
    "B_03052020.XLSX": (workbook(SHEET_ROWS), (MAY_3, "ignored", *NULL_COUNTS)),
}


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return WorkbookLanding(spark, str(tmp_path / "landing"))


def deliver(landing):
    landing.deliver(
        create_dataframe(
            landing.spark,
            DROP_WORKBOOKS,
            [(name, content) for name, (content, _) in FILE_CASES.items()],
        )
    )


def test_every_file_and_row_is_reconciled_exactly_once(spark, store, landing):
    deliver(landing)
    run_with_injected_failures(
        lambda: reconciling.reconcile(Store(spark, store.root), landing)
    )
    deliver(landing)
    store = Store(spark, store.root)
    reconciliation_df = reconciling.reconcile(store, landing)

    assert collect_row_counts(reconciliation_df) == Counter(
        (name, *expected) for name, (_, expected) in FILE_CASES.items()
    )
    assert sorted(fact.trans_id for fact in store.read(FACTS).collect()) == [
        "loads without its address",
        "t",
    ]
    reasons_by_row = {
        4: "malformed",
        5: "malformed",
        6: "no_trans_date",
        7: "other_day",
        8: "missing_value",
    }
    quarantined_df = store.read(REJECTED_ROWS).select("file_name", "row_no", "reason")
    assert collect_row_counts(quarantined_df) == Counter(
        ("b_03052020.xlsx", *rejection) for rejection in reasons_by_row.items()
    )
    assert set(landing.file_names()) == {
        name for name, (_, expected) in FILE_CASES.items() if expected[1] != "loaded"
    }


def test_no_file_is_archived_when_loaded_rows_are_missing(store, landing):
    deliver(landing)
    original_read = Store.read

    def read_without_facts(self, table, parts=None):
        return original_read(self, table, [] if table is FACTS else parts)

    with patch.object(Store, "read", read_without_facts), pytest.raises(
        reconciling.ReconciliationError
    ):
        reconciling.reconcile(store, landing)
    assert set(landing.file_names()) == set(FILE_CASES)


def test_reconciles_workbooks_from_different_applications(
    spark, sample_export, empty_export
):
    results = reconcile_deliveries(spark, sample_export).collect()
    loaded_results = [result for result in results if result.status == "loaded"]
    assert {result.status for result in results} == {
        "ignored",
        "undated",
        "refused",
        "loaded",
    }
    assert all(result.rows_total == sum(result[4:]) for result in loaded_results)
    assert sum(result.rows_loaded for result in loaded_results) > 0.8 * sum(
        result.rows_total for result in loaded_results
    )
    assert reconcile_deliveries(spark, empty_export).collect() == []
