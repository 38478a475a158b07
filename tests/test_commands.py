"""Tests for the maintenance and query CLI commands. Nightly commands are covered by the nightly run tests."""

from collections import Counter
from datetime import date

import pytest

from nightledger import cli
from nightledger.fraud.alerts import ALERTS
from nightledger.queries.__main__ import main as run_query
from nightledger.queries.index import all_queries
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, FACTS, REPORT
from nightledger.sources.store import Store
from tests.building import (
    account,
    parse_timestamp,
    card,
    client,
    fact,
    staged,
    write_export,
)
from tests.comparing import collect_row_counts

TABLES = {
    FACTS: [fact("05-01 10:00"), fact("05-02 10:00"), fact("05-02 10:00")],
    CARDS.staging: [staged(card())],
    ACCOUNTS.history: [account(valid_to=date(2020, 1, 1))],
    CLIENTS.history: [client()],
}


def test_warehouse_import_maintenance_export_and_query(spark, tmp_path, capsys):
    root = str(tmp_path / "bank")
    source_export = write_export(tmp_path / "old", TABLES)
    target_export = str(tmp_path / "new")
    for command, *options in [
        [
            "create",
            "--export",
            source_export,
            "--in-place",
            "--last-loaded",
            "2020-05-02",
        ],
        ["copy-in"],
        ["deduplicate"],
        ["finish-day", "2020-05-02", "--run-time", "2020-05-03 04:00"],
        ["backfill"],
        ["drop-days", "1"],
        ["backfill"],
        ["export", target_export],
        ["unused"],
    ]:
        assert cli.main([command, root, *options]) == 0

    store = Store(spark, root)
    assert collect_row_counts(
        store.read(REPORT).select("fraud_type", "report_dt")
    ) == Counter([("2", parse_timestamp("05-03 04:00"))])
    assert collect_row_counts(store.read(ALERTS)) == Counter(
        [(*fact("05-02 10:00"), "2", "account", "client")]
    )
    unused_paths = capsys.readouterr().out.split()
    assert any(path.endswith("trans_day=2020-05-01") for path in unused_paths)
    assert not any(
        store.locate(part.path).startswith(tuple(unused_paths))
        for part in store.parts()
    )

    for run_date, expected_count in {"2020-05-01": 0, "2020-05-02": 1}.items():
        run_query(
            [
                "fraud_expired_contract",
                target_export,
                "--run-date",
                run_date,
                "--output",
                str(tmp_path / run_date),
            ]
        )
        assert spark.read.parquet(str(tmp_path / run_date)).count() == expected_count


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run_query(["--help"])
    help_text = "".join(capsys.readouterr().out.split())
    assert all(
        name + "".join(query.__doc__.split()) in help_text
        for name, query in all_queries().items()
    )
