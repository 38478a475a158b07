"""Boundary tests for the daily fraud rules. The run date is 2 May."""

from datetime import date

import pytest

from nightledger.fraud.patterns import (
    AMOUNT_PROBING,
    EXPIRED_CONTRACT,
    EXPIRED_PASSPORT,
    TWO_CITIES,
)
from nightledger.fraud.report import build_findings
from nightledger.schemas import DECLINED, FACTS, SUCCESS
from tests.building import (
    account,
    parse_timestamp,
    card,
    client,
    fact,
    create_dataframe,
    histories,
    terminal,
)

RUN_DATE = date(2020, 5, 2)
RUN_TIME = parse_timestamp("05-03 03:00")


def run_rule(spark, rule, facts, run_day_only=False, **history_rows):
    tables = create_dataframe(spark, FACTS, facts), histories(spark, **history_rows)
    return sorted(
        build_findings(*tables, RUN_DATE, RUN_TIME, [rule], run_day_only).collect(),
        key=str,
    )


def get_fraud_times(rows):
    return sorted(row.fraud_dt for row in rows)


def probe(*timestamps, amounts=(400, 300, 200, 100), **overrides):
    results = [DECLINED] * (len(timestamps) - 1) + [SUCCESS]
    return [
        fact(timestamp, amt, result, **overrides)
        for timestamp, amt, result in zip(timestamps, amounts, results)
    ]


CARD_TESTING_FACTS = probe("05-02 10:00", "05-02 10:01", "05-02 10:02", "05-02 10:03")


def test_finding_includes_client_details(spark):
    (row,) = run_rule(
        spark,
        EXPIRED_PASSPORT,
        [fact("05-02 10:00", result=DECLINED)],
        clients=[client(valid_to=RUN_DATE)],
    )
    assert tuple(row) == (
        parse_timestamp("05-02 10:00"),
        "P1",
        "Last First Middle",
        "+1",
        "1",
        RUN_TIME,
    )


@pytest.mark.parametrize("rule", [EXPIRED_PASSPORT, EXPIRED_CONTRACT])
def test_document_expires_just_after_start_of_valid_to_date(spark, rule):
    facts = [
        fact(time)
        for time in (
            "05-01 12:00",
            "05-02 00:00",
            "05-02 00:00:00.000001",
            "05-03 00:00",
        )
    ]
    rows = run_rule(
        spark,
        rule,
        facts,
        clients=[client(valid_to=RUN_DATE)],
        accounts=[account(valid_to=RUN_DATE)],
    )
    assert get_fraud_times(rows) == [parse_timestamp("05-02 00:00:00.000001")]


def test_expired_contract_requires_matching_card_but_not_client(spark):
    facts = [fact("05-02 10:00"), fact("05-02 11:00", card="unknown")]
    (row,) = run_rule(
        spark,
        EXPIRED_CONTRACT,
        facts,
        accounts=[account(valid_to=RUN_DATE)],
        clients=[],
    )
    assert (row.fraud_dt, row.passport, row.fio, row.phone) == (
        parse_timestamp("05-02 10:00"),
        None,
        None,
        None,
    )


def test_findings_fan_out_over_duplicate_facts_and_current_versions_only(spark):
    clients = [
        client(passport=passport, valid_to=RUN_DATE) for passport in ("P1", "P2")
    ]
    clients.append(
        client(passport="closed", valid_to=RUN_DATE, end=parse_timestamp("05-03 00:00"))
    )
    rows = run_rule(spark, EXPIRED_PASSPORT, [fact("05-02 10:00")] * 2, clients=clients)
    assert [row.passport for row in rows] == ["P1", "P1", "P2", "P2"]


@pytest.mark.parametrize(
    ("first", "second", "is_found"),
    [
        ("05-02 10:00", "05-02 10:00", True),
        ("05-02 10:00", "05-02 10:59:59.999999", True),
        ("05-02 10:00", "05-02 11:00", False),
        ("05-01 23:30", "05-02 00:10", True),
        ("05-01 23:00", "05-01 23:30", False),
    ],
)
def test_city_change_flags_second_transaction_within_one_hour(
    spark, first, second, is_found
):
    rows = run_rule(spark, TWO_CITIES, [fact(first), fact(second, terminal="south")])
    assert get_fraud_times(rows) == ([parse_timestamp(second)] if is_found else [])


def test_city_change_compares_cards_of_same_account(spark):
    facts = [fact("05-02 10:00"), fact("05-02 10:05", card="second", terminal="south")]
    assert len(run_rule(spark, TWO_CITIES, facts, cards=[card(), card("second")])) == 1
    assert (
        run_rule(spark, TWO_CITIES, facts, cards=[card(), card("second", "another")])
        == []
    )


def test_city_change_is_not_flagged_across_unknown_terminal(spark):
    facts = [
        fact("05-02 10:00"),
        fact("05-02 10:01", terminal="unknown"),
        fact("05-02 10:02", terminal="south"),
    ]
    assert run_rule(spark, TWO_CITIES, facts) == []


def test_terminal_with_current_versions_in_two_cities_flags_transaction_once(spark):
    terminals = [terminal("north", "Here"), terminal("north", "There")]
    assert (
        len(run_rule(spark, TWO_CITIES, [fact("05-02 10:00")] * 3, terminals=terminals))
        == 1
    )


def test_run_day_only_excludes_findings_from_other_days(spark):
    days = ("05-01 23:", "05-02 10:", "05-03 10:")
    facts = [
        fact(day + minute, terminal=terminal_id)
        for day in days
        for minute, terminal_id in (("10", "north"), ("20", "south"))
    ]
    assert get_fraud_times(run_rule(spark, TWO_CITIES, facts)) == [
        parse_timestamp(day + "20") for day in days
    ]
    assert get_fraud_times(run_rule(spark, TWO_CITIES, facts, run_day_only=True)) == [
        parse_timestamp("05-02 10:20")
    ]


@pytest.mark.parametrize(
    ("facts", "count"),
    [
        pytest.param(
            probe("05-01 23:50", "05-01 23:55", "05-02 00:00", "05-02 00:10"),
            1,
            id="exactly 20 minutes",
        ),
        pytest.param(
            [*CARD_TESTING_FACTS[:3], fact("05-02 10:20:00.000001")],
            0,
            id="a microsecond more",
        ),
        pytest.param(
            probe("05-01 23:40", "05-01 23:45", "05-01 23:50", "05-02 00:00"),
            0,
            id="before the lookback",
        ),
        pytest.param(
            [*CARD_TESTING_FACTS[:3], fact("05-02 10:03", 200)], 0, id="equal amounts"
        ),
        pytest.param(CARD_TESTING_FACTS[1:], 0, id="two declines"),
        pytest.param(
            [
                fact("05-02 09:59", 500, DECLINED, oper_type="other"),
                *CARD_TESTING_FACTS,
            ],
            1,
            id="four declines",
        ),
        pytest.param(
            [CARD_TESTING_FACTS[0], *CARD_TESTING_FACTS, CARD_TESTING_FACTS[3]],
            1,
            id="copies of the ends",
        ),
        pytest.param(
            [CARD_TESTING_FACTS[1], *CARD_TESTING_FACTS], 0, id="a copy inside"
        ),
    ],
)
def test_card_testing_edge_cases(spark, facts, count):
    assert len(run_rule(spark, AMOUNT_PROBING, facts)) == count


def test_card_testing_misses_card_with_two_current_versions(spark):
    assert (
        run_rule(
            spark,
            AMOUNT_PROBING,
            CARD_TESTING_FACTS,
            cards=[card(), card(account="another")],
        )
        == []
    )


def test_card_testing_treats_unknown_cards_as_one_card(spark):
    facts = [
        (*row[:2], f"unknown{i}", *row[3:]) for i, row in enumerate(CARD_TESTING_FACTS)
    ]
    assert [row.passport for row in run_rule(spark, AMOUNT_PROBING, facts)] == [None]
