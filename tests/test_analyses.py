"""Boundary tests for the fraud analyses, with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

from nightledger.fraud import alerts, probing, summaries, travel, watchlist
from nightledger.fraud.verdicts import get_latest_verdicts
from nightledger.operators.audit import audit_histories
from nightledger.schemas import CASE_REVIEWS, DECLINED, FACTS
from nightledger.sources.exports import Export
from nightledger.sources.scratch import materialize
from nightledger.sources.store import Write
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
from tests.comparing import collect_row_counts

EXPIRED_DATE = date(2020, 1, 1)


def test_gap_over_24_hours_starts_new_case(spark):
    times = ["05-01 10:00", "05-02 10:00", "05-03 09:00", "05-04 09:00:00.000001"]
    facts = [fact(time) for time in times] + [fact(times[1], 5, card="second")] * 2
    expired_dimensions = {
        "accounts": [account(valid_to=EXPIRED_DATE)],
        "clients": [client(valid_to=date(2020, 5, 3))],
    }
    tables = create_dataframe(spark, FACTS, facts), histories(
        spark, cards=[card(), card("second")], **expired_dimensions
    )
    assert collect_row_counts(
        summaries.cases(alerts.flag_transactions(*tables))
    ) == Counter(
        [
            (
                "account",
                parse_timestamp(times[0]),
                parse_timestamp(times[2]),
                5,
                2,
                305,
                "1,2",
            ),
            (
                "account",
                parse_timestamp(times[3]),
                parse_timestamp(times[3]),
                2,
                1,
                100,
                "1,2",
            ),
        ]
    )


def test_rows_matching_no_rule_still_break_sequences(spark):
    terminal_ids = [
        "north",
        "unknown",
        "unknown",
        "unknown",
        "south",
        "south",
        "south",
        "north",
    ]
    visits = [
        fact(f"05-01 10:0{minute}", terminal=terminal_id)
        for minute, terminal_id in enumerate(terminal_ids)
    ]

    def build_declines(day):
        return [
            fact(f"{day} 10:0{minute}", 500 - minute, DECLINED) for minute in range(3)
        ]

    broken_chain = [
        *build_declines("05-02"),
        fact("05-02 10:10", 900),
        fact("05-02 10:20"),
    ]
    intact_chain = [
        *build_declines("05-03"),
        fact("05-03 10:10", 900, card="second"),
        fact("05-03 10:20"),
    ]
    # With many rows from another account, the account under test is no longer a hot key.
    filler_rows = [fact("05-01 10:00", card="other")] * 3000
    cards = [card(), card("second"), card("other", "other")]
    history_tables = histories(
        spark, terminals=[terminal("north"), terminal("south")], cards=cards
    )
    for facts in (
        (visits + broken_chain + intact_chain) * 2,
        (visits + broken_chain + intact_chain) * 2 + filler_rows,
    ):
        alerts_df = alerts.alerts(
            alerts.flag_transactions(
                create_dataframe(spark, FACTS, facts), history_tables
            )
        )
        assert collect_row_counts(alerts_df["trans_date", "fraud_type"]) == {
            (parse_timestamp("05-01 10:07"), "3"): 1,
            (parse_timestamp("05-03 10:20"), "4"): 1,
        }


def test_stored_alerts_round_trip_to_flagged_transactions(spark, store, awkward_export):
    export = Export(spark, awkward_export)
    flagged_df = materialize(
        alerts.flag_transactions(export.read(FACTS), export.histories)
    )
    stored_df = store.replace(Write(alerts.ALERTS, alerts.alerts(flagged_df)))
    assert stored_df.count() > flagged_df.count()
    assert collect_row_counts(
        alerts.alerts_to_flagged_transactions(stored_df)
    ) == collect_row_counts(flagged_df)


def test_burst_window_bounds_are_inclusive(spark):
    times = [
        "05-01 23:50",
        "05-02 00:00",
        "05-02 00:10",
        "05-02 00:10",
        "05-02 00:20:00.000001",
    ]
    facts = [fact(time, amt, DECLINED) for amt, time in enumerate(times, 1)]
    assert collect_row_counts(
        probing.find_bursts(create_dataframe(spark, FACTS, facts * 2))
    ) == Counter([("card", parse_timestamp(times[2]), 4, 4, 10)])


def test_long_decline_chain_is_truncated_at_time_limit(spark):
    success_time = parse_timestamp("05-02 00:05")
    declines = [
        fact(
            success_time - timedelta(seconds=offset),
            100 + offset,
            DECLINED,
            terminal=str(offset % 7),
        )
        for offset in range(1, 1500)
    ]
    chains_df = probing.find_decline_chains(
        create_dataframe(spark, FACTS, [*declines, fact(success_time)])
    )
    assert collect_row_counts(chains_df) == Counter(
        [
            (
                "t",
                "card",
                success_time,
                100,
                1200,
                parse_timestamp("05-01 23:45"),
                1300,
                8,
            )
        ]
    )


def test_cross_city_visits_need_not_be_consecutive(spark):
    visits = [
        ("10:00", "north"),
        ("10:00", "east"),
        ("10:20", "south"),
        ("10:40", "south"),
        ("11:00", "south"),
    ]
    facts_df = create_dataframe(
        spark,
        FACTS,
        [fact(f"05-02 {time}", terminal=terminal_id) for time, terminal_id in visits],
    )
    history_tables = histories(
        spark,
        terminals=[terminal(terminal_id) for terminal_id in ("north", "east", "south")],
    )
    expected = [
        ("10:00", "North", "East"),
        ("10:00", "East", "North"),
        ("10:20", "South", "East"),
    ]
    assert collect_row_counts(
        travel.find_cross_city_visits(facts_df, history_tables)
    ) == Counter(
        (
            "account",
            parse_timestamp(f"05-02 {time}"),
            city,
            parse_timestamp("05-02 10:00"),
            other_city,
        )
        for time, city, other_city in [*expected, ("10:40", "South", "East")]
    )


def test_time_limit_sweep_uses_exclusive_upper_bound(spark):
    facts = [
        fact("05-02 10:00"),
        fact("05-02 10:05", terminal="south"),
        fact("05-02 10:19:59.9"),
    ]
    sweep_df = travel.sweep_time_limits(
        create_dataframe(spark, FACTS, facts), histories(spark), minutes=[5, 6, 15]
    )
    assert collect_row_counts(sweep_df) == Counter([(5, 0, 0), (6, 1, 1), (15, 2, 1)])


def test_watchlist_date_range_is_inclusive(spark):
    days_to_expiry = {"past": -1, "account": 0, "idle": 30, "later": 31}
    accounts = [
        account(name, date(2020, 5, 2) + timedelta(days))
        for name, days in days_to_expiry.items()
    ]
    tables = create_dataframe(spark, FACTS, [fact("05-01 10:00")]), histories(
        spark, accounts=accounts
    )
    assert collect_row_counts(
        watchlist.find_expiring_documents(*tables, date(2020, 5, 2)).drop("valid_to")
    ) == Counter(
        [
            ("contract", "account", 0, 1, parse_timestamp("05-01 10:00")),
            ("contract", "idle", 30, 0, None),
        ]
    )


def test_verdict_is_latest_non_null_decision(spark):
    monday = parse_timestamp("05-04 10:00")
    tuesday = parse_timestamp("05-05 10:00")
    wednesday = parse_timestamp("05-06 10:00")
    reviews = [
        (9, "t", monday, True),
        (1, "t", tuesday, True),
        (2, "t", tuesday, False),
        (3, "t", wednesday, None),
    ]
    reviews.append((4, "undecided", wednesday, None))
    assert collect_row_counts(
        get_latest_verdicts(create_dataframe(spark, CASE_REVIEWS, reviews))
    ) == Counter([("t", False)])


def test_audit_ignores_gap_covered_by_overlapping_version(spark):
    days = [parse_timestamp(f"04-0{day} 03:00") for day in range(1, 5)]
    cards = [
        card(key, start=days[start_index], end=days[start_index + 1])
        for key in ("covered", "holed")
        for start_index in (0, 2)
    ]
    cards += [card("covered"), card("sound", end=days[0]), card("sound", start=days[0])]
    problems_df = audit_histories(histories(spark, cards=cards)).select(
        "entity_key", "problem"
    )
    assert collect_row_counts(problems_df) == Counter(
        [("covered", "overlap"), ("holed", "gap"), ("holed", "no_open_row")]
    )
