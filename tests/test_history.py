from collections import Counter
from itertools import groupby, pairwise

import pytest

from nightledger.operators import timelines
from nightledger.operators.history import (
    PER_LOAD_POLICY,
    STANDARD_POLICY,
    STRICT_POLICY,
    merge,
)
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS
from tests.awkward_tables import generate_edge_case_tables
from tests.building import (
    OPEN_END_TIME,
    account,
    parse_timestamp,
    card,
    client,
    create_dataframe,
    staged,
)
from tests.comparing import collect_row_counts

FIRST = parse_timestamp("05-01 03:00")
SECOND = parse_timestamp("05-02 03:00")
TABLES = generate_edge_case_tables(seed=2)


def merged(spark, dimension, staging, history, policy=STANDARD_POLICY):
    staging = create_dataframe(spark, dimension.staging, staging)
    history = create_dataframe(spark, dimension.history, history)
    return collect_row_counts(merge(staging, history, dimension, policy))


def test_merge_closes_changed_rows_and_leaves_absent_keys_open(spark):
    updated_card = card(account="new", start=FIRST)
    history = merged(spark, CARDS, [staged(updated_card)], [card(), card("idle")])
    assert history == Counter([card(end=FIRST), updated_card, card("idle")])


def test_multiple_changes_per_key_all_stay_open_unless_policy_is_strict(spark):
    versions = [card(account="b", start=FIRST), card(account="a", start=SECOND)]
    staging = [staged(version) for version in versions]
    assert merged(spark, CARDS, staging, [card()]) == Counter(
        [card(end=FIRST), *versions]
    )
    assert merged(spark, CARDS, staging, [card()], STRICT_POLICY) == Counter(
        [card(end=SECOND), versions[1]]
    )


@pytest.mark.parametrize(
    ("dimension", "history", "version"),
    [
        pytest.param(
            CLIENTS, [client()], client(phone="+2", start=SECOND), id="new phone"
        ),
        pytest.param(
            ACCOUNTS, [account()], account(owner="heir", start=SECOND), id="new owner"
        ),
        pytest.param(
            CARDS,
            [card(end=FIRST), card(account="b", start=FIRST)],
            card(start=SECOND),
            id="return",
        ),
    ],
)
def test_strict_policy_detects_changes_ignored_by_standard_policy(
    spark, dimension, history, version
):
    assert merged(spark, dimension, [staged(version)], history) == Counter(history)
    closed_row = (*staged(history[-1]), SECOND)
    assert merged(
        spark, dimension, [staged(version)], history, STRICT_POLICY
    ) == Counter([*history[:-1], closed_row, version])


@pytest.mark.parametrize("policy", [STANDARD_POLICY, STRICT_POLICY, PER_LOAD_POLICY])
def test_merge_is_idempotent(spark, policy):
    first_result = merged(
        spark, CLIENTS, TABLES[CLIENTS.staging], TABLES[CLIENTS.history], policy
    )
    assert first_result != Counter(TABLES[CLIENTS.history])
    assert (
        merged(
            spark,
            CLIENTS,
            TABLES[CLIENTS.staging],
            list(first_result.elements()),
            policy,
        )
        == first_result
    )


@pytest.mark.parametrize(
    "dimension", [TERMINALS, ACCOUNTS], ids=lambda dimension: dimension.name
)
def test_per_load_policy_matches_sequential_merges(spark, dimension):
    staging, expected, num_compared = (
        TABLES[dimension.staging],
        TABLES[dimension.history],
        len(dimension.compared),
    )
    for load_time in sorted({row[-1] for row in staging}):
        existing_values = {row[:num_compared] for row in expected}
        new_rows = {
            row
            for row in staging
            if row[-1] == load_time and row[:num_compared] not in existing_values
        }
        changed_keys = {row[0] for row in new_rows}
        expected = [
            (
                (*row[:-1], load_time)
                if row[0] in changed_keys and row[-1] == OPEN_END_TIME
                else row
            )
            for row in expected
        ]
        expected += [(*row, OPEN_END_TIME) for row in new_rows]
    assert merged(
        spark, dimension, staging, TABLES[dimension.history], PER_LOAD_POLICY
    ) == Counter(expected)


def test_repair_history_produces_contiguous_versions_and_is_idempotent(spark):
    repaired_df = timelines.repair_history(
        create_dataframe(spark, TERMINALS.history, TABLES[TERMINALS.history]), TERMINALS
    )
    rows = sorted(
        collect_row_counts(repaired_df).elements(), key=lambda row: (row[0], row[-2])
    )
    assert {row[0] for row in rows} == {row[0] for row in TABLES[TERMINALS.history]}
    for _, versions in groupby(rows, key=lambda row: row[0]):
        assert all(
            old[-1] == new[-2] and old[:-2] != new[:-2]
            for old, new in pairwise(versions)
        )
    assert collect_row_counts(
        timelines.repair_history(
            create_dataframe(spark, TERMINALS.history, rows), TERMINALS
        )
    ) == Counter(rows)
