import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from nightledger.operators.as_of import MAX_ARRAY_VERSIONS, join_as_of
from nightledger.schemas import CARDS, FACTS
from tests.building import OPEN_END_TIME, parse_timestamp, card, fact, create_dataframe
from tests.comparing import collect_row_counts


@pytest.mark.parametrize("busy_versions", [MAX_ARRAY_VERSIONS, 5 * MAX_ARRAY_VERSIONS])
def test_as_of_join_matches_brute_force_lookup(spark, busy_versions):
    rng = random.Random(busy_versions)
    timestamps = [
        parse_timestamp("05-01 00:00")
        + timedelta(minutes=step // 2, microseconds=step % 2)
        for step in range(900)
    ]
    versions = [
        card("old", "first", datetime.min, timestamps[5]),
        card("old", "second", timestamps[9], OPEN_END_TIME),
    ]
    for key, count in {"busy": busy_versions, "quiet": 6}.items():
        for _ in range(count):
            start = rng.randrange(2, 840)
            end = start + rng.choice([-2, 0, 1, 1, 2, 3, 5, 8, rng.randrange(60)])
            versions.append(
                card(key, rng.choice("abc"), timestamps[start], timestamps[end])
            )
    events = [
        fact(time, card=key)
        for key in ("busy", "busy", "quiet", "old", "unknown")
        for time in timestamps
    ]

    def get_account_as_of(key, time):
        valid_versions = [
            (start, account)
            for version_key, account, start, end in versions
            if version_key == key and start <= time < end
        ]
        return max(valid_versions, default=(None, None))[1]

    history_df = create_dataframe(spark, CARDS.history, versions)
    joined_df = join_as_of(
        create_dataframe(spark, FACTS, events),
        "trans_date",
        history_df,
        CARDS,
        ["account_num"],
    )
    assert collect_row_counts(joined_df) == Counter(
        (*event, get_account_as_of(event[2], event[1])) for event in events
    )
