"""Apply the fraud rules to a stream of transactions.

The expiry rules are stateless and alert immediately. The sequence rules cannot, because rows arrive
out of order within a day and a new row may fall between any two others. They evaluate a day once a
later day begins. Until then its rows are buffered in a day-partitioned table, which is cheaper than
a state store at a large bank's daily volume and can reuse the batch jobs' skew-resistant operators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.alerts import expiry_alerts, get_card_expiry_dates
from nightledger.fraud.patterns import PROBING_WINDOW, TRAVEL_WINDOW
from nightledger.fraud.probing import probes
from nightledger.fraud.travel import find_city_hops
from nightledger.functions.times import (
    date_literal,
    day_of,
    interval_literal,
    timestamp_literal,
)
from nightledger.operators.versions import DimensionHistories
from nightledger.schemas import (
    BY_TRANS_DAY,
    DATE,
    FACTS,
    TIMESTAMP,
    MONEY,
    STRING,
    Table,
)
from nightledger.sources.scratch import materialize
from nightledger.sources.store import Store, Write
from nightledger.streaming.batches import append_to_table, work_off

_TRANSACTION_FIELDS = {"trans_id": STRING, "trans_date": TIMESTAMP}

EXPIRED_DOCUMENT_ALERTS = Table(
    "expiry_alerts",
    {
        **_TRANSACTION_FIELDS,
        "card_num": STRING,
        "client_id": STRING,
        "fraud_type": STRING,
        "expired_on": DATE,
    },
    BY_TRANS_DAY,
)
CITY_CHANGE_ALERTS = Table(
    "city_alerts",
    {
        "account_num": STRING,
        **_TRANSACTION_FIELDS,
        "terminal_city": STRING,
        "previous_date": TIMESTAMP,
        "previous_city": STRING,
    },
    BY_TRANS_DAY,
)
CARD_TESTING_ALERTS = Table(
    "probing_alerts",
    {
        "card_num": STRING,
        **_TRANSACTION_FIELDS,
        "amt": MONEY,
        "first_date": TIMESTAMP,
        "first_amt": MONEY,
    },
    BY_TRANS_DAY,
)


def stream_expired_document_alerts(
    store: Store, transactions_df: DataFrame, histories: DimensionHistories
) -> None:
    """Append one alert per incoming transaction and expired document, using a snapshot of the dimension histories."""
    expiry_dates_df = materialize(get_card_expiry_dates(histories))
    append_to_table(
        transactions_df,
        store,
        EXPIRED_DOCUMENT_ALERTS,
        lambda batch_df: expiry_alerts(batch_df, expiry_dates_df),
    )


@dataclass(frozen=True)
class SequenceDetector:
    """Apply a rule with a maximum lookback of ``reach`` to a stream whose days arrive in ascending order."""

    store: Store
    alerts: Table
    reach: timedelta
    detect: Callable[[DataFrame], DataFrame]

    @cached_property
    def buffer(self) -> Table:
        return Table(f"{self.alerts.name}_buffer", FACTS.types, BY_TRANS_DAY)

    def follow(self, transactions_df: DataFrame) -> None:
        """Buffer the available transactions and write alerts for each completed day.

        Late rows for a day completed by an earlier batch go to the buffer's quarantine table.
        """
        work_off(transactions_df, self.store, self.alerts.name, self._take_in)

    def close_last_day(self) -> None:
        """Evaluate the latest day as well. If more rows arrive for that day, its alerts are overwritten later."""
        self._judge(self._buffered_days())

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.finished(self.buffer.name, batch_id):
            latest_day = max(self._buffered_days(), default="0001-01-01")
            reason = F.when(
                day_of("trans_date") < date_literal(latest_day), "day_completed"
            )
            write = Write(
                self.buffer,
                batch_df.withColumn("reason", reason),
                self.buffer.quarantine,
                redistribute=False,
            )
            self.store.commit(self.buffer.name, batch_id, [write])
        self._judge(self._buffered_days()[:-1])

    def _judge(self, days: list[str]) -> None:
        store = self.store
        last_commit_by_day = {
            day: commit.number
            for commit in store.steps(self.alerts.name)
            for day in commit.notes["days"]
        }
        pending_days = [
            day
            for day in days
            if store.parts(
                self.buffer, day.__eq__, after=last_commit_by_day.get(day, 0)
            )
        ]
        if not pending_days:
            return
        start_time = timestamp_literal(pending_days[0])
        buffered_df = store.read(
            self.buffer, store.parts(self.buffer, lambda day: day <= pending_days[-1])
        )
        alerts_df = self.detect(
            buffered_df.filter(
                F.col("trans_date") >= start_time - interval_literal(self.reach)
            )
        )

        # Retain two days: the latest may still receive rows, and its lookback extends into the previous day.
        retained_days = self._buffered_days()[-2:]
        obsolete_parts = [
            *store.parts(self.alerts, pending_days.__contains__),
            *store.parts(self.buffer, lambda day: day not in retained_days),
        ]
        write = Write(self.alerts, alerts_df.filter(F.col("trans_date") >= start_time))
        store.remove_released(
            store.commit(
                self.alerts.name,
                pending_days[-1],
                [write],
                release=obsolete_parts,
                notes={"days": pending_days},
            )
        )

    def _buffered_days(self) -> list[str]:
        return sorted({part.partition for part in self.store.parts(self.buffer)})


def create_city_change_detector(
    store: Store, histories: DimensionHistories
) -> SequenceDetector:
    return SequenceDetector(
        store,
        CITY_CHANGE_ALERTS,
        TRAVEL_WINDOW,
        lambda facts_df: find_city_hops(facts_df, histories),
    )


def create_card_testing_detector(store: Store) -> SequenceDetector:
    return SequenceDetector(store, CARD_TESTING_ALERTS, PROBING_WINDOW, probes)
