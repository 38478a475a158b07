"""Replay a stored table as a stream, to run a streaming job over historical data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from nightledger.functions.times import day_of
from nightledger.sources.files import (
    HadoopPath,
    file_stream_reader,
    escape_glob,
    require_streamable,
)
from nightledger.sources.scratch import create_scratch_folder

DAYS_PER_BATCH = 5


class ReplaySource:
    """A file source whose ``stream`` receives ``days_per_batch`` full days at a time, oldest first.

    Streaming state holds one such batch, spread over the session's number of shuffle partitions.
    """

    def __init__(
        self, rows: DataFrame, time: str, days_per_batch: int = DAYS_PER_BATCH
    ):
        if days_per_batch < 1:
            raise ValueError("a delivery holds at least one day")
        folder = HadoopPath(
            rows.sparkSession, create_scratch_folder(rows.sparkSession, "replay")
        )
        require_streamable(folder)
        self._waiting = folder / "waiting"
        self._feed = folder / "feed"
        self._days_at_once = days_per_batch
        rebalanced_df = rows.withColumn("day", day_of(time)).hint("rebalance", "day")
        rebalanced_df.write.partitionBy("day").parquet(str(self._waiting))
        self._feed.make_folder()

        reader = file_stream_reader(rows.sparkSession).schema(rows.schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(
            escape_glob(str(self._feed))
        )
        self.waiting_days = [
            date.fromisoformat(name.removeprefix("day="))
            for name in self._waiting.names()
        ]
        self.last_day = max(self.waiting_days, default=None)

    def deliver(self) -> bool:
        """Move the next batch of day partitions into the stream's input folder. Return False if none were left."""
        batch_days, self.waiting_days = (
            self.waiting_days[: self._days_at_once],
            self.waiting_days[self._days_at_once :],
        )
        for day in batch_days:
            (self._waiting / f"day={day}").move_to(self._feed / f"day={day}")
        return bool(batch_days)
