"""Landing folders that hold file drops, in one of three formats, until they are loaded and archived."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import chain, count
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from nightledger.functions.drop_names import (
    LOCK_PREFIX,
    WORKBOOK_SUFFIX,
    date_in_name,
    drop_date,
)
from nightledger.schemas import LONG, DROP_ROWS
from nightledger.session import run_in_parallel
from nightledger.sources import text_drops
from nightledger.sources.files import HadoopPath, file_stream_reader, escape_glob
from nightledger.sources.scratch import cached
from nightledger.sources.store import Write, empty_df
from nightledger.sources.workbooks import BINARY_FILE_SCHEMA, parse_workbooks

ARCHIVE_FOLDER = "load_completed"

# Prefix of a folder entry whose file name is percent-encoded.
_ENCODED_PREFIX = "file_name="
# Matches names that a file system would reject or Spark's readers would treat as hidden.
_NEEDS_ENCODING = re.compile(rf"^$|^[._]|^{_ENCODED_PREFIX}|[/:\x00]")


@dataclass(frozen=True)
class IngestBatch:
    """A batch of input rows with the ``DROP_ROWS`` columns, ``row_no`` if known, and a ``malformed`` flag.

    ``file_names`` lists the files to archive once the rows are loaded. ``unreadable`` maps each file that
    could not be read to its error message, and ``rejects`` holds the writes for rejected records.
    """

    rows: DataFrame
    suffix: str
    file_names: Sequence[str] = ()
    unreadable: Mapping[str, str] = field(default_factory=dict)
    rejects: Sequence[Write] = ()

    @classmethod
    def of(
        cls, df: DataFrame, suffix: str = WORKBOOK_SUFFIX, rejects: Sequence[Write] = ()
    ) -> IngestBatch:
        """Create a batch from rows that are already typed."""
        df = df.withColumns(
            {"row_no": F.lit(None).cast(LONG), "malformed": F.lit(False)}
        )
        return cls(df, suffix, rejects=rejects)

    def dates(self) -> set[date]:
        if self.file_names:
            return set(map(date_in_name, self.file_names))
        return {
            day
            for (day,) in self.rows.select("file_name")
            .distinct()
            .select(drop_date())
            .distinct()
            .collect()
        }


class LandingFolder(ABC):
    """Base class for landing folders. A drop is one date's files ending in ``suffix``; other files are ignored."""

    suffix = WORKBOOK_SUFFIX
    # Whether decoding is expensive enough that reused rows should be cached.
    needs_decoding = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopPath(spark, folder)

    def file_names(self) -> list[str]:
        return list(self._entries())

    def takes(self, file_name: str) -> bool:
        return file_name.endswith(self.suffix)

    def drops(self, file_names: Iterable[str] | None = None) -> dict[date, list[str]]:
        """Group file names by drop date in ascending order. Defaults to the files in the folder."""
        files_by_date = defaultdict(list)
        for name in self.file_names() if file_names is None else file_names:
            if self.takes(name) and (day := date_in_name(name)):
                files_by_date[day].append(name)
        return dict(sorted(files_by_date.items()))

    @contextmanager
    def opened(self, file_names: Collection[str]) -> Iterator[IngestBatch]:
        """Yield the files as a batch, cached if needed so that they are decoded only once within the block."""
        if not file_names:
            yield IngestBatch.of(empty_df(self.spark, DROP_ROWS), self.suffix)
            return
        records_df = self._load(self.spark.read, self._paths(file_names))
        with cached(records_df) if self.needs_decoding else nullcontext():
            yield self.delivery(records_df, file_names)

    def stream(self) -> DataFrame:
        """Stream the records of all files ending in ``suffix``, with their ``file_name``, as input to ``delivery``."""
        return self._load(
            file_stream_reader(self.spark),
            f"{escape_glob(str(self.folder))}/*{self.suffix}",
        )

    def delivery(
        self, records_df: DataFrame, file_names: Collection[str]
    ) -> IngestBatch:
        """Build a batch from the records read from the given files."""
        return replace(
            IngestBatch.of(records_df, self.suffix), file_names=list(file_names)
        )

    def archive(self, file_names: Collection[str]) -> None:
        """Move the files to the archive, skipping missing ones. Name collisions get a numeric suffix."""
        entries_by_name = self._entries()
        if entries := [
            entries_by_name[name] for name in file_names if name in entries_by_name
        ]:
            (self.folder / ARCHIVE_FOLDER).make_folder()
            run_in_parallel(self.spark, self._archive_entry, entries)

    @abstractmethod
    def _load(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list[str]
    ) -> DataFrame:
        """Read the records at the given paths."""

    def _entries(self) -> dict[str, str]:
        """Map each original file name to its folder entry, which may be percent-encoded."""
        entries = (entry for entry in self.folder.names() if entry != ARCHIVE_FOLDER)
        return {
            (
                unquote(name[len(_ENCODED_PREFIX) :])
                if name.startswith(_ENCODED_PREFIX)
                else name
            ): name
            for name in entries
        }

    def _paths(self, file_names: Iterable[str]) -> list[str]:
        folder = str(self.folder)
        entries = self._entries()
        return [escape_glob(f"{folder}/{entries[name]}") for name in file_names]

    def _archive_entry(self, entry: str) -> None:
        candidate_names = chain([entry], (f"{entry}.{number}" for number in count(2)))
        targets = (self.folder / f"{ARCHIVE_FOLDER}/{name}" for name in candidate_names)
        (self.folder / entry).move_to(
            next(target for target in targets if not target.exists())
        )


class WorkbookLanding(LandingFolder):
    """Landing folder for ``.xlsx`` workbooks. Lock files created by spreadsheet applications are ignored."""

    def takes(self, file_name):
        return super().takes(file_name) and not file_name.startswith(LOCK_PREFIX)

    def deliver(self, workbooks_df: DataFrame) -> None:
        """Write each (``file_name``, ``content``) row to a file directly from the executors."""
        folder_uri = quote(str(self.folder), safe="/:")

        def write_workbook(workbook: Row) -> None:
            fs, folder = FileSystem.from_uri(folder_uri)
            name = workbook.file_name
            entry = (
                _ENCODED_PREFIX + quote(name, safe="")
                if _NEEDS_ENCODING.search(name)
                else name
            )
            with fs.open_output_stream(f"{folder}/{entry}", compression=None) as stream:
                stream.write(workbook.content)

        workbooks_df.foreach(write_workbook)

    def delivery(self, records_df, file_names):
        # Spark's reader skips zero-byte files, so treat a file as empty unless it has a status row.
        errors = dict.fromkeys(file_names, "the file is empty")
        errors.update(
            records_df.filter(F.isnull("row_no"))
            .select("file_name", "problem")
            .collect()
        )
        unreadable = {name: error for name, error in errors.items() if error}
        # Discard all rows of an unreadable file so that a truncated file is never partially loaded.
        readable_df = records_df.filter(
            F.isnotnull("row_no") & ~F.col("file_name").isin(list(unreadable))
        ).drop("problem")
        return IngestBatch(
            readable_df,
            self.suffix,
            [name for name in file_names if name not in unreadable],
            unreadable,
        )

    def _load(self, reader, paths):
        files_df = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(paths)
        entry = F.substring_index("path", "/", -1)
        decoded_name = F.when(
            entry.startswith(_ENCODED_PREFIX),
            F.url_decode(F.substr(entry, F.lit(len(_ENCODED_PREFIX) + 1))),
        )
        workbooks_df = files_df.select(
            F.coalesce(decoded_name, entry).alias("file_name"), "content"
        )
        return parse_workbooks(
            workbooks_df.filter(~F.col("file_name").startswith(LOCK_PREFIX))
        )


class TextLanding(LandingFolder):
    """Landing folder for comma-separated ``.csv`` files."""

    suffix = ".csv"

    def delivery(self, records_df, file_names):
        lines_df = text_drops.skip_headers(
            text_drops.read_lines(self.spark, self._paths(file_names))
        )
        rejects = [
            Write(text_drops.REJECTED_LINES, text_drops.get_malformed_records(lines_df))
        ]
        # Headers never parse as valid records, so this filter removes them without needing line numbers.
        valid_df = records_df.filter(F.isnull("reason")).drop("reason")
        return replace(super().delivery(valid_df, file_names), rejects=rejects)

    def _load(self, reader, paths):
        lines_df = reader.text(paths).select(*text_drops.line_columns())
        return text_drops.parse_records(lines_df).select(*DROP_ROWS.columns, "reason")


class ParquetLanding(LandingFolder):
    """Landing folder for workbooks converted upstream, each to a Parquet partition ``file_name=<name>``.

    Unlike workbooks, Parquet files are splittable, so read parallelism scales with their size.
    """

    needs_decoding = False

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing folder, partitioned by source file name."""
        rebalanced_df = df.select(*DROP_ROWS.columns).hint("rebalance", "file_name")
        rebalanced_df.write.mode("append").partitionBy("file_name").parquet(
            str(self.folder)
        )

    def _load(self, reader, paths):
        return (
            reader.format("parquet")
            .schema(DROP_ROWS.schema)
            .option("basePath", str(self.folder))
            .load(paths)
        )

    def _entries(self):
        return {
            name: entry
            for name, entry in super()._entries().items()
            if entry.startswith(_ENCODED_PREFIX)
        }


LANDING_FORMATS = {
    "xlsx": WorkbookLanding,
    "csv": TextLanding,
    "parquet": ParquetLanding,
}
