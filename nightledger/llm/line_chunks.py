"""Deduplicate spans of lines across a corpus using content-defined chunking followed by sliding windows.

A rolling hash is computed over each text's line hashes, and a chunk ends at every local minimum.
A boundary therefore depends only on the few surrounding lines, so the interior of a long passage shared
by two texts is chunked identically in both, regardless of its offset. Unlike testing the hash's low bits,
local minima also enforce a minimum spacing, so chunks span several lines.

In short passages and at the ends of long ones, boundaries depend on the surrounding unshared lines. A second
pass therefore compares sliding windows at every line, which finds duplicates regardless of chunk boundaries.

Hashes only rule out chunks and windows that cannot be duplicates. The rest are grouped by exact content.
Both steps are aggregations, so even a passage found in a third of all documents is reduced to one row per
task. Every join is on the document key, and heavily duplicated rows are collapsed before joining.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import document_key
from nightledger.llm.expressions import let
from nightledger.llm.repeats import collapse_hot_duplicates, explode_counts


def remove_repeated_chunks(
    documents: DataFrame,
    min_lines: int = 2,
    rolling_lines: int = 2,
    keep_first: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, remaining ``text``, ``n_lines``, ``n_chunks`` and ``removed`` line ranges.

    Lines are separated by ``\\n``. Chunks have at least ``min_lines`` lines and about twice as many on
    average; the rolling hash covers ``rolling_lines`` lines. A window is any ``min_lines`` consecutive lines
    of an input text. Among byte-identical chunks or windows, including those within one text, all but the
    first by ``doc_id`` and position are removed; without ``keep_first``, the first is removed too. Every
    duplicate of ``min_lines`` or more lines is thus removed in full, even where it overlaps a passage's first
    occurrence; with ``keep_first``, the first occurrence of each line is always kept. The ranges are disjoint
    and sorted, with a zero-based ``start`` and an exclusive ``end``; ``is_chunk`` marks those removed as one chunk.

    Whitespace-only chunks and windows never count as duplicates, nor do texts with fewer than ``min_lines``
    lines. Null text stays null and has no lines. A text with all its lines removed becomes empty. Rows with
    the same ``doc_id`` and ``text`` are treated as one document and all get its result. Null IDs sort first,
    and different texts with the same ID are ordered by hash.
    """
    if min_lines < 2 or rolling_lines < 1:
        raise ValueError(
            "chunks need at least two lines, and the rolling hash at least one"
        )
    texts = collapse_hot_duplicates(documents.select(document_key(), "text"), "key")
    texts = texts.withColumn(
        "cuts", chunk_boundaries(F.col("text"), min_lines, rolling_lines)
    )
    boundaries = F.col("cuts")

    def chunk_range(index: Column) -> Column:
        return _line_range(boundaries[index], boundaries[index + 1], is_chunk=True)

    def window_range(start: Column) -> Column:
        return _line_range(start, start + min_lines)

    def window_starts(start: Column, end: Column) -> Column:
        return F.when(end - start >= min_lines, F.sequence(start, end - min_lines))

    texts = _with_duplicate_ranges(
        texts,
        "chunks",
        F.sequence(F.lit(0), F.array_size(boundaries) - 2),
        chunk_range,
        min_lines,
        keep_first,
    )

    starts = window_starts(F.lit(0), F.element_at(boundaries, -1))
    if keep_first:
        # Skip windows inside removed chunks: they are already removed, and the chunk's first occurrence represents them.
        covered_starts = F.transform(
            "chunks", lambda span: window_starts(span["start"], span["end"])
        )
        texts = texts.withColumn("inside", F.flatten(covered_starts))
        starts = _exclude_spans(starts, "inside")
    texts = _with_duplicate_ranges(
        texts, "windows", starts, window_range, min_lines, keep_first
    )

    window_only_ranges = let(
        F.array_except(
            _ranges_to_line_numbers("windows"), _ranges_to_line_numbers("chunks")
        ),
        _line_numbers_to_ranges,
    )
    texts = texts.withColumns(
        {
            "removed": F.sort_array(F.concat("chunks", window_only_ranges)),
            "lines": F.split("text", "\n"),
        }
    )
    cleaned = texts.select(
        "key.doc_id",
        F.when(F.size("removed") == 0, F.col("text"))
        .otherwise(_remaining_text())
        .alias("text"),
        F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("cuts") - 1).cast("long").alias("n_chunks"),
        "removed",
        "count",
    )
    return explode_counts(cleaned, "doc_id").drop("copy")


def chunk_boundaries(text: Column, min_lines: int, rolling_lines: int) -> Column:
    """Return the zero-based start line of each chunk, followed by the text's line count."""

    def compute_rolling_hashes(hashes: Column) -> Column:
        return F.transform(
            hashes,
            lambda _, index: F.xxhash64(F.slice(hashes, index + 1, rolling_lines)),
        )

    def find_boundaries(rolling_hashes: Column) -> Column:
        num_lines = F.size(rolling_hashes)

        def hash_at(position: Column) -> Column:
            """Return the rolling hash of the lines around a candidate boundary."""
            return F.get(rolling_hashes, position - rolling_lines // 2)

        def is_boundary(position: Column) -> Column:
            neighbour_hashes = [
                hash_at(position + sign * distance)
                for distance in range(1, min_lines)
                for sign in (-1, 1)
            ]
            is_minimum = position.between(min_lines, num_lines - min_lines) & (
                hash_at(position) < F.least(*neighbour_hashes)
            )
            return (position == 0) | (position == num_lines) | is_minimum

        return F.filter(F.sequence(F.lit(0), num_lines), is_boundary)

    line_hashes = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))
    return F.when(
        text.isNotNull(), let(let(line_hashes, compute_rolling_hashes), find_boundaries)
    )


def _with_duplicate_ranges(
    texts: DataFrame,
    output_column: str,
    span_ids: Column,
    to_range: Callable[[Column], Column],
    min_lines: int,
    keep_first: bool,
) -> DataFrame:
    """Add ``output_column`` with the line ranges of the spans in ``span_ids`` that must be removed as duplicates."""
    location = F.struct("key", "run")
    first = F.min(location).alias("first")
    last = F.max(location).alias("last")
    is_unique = F.col("first") == F.col("last")

    # Spans that cannot be removed are grouped by their own location, so they always count as unique.
    is_removable = (F.size("lines") >= min_lines) & F.col("content").rlike(r"\S")
    group_keys = F.when(is_removable, F.xxhash64("content")), F.when(
        ~is_removable, location
    )
    by_hash = (
        _explode_span_texts(texts, span_ids, to_range)
        .groupBy(*group_keys)
        .agg(first, last)
    )
    texts = texts.join(
        _collect_spans_by_document(by_hash.filter(is_unique), "cleared"), "key", "left"
    )
    candidate_ids = _exclude_spans(span_ids, "cleared")

    by_content = (
        _explode_span_texts(texts, candidate_ids, to_range)
        .groupBy("content")
        .agg(first, last)
    )
    retained_spans = by_content if keep_first else by_content.filter(is_unique)
    texts = texts.join(
        _collect_spans_by_document(retained_spans, "staying"), "key", "left"
    )

    duplicate_ranges = F.transform(_exclude_spans(candidate_ids, "staying"), to_range)
    return texts.withColumn(
        output_column, F.coalesce(duplicate_ranges, F.array())
    ).drop("cleared", "staying")


def _exclude_spans(span_ids: Column, excluded_column: str) -> Column:
    return F.array_except(span_ids, F.coalesce(excluded_column, F.array()))


def _explode_span_texts(
    texts: DataFrame, span_ids: Column, to_range: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per span, with its ID in ``run`` and its text in ``content``."""
    rows = texts.withColumn("lines", F.split("text", "\n")).withColumn(
        "run", F.explode(span_ids)
    )
    start, end = (to_range(F.col("run"))[field] for field in ("start", "end"))
    return rows.withColumn(
        "content", F.array_join(F.slice("lines", start + 1, end - start), "\n")
    )


def _collect_spans_by_document(groups: DataFrame, output_column: str) -> DataFrame:
    return (
        groups.select("first.*")
        .groupBy("key")
        .agg(F.collect_list("run").alias(output_column))
    )


def _line_range(start: Column, end: Column, is_chunk: bool = False) -> Column:
    return F.struct(
        start.alias("start"), end.alias("end"), F.lit(is_chunk).alias("is_chunk")
    )


def _ranges_to_line_numbers(ranges_column: str) -> Column:
    return F.flatten(
        F.transform(
            ranges_column, lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )


def _line_numbers_to_ranges(numbers: Column) -> Column:
    """Merge sorted line numbers into maximal contiguous ranges."""
    next_numbers = F.transform(numbers, lambda number: number + 1)
    starts = F.array_except(numbers, next_numbers)
    ends = F.array_except(next_numbers, numbers)
    return F.zip_with(starts, ends, lambda start, end: _line_range(start, end))


def _remaining_text() -> Column:
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), _ranges_to_line_numbers("removed")
    )
    return F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
