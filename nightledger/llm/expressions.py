"""String and array column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"

_PREFIX_SUM_BLOCK_SIZE = 256


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping regex matches, treating null text as empty."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), group)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal without the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so the sums are computed in small blocks.
    """

    def scan_block(array: Column, start: Column) -> Column:
        offset = F.aggregate(
            F.slice(array, 1, start - 1), F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        sums = F.aggregate(
            F.slice(array, start, _PREFIX_SUM_BLOCK_SIZE),
            F.array(offset),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, _PREFIX_SUM_BLOCK_SIZE)

    def scan_array(array: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.size(array) + 1, F.lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return F.flatten(
            F.transform(block_starts, lambda start: scan_block(array, start))
        )

    return let(values, scan_array)
