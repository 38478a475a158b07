"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken).

The minimum of every ``w`` consecutive word ``k``-gram hashes is kept as a fingerprint. Two texts that
share ``w + k - 1`` consecutive words then share a fingerprint within that passage, although only two
in ``w + 1`` positions are kept. Fingerprints are joined on their hash, and each match is extended in
both directions by comparing the actual words, so no shared window is missed and hash collisions
cause no false positives.

The corpus is scanned once and is not shuffled: a Bloom filter of bounded size prunes fingerprints
before the join, leaving only those that may occur in the benchmark.
"""

from __future__ import annotations

from math import ceil
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.documents import document_key
from nightledger.llm.expressions import array_literal, extract_matches
from nightledger.operators.joins import salted_lookup
from nightledger.sources.scratch import materialize

# Matches runs of digits, a-z and non-ASCII characters. Applied after A-Z are lower-cased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10

# Sized for about 300 MB of benchmark text. Beyond that, the false positive rate rises but results are unchanged.
BLOOM_FILTER_CELLS = 2**21

# Shorter k-grams often match by chance, so they are used only when a benchmark item is too short for longer ones.
_MIN_KGRAM_WORDS = 3


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    filter_cells: int = BLOOM_FILTER_CELLS,
) -> DataFrame:
    """Measure each document's word overlap with the benchmark items (``item_id``, ``text``).

    An item's windows are its n-grams of ``window`` words; a shorter item is a single window, unless it
    has no words. A document word is a hit if it lies within an occurrence of a window.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` with a matching window, and
    the hits as maximal ``spans`` (zero-based ``start``, exclusive ``end``).

    A null text has no words. Rows are deduplicated on ``doc_id`` and ``text``; a null ``doc_id`` is
    treated like any other ID. Rows that share an ``item_id`` are listed as one item, and an item
    with a null ID produces hits but is not listed. An empty benchmark produces no hits.
    """
    overlaps = _find_overlapping_spans(documents, benchmark, window, filter_cells)
    hit_positions = F.flatten(
        F.transform("runs", lambda run: F.sequence(run["start"], run["end"] - 1))
    )
    overlaps = overlaps.withColumn("hit", F.sort_array(F.array_distinct(hit_positions)))
    next_positions = F.transform("hit", lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except("hit", next_positions).alias("start"),
        F.array_except(next_positions, "hit").alias("end"),
    )
    return overlaps.select(
        "key.doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        "item_ids",
        spans.alias("spans"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    filter_cells: int = BLOOM_FILTER_CELLS,
) -> DataFrame:
    """Return the rows in which ``measure_contamination`` finds no hit, preserving all columns and duplicates."""
    contaminated = _find_overlapping_spans(
        documents, benchmark, window, filter_cells
    ).filter(F.size("runs") > 0)
    keyed_rows = documents.select(document_key(), F.struct("*").alias("row"))
    return keyed_rows.join(
        materialize(contaminated.select("key")), "key", "left_anti"
    ).select("row.*")


def winnow_fingerprints(texts: DataFrame, window: int) -> DataFrame:
    """Winnow each row's ``words`` so that every shared run of ``guarantee`` words shares a fingerprint.

    Adds the fingerprint's ``hash``, its zero-based ``position``, and enough context to cover any window
    containing it: ``before`` (preceding words, nearest first) and ``onward`` (words from that position on).
    Every input row yields one row with ``is_first`` set, whose hash is null if there are too few words.
    """
    words, guarantee, grams, start = map(
        F.col, ("words", "guarantee", "grams", "start")
    )
    kgram_size = F.greatest(
        F.shiftright(guarantee + 1, 1), F.least(guarantee, F.lit(_MIN_KGRAM_WORDS))
    )
    width = guarantee - kgram_size + 1
    has_enough_words = F.size(words) >= guarantee

    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - kgram_size + 1),
        lambda kgram_start: F.xxhash64(
            guarantee, F.slice(words, kgram_start, kgram_size)
        ),
    )
    starts = F.when(grams.isNotNull(), F.sequence(F.lit(0), F.size(grams) - width))
    sliding_windows = texts.withColumn(
        "grams", F.when(has_enough_words, hashes)
    ).withColumn("start", F.explode_outer(starts))

    window_hashes = F.slice(grams, start + 1, width)
    min_hash = F.array_min(window_hashes)
    # The leftmost minimum is new if it has just entered the sliding window, or the previous one has just left.
    overlap_min = F.array_min(F.slice(grams, start + 1, width - 1))
    is_new = (
        (width == 1)
        | (F.get(grams, start + width - 1) < overlap_min)
        | (F.get(grams, start - 1) <= overlap_min)
    )
    is_first = F.coalesce(start == 0, F.lit(True))
    fingerprints = sliding_windows.filter(is_first | is_new).withColumns(
        {
            "hash": min_hash,
            "position": start
            + F.array_position(window_hashes, min_hash).cast("int")
            - 1,
        }
    )

    position = F.col("position")
    lookback = F.least(position, F.lit(window - 1))
    return fingerprints.withColumns(
        {
            "before": F.reverse(F.slice(words, position - lookback + 1, lookback)),
            "onward": F.slice(words, position + 1, window),
            "is_first": is_first,
        }
    ).drop("grams", "start")


def _find_overlapping_spans(
    documents: DataFrame, benchmark: DataFrame, window: int, filter_cells: int
) -> DataFrame:
    """Return each document's ``key``, ``n_words``, ``item_ids`` and matching ``runs``, which may overlap."""
    if window < 1:
        raise ValueError("a window has at least one word")
    benchmark_index = materialize(_build_benchmark_fingerprints(benchmark, window))
    guarantees = benchmark_index.agg(F.collect_set("guarantee")).first()[0]

    cell = F.pmod(F.shiftright("hash", 18), filter_cells).alias("cell")
    bloom_filter = F.broadcast(
        benchmark_index.groupBy(cell).agg(F.bit_or(_bloom_filter_mask()).alias("known"))
    )
    may_match = F.col("known").bitwiseAND(_bloom_filter_mask()) == _bloom_filter_mask()

    tokenized = documents.select(document_key(), _words().alias("words"))
    tokenized = tokenized.withColumn(
        "guarantee", F.explode_outer(array_literal(guarantees, "int"))
    )
    candidates = (
        winnow_fingerprints(tokenized, window)
        .withColumn("cell", cell)
        .join(bloom_filter, "cell", "left")
    )
    probe = F.when(may_match, F.struct("hash", "position", "before", "onward"))
    candidates = materialize(
        candidates.filter(may_match | F.col("is_first")).select(
            "key", F.size("words").cast("long").alias("n_words"), probe.alias("probe")
        )
    )

    probes = candidates.filter(F.isnotnull("probe")).select("key", "probe.*")
    matches = salted_lookup(
        probes, benchmark_index, "hash", "key", "inner"
    ).withColumns(
        {
            "start": F.col("position") - _common_prefix_length("before", "item_before"),
            "end": F.col("position") + _common_prefix_length("onward", "item_onward"),
        }
    )
    runs = matches.filter(F.col("end") - F.col("start") >= F.col("needed"))
    runs = runs.select("key", "item_id", F.struct("start", "end").alias("run"))
    return (
        candidates.drop("probe")
        .unionByName(runs, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set("run").alias("runs"),
        )
    )


def _build_benchmark_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Fingerprint the benchmark items, adding the minimum match length in words as ``needed``.

    Short items need a lower guarantee threshold, and the corpus is winnowed once per threshold in use.
    Restricting the thresholds to successive halvings of ``window`` keeps their number small.
    """
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(window)))
    thresholds = array_literal(
        [ceil(window / 2**halvings) for halvings in range(window.bit_length() + 1)],
        "int",
    )
    items = items.withColumn(
        "guarantee",
        F.array_max(
            F.filter(thresholds, lambda threshold: threshold <= F.col("needed"))
        ),
    )
    return (
        winnow_fingerprints(items, window)
        .selectExpr(
            "item_id",
            "needed",
            "guarantee",
            "hash",
            "before as item_before",
            "onward as item_onward",
        )
        .distinct()
    )


def _words() -> Column:
    return extract_matches(
        F.translate("text", ascii_uppercase, ascii_lowercase), WORD_PATTERN
    )


def _bloom_filter_mask() -> Column:
    """Build the bitmask for a Bloom filter cell: three bits, each selected by a different six bits of the hash."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {bit_offset}) & 63))"
            for bit_offset in (0, 6, 12)
        )
    )


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1
