"""Mix sources to target weights using Pareto order sampling (Rosén).

A source with a target of 2.3 epochs contributes two guaranteed copies of every document. The
remaining 0.3 is a fixed-size sample: each document's random odds are divided by its inclusion odds,
and the documents with the smallest ratios are selected. A higher preference score gives a higher
inclusion probability.

Targets are measured in words, and document lengths vary by orders of magnitude. Each source is
therefore stratified by length, and each stratum's rounding remainder is carried over to the next
shorter stratum.

To avoid sorting a whole source in one task, the odds ratios of ``n`` documents are bucketed into about
``sqrt(n)`` bands. Each band is ranked independently and offset by the row count of the preceding bands.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.documents import (
    select_rows_by_key,
    document_key,
    deterministic_uniform,
)
from nightledger.llm.expressions import (
    WHITESPACE_TOKEN_PATTERN,
    array_literal,
    extract_matches,
)
from nightledger.llm.repeats import number_duplicates
from nightledger.operators.joins import salted_lookup
from nightledger.sources.scratch import materialize

MAX_EPOCHS = 3

_STRATA_PER_DOUBLING = 2
_PROBABILITY_EPSILON = 1e-9


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(F.lit(name)), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return array_literal(weights, "double")[source_index % len(weights)]


def word_variety(words: Column) -> Column:
    """Return the fraction of distinct words, a preference score that penalizes repetitive text."""
    return F.try_divide(F.size(F.array_distinct(words)), F.size(words))


def compute_source_targets(
    sizes_df: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to rows of ``source`` and ``source_size``.

    The budget is ``budget_share`` of the total word count, allocated by weight using water-filling.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed. All
    uncapped sources end up with the same words per unit of weight: the maximum level found by
    saturating the sources one at a time. The unpartitioned windows see only one row per source.
    """
    sources_df = sizes_df.withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    saturation_window = Window.orderBy(
        F.try_divide("most", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.zeroifnull(
        F.sum("most").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    reverse_window = Window.orderBy(
        F.try_divide("most", "weight").desc_nulls_first(), F.desc("source")
    )
    uncapped_weight = F.sum("weight").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    global_window = Window.partitionBy()
    budget = F.sum("source_size").over(global_window) * budget_share
    levels_df = sources_df.withColumn(
        "level", F.try_divide(budget - capped_words, uncapped_weight)
    )
    target = F.least(
        "most", F.col("weight") * F.zeroifnull(F.max("level").over(global_window))
    )
    return levels_df.select(*sizes_df.columns, target.alias("target"))


def plan_mix(
    documents_df: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    preference: Callable[[Column], Column] = word_variety,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are counts of words delimited by ASCII whitespace. ``weight`` is an expression over ``source``
    and ``source_size``; see ``compute_source_targets``. ``preference`` maps a document's words to a score
    from 0 to 1, and may reference its other columns. The plan is deterministic for a given input and seed.

    A null source is treated like any other. Null or negative weights and null preferences count as 0.
    Documents without words get no copies. Duplicate rows are separate documents with independent draws.
    """
    metrics_df = documents_df.select(
        document_key("source"),
        "source",
        F.inline(
            F.transform(
                F.array(extract_matches("text", WHITESPACE_TOKEN_PATTERN)),
                lambda words: _document_metrics(words, preference),
            )
        ),
    )
    length_class = F.floor(F.log2(F.col("size") + 0.5) * _STRATA_PER_DOUBLING).alias(
        "length_class"
    )
    stratified_df = materialize(
        number_duplicates(metrics_df, "key").withColumn(
            "stratum", F.struct("source", length_class)
        )
    )

    strata_df = materialize(
        _compute_sample_sizes(stratified_df, weight, budget_share, max_epochs)
    )
    odds_df = materialize(
        _with_odds_ratios(
            salted_lookup(stratified_df, strata_df, "stratum", "key", "inner"), seed
        )
    )

    preceding_bands = (
        Window.partitionBy("stratum")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bands_df = odds_df.groupBy("stratum", "band").count()
    bands_df = bands_df.select(
        "stratum",
        "band",
        F.zeroifnull(F.sum("count").over(preceding_bands)).alias("before"),
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("stratum", "band").orderBy("quotient", "key")
    )
    copies = F.when(
        F.col("size") > 0,
        F.col("certain") + (rank <= F.col("sample_size")).cast("long"),
    ).otherwise(0)
    return odds_df.join(bands_df, ["stratum", "band"]).select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate full rows according to the plan. Rows with the same id, text and source share one representative."""
    copies_df = plan_df.groupBy("key").agg(
        F.count("*").alias("count"), F.sum("copies").alias("copies")
    )
    return select_rows_by_key(documents_df, copies_df, document_key("source"))


def _document_metrics(words: Column, preference: Callable[[Column], Column]) -> Column:
    score = F.least(
        F.greatest(preference(words).cast("double"), F.lit(0.0)), F.lit(1.0)
    )
    # Cast to decimal so that sums do not depend on row order.
    return F.struct(
        F.size(words).cast("long").alias("size"),
        score.cast("decimal(7,6)").alias("preference"),
    )


def _compute_sample_sizes(
    df: DataFrame, weight: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each ``stratum`` with its source totals, guaranteed copies (``certain``) and extra ``sample_size``."""
    strata_df = df.groupBy("stratum").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.avg("preference").alias("usual_preference"),
    )
    longest_first = F.sort_array(
        F.collect_list(F.struct(*strata_df.columns)), asc=False
    )
    sources_df = strata_df.groupBy("stratum.source").agg(
        F.sum("words").alias("source_size"), longest_first.alias("strata")
    )
    sources_df = compute_source_targets(sources_df, weight, budget_share, max_epochs)
    epochs = F.zeroifnull(F.try_divide("target", "source_size"))

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_quota = acc["owed"] + (epochs - F.floor(epochs)) * stratum["words"]
        mean_size = stratum["words"] / stratum["documents"]
        document_quota = F.round(F.try_divide(word_quota, mean_size)).cast("long")
        sample_size = F.least(
            F.greatest(document_quota, F.lit(0)), stratum["documents"]
        )
        return F.struct(
            (word_quota - sample_size * mean_size).alias("owed"),
            F.array_append(acc["taken"], sample_size).alias("taken"),
        )

    initial_acc = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<long>").alias("taken")
    )
    sample_sizes = F.aggregate("strata", initial_acc, allocate_stratum)["taken"].alias(
        "sample_size"
    )
    exploded_strata = F.inline(F.arrays_zip("strata", sample_sizes))
    strata_df = sources_df.select(
        "source_size", "target", F.floor(epochs).alias("certain"), exploded_strata
    )
    return strata_df.select(
        "strata.*", "source_size", "target", "certain", "sample_size"
    )


def _with_odds_ratios(df: DataFrame, seed: int) -> DataFrame:
    """Add ``quotient``, the ratio of random to inclusion odds, and ``band``, a bucket that is non-decreasing in it.

    The inclusion probabilities lie between 0 and 1 and sum to the stratum's sample size.
    """

    def odds(probability: Column) -> Column:
        clamped = F.least(
            F.greatest(probability, F.lit(_PROBABILITY_EPSILON**2)),
            F.lit(1 - _PROBABILITY_EPSILON),
        )
        return clamped / (1 - clamped)

    sample_rate = F.col("sample_size") / F.col("documents")
    inclusion_prob = sample_rate + sample_rate * (1 - sample_rate) * (
        F.col("preference") - F.col("usual_preference")
    )
    # Hashing skips nulls, so the draw for a row's first copy depends only on its key and the seed.
    draw = deterministic_uniform("key", F.lit(seed), F.nullifzero("copy"))
    df = df.withColumn("quotient", odds(draw) / odds(inclusion_prob))
    approx_quantile = 1 - 1 / (1 + F.col("quotient") * odds(sample_rate))
    return df.withColumn("band", F.floor(approx_quantile * F.sqrt("documents")))
