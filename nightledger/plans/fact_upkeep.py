"""Maintenance of the day-partitioned fact table: date-range loads, retention, late data and deduplication."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.drop_names import WORKBOOK_SUFFIX
from nightledger.functions.times import date_literal, day_of
from nightledger.functions.values import has_null, sum_amounts
from nightledger.operators.deliveries import FACT_TARGET
from nightledger.operators.facts import (
    get_latest_deliveries,
    with_id_conflicts,
    deduplicate_facts,
)
from nightledger.operators.joins import count_by_key, salted_lookup
from nightledger.plans.loading import REJECTED_ROWS, archive_loaded_files, commit_load
from nightledger.plans.warehouse import require_partitioned
from nightledger.schemas import LONG, FACTS, MONEY_TOTAL, STRING
from nightledger.sources.landing import LandingFolder
from nightledger.sources.scratch import materialize, scratch_scope
from nightledger.sources.store import Store, Write

log = logging.getLogger(__name__)


def load_day_range(
    store: Store, facts_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Overwrite the fact table with the rows in this date range, quarantining incomplete and out-of-range rows.

    Returns the stored rows with their ``partition_name``: ``p1`` for the first day, and so on.
    """
    day_offset = F.datediff(day_of("trans_date"), date_literal(first_day))
    is_out_of_range = ~day_offset.between(0, (last_day - first_day).days)
    reason = F.when(has_null(FACTS.columns), "missing_value").when(
        is_out_of_range, "no_partition"
    )
    stored_df = store.replace(
        Write(FACTS, facts_df.withColumn("reason", reason), FACTS.quarantine)
    )
    return stored_df.withColumn(
        "partition_name", F.concat(F.lit("p"), (day_offset + 1).cast("string"))
    )


def drop_oldest_partitions(store: Store, num_days: int) -> DataFrame:
    """Drop the oldest day partitions and return each day's row counts before and after.

    The drop itself does not read or rewrite any other partition. Folders of dropped partitions are
    deleted only if this run wrote them; the rest are logged for the storage owner to clean up.
    """
    if num_days < 0:
        raise ValueError("the number of days to drop cannot be negative")
    require_partitioned(store, [FACTS])
    folders = store.parts(FACTS)
    oldest_days = sorted({folder.partition for folder in folders})[:num_days]
    trans_day = day_of("trans_date").alias("trans_day")

    before_df = materialize(
        store.read(FACTS).groupBy(trans_day).agg(F.count("*").alias("rows_before"))
    )
    commit = store.commit(
        "retention",
        ",".join(oldest_days),
        release=[folder for folder in folders if folder.partition in oldest_days],
    )
    for folder in store.remove_released(commit):
        log.info("No table uses %s any longer", store.locate(folder.path))

    after_df = (
        store.read(FACTS)
        .groupBy(trans_day)
        .agg(F.count("*").alias("rows"), sum_amounts("amt").alias("amt"))
    )
    return before_df.join(after_df, "trans_day", "left").select(
        "trans_day",
        F.col("trans_day").cast("string").isin(oldest_days).alias("dropped"),
        "rows_before",
        F.zeroifnull("rows").alias("rows_after"),
        F.zeroifnull("amt").cast(MONEY_TOTAL).alias("amt_after"),
    )


@scratch_scope()
def upsert_deliveries(
    store: Store, rows: DataFrame, suffix: str = WORKBOOK_SUFFIX
) -> DataFrame:
    """Upsert each transaction's latest delivery, replacing all stored rows with its trans_id in any partition.

    Only partitions that gain or lose a row are rewritten. Returns the full table after the upsert,
    with each row's ``outcome``: ``kept``, ``replaced`` or ``inserted``.
    """
    id_day_columns = ["trans_id", day_of("trans_date").alias("day")]
    latest_df = materialize(get_latest_deliveries(rows, suffix))
    delivered_ids_df = latest_df.select("trans_id", F.lit(True).alias("is_delivered"))
    stored_counts_df = count_by_key(
        store.read(FACTS).select(*id_day_columns), ["trans_id", "day"]
    )
    # A single pass finds both the IDs to replace and those duplicated within a day. No other IDs can be hot keys.
    candidates_df = materialize(
        stored_counts_df.join(delivered_ids_df, "trans_id", "left").filter(
            F.col("is_delivered") | (F.col("count") > 1)
        )
    )
    matched_df = candidates_df.filter("is_delivered").select("trans_id", "day")
    changed_df = matched_df.union(latest_df.select(*id_day_columns))
    affected_days = {
        day
        for (day,) in changed_df.select(F.col("day").cast("string"))
        .distinct()
        .collect()
    }
    affected_folders = store.parts(FACTS, affected_days.__contains__)
    unaffected_folders = sorted(
        set(store.parts(FACTS)).difference(affected_folders),
        key=lambda folder: folder.path,
    )

    replaced_ids_df = matched_df.select("trans_id").distinct()
    upserts_df = latest_df.join(
        replaced_ids_df.withColumn("outcome", F.lit("replaced")), "trans_id", "left"
    )
    upserts_df = upserts_df.fillna({"outcome": "inserted"})
    key_counts_df = candidates_df.groupBy("trans_id").agg(F.sum("count").alias("count"))
    unchanged_df = salted_lookup(
        store.read(FACTS, affected_folders),
        replaced_ids_df,
        "trans_id",
        "trans_date",
        "left_anti",
        key_counts_df,
    )
    unchanged_df = unchanged_df.withColumn("outcome", F.lit("kept"))
    table = FACTS.annotated(outcome=STRING)
    commit = store.commit(
        "upsert",
        writes=[Write(table, unchanged_df.unionByName(upserts_df))],
        release=affected_folders,
    )
    return store.read(table, commit.added).unionByName(
        store.read(FACTS, unaffected_folders).withColumn("outcome", F.lit("kept"))
    )


def upsert_late_drops(
    store: Store, landing: LandingFolder, last_loaded_date: date
) -> None:
    """Upsert transactions from late-arriving files that the nightly run rejects, then archive the files.

    Malformed and incomplete rows are quarantined. If interrupted, the upsert is simply repeated on the next run.
    """
    archive_loaded_files(store, landing)
    late_files = {
        name
        for day, files in landing.drops().items()
        if day < last_loaded_date
        for name in files
    }
    if not late_files:
        return
    with landing.opened(late_files) as batch:
        missing_value_reason = F.when(
            has_null(FACT_TARGET.sources.values()), "missing_value"
        )
        validated_df = batch.rows.withColumn(
            "reason",
            F.when(F.col("malformed"), "malformed").otherwise(missing_value_reason),
        )
        quarantine_writes = [
            Write(REJECTED_ROWS, validated_df.filter(F.isnotnull("reason"))),
            *batch.rejects,
        ]
        upsert_deliveries(
            store, validated_df.filter(F.isnull("reason")), landing.suffix
        )
        commit_load(store, batch, None, quarantine_writes)
    archive_loaded_files(store, landing)


def deduplicate(store: Store) -> DataFrame:
    """Remove exact duplicates from the fact table. Returns the table with ``copies`` and ``id_conflict``."""
    deduped_df = store.replace(
        Write(FACTS.annotated(copies=LONG), deduplicate_facts(store.read(FACTS)))
    )
    return with_id_conflicts(deduped_df)
