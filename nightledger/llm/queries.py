"""Jobs that run each corpus operator on a directory of ``<table>.parquet`` files or folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import (
    decontamination,
    jaccard,
    line_chunks,
    mixing,
    neighbours,
    sharding,
    toxicity,
)
from nightledger.llm.expressions import null_to_empty
from nightledger.llm.labelled_pages import build_labelled_pages
from nightledger.llm.labelled_tokens import build_labelled_tokens
from nightledger.llm.main_text import extract_main_text, fit_main_text
from nightledger.sources.files import escape_glob
from nightledger.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Return true for the 25% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, excluding held-out documents."""
    return toxicity.fit_toxicity(
        documents_df, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def assign_balanced_shards(spark: SparkSession, documents_df: DataFrame) -> DataFrame:
    """Assign each document a shard and position using an initial shard map stored in scratch space."""
    store = sharding.ShardMapStore(spark, create_scratch_folder(spark, "shard-maps"))
    return sharding.assign_shards(
        documents_df, store.rebalance(documents_df, NUM_SHARDS)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matched item ids."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.measure_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity >= 0.9 on 3-word shingles."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % 20 == 0),
        count=20,
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of two or more lines across the corpus."""
    deduplicated_df = line_chunks.remove_repeated_chunks(
        read_table(spark, data_dir, "documents")
    )
    removed_line_count = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    removed_chunks = F.filter("removed", lambda span: span["is_chunk"])
    count_columns = {
        "n_removed_lines": removed_line_count,
        "n_removed_chunks": F.size(removed_chunks).cast("long"),
    }
    return deduplicated_df.withColumns(count_columns).drop("removed")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_main_text(build_labelled_pages(pages_df))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    plan_df = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size as taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    documents_df = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, documents_df, data_dir).score("text")
    scored_df = documents_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position (``slot``) in one of eight shards balanced by byte size, with a checksum."""
    return assign_balanced_shards(
        spark, read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
