"""From raw documents to training shards: clean, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one. Results are checkpointed to Parquet, so losing
an executor recomputes at most part of one stage. ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm import (
    decontamination,
    jaccard,
    mixing,
    queries,
    sharding,
    stages,
    toxicity,
)
from nightledger.session import build_session
from nightledger.sources.files import HadoopPath


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text; null is treated as empty."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster sharing 80% of its five-word shingles. Documents with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Documents with no words are dropped."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``virtual_slot``, ``shard`` and ``position`` on every row, including duplicates."""
    return queries.assign_balanced_shards(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work",
        help="keep each stage's result here, and go on from the last one after a stop",
    )
    parser.add_argument("--shards", type=int, default=queries.NUM_SHARDS)
    parser.add_argument(
        "--shard-maps", help="the versions of the shard map; by default OUTPUT-maps"
    )
    options = parser.parse_args(argv)

    spark = build_session()
    output_path = HadoopPath(spark, options.output)
    if output_path.exists():
        parser.error(f"{output_path} exists already")
    map_store = sharding.ShardMapStore(
        spark, options.shard_maps or f"{output_path}-maps"
    )
    # The last stage stores its shard map in scratch space, so skip it and shard here with the persistent map.
    if options.work:
        docs = stages.resume_stages(spark, STAGES[:-1], options.data_dir, options.work)
    else:
        docs = stages.run_stages(spark, STAGES[:-1], options.data_dir)
    sharding.write_shards(
        sharding.assign_shards(docs, map_store.rebalance(docs, options.shards)),
        options.output,
    )


if __name__ == "__main__":
    main()
