"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import stages
from matchlake.llm.build import build_shards
from matchlake.session import get_session
from matchlake.storage.scratch import delete_run_folder

STAGES = [
    ("quality_rules", stages.quality_rules),
    ("near_dedup", stages.near_dedup),
    ("decontamination", stages.decontaminate),
    ("mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents`` in ``sf_dir``, assigning each row a ``shard`` and ``slot``."""
    return stages.run_stages(spark, STAGES, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the shards, resuming any interrupted build, and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the shards and the result of each stage",
    )
    args = parser.parse_args(argv)
    spark = get_session("corpus_pipeline")
    try:
        build_shards(spark, STAGES, args.data, args.out).show(truncate=False)
    finally:
        delete_run_folder(spark)


if __name__ == "__main__":
    main()
