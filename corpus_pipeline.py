"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the document schema. See the operator docstrings for how nulls,
duplicates and ties are handled. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loadaudit.llm.decontamination import Decontamination
from loadaudit.llm.language import filter_identified_languages
from loadaudit.llm.near_duplicates import NearDuplicateDetector
from loadaudit.llm.queries import (
    MIXTURE,
    SHARDS,
    benchmark_items,
    read_table,
    training_profiles,
)
from loadaudit.llm.sharding import shuffle_into_shards
from loadaudit.session import build_session
from loadaudit.sources.scratch import open_output_store, short_lived_staging
from loadaudit.sources.store import Replace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no labelled language."""
    return filter_identified_languages(docs, training_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return NearDuplicateDetector().drop(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return Decontamination().clean(docs, benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return MIXTURE.apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows and add the ``shard`` and ``slot`` columns."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]

_LAYOUTS = {"sharding": {"folders_by": "shard", "in_order_of": "slot"}}


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output as Parquet for the next stage.

    Outputs are tables in the store at ``location``. The final table is partitioned by shard, with
    each file sorted by slot. Rerunning with the same location resumes an interrupted run from the
    first incomplete stage.
    """
    store = open_output_store(spark, location)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            with short_lived_staging():
                store.commit(
                    Replace(name, stage(spark, docs, sf_dir), **_LAYOUTS.get(name, {}))
                )
        docs = store.read(name)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--input", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="store for the stages; repeat it to resume"
    )
    options = parser.parse_args()
    shards_df = run(build_session(options.local), options.input, options.output)
    shards_df.groupBy("shard").count().orderBy("shard").show(SHARDS)


if __name__ == "__main__":
    main()
