"""Corpus pipeline: language filtering, near-duplicate removal, decontamination, source mixing and sharding.

Each stage takes a Spark session, the previous stage's output and the input table directory. Stages never modify text,
regardless of length, or any extra columns; empty input produces empty output. The first stage drops documents whose
text is null or contains no letters, and the second drops duplicate rows. Documents are never dropped because of a null
id, language, source or length. See each operator's docstring for tie-breaking rules.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.decontamination import drop_contaminated
from lapsewatch.llm.language import drop_rejected, fit_language_model
from lapsewatch.llm.mixing import assign_cyclic_weights, mix_sources
from lapsewatch.llm.near_duplicates import drop_near_duplicates
from lapsewatch.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from lapsewatch.llm.sharding import assign_shards, write_shards
from lapsewatch.session import build_session
from lapsewatch.sources.storage import list_names, new_scratch_path
from lapsewatch.sources.tables import table_path, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop documents that match no language."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target share of the word count."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are evenly sized and clustered by language, source and length."""
    return assign_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), table_path(scratch_dir, name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus, and store its shards with a manifest of their sizes and ranges."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for shards/ and manifest.parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if list_names(spark, args.output):
        parser.error(f"{args.output} is not empty.")
    manifest = write_shards(run(spark, args.data), f"{args.output}/shards")
    write_table(manifest, table_path(args.output, "manifest")).orderBy("shard").show()


if __name__ == "__main__":
    main()
