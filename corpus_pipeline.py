"""Corpus pipeline: quality filtering, near-deduplication, substring deduplication, decontamination, tokenisation.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All stages but the
last preserve the input columns, including any extra ones, and return an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py --input data --output tokens
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from filmstrata.llm.decontamination import decontaminate
from filmstrata.llm.piece_encoding import encode_documents
from filmstrata.llm.quality import drop_low_quality, fit_quality_model, is_held_out
from filmstrata.llm.simhash import drop_near_duplicates
from filmstrata.llm.substring_dedup import remove_repeats
from filmstrata.llm.tables import read_benchmark, read_documents, read_labels
from filmstrata.llm.vocabulary import load_vocabulary
from filmstrata.session import build_session
from filmstrata.sources.scratch import materialize, release, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on `labels`. Null text is scored as empty; without labels, all rows are kept."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_labels(spark, sf_dir).filter(~is_held_out()))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long duplicate word sequences and drop documents this leaves empty. Null and short texts are unchanged."""
    return remove_repeats(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by `benchmark` and remove smaller overlaps. Null and empty texts are unchanged."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, validated by a round-trip decode. Null and empty texts yield no tokens."""
    return encode_documents(docs, load_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", cut_benchmark_text),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(
                materialize(stage(spark, docs, sf_dir), name)
            )
        release(previous_docs)
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token ids, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
