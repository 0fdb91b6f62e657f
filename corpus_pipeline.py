"""From raw documents to token ids that are fit for training a language model.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the ``documents`` schema. Empty input produces empty output. The first
stage drops documents with no text, and the second removes duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from storelake.llm import pieces
from storelake.llm.decontamination import drop_contaminated
from storelake.llm.personal_data import redact_personal_data
from storelake.llm.quality import drop_low_quality, fit_quality_model
from storelake.llm.simhash import drop_near_duplicates
from storelake.llm.vocabularies import PIECE_MODEL
from storelake.runtime import ScratchDir, build_session
from storelake.sources.datasets import read_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or classified as low quality."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_dataset(spark, data_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(
        docs, read_dataset(spark, data_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data (PII) with placeholders and recompute ``n_chars``."""
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return redact_personal_data(docs).withColumn("n_chars", n_chars)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids, validated by round-trip decoding."""
    return pieces.encode(docs, pieces.load_model(PIECE_MODEL))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, materializing each stage's output and releasing the previous one."""
    scratch = ScratchDir(spark)
    docs = read_dataset(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.advance(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
