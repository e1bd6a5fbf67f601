"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The four
filter stages preserve all input columns, regardless of their names. The first stage drops null and empty
texts, long texts are never truncated, and the third stage deduplicates repeated rows. Rows with a duplicate
or null id are evaluated on their own text. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py --input <folder of tables> --output <folder>``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotwright.llm.decontamination import drop_contaminated
from slotwright.llm.language_id import drop_unidentified, train_language_identifier
from slotwright.llm.packing import pack_documents, explode_sequences
from slotwright.llm.quality_rules import drop_low_quality
from slotwright.llm.queries import load
from slotwright.llm.simhash import drop_near_duplicates
from slotwright.llm.tokenizing import read_tokenizer
from slotwright.session import build_session
from slotwright.storage.folders import replacing
from slotwright.storage.scratch import IterationState


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or rejected by the host-level quality check."""
    return drop_low_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` column and drop documents that match no known language."""
    return drop_unidentified(docs, train_language_identifier(docs))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, with one row per segment giving its position and token ids."""
    return explode_sequences(
        pack_documents(docs, read_tokenizer("word_bpe_49k.json"), end_id=1)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet. Only the latest checkpoint is retained.
    """
    state = IterationState()
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = state.apply(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder to write the packed pieces to"
    )
    args = parser.parse_args()
    spark = build_session()
    with replacing(spark, args.output) as path:
        run(spark, args.input).write.parquet(path)


if __name__ == "__main__":
    main()
