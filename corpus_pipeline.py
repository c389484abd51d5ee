"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. All but the last preserve the
input columns. Every stage handles nulls in any column, duplicate rows, extra columns of any name and empty input.
Texts are never truncated, so processing one requires a few dozen times its size in memory.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.packing import (
    assemble_sequences,
    build_checksummed_pieces,
    assign_pieces_to_sequences,
)
from lendpulse.llm.quality import drop_low_quality
from lendpulse.llm.secret_scan import redact_secrets
from lendpulse.llm.simhash import drop_near_duplicates
from lendpulse.llm.toxicity import drop_toxic
from lendpulse.session import build_session, materialize


@corpus_job
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


@corpus_job
def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are dissimilar to the trusted reference set or contain no words."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


@corpus_job
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


@corpus_job
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, and recompute `n_chars` for non-null texts.

    Owners of each value are counted over the raw corpus, because after deduplication a widely copied example
    credential would appear to have a single owner.
    """
    redacted = redact_secrets(docs, corpus=read_table(spark, sf_dir, "documents"))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


@corpus_job
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence."""
    return assign_pieces_to_sequences(build_checksummed_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(SparkSession.getActiveSession() or build_session(), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
