"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the Parquet tables ``documents`` and ``labels``. Each stage consumes the
previous stage's output, and all but the last preserve the input columns. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import materialize
from tablewright.llm.mixing import mix_sources
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import explode_pieces, pack_documents
from tablewright.llm.queries import (
    TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
    assign_source_weights,
    toxicity_model,
)
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.tokenizer import load_encoder
from tablewright.llm.toxicity import drop_toxic
from tablewright.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster and all texts with no words."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages (400 bytes or 50 words) and update ``n_chars``. Nulls stay null."""
    trimmed_df = remove_repeats(docs, min_bytes=400, min_words=50)
    return trimmed_df.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to 1.5 times the input word count.

    Each row appears at most twice, and rows with no words are excluded.
    """
    return mix_sources(docs, assign_source_weights(docs), share=1.5, max_repeats=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into pieces of 2048-token sequences."""
    return explode_pieces(
        pack_documents(docs, load_encoder(TOKENIZER, end_id=1), capacity=2048)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turns documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the Parquet tables documents and labels"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
