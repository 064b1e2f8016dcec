"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents``, ``labels`` and ``embeddings``. Large outputs such as token ids
and texts are reported as checksums, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.embedding_duplicates import find_embedding_duplicates
from tablewright.llm.language_model import fit_language_model
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.mixing import plan_mix
from tablewright.llm.near_duplicates import find_near_duplicates
from tablewright.llm.packing import explode_pieces, pack_documents
from tablewright.llm.repeats import find_repeats
from tablewright.llm.subword_model import SubwordModel
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokenizer import load_encoder
from tablewright.llm.top_k import to_integers, top_k_search
from tablewright.llm.toxicity import fit_toxicity_model, score_toxicity
from tablewright.operators.ordered import add_row_numbers
from tablewright.session import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by name with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("row_no") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_index].alias("weight")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a model on the ``toxic`` labels, holding out fold 2 of 4 for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix 1.5x the corpus, with up to 2 copies each."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_source_weights(docs), share=1.5, max_repeats=2)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th id, with components quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", to_integers(F.col("embedding"), 64))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares, with the matching sentences."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs.select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir), name="score")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(2, 4).alias("held_out"), "score", predicted)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "token_files")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, load_encoder(TOKENIZER, 0)
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return fit_language_model(docs, train=~in_fold(1, 5), order=3).scores()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at a cosine similarity of at least 0.95."""
    groups = find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and report each document's removal counts and final checksum.

    The last two columns do the same for repeats of over 50 words, which may have fewer bytes.
    """
    repeats = find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, by_words=51
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.col("by_words.n_removed").alias("n_removed_by_words"),
        F.sha2("by_words.kept", 256).alias("kept_by_words_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_documents(docs, load_encoder(TOKENIZER, 1), capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.85 over five-word shingles."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
