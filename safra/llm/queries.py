"""Text preparation jobs over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings``.

Each function takes the session and the folder and returns the job's result for its whole table. Tokenizer
files are looked up in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.byte_tokens import decode_documents, encode_documents
from safra.llm.centroids import cluster_vectors
from safra.llm.conversations import format_conversations
from safra.llm.decontamination import find_benchmark_passages
from safra.llm.encoding import tokenizer_file
from safra.llm.language_id import identify_languages
from safra.llm.license_scan import find_licenses
from safra.llm.near_duplicates import near_duplicate_groups
from safra.llm.packing import pack_documents
from safra.llm.quality_rules import apply_quality_rules
from safra.llm.quality_sampling import importance_sample
from safra.llm.token_files import read_token_files, write_token_files
from safra.llm.toxicity import score_toxicity
from safra.session import new_run_dir
from safra.tables import read_table


def license_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licenses(read_table(spark, sf_dir, "documents"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read the files back, and give each document's place and checksum."""
    path = f"{new_run_dir(spark, 'token_files')}/tokens.parquet"
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file(None, "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from ``labels``."""
    return score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file(None, "word_bpe_49k.json"), end_id=1)


def chat_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rendered conversations, without those that a longer one begins with."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document shares with the benchmark."""
    return find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).drop("hits")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and the quality rules' verdict for all documents."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of all documents, learned from their own ``lang`` column."""
    return identify_languages(read_table(spark, sf_dir, "documents"))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance weights of all documents towards those labelled good, and which are kept."""
    return importance_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def byte_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents by a byte-level vocabulary for many languages, decode the ids, and give digests of both."""
    path = tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
    return decode_documents(encode_documents(read_table(spark, sf_dir, "documents"), path), path) \
        .select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding, with the cluster's and the overall inertia and a digest of the centroid."""
    assigned, clusters = cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    total = clusters.agg(F.sum("inertia").cast("bigint")).first()[0]
    text = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    figures = clusters.select("cluster", F.col("inertia").cast("bigint").alias("cluster_inertia"), F.lit(total).cast("bigint").alias("inertia"),
                              F.sha2(text.cast("binary"), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # one row per centroid
