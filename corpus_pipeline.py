"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before kept, and the folder of
tables. All but the last return documents with their columns unchanged, and ``run`` writes every result before the next
step reads it.

Every stage takes any documents. Those without an id are never rejected, and rows that share an id stay or go together.
Null and empty texts count as texts without words. Long texts are judged whole. An empty table gives an empty one, and further columns pass
through whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.decontamination import find_benchmark_passages
from safra.llm.encoding import tokenizer_file
from safra.llm.language_id import UNKNOWN, identify_languages
from safra.llm.near_duplicates import near_duplicate_groups
from safra.llm.packing import pack_documents
from safra.llm.quality_sampling import importance_sample
from safra.llm.tables import stored
from safra.tables import read_table

#: Documents whose language is less certain are rejected.
LEAST_LANGUAGE_SCORE = 0.4


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").where("doc_id is not null").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't resemble those labelled good."""
    return _without(docs, importance_sample(docs, read_table(spark, sf_dir, "labels")).where("not kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no recognisable language."""
    return _without(docs, identify_languages(docs).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file(None, "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the result is the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
