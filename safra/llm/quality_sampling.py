"""Quality selection by importance resampling over hashed n-grams.

Two generative models give the probability of a text's n-grams: one counted over documents labelled
good, one over all documents. The logarithm of their ratio is a document's importance weight. Adding
Gumbel noise and keeping the k largest sums draws k documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.labelled import sample_by_class
from safra.llm.selection import in_top
from safra.llm.tables import stored
from safra.llm.text_arrays import WITH_PUNCTUATION, mix, word_hashes

BUCKETS = 1 << 14
#: Labelled documents to learn from, of each label; bounds what is broadcast.
LABELLED_PER_CLASS = 10_000
SMOOTHING = 1.0
_U = np.uint64


def ngram_buckets(words: np.ndarray) -> np.ndarray:
    """Buckets of the single words and the word pairs of one text; all pairs of equal words share one."""
    pairs = mix(words[:-1] * _U(0x9E3779B97F4A7C15) + words[1:])
    pairs[words[:-1] == words[1:]] = 1
    return (np.concatenate((words, pairs)) % _U(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        words, bounds = word_hashes(batch.column(0), WITH_PUNCTUATION, fold=False)
        good = np.asarray(batch.column(1).fill_null(0)) == 1
        for is_good, a, b in zip(good, bounds[:-1], bounds[1:], strict=True):
            found = np.bincount(ngram_buckets(words[a:b]), minlength=BUCKETS)
            counts[0] += found
            if is_good:
                counts[1] += found
    some = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])], names=["bucket", "n_raw", "n_target"])


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that best parts good from bad, half-way between its neighbours; minus infinity without bad ones."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(-weights)
    right = np.cumsum(np.where(good[order], 1 / good.sum(), -1 / (~good).sum()))
    ends = np.append(weights[order][1:] != weights[order][:-1], True)
    i = int(np.argmax(np.where(ends, right, -np.inf)))
    return float(weights[order][i:i + 2].mean()) if i + 1 < len(order) else -np.inf


def importance_sample(docs: DataFrame, labels: DataFrame, k: int | None = None, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", labelled_per_class: int = LABELLED_PER_CLASS, seed: int = 7) -> DataFrame:
    """One row per document: ``doc_id``, ``log_weight``, ``key`` (weight plus Gumbel noise) and ``kept``, true for the ``k`` largest keys.

    Without ``k``, as many documents are kept as weigh more than the cut that best parts good from bad ones among
    the labelled sample (about ``labelled_per_class`` of each label). If that sample lacks good or bad ones, all are kept.

    Long texts are weighed whole. Null and empty texts have weight 0 and take part like others. Null labels and labels without a document are
    ignored; a document with several labels counts as good if one of them is 1. Rows with a null id get null noise
    and are not kept. Repeated rows share noise and fate. Other columns are ignored.
    """
    chosen = sample_by_class(labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("good"))
                             .where("doc_id is not null and good is not null"), "doc_id", "good", labelled_per_class)
    chosen = F.broadcast(chosen.groupBy("doc_id").agg(F.max("good").alias("good")))  # bounded by labelled_per_class
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).join(chosen, "doc_id", "left")
    counts = np.zeros((2, BUCKETS))
    for r in texts.select("text", "good").mapInArrow(_count, "bucket bigint, n_raw bigint, n_target bigint") \
            .groupBy("bucket").agg(F.sum("n_raw"), F.sum("n_target")).collect():  # at most BUCKETS rows
        counts[:, r[0]] = r[1], r[2]
    shares = (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
    ratio = np.log(shares[1] / shares[0])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1), WITH_PUNCTUATION, fold=False)
            weights = [float(ratio[ngram_buckets(words[a:b])].sum()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(weights, pa.float64())], names=["doc_id", "good", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = stored(texts.select("doc_id", "text", "good").mapInArrow(weigh, "doc_id bigint, good int, log_weight double")
                    .withColumn("key", F.col("log_weight") - F.log(-F.log(F.when(F.col("doc_id").isNotNull(), uniform)))), "scored")
    if k is None:
        known = scored.where("good is not null").select("log_weight", "good").toPandas()  # the bounded sample
        k = scored.where(F.col("log_weight") >= best_cut(known.log_weight.to_numpy(), known.good.to_numpy() == 1)).count()
    return scored.select("doc_id", "log_weight", "key", F.coalesce(in_top(scored, k, "key", "doc_id"), F.lit(False)).alias("kept"))
