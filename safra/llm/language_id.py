"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Features are one to three characters inside words, a space marking either end, hashed to ``BUCKETS``
columns. Document frequencies are counted over all documents that may be learned from. The weights are
trained with follow-the-regularised-leader and an elastic-net penalty on a bounded sample of each
language, and a temperature fitted on texts left out of training makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.labelled import held_out, sample_by_class

BUCKETS = 1 << 14
#: Documents of each language that the weights are trained on.
TRAINED_PER_LANGUAGE = 1000
UNKNOWN = "und"
#: Texts are read in stretches of so many characters.
STRETCH = 1 << 20


def _gram_buckets(text: str) -> np.ndarray:
    """The n-gram buckets of a stretch of text, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (codes <= 32) | (codes == 160)
    codes = np.where(space, np.uint32(32), codes)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + one[2:]
    two_ok = ~(space[:-1] & space[1:])
    found = np.concatenate((one[~space], two[two_ok], three[~space[1:-1]]))
    return ((found ^ (found >> np.uint32(16))) * np.uint32(0x7FEB352D) >> np.uint32(18)).astype(np.intp)


def _stretches(text: str | None) -> Iterator[np.ndarray]:
    for at in range(0, len(text or ""), STRETCH):
        yield _gram_buckets(text[at:at + STRETCH])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; bucket -1 counts the texts."""
    counts, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen = np.zeros(BUCKETS, bool)
            for grams in _stretches(text.as_py()):
                seen[grams] = True
            counts += seen
            n += 1
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(counts[some], n))], names=["bucket", "n"])


def gram_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams, and each one's share of them."""
    counts = np.zeros(BUCKETS, np.int64)
    for grams in _stretches(text):
        counts += np.bincount(grams, minlength=BUCKETS)
    some = np.flatnonzero(counts).astype(np.int32)
    return some, (counts[some] / max(1, counts.sum())).astype(np.float32)


def weighted_shares(shares: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of length 1."""
    x = shares * idf
    return x / (np.linalg.norm(x) or 1.0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [gram_shares(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))],
                                         names=["lang", "buckets", "shares"])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, passes: int = 3, rate: float = 0.5,
          l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights (bucket, class) by follow-the-regularised-leader; ``rows`` hold buckets, values and class."""
    z, n = np.zeros((BUCKETS, n_classes)), np.zeros((BUCKETS, n_classes))

    def weights(at) -> np.ndarray:
        size = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, size / ((0.1 + np.sqrt(n[at])) / rate + l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x, y = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[y] -= 1
            step = x[:, None] * error[None, :]
            squares = n[at] + step * step
            z[at] += step - (np.sqrt(squares) - np.sqrt(n[at])) / rate * w
            n[at] = squares
    return weights(slice(None))


def best_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that gives the classes the highest likelihood."""
    choices = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def learn_languages(docs: DataFrame, trained_per_language: int) -> tuple[list[str], np.ndarray, np.ndarray, float]:
    """Languages, IDF by bucket, weights (bucket, language) and temperature, from rows with ``doc_id``, ``text`` and ``lang``."""
    counts = np.zeros(BUCKETS + 1)
    for bucket, n in docs.select("text").mapInArrow(_frequencies, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # at most BUCKETS + 1 rows; the last holds the number of texts
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
    chosen = sample_by_class(docs, "doc_id", "lang", trained_per_language).select("lang", "text") \
        .mapInArrow(_features, "lang string, buckets binary, shares binary").toPandas()  # about trained_per_language rows of each language
    chosen = chosen[chosen.shares.map(len) > 0].sort_values(["lang", "buckets", "shares"])
    languages = sorted(chosen.lang.unique())
    rows = []
    for lang, at, shares in chosen.itertuples(index=False):
        at = np.frombuffer(at, np.int32)
        rows.append((at, weighted_shares(np.frombuffer(shares, np.float32), idf[at]), languages.index(lang)))
    if len(languages) < 2:
        return languages, idf, np.zeros((BUCKETS, len(languages))), 1.0
    weights = train([row for i, row in enumerate(rows) if i % 5], len(languages))
    left_out = rows[::5]
    logits = np.array([x @ weights[at] for at, x, _ in left_out])
    return languages, idf, weights, best_temperature(logits, np.array([y for *_, y in left_out]))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       trained_per_language: int = TRAINED_PER_LANGUAGE) -> DataFrame:
    """One row per document with its predicted language.

    Learns from the text and the non-null ``lang_col`` of the documents that are not held out (see ``labelled``).
    Columns: ``doc_id``; ``held_out``; ``lang_pred``, a language seen in training, or ``und`` if the text is null or
    has no letter, or if there was nothing to learn from; ``score``, the probability of that language, 0 for ``und``.

    A null id is never learned from, gives a null ``held_out`` and gets a prediction. Repeated rows get equal
    predictions. Other columns are ignored. Long texts are read whole, in stretches.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang")).withColumn("held_out", held_out())
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(
        rows.where("not held_out and text is not null and lang is not null"), trained_per_language))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf, weights, temperature = model.value
        for batch in batches:
            found, scores = [], []
            for text, has_letter in zip(batch.column(2), batch.column(3), strict=True):
                if has_letter.as_py() and languages:
                    at, shares = gram_shares(text.as_py())
                    chances = softmax(weighted_shares(shares, idf[at]) @ weights[at] / temperature)
                    found.append(languages[int(chances.argmax())])
                    scores.append(float(chances.max()))
                else:
                    found.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "held_out", "lang_pred", "score"])

    return rows.select("doc_id", "held_out", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")) \
        .mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double")
