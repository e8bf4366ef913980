"""Benchmark passages in training documents, found by winnowing.

Of every ``WINDOW`` neighbouring ``GRAM``-word runs, the one with the smallest hash is a fingerprint. Two texts
that share ``SPAN`` words share such a stretch of runs and so choose the same fingerprint in it; no shared span
of that length can be missed. Fingerprints of documents and benchmark items are joined, and each match is
extended word by word to both sides, which also confirms it.

Items shorter than ``SPAN`` words count if they occur whole; one further pass over the documents finds them all, by
runs of each length that such items have.
Everything is expressed in built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from safra.llm.tables import stored

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
#: Fingerprints of benchmark items, with their surroundings, that are sent to all executors; more are joined by shuffling.
BROADCAST_FINGERPRINTS = 200_000
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PLACE_BITS = 30
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), NOT_IN_WORDS), "")


def fingerprints(words: Column) -> Column:
    """The chosen runs of a text: hash in the upper bits, place (from 0) in the lower ones.

    Single elements are fetched, as slicing copies the whole array every time.
    """
    def run(word: Column, place: Column) -> Column:
        hashed = F.xxhash64(word, *[F.get(words, place + j) for j in range(1, GRAM)])
        return F.shiftleft(hashed, _PLACE_BITS).bitwiseOR(place.cast("bigint"))
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - GRAM + 1, F.lit(0))), run)
    return once(runs, lambda r: F.array_distinct(F.transform(
        F.slice(r, 1, F.greatest(F.size(r) - WINDOW + 1, F.lit(0))),
        lambda first, place: F.least(first, *[F.get(r, place + j) for j in range(1, WINDOW)]))))


def _with_fingerprints(texts: DataFrame, key: str) -> DataFrame:
    """One row for each fingerprint: key, ``words`` of the whole text, ``place`` and ``hash``."""
    found = texts.select(key, once(words_of(F.col("text")), lambda w: F.struct(w.alias("words"), fingerprints(w).alias("prints"))).alias("made"))
    # The outer form keeps Spark from testing the array's size first, which would compute it twice.
    return found.select(key, F.col("made.words").alias("words"), F.explode_outer("made.prints").alias("print")) \
        .select(key, "words", F.col("print").bitwiseAND((1 << _PLACE_BITS) - 1).cast("int").alias("place"), F.shiftright("print", _PLACE_BITS).alias("hash"))


def _with_runs(texts: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """The same for every run of each of the given lengths, with the hash of its length and words."""
    found = texts.select(key, once(words_of(F.col("text")), lambda w: F.struct(w.alias("words"), F.transform(w, lambda _, i: i).alias("places"))).alias("made"))
    words, place = F.col("words"), F.col("place")
    # Runs over the end of a text get no hash, which nothing equals.
    runs = [F.when(place + n <= F.size(words), F.xxhash64(F.lit(n), *[F.get(words, place + j) for j in range(n)])) for n in lengths]
    return found.select(key, F.col("made.words").alias("words"), F.explode_outer("made.places").alias("place")) \
        .select(key, "words", "place", F.explode_outer(F.array(*runs)).alias("hash"))


def _same_words(words: Column, place: Column, others: Column, n: int, step: int) -> Column:
    """How many of the ``n`` words in ``others`` equal the words from ``place`` on, going by ``step``, before the first difference.

    Written out without lambda functions: with one in its condition, the join would copy the text for every fingerprint.
    """
    so_far, total = F.lit(True), F.lit(0)
    for j in range(n):
        so_far = so_far & F.coalesce(F.get(words, place + j * step) == F.get(others, F.lit(j)), F.lit(False))
        total = total + so_far.cast("int")
    return total


def _meetings(own: DataFrame, docs: DataFrame, prints: DataFrame, broadcast_limit: int) -> DataFrame:
    """Places of documents (``own``) whose hash an item's run has, with the document's words."""
    if prints.count() <= broadcast_limit:
        return own.join(F.broadcast(prints), "hash")
    return own.select("doc_id", "place", "hash").join(prints, "hash").join(docs.select("doc_id", words_of(F.col("text")).alias("words")), "doc_id")


def shared_spans(docs: DataFrame, items: DataFrame, broadcast_limit: int) -> DataFrame:
    """Stretches of documents that hold ``SPAN`` or more words of an item: ``doc_id``, ``item_id``, ``start`` and ``end``."""
    around = SPAN - GRAM
    words, place = F.col("words"), F.col("place")
    prints = stored(_with_fingerprints(items, "item_id").where("hash is not null").select(
        "item_id", "hash", F.slice(words, place + 1, GRAM).alias("run"),
        F.reverse(F.slice(words, F.greatest(place - around, F.lit(0)) + 1, F.least(place, F.lit(around)))).alias("before"),
        F.slice(words, place + GRAM + 1, around).alias("after")).distinct(), "item_fingerprints")
    met = _meetings(_with_fingerprints(docs, "doc_id"), docs, prints, broadcast_limit)
    met = met.where(_same_words(words, place, F.col("run"), GRAM, 1) == GRAM) \
        .select("doc_id", "item_id", "place", _same_words(words, place - 1, F.col("before"), around, -1).alias("left"),
                _same_words(words, place + GRAM, F.col("after"), around, 1).alias("right"))
    return met.where(F.col("left") + F.col("right") >= around) \
        .select("doc_id", "item_id", (place - F.col("left")).alias("start"), (place + GRAM + F.col("right")).alias("end"))


def whole_items(docs: DataFrame, items: DataFrame, lengths: list[int], broadcast_limit: int) -> DataFrame:
    """Stretches of documents that equal an item of fewer than ``SPAN`` words, in the same columns. ``lengths`` are those of the items."""
    run = words_of(F.col("text"))
    keys = F.coalesce(*[F.when(F.col("n") == n, F.xxhash64(F.lit(n), *[F.get("run", F.lit(j)) for j in range(n)])) for n in lengths])
    prints = stored(items.select("item_id", "n", run.alias("run")).select("item_id", keys.alias("hash"), "run").distinct(), "short_items")
    met = _meetings(_with_runs(docs, "doc_id", lengths), docs, prints, broadcast_limit)
    size = F.size("run")
    return met.where(_same_words(F.col("words"), F.col("place"), F.col("run"), max(lengths), 1) == size) \
        .select("doc_id", "item_id", F.col("place").alias("start"), (F.col("place") + size).alias("end"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", broadcast_limit: int = BROADCAST_FINGERPRINTS) -> DataFrame:
    """One row per document with what it shares with a benchmark.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. An item occurs where a document holds ten
    of its words in a row, or the whole item if it has fewer. Columns: ``doc_id``; ``n_words``; ``n_hit``, the words inside
    occurrences; ``n_items``, the items that occur; ``items_sha256``, the digest of their ids, sorted as text and joined by
    commas; ``contaminated``, whether any word is hit; ``hits``, the occurrences' stretches of words (``start``, ``end``).

    Null and empty texts have no words, and items without words never occur. Rows that share an id are versions of one
    document: each shows the hits of all. Rows with a null id show no hits. Repeated items count once by their id.
    Other columns are ignored. Long texts are compared whole.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).cast("string").alias("text"),
                             F.size(words_of(F.col(item_text_col).cast("string"))).alias("n"))
    lengths = [r.n for r in items.where(F.col("n").between(1, SPAN - 1)).select("n").distinct().collect()]  # nine at most
    with_id = texts.where("doc_id is not null")
    found = shared_spans(with_id, items.where(F.col("n") >= SPAN), broadcast_limit)
    if lengths:
        found = found.unionByName(whole_items(with_id, items.where(F.col("n").between(1, SPAN - 1)), sorted(lengths), broadcast_limit))
    found = stored(found.distinct(), "occurrences")
    covered = found.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("word")).distinct() \
        .groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    named = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"), F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"))
    n_words = F.size(words_of(F.col("text")))
    return texts.select("doc_id", n_words.cast("bigint").alias("n_words")).join(covered.join(named, "doc_id"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), F.coalesce("hits", F.array().cast("array<struct<start:int,end:int>>")).alias("hits"))
