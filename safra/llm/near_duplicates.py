"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

Each text is its set of five-word shingles. A sketch has ``BINS`` places. In each of the first
``BINS`` rounds every shingle is hashed to one random place, in the following ones all shingles go
to one given place, so that no place stays empty; a place keeps the smallest value of the first
round that reached it. Two sketches then agree in a place with the probability of the sets'
Jaccard similarity, as evenly as if the places were independent, and a long text needs about
one round instead of one per place.

Sketches are cut into bands. Texts that agree in a whole band meet in its bucket, where each is
paired with one pivot of the bucket rather than with all others, so a group of many thousand copies
gives a few pairs per member. Pairs that the sketches call similar are confirmed on the full shingle
sets, and the confirmed links make groups.

The pivot joins most copies but not all, for pages of one template can fill most of their buckets without being similar
enough. The members of buckets that then still hold several groups are therefore matched exactly: with the shingles of
each text in one common order, rare ones first, two texts that are similar enough have one in common among the first
few, whatever else they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.components import connected_components
from safra.llm.tables import stored
from safra.llm.text_arrays import mix, shingle_sets

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 4
BANDS = BINS // BAND_ROWS
#: Share of equal places from which a pair is confirmed on full sets; five deviations below 0.75.
PROMISING = 0.55
#: The order of shingles follows counts in so many slots (a power of two); texts that share a slot only make it less sharp.
SLOT_BITS = 18
_U = np.uint64
_ROUND_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=_U) * _U(0xD1342543DE82EF95))
_LOW = _U((1 << 56) - 1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The ``BINS`` places of a non-empty set of 64-bit shingles."""
    places = np.full(BINS, ~_U(0))
    at, step = 0, max(1, 2 * BINS // len(shingles))
    while at < BINS:
        rounds = np.arange(at, min(at + step, BINS))
        hashed = mix(shingles[None, :] + _ROUND_SEEDS[rounds][:, None])
        np.minimum.at(places, (hashed >> _U(57)).astype(np.intp), (hashed & _LOW) | (rounds.astype(_U) << _U(56))[:, None])
        if places.max() != ~_U(0):
            return places
        at += step
    for place in np.flatnonzero(places == ~_U(0)):
        places[place] = (mix(shingles + _ROUND_SEEDS[BINS + place]) & _LOW).min() | (_U(BINS + place) << _U(56))
    return places


def band_keys(sketches: np.ndarray, band_rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of each sketch (rows)."""
    bands = sketches.reshape(len(sketches), BINS // band_rows, band_rows)
    keys = np.broadcast_to(np.arange(1, BINS // band_rows + 1, dtype=_U), bands.shape[:2]).copy()
    for j in range(band_rows):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + bands[:, :, j])
    return keys


SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                    ("sketch", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            counts, digests, sketches = [], [], np.zeros((part.num_rows, BINS), _U)
            for i, found in enumerate(shingle_sets(part.column(1), SHINGLE_WORDS)):
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if len(found):
                    sketches[i] = sketch(found)
            some = [n > 0 for n in counts]
            keys = band_keys(sketches).view(np.int64)
            short = mix(sketches.copy()).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                part.column(0).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                pa.array([row.tobytes() if x else None for row, x in zip(short, some, strict=True)], pa.binary()),
                pa.array([row if x else None for row, x in zip(keys, some, strict=True)], pa.list_(pa.int64())),
            ], schema=SIGNED)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BINS) for i in (2, 3))
        same = ((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256)
        yield batch.select([0, 1]).filter(pa.array(same >= PROMISING))


def _confirmed(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keep = []
                for x, y in zip(shingle_sets(part.column(2), SHINGLE_WORDS), shingle_sets(part.column(3), SHINGLE_WORDS), strict=True):
                    both = np.sort(np.concatenate((x, y)))
                    common = int((both[1:] == both[:-1]).sum())
                    keep.append(100 * common >= threshold * (len(x) + len(y) - common) and common > 0)
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> _U(64 - SLOT_BITS)).astype(np.intp)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for found in shingle_sets(batch.column(1), SHINGLE_WORDS):
            np.add.at(counts, _slots(found), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["slot", "n"])


def _first_shingles(counts: np.ndarray, threshold: int):
    """The rarest shingles of each text, as many as needed to meet every text that is similar enough.

    Texts of sizes m <= n with that similarity share at least ``threshold`` percent of n shingles, and 2t / (1 + t) of m. So one shingle
    that both have is among the first n - tn + 1 of the larger text and among the first m - 2tm / (1 + t) + 1 of the smaller one.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, sizes, places, shingles, small = [], [], [], [], []
                for doc, found in zip(part.column(0).to_pylist(), shingle_sets(part.column(1), SHINGLE_WORDS), strict=True):
                    n = len(found)
                    as_larger, as_smaller = n - (threshold * n - 1) // 100, n - (2 * threshold * n - 1) // (100 + threshold)
                    if n:
                        chosen = found[np.lexsort((found, counts[_slots(found)]))[:as_larger]]
                        ids.append(np.full(len(chosen), doc, np.int64))
                        sizes.append(np.full(len(chosen), n, np.int64))
                        places.append(np.arange(len(chosen)))
                        shingles.append(chosen.view(np.int64))
                        small.append(np.arange(len(chosen)) < as_smaller)
                if ids:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, sizes, places, shingles, small)],
                                                     names=["class_id", "size", "place", "shingle", "small"])
    return first


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Pairs (a < b) of classes to compare: the members of each bucket with its smallest id, for copies usually their common original.

    ``keys`` has a row (class_id, band) for each class in each bucket. Buckets of a group have much the same members, so pairs recur and count once.
    """
    pivots = keys.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("last")).where("a != last").select("band", "a")
    return keys.join(pivots, "band").where("a != class_id").select("a", F.col("class_id").alias("b")).distinct()


def _both_sides(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) with the value that ``rows`` has for each side."""
    for side in ("b", "a"):
        pairs = pairs.join(rows.select(F.col(rows.columns[0]).alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs.select("a", "b", f"{value}_a", f"{value}_b")


def _similar(pairs: DataFrame, sketches: DataFrame, tested: DataFrame | None) -> DataFrame:
    """The pairs that the sketches call similar and that were not tested before."""
    similar = _both_sides(pairs, sketches, "sketch").mapInArrow(_promising, "a bigint, b bigint")
    return stored(similar if tested is None else similar.join(tested, ["a", "b"], "left_anti"), "pairs")


def _links(similar: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """The pairs that full sets confirm. Only texts that some pair needs are shuffled."""
    needed = similar.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(needed, "doc_id", "left_semi")
    return stored(_both_sides(similar, texts, "text").mapInArrow(_confirmed(threshold), "a bigint, b bigint"), "links")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (class_id, component) after joining those that ``links`` connect."""
    ends = links
    for side in ("b", "a"):
        ends = ends.join(components.select(F.col("class_id").alias(side), F.col("component").alias(f"c{side}")), side)
    groups = connected_components(ends.select("ca", "cb"), "ca", "cb").select(F.col("node").alias("component"), F.col("component").alias("joined"))
    return stored(components.join(groups, "component", "left").select("class_id", F.coalesce("joined", "component").alias("component")), "components")


def _apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose sides are still in different components."""
    return _both_sides(pairs, components, "component").where("component_a != component_b").select("a", "b")


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Every pair (a < b) of ``members`` (class_id, component) that can be similar enough and lies in different components."""
    texts = stored(texts.join(members.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"), "crowded_texts")
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    used = texts.mapInArrow(_slot_counts, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts[used["slot"].to_numpy()] = used["n"].to_numpy()
    first = texts.mapInArrow(_first_shingles(counts, threshold), "class_id bigint, size bigint, place bigint, shingle bigint, small boolean")
    first = stored(first.join(members, "class_id"), "first_shingles")
    mixed = first.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    first = first.join(mixed, "shingle", "left_semi")
    x, y = first.alias("x"), first.where("small").alias("y")
    return x.join(y, F.expr(f"""x.shingle = y.shingle AND x.component != y.component AND (y.size < x.size OR y.size = x.size AND y.class_id < x.class_id)
        AND {100 + threshold} * (least(x.size - x.place, y.size - y.place)) >= {threshold} * (x.size + y.size)""")) \
        .select(F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 75) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Two documents are linked when the Jaccard similarity of their five-word shingle sets (words split at
    white space, A-Z lower-cased) is at least ``threshold`` percent. Columns: ``doc_id``; ``n_shingles``,
    the size of its set; ``component_id``, the smallest id reachable over links, its own included;
    ``kept``, true for the one document of each group that carries that id.

    A text with fewer than five words is one shingle. Null and empty texts, and texts of white space only,
    have no shingle and are linked with nothing. A row whose id is null is a group of its own: null
    ``component_id``, kept. Rows that repeat an id are taken as versions of one document. Other columns are
    ignored. Very long texts are used whole.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign, "doc_id bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"), "signed")
    classes = stored(signed.where("digest is not null and doc_id is not null").groupBy("digest")
                     .agg(F.min("doc_id").alias("class_id"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "classes")
    sides = texts.where("doc_id is not null")
    sketches, components = classes.select("class_id", "sketch"), classes.select("class_id", F.col("class_id").alias("component"))
    keys = classes.select("class_id", F.explode("bands").alias("band"))
    tested = _similar(candidate_pairs(keys), sketches, None)
    # A copy is similar to many others of its group. One link joins it, and then few pairs are left whose texts must be compared.
    first = stored(tested.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first_pairs")
    components = _merged(components, _links(first, sides, threshold))
    components = _merged(components, _links(stored(_apart(tested.join(first, ["a", "b"], "left_anti"), components), "pairs"), sides, threshold))
    # Buckets of two are done; few keys are in larger ones.
    crowded = stored(keys.join(keys.groupBy("band").count().where("count > 2"), "band", "left_semi"), "crowded")
    placed = crowded.join(components, "class_id")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = stored(placed.join(mixed, "band", "left_semi").select("class_id", "component").distinct(), "mixed_members")
    similar = _similar(pairs_by_rare_shingles(members, sides, threshold), sketches, tested)
    components = _merged(components, _links(similar, sides, threshold))
    named = classes.select("digest", "class_id").join(components, "class_id").select("digest", "component")
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
