"""Hard negatives for contrastive training: rows of another label that resemble an anchor nearly as much as its own label's rows do.

Scores are inner products of whole-number vectors, computed with the Four Russians' tables. For every eight dimensions of an anchor a table holds the
sums of all 256 subsets of its components. A candidate is stored as bit planes, one byte for each eight dimensions and each binary digit of its components; that byte is the index
into the table, and the looked-up sums, shifted by the digit's place and added, are the exact product.

Anchors are taken in blocks of bounded size. For each block all rows are scored where they lie: first those of the anchors' own labels, to find the positives, then those of
other labels. Every task keeps only the best few rows of each anchor, so little is shuffled, and no row is scored twice with an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from safra.llm.vectors import largest_component, select_usable, whole_numbers
from safra.llm.tables import stored
from safra.session import new_run_dir

#: Anchors scored in one pass over the rows, on average; their vectors are sent to all tasks.
BLOCK_ANCHORS = 3072
#: Anchors whose tables are used together, and rows scored together: what fits into a core's cache.
TABLE_ANCHORS, SCORED_ROWS = 256, 1024
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_NO_ID = np.iinfo(np.int64).max


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement digits of each component, packed eight dimensions to a byte: (rows, planes, dims / 8), lowest digit first."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    return np.stack([np.packbits((padded >> digit & 1).astype(np.uint8), axis=1, bitorder="little") for digit in range(planes)], axis=1)


class SubsetSums:
    """Exact inner products of some anchors with any rows given as bit planes."""

    def __init__(self, anchors: np.ndarray, planes: int):
        padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
        largest = int(np.abs(padded).sum(axis=1).max(initial=0)) << planes
        self.tables = np.zeros((padded.shape[1] // 8, 256, len(anchors)), np.int32 if largest < 2**31 else np.int64)
        for bit in range(8):
            self.tables[:, 1 << bit:2 << bit] = self.tables[:, :1 << bit] + padded[:, bit::8].T[:, None]

    def scores(self, planes: np.ndarray) -> np.ndarray:
        """The product of each row with each anchor."""
        total = np.zeros((len(planes), self.tables.shape[2]), self.tables.dtype)
        for digit in reversed(range(planes.shape[1])):
            total += total
            for table, index in zip(self.tables, planes[:, digit].T, strict=True):
                if digit == planes.shape[1] - 1:  # the sign
                    total -= table[index]
                else:
                    total += table[index]
        return total


class Best:
    """The best rows met so far for each of some lists: higher scores first, then smaller ids."""

    def __init__(self, lists: int, keep: int):
        self.scores, self.ids = np.full((keep, lists), np.iinfo(np.int64).min), np.full((keep, lists), _NO_ID)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows in ascending order of their ids. The lowest score that the type of ``scores`` has marks rows that a list may not take."""
        lowest = np.iinfo(scores.dtype).min
        top = scores.max(axis=0, initial=lowest)
        lists = np.flatnonzero((top > lowest) & (top >= self.scores[-1]))
        if not len(lists):
            return
        offered, each = scores[:, lists], np.arange(len(lists))
        best, names = [self.scores[:, lists]], [self.ids[:, lists]]
        for _ in range(min(len(self.scores), len(ids))):
            at = offered.argmax(axis=0)
            score = offered[at, each]
            best.append(np.where(score > lowest, score.astype(np.int64), np.iinfo(np.int64).min)[None])
            names.append(np.where(score > lowest, ids[at], _NO_ID)[None])
            offered[at, each] = lowest
        best, names = np.concatenate(best), np.concatenate(names)
        order = np.lexsort((names, ~best), axis=0)[:len(self.scores)]
        self.scores[:, lists], self.ids[:, lists] = np.take_along_axis(best, order, 0), np.take_along_axis(names, order, 0)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, id and score of all rows kept."""
        place, lists = np.nonzero(self.ids != _NO_ID)
        return lists, self.ids[place, lists], self.scores[place, lists]


def _rows(batches: Iterator[pa.RecordBatch], planes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and bit planes of a few rows at a time, in order of the ids."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        order = np.argsort(ids, kind="stable")
        labels, codes = batch.column(1).to_numpy()[order], np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), planes, -1)[order]
        ids = ids[order]
        for begin in range(0, len(ids), SCORED_ROWS):
            part = slice(begin, begin + SCORED_ROWS)
            yield ids[part], labels[part], codes[part]


def _groups(places: np.ndarray) -> list[np.ndarray]:
    return [places[begin:begin + TABLE_ANCHORS] for begin in range(0, len(places), TABLE_ANCHORS)]


def _positives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, planes: int, keep: int):
    """For each anchor, the best other rows of its label among a task's rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_label = {label: [(places, SubsetSums(vectors[places], planes), Best(len(places), keep)) for places in _groups(np.flatnonzero(labels == label))]
                    for label in np.unique(labels).tolist()}
        for row_ids, row_labels, codes in _rows(batches, planes):
            for label in np.unique(row_labels).tolist():
                same = row_labels == label
                for places, sums, best in by_label.get(label, ()):
                    scores = sums.scores(codes[same])
                    scores[row_ids[same][:, None] == ids[places]] = np.iinfo(scores.dtype).min
                    best.add(scores, row_ids[same])
        for places, _, best in (group for groups in by_label.values() for group in groups):
            anchors, found, scores = best.found()
            yield pa.RecordBatch.from_arrays([pa.array(ids[places[anchors]]), pa.array(found), pa.array(scores)], names=["anchor_id", "positive_id", "positive_score"])
    return search


def _negatives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: np.ndarray, limits: np.ndarray, planes: int, keep: int):
    """For each anchor and positive, the best rows of other labels whose score lies within the pair's limits.

    ``positives`` (anchors, n, 2) holds each positive's id and score and ``limits`` (anchors, n, 2) the least and greatest score of its negatives.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = [(places, SubsetSums(vectors[places], planes), [Best(len(places), keep) for _ in range(positives.shape[1])]) for places in _groups(np.arange(len(ids)))]
        for row_ids, row_labels, codes in _rows(batches, planes):
            for places, sums, lists in groups:
                scores = sums.scores(codes)
                lowest = np.iinfo(scores.dtype).min
                scores[row_labels[:, None] == labels[places]] = lowest
                for i, best in enumerate(lists):
                    least, greatest = limits[places, i].T
                    best.add(np.where((scores >= least) & (scores <= greatest), scores, lowest), row_ids)
        for places, _, lists in groups:
            for i, best in enumerate(lists):
                anchors, found, scores = best.found()
                pairs = positives[places[anchors], i]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[places[anchors]], pairs[:, 0], pairs[:, 1], found, scores)],
                                                 names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return search


def _packed(dims: int, scale: int, planes: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = bit_planes(whole_numbers(batch.column(1), dims, scale), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), batch.column(3), pa.array([c.tobytes() for c in codes], pa.binary())], names=["vec_id", "label", "anchor", "planes"])
    return pack


def _unpacked(codes: list[bytes], dims: int, planes: int) -> np.ndarray:
    """The vectors that bit planes stand for."""
    digits = np.unpackbits(np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), planes, -1), axis=2, bitorder="little")[:, :, :dims].astype(np.int64)
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", digits, weights)


def _ranked(rows: DataFrame, keys: list[str], score: str, row_id: str, keep: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256, dims: int = 64,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of every row for which the condition ``anchors`` holds, for each of its positives.

    Each component x becomes floor(``scale`` * x); a score is the inner product of two such vectors, and equal scores go by the smaller id. An anchor's positives are its
    ``n_positives`` best other rows of the same whole-number label, its negatives for a positive the ``n_negatives`` best rows of other labels whose score is from ``least`` to ``most`` percent
    of the positive's. Fewer are returned where fewer exist. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows take no part if their id, label or vector is null, the vector has another length than ``dims``, or a component is null, not finite or too large for exact 64-bit scores (see
    ``largest_component``). Of rows that repeat an id, the one with the smallest label and stored vector counts. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = select_usable(vectors, id_col, vector_col, dims, scale, label=F.col(label_col).cast("bigint"), anchor=F.coalesce(anchors, F.lit(False))).where("vec_id is not null and label is not null")
    largest = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    if largest is None:
        return spark.createDataFrame([], RESULT)
    planes = min(int(largest * scale) + 1, largest_component(dims)).bit_length() + 1
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    packed = stored(rows.mapInArrow(_packed(dims, scale, planes), "vec_id bigint, label bigint, anchor boolean, planes binary").repartition(tasks, "vec_id")
                    .groupBy("vec_id").agg(F.min(F.struct("label", "planes", "anchor")).alias("row")).select("vec_id", "row.*"), "bit_planes")
    candidates, chosen = packed.select("vec_id", "label", "planes"), packed.where("anchor")
    blocks = -(-chosen.count() // BLOCK_ANCHORS)
    out = f"{new_run_dir(spark, 'hard_negatives')}/hard_negatives.parquet"
    spark.createDataFrame([], RESULT).write.parquet(out)
    for block in range(blocks):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "planes").collect()  # about BLOCK_ANCHORS rows
        if not own:
            continue
        ids, labels, codes = np.array([r.vec_id for r in own]), np.array([r.label for r in own]), _unpacked([bytes(r.planes) for r in own], dims, planes)
        near = candidates.mapInArrow(_positives(ids, labels, codes, planes, n_positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
        place = {anchor: i for i, anchor in enumerate(ids.tolist())}
        positives, limits = np.zeros((len(ids), n_positives, 2), np.int64), np.tile(np.array([1, 0]), (len(ids), n_positives, 1))
        for r in _ranked(near, ["anchor_id"], "positive_score", "positive_id", n_positives).collect():  # at most n_positives for each anchor of the block
            i = place[r.anchor_id], r.rank - 1
            positives[i], limits[i] = (r.positive_id, r.positive_score), (-(-least * r.positive_score // 100), most * r.positive_score // 100)
        hard = candidates.mapInArrow(_negatives(ids, labels, codes, positives, limits, planes, n_negatives),
                                     "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
        _ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives) \
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
