"""Packing of tokenized documents into sequences of a fixed length by hierarchical best fit.

Documents longer than a sequence are cut into full pieces; only their rests and the shorter documents have to be
packed. They are dealt to tasks of a bounded size, each packs its own by best fit, largest first, and lets go of the
sequences that are all but full. The others return as single, larger items, are dealt to fewer tasks and packed
again with what other tasks left over, until one task has seen all leftovers or a round no longer saves any.
Sequences without room for even the smallest leftover sit out, so later rounds are small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.encoding import encoder
from safra.llm.tables import stored

#: Items that one task packs; bounds its memory.
ITEMS_PER_TASK = 100_000
#: A sequence with at most this share of free places is let go.
NEARLY_FULL = 1 / 256


def pieces_of(path: str, end_id: int, length: int):
    """Maps (doc_id, text) to the pieces of each document's ids, with a number of their own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                ids, bounds = encoder(path).encode(part.column(1))
                rows = []
                for doc, a, b in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for i, start in enumerate(range(0, len(own), length)):
                        piece = own[start:start + length]
                        rows.append((number, doc, i, start, len(piece), zlib.crc32(piece)))
                        number += 1
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                                                 names=["id", "doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and place of each item, and each bin's fill. ``sizes`` must fall; each item goes where it leaves the least room."""
    bins, places, fills = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]  # bins by free places
    some = 0  # a bit for each number of free places that some bin has
    for i, size in enumerate(sizes.tolist()):
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                some ^= 1 << room
        else:
            into, room = len(fills), length
            fills.append(0)
        bins[i], places[i] = into, fills[into]
        fills[into] += size
        if room > size:
            with_room[room - size].append(into)
            some |= 1 << room - size
    return bins, places, np.array(fills, np.int64)


def _pack(length: int):
    """Maps a task's items (id, size) to bins: id, bin (the id of its first item), offset and the bin's fill."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("id", pa.int64()), ("size", pa.int64())]))
        ids, sizes = (table.column(i).to_numpy() for i in (0, 1))
        order = np.lexsort((ids, -sizes))
        ids = ids[order]
        bins, places, fills = best_fit(sizes[order], length)
        first = np.zeros(len(fills), np.int64)
        first[bins[places == 0]] = ids[places == 0]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, first[bins], places, fills[bins])], names=["id", "bin", "offset", "fill"])
    return pack


def pack_items(items: DataFrame, length: int, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Places items (``id``, ``size``) in sequences: ``id``, ``sequence_id`` and ``offset``."""
    placed, n = None, items.count()
    while True:
        tasks = max(1, -(-n // items_per_task))
        dealt = items.repartition(tasks, F.xxhash64("id", F.lit(n))) if tasks > 1 else items.coalesce(1)
        packed = stored(dealt.select("id", "size").mapInArrow(_pack(length), "id bigint, bin bigint, offset bigint, fill bigint"), "packed")
        if placed is None:
            placed = packed.select("id", F.col("bin").alias("sequence_id"), "offset")
        else:
            moved = packed.select(F.col("id").alias("sequence_id"), "bin", F.col("offset").alias("further"))
            placed = placed.join(moved, "sequence_id", "left").select(
                "id", F.coalesce("bin", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("further", F.lit(0))).alias("offset"))
        bins = packed.where("offset = 0").select("id", F.col("fill").alias("size"))
        if tasks == 1:
            return placed
        smallest = bins.agg(F.min("size")).first()[0]
        items = bins.where((F.col("size") < length * (1 - NEARLY_FULL)) & (F.col("size") + smallest <= length))
        left = items.count()
        if left < 2 or left == n:
            return placed
        n = left


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                   items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """One row per piece of a document with its place in the packed sequences.

    Each text is encoded whole and closed by ``end_id``; only documents longer than ``length`` ids are cut. Columns:
    ``doc_id``; ``piece``, from 0; ``start``, the document's ids before it; ``length``; ``ids_crc32``, the checksum of its ids
    as little-endian unsigned 32-bit integers; ``sequence_id``; ``offset``, its place in the sequence. Pieces lie in
    a sequence without gaps from 0 on.

    Null and empty texts are a piece of one id. Null ids stay null and repeated rows are packed each. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(pieces_of(tokenizer_path, end_id, length),
                                     "id bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"), "pieces")
    placed = pack_items(pieces.where(F.col("length") < length).select("id", F.col("length").alias("size")), length, items_per_task)
    return pieces.join(placed, "id", "left").select("doc_id", "piece", "start", "length", "ids_crc32",
                                                    F.coalesce("sequence_id", "id").alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset"))
