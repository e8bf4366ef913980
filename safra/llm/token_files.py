"""Compressed files of token ids, coded by a range asymmetric numeral system (rANS) with static frequencies.

Documents are written in ascending order of their ids, in sections of some million tokens that end with a document. A
section has one table of token frequencies, shared by all of its blocks. Each block is coded on its own in ``LANES``
interleaved streams, carries a checksum, and notes the decoder's state at checkpoints, so that blocks and the stretches
between checkpoints can be decoded side by side. The files are Parquet with one row per section, which any
Spark-readable store can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safra.llm.encoding import encoder

SECTION_TOKENS = 1 << 21
BLOCK_TOKENS = 1 << 16
LANES = 32
#: Stretches of a block between checkpoints.
STRETCHES = 4
#: Frequencies add up to two to this power.
BITS = 18
_U = np.uint64
_TOTAL = 1 << BITS
_FLOOR = _U(1 << 32)

BLOCK = "struct<states:binary,n_words:array<int>,words:binary,crc32:bigint>"
SECTION = f"part int, earlier bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>, tokens binary, frequencies binary, blocks array<{BLOCK}>"


def shared_frequencies(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids that occur, and their frequencies scaled to add up to ``2**BITS``, each at least 1."""
    found, counts = np.unique(tokens, return_counts=True)
    if len(found) > _TOTAL:
        raise ValueError(f"a section holds {len(found)} different tokens; frequencies have room for {_TOTAL}")
    scaled = np.maximum(1, counts * _TOTAL // counts.sum())
    order = np.argsort(-scaled, kind="stable")
    over = int(scaled.sum()) - _TOTAL
    while over > 0:  # take from the most frequent, a share at a time
        room = np.minimum(scaled[order] - 1, np.maximum(1, scaled[order] // 16))
        taken = np.minimum(room, np.maximum(0, over - np.concatenate(([0], np.cumsum(room)[:-1]))))
        scaled[order] -= taken
        over -= int(taken.sum())
    scaled[order[0]] -= over
    return found.astype(np.uint32), scaled.astype(np.uint32)


def _shape(n: int) -> tuple[int, int]:
    """Blocks and steps of a section with ``n`` tokens. All its blocks have ``steps * LANES`` tokens, the last ones filled up."""
    blocks = max(1, -(-n // BLOCK_TOKENS))
    steps = -(-n // (blocks * LANES))
    return blocks, -(-steps // STRETCHES) * STRETCHES


def encode_section(tokens: np.ndarray) -> dict:
    """Frequencies and coded blocks of an array of token ids."""
    found, frequencies = shared_frequencies(tokens)
    starts = np.cumsum(frequencies, dtype=_U) - frequencies
    blocks, steps = _shape(len(tokens))
    filled = np.full(blocks * steps * LANES, np.argmax(frequencies))
    filled[:len(tokens)] = np.searchsorted(found, tokens)
    symbols = filled.reshape(blocks, steps, LANES).transpose(1, 0, 2)
    state = np.full((blocks, LANES), _FLOOR)
    words, written = np.zeros(symbols.shape, np.uint32), np.zeros(symbols.shape, bool)
    states = np.zeros((STRETCHES, blocks, LANES), _U)
    for step in reversed(range(steps)):
        f, c = frequencies[symbols[step]].astype(_U), starts[symbols[step]]
        full = state >> _U(64 - BITS) >= f
        words[step], written[step] = state, full
        state = np.where(full, state >> _U(32), state)
        whole = state // f
        state = (whole << _U(BITS)) + state - whole * f + c
        if step % (steps // STRETCHES) == 0:
            states[step // (steps // STRETCHES)] = state
    coded = []
    for b in range(blocks):
        own = np.append(tokens[b * steps * LANES:(b + 1) * steps * LANES], []).astype("<u4")
        coded.append({"states": states[:, b].astype("<u8").tobytes(), "n_words": written[:, b].reshape(STRETCHES, -1).sum(axis=1).tolist(),
                      "words": words[:, b][written[:, b]].astype("<u4").tobytes(), "crc32": zlib.crc32(own)})
    return {"tokens": found.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(), "blocks": coded}


def decode_section(section: dict, which: list[int] | None = None) -> list[np.ndarray]:
    """The token ids of a section's blocks, or of the given ones, decoded side by side and held against their checksums."""
    found, frequencies = (np.frombuffer(section[k], "<u4") for k in ("tokens", "frequencies"))
    blocks, steps = _shape(section["n_tokens"])
    which = list(range(blocks)) if which is None else which
    if not section["n_tokens"] or not which:
        return [np.zeros(0, np.uint32) for _ in which]
    coded = [section["blocks"][b] for b in which]
    starts = np.cumsum(frequencies, dtype=_U) - frequencies
    symbol_at = np.repeat(np.arange(len(found), dtype=np.int32), frequencies)
    state = np.stack([np.frombuffer(b["states"], "<u8").reshape(STRETCHES, LANES) for b in coded]).reshape(-1, LANES).astype(_U)
    words = np.frombuffer(b"".join(b["words"] for b in coded) + bytes(4), "<u4")
    n_words = np.concatenate([b["n_words"] for b in coded])
    at = np.cumsum(n_words) - n_words
    out = np.zeros((steps // STRETCHES, len(state), LANES), np.int32)
    for step in range(len(out)):
        slot = state & _U(_TOTAL - 1)
        symbol = out[step] = symbol_at[slot.astype(np.intp)]
        state = frequencies[symbol] * (state >> _U(BITS)) + slot - starts[symbol]
        empty = state < _FLOOR
        order = np.cumsum(empty, axis=1)
        next_word = words[np.minimum(at[:, None] + order - 1, len(words) - 1)]
        state = np.where(empty, state << _U(32) | next_word, state)
        at = at + order[:, -1]
    decoded = found[out.transpose(1, 0, 2).reshape(len(which), -1)]
    result = []
    for b, block, ids in zip(which, coded, decoded, strict=True):
        ids = ids[:max(0, section["n_tokens"] - b * steps * LANES)]
        if zlib.crc32(ids.astype("<u4")) != block["crc32"]:
            raise ValueError(f"block {b} is damaged: its checksum doesn't match")
        result.append(ids)
    return result


def _write_sections(path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, earlier = TaskContext.get().partitionId(), 0
        docs, ids = [], []

        def close() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            row = {"part": part, "earlier": earlier, "n_tokens": len(tokens), "doc_ids": list(docs), "lengths": [len(x) for x in ids]} | encode_section(tokens)
            return pa.RecordBatch.from_pylist([row], schema=SECTION_ARROW)

        waiting = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                found, bounds = encoder(path).encode(rows.column(1))
                for doc, a, b in zip(rows.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    docs.append(doc)
                    ids.append(np.append(found[a:b], np.uint32(end_id)))
                    waiting += b - a + 1
                    if waiting >= SECTION_TOKENS:
                        yield close()
                        earlier, waiting = earlier + waiting, 0
                        docs.clear()
                        ids.clear()
        if docs:
            yield close()
    return write


_BLOCK_ARROW = pa.struct([("states", pa.binary()), ("n_words", pa.list_(pa.int32())), ("words", pa.binary()), ("crc32", pa.int64())])
SECTION_ARROW = pa.schema([("part", pa.int32()), ("earlier", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                           ("tokens", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK_ARROW))])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all texts below ``path``, in ascending order of the documents' ids.

    Every text is encoded whole and closed by ``end_id``; null and empty texts have that id only. Null ids come
    first; the order of rows that share an id is open. Other columns are ignored.
    """
    docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(_write_sections(tokenizer_path, end_id), SECTION).write.parquet(path)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, lengths = np.concatenate(decode_section(row)).astype("<u4"), np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), pa.array(lengths),
                pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)], pa.int64()),
                pa.LargeListArray.from_arrays(np.append(0, ends), pa.array(ids.astype(np.int32))).cast(pa.list_(pa.int32())),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def _digest_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read_documents(batches):
        yield batch.select(["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: ``doc_id``; ``start``, the ids of all documents before it; ``n_tokens``; ``ids_crc32``, the checksum
    of its ids as little-endian unsigned 32-bit integers; and ``ids``, unless ``with_ids`` is false.
    """
    sections = spark.read.schema(SECTION).parquet(path)
    parts = sections.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row for each file written
    if not parts:
        return spark.createDataFrame([], "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
    before, total = [], 0
    for r in parts:
        before.append((r.part, total))
        total += r.n
    located = sections.join(F.broadcast(spark.createDataFrame(before, "part int, before bigint")), "part") \
        .withColumn("first", F.col("before") + F.col("earlier"))
    columns = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return located.mapInArrow(_read_documents, columns + ", ids array<int>") if with_ids else located.mapInArrow(_digest_documents, columns)
