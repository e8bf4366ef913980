"""Byte-level token ids of whole texts, each distinct word encoded once in the whole corpus, and the way back.

Texts are cut into pre-tokens, the stretches that byte-pair merges never cross. Documents are gathered in blocks of some
megabytes; a block keeps its texts as places in a list of its own distinct pre-tokens, so a frequent word is shuffled once for each block
and not once for each occurrence. The lists are dealt to tasks by the pre-tokens' checksums, so that equal ones of all blocks meet and each is encoded once;
the ids go back to the blocks, which put their documents together again by position. Decoding joins ids with the table of
the tokens' bytes, which is as large as the vocabulary, whatever the corpus.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.tables import stored
from safra.llm.text_arrays import BY_SPACE, text_buffer

#: The split into pre-tokens that byte-level vocabularies of this kind are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block. A longer text is a block of its own.
BLOCK_BYTES = 16 << 20
#: Bytes of text split in one go.
SPLIT_BYTES = 2 << 20
#: Tokens put together or decoded in one go; those of a longer text are taken alone.
DECODED_TOKENS = 1 << 19
#: Parts pre-tokens in a list; no UTF-8 text holds this byte.
END = b"\xff"
#: The last bytes of white space beyond ASCII, by the bytes before them.
_WIDE_SPACE = {b"\xc2": b"\x85\xa0", b"\xe1\x9a": b"\x80", b"\xe2\x80": b"\x80\x81\x82\x83\x84\x85\x86\x87\x88\x89\x8a\xa8\xa9\xaf", b"\xe2\x81": b"\x9f", b"\xe3\x80": b"\x80"}
_ranks: dict[str, dict[bytes, int]] = {}


def token_bytes(path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: lines of a token in base64 and its id."""
    if path not in _ranks:
        with open(path, "rb") as lines:
            _ranks[path] = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return _ranks[path]


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space beyond ASCII."""
    found = np.zeros(len(at), bool)
    for before, last in _WIDE_SPACE.items():
        size = len(before) + 1
        same = (at >= size) & np.isin(data[at - 1], np.frombuffer(last, np.uint8))
        for i, byte in enumerate(before):
            same &= data[at - size + i] == byte
        found |= same
    return found


def split_texts(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pre-tokens of all texts, the place of each occurrence among them, and how many each text has.

    Texts are first cut before each stretch of white space, where pre-tokens always end; only distinct chunks go through the
    pattern. A chunk with characters that are unknown or not printable stays whole, since libraries differ in the newest letters; the
    encoder splits it.
    """
    import regex

    data, offsets = text_buffer(column)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(len(column), np.int64)
    space = BY_SPACE[data] == 0
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    starts = np.union1d(cuts[~_after_wide_space(data, cuts)], offsets[:-1][offsets[:-1] < offsets[1:]])
    chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
    find = regex.compile(PATTERN).findall
    parts = [find(chunk) if chunk.strip().isprintable() else [chunk] for chunk in chunks.dictionary.cast(pa.large_string()).to_pylist()]
    counts = np.fromiter(map(len, parts), np.int64, len(parts))
    words = pa.array([word for part in parts for word in part], pa.large_string()).dictionary_encode()
    begins, chunk = np.cumsum(counts) - counts, chunks.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(counts[chunk])))
    places = words.indices.to_numpy()[np.repeat(begins[chunk] - ends[:-1], counts[chunk]) + np.arange(ends[-1])]
    return words.dictionary.cast(pa.large_binary()), places, np.diff(ends[np.searchsorted(starts, offsets)])


def _cut(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to at most ``limit``, or of one larger row."""
    ends, begin = np.cumsum(sizes), 0
    while begin < len(sizes):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + limit, "right")))
        yield begin, end
        begin = end


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed byte by byte: the higher bytes are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T))


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def _pack_places(places: np.ndarray) -> bytes:
    """Places in a list that is in order of first occurrence. A first occurrence is 0, as the next number is then known; others lie one higher, those of 255 and more apart."""
    first = np.zeros(len(places), bool)
    first[np.unique(places, return_index=True)[1]] = True
    places = np.where(first, 0, places + 1).astype(np.uint32)
    rest = places[places >= 255]
    return zstandard.compress(np.minimum(places, 255).astype(np.uint8).tobytes() + rest.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack_places(packed: bytes, n: int) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    places = data[:n].astype(np.int32)
    places[places == 255] = data[n:].reshape(4, -1).T.copy().view(np.int32).ravel()
    first = places == 0
    places -= 1
    places[first] = np.arange(first.sum())
    return places


def _split_block(column: pa.Array, sizes: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What :func:`split_texts` gives, worked out for a few megabytes at a time."""
    parts = [split_texts(column.slice(a, b - a)) for a, b in _cut(sizes, SPLIT_BYTES)]
    merged = pa.concat_arrays([words.cast(pa.large_binary()) for words, _, _ in parts]).dictionary_encode()
    numbers, begin, places = merged.indices.to_numpy(), 0, []
    for words, own, _ in parts:
        places.append(numbers[begin:begin + len(words)][own])
        begin += len(words)
    return merged.dictionary.to_pylist(), np.concatenate(places), np.concatenate([counts for _, _, counts in parts])


BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())), ("places", pa.binary()), ("shares", pa.binary()), ("words", pa.list_(pa.binary()))])


def _blocks(tasks: int):
    """Blocks of documents; ``words`` has the distinct pre-tokens for each of ``tasks`` shares, by their checksum, and ``shares`` the share of each."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(1)), 0))
            for begin, end in _cut(sizes, BLOCK_BYTES):
                part = batch.slice(begin, end - begin)
                words, places, counts = _split_block(part.column(1), sizes[begin:end])
                shares = np.fromiter((zlib.crc32(word) % tasks for word in words), np.int64, len(words))
                order = np.argsort(shares, kind="stable").tolist()
                bounds = np.searchsorted(shares[order], np.arange(tasks + 1)).tolist()
                lists = [zstandard.compress(END.join([words[i] for i in order[a:b]])) if a < b else None for a, b in pairwise(bounds)]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part.column(0).to_pylist()], BLOCKS.field(1).type), pa.array([counts]),
                                                  pa.array([_pack_places(places)]), pa.array([_pack(shares)]), pa.array([lists], BLOCKS.field(5).type)], schema=BLOCKS)
                block += 1
    return gather


def _encoded(path: str):
    """Ids of the pre-tokens in each list. Each task has a share of all pre-tokens and encodes a distinct one when it first meets it."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=token_bytes(path), special_tokens={})
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            found = []
            for packed in batch.column(2):
                words = zstandard.decompress(packed.as_py()).split(END)
                for word in words:
                    if word not in known:
                        known[word] = np.array(coder.encode_ordinary(word.decode()), np.uint32)
                ids = [known[word] for word in words]
                found.append((_pack(np.fromiter(map(len, ids), np.int64, len(ids))), _pack(np.concatenate(ids))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array([x[i] for x in found], pa.binary()) for i in range(2))], names=["block", "share", "n_ids", "ids"])
    return encode


ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, n_words, places, shares, found in zip(*batch.columns, strict=True):
            words, found = n_words.values.to_numpy(), found.as_py() or []
            places = _unpack_places(places.as_py(), int(words.sum()))
            place = np.argsort(_unpack(shares.as_py()), kind="stable")
            lengths, begins = np.zeros(len(place), np.int32), np.zeros(len(place), np.int64)
            lengths[place] = np.concatenate([np.zeros(0, np.uint32), *(_unpack(x["n_ids"]) for x in found)])
            begins[place] = np.cumsum(lengths[place], dtype=np.int64) - lengths[place]
            ids = np.concatenate([np.zeros(0, np.uint32), *(_unpack(x["ids"]) for x in found)])
            starts = np.concatenate(([0], np.cumsum(words)))  # of the texts, in words
            n_tokens = np.diff(np.concatenate(([0], np.cumsum(lengths[places], dtype=np.int64)))[starts])
            for a, b in _cut(n_tokens, DECODED_TOKENS):
                own = places[starts[a]:starts[b]]
                each, ends = lengths[own], np.cumsum(n_tokens[a:b])
                tokens = ids[np.repeat(begins[own] - np.cumsum(each, dtype=np.int64) + each, each) + np.arange(ends[-1])]
                texts = [x.tobytes() for x in np.split(tokens, ends[:-1])]
                yield pa.RecordBatch.from_arrays([doc_ids.values.slice(a, b - a), pa.array(n_tokens[a:b]), pa.array(texts, pa.binary())], schema=ENCODED)


def encode_documents(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its token ids by the vocabulary in the rank file ``path``: ``doc_id``, ``n_tokens`` and ``ids``, as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Rows with a null or repeated id are encoded like all others, very long texts whole. No text
    is taken as a special token. Other columns are ignored; an empty table gives no rows. ``path`` must exist on every executor.
    """
    spark = docs.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    blocks = stored(texts.mapInArrow(_blocks(tasks), "block bigint, doc_ids array<bigint>, n_words array<bigint>, places binary, shares binary, words array<binary>"), "blocks")
    listed = blocks.select("block", F.posexplode("words").alias("share", "words")).where("words is not null").repartitionById(tasks, F.col("share"))
    ids = listed.mapInArrow(_encoded(path), "block bigint, share int, n_ids binary, ids binary") \
        .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("share", "n_ids", "ids"))).alias("found"))
    return blocks.drop("words").join(ids, "block", "left").select("doc_ids", "n_words", "places", "shares", "found").mapInArrow(_assembled, "doc_id bigint, n_tokens bigint, ids binary")


def _decoded(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = token_bytes(path)
        table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        tokens = pa.array(table, pa.large_binary())
        for batch in batches:
            for begin, end in _cut(np.asarray(pc.fill_null(pc.binary_length(batch.column(2)), 0)) // 4, DECODED_TOKENS):
                part = batch.slice(begin, end - begin)
                ids = [x or b"" for x in part.column(2).to_pylist()]
                joined = tokens.take(pa.array(np.frombuffer(b"".join(ids), np.uint32)))
                if joined.null_count:
                    raise ValueError("a text holds ids that the vocabulary lacks")
                ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids])))
                starts = np.frombuffer(joined.buffers()[1], np.int64)[ends] if len(joined) else ends
                texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts), joined.buffers()[2] or pa.py_buffer(b"")])
                yield pa.RecordBatch.from_arrays([*part.columns, texts.cast(pa.binary())], names=["doc_id", "n_tokens", "ids", "decoded"])
    return decode


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded``, as :func:`encode_documents` returns it, with the bytes that each row's ids stand for in the column ``decoded``.

    Null ids give no bytes. Ids that the vocabulary lacks are an error.
    """
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(_decoded(path), "doc_id bigint, n_tokens bigint, ids binary, decoded binary")
