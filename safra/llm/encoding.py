"""Token ids of whole texts by the tokenizers library, at the cost of encoding each distinct word once.

A text is cut before each stretch of white space and after each stretch of ASCII letters. Tokenizers that split
texts into words, numbers and signs first never join characters across such a cut, so the ids of a text are those of its
chunks in a row. Each worker encodes a chunk when it first meets it and remembers the ids; long tables hold far fewer
distinct chunks than chunks.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from safra.llm.text_arrays import BY_SPACE, hash_ranges, pieces, text_buffer

#: Chunks that a worker remembers before it starts anew.
REMEMBERED = 2_000_000
#: White space beyond ASCII, which splitting rules see too; texts that hold some are encoded in one go.
OTHER_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: New words joined for one call of the tokenizer.
JOINED = 500
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_OTHER_SIGN = (np.arange(256) < 128) & ~_LETTER
_encoders: dict[str, ChunkEncoder] = {}


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def chunk_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each chunk."""
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for begin, end in pieces(data, offsets, BY_SPACE):
        part = data[begin:end]
        space = BY_SPACE[part] == 0
        first = np.ones(len(part), bool)
        first[1:] = space[1:] & ~space[:-1] | _OTHER_SIGN[part[1:]] & _LETTER[part[:-1]]
        a, b = np.searchsorted(text_starts, [begin, end])
        first[text_starts[a:b] - begin] = True
        at = np.flatnonzero(first)
        hashes.append(hash_ranges(part, at, np.append(at[1:], len(part))))
        starts.append(at + begin)
    return np.concatenate(hashes), np.concatenate(starts)


class ChunkEncoder:
    """Encodes columns of texts with one tokenizer."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        own = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([OTHER_SPACE, *own])
        names = self.tokenizer.get_vocab()
        begins, ends = (np.zeros(max(names.values()) + 1, bool) for _ in "ab")
        for name, i in names.items():
            begins[i], ends[i] = name.startswith("\u0120"), name.endswith("</w>")
        self.begins_word, self.ends_word = begins, ends
        self._forget()

    def _forget(self) -> None:
        self.known, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode_all(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has. Plain words go through the tokenizer many at a time."""
        plain = np.fromiter((t[0] == " " and t[1:].isalpha() for t in texts), bool, len(texts))
        found: list = [None] * len(texts)
        words = np.flatnonzero(plain).tolist()
        groups = [words[at:at + JOINED] for at in range(0, len(words), JOINED)]
        single = np.flatnonzero(~plain).tolist()
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(["".join([texts[i] for i in g]) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, np.uint32)
            begins, ends = np.flatnonzero(self.begins_word[ids]), np.flatnonzero(self.ends_word[ids]) + 1
            if len(begins) == len(group):
                cuts = begins[1:]
            elif len(ends) == len(group):
                cuts = ends[:-1]
            else:  # a tokenizer that marks words in another way
                single += group
                continue
            for i, own in zip(group, np.split(ids, cuts), strict=True):
                found[i] = own
        for i, e in zip(single, self.tokenizer.encode_batch_fast([texts[i] for i in single], add_special_tokens=False), strict=True):
            found[i] = np.array(e.ids, np.uint32)
        return np.concatenate(found) if found else np.zeros(0, np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        if len(self.known) + len(texts) > REMEMBERED:
            self._forget()
        ids, lengths = self._encode_all(texts)
        begins = len(self.ids) + np.cumsum(lengths) - lengths
        order = np.argsort(known := np.concatenate((self.known, hashes)), kind="stable")
        self.known, self.ids = known[order], np.concatenate((self.ids, ids))
        self.begins, self.lengths = np.concatenate((self.begins, begins))[order], np.concatenate((self.lengths, lengths))[order]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids. Null is empty."""
        data, offsets = text_buffer(column)
        hashes, starts = chunk_hashes(data, offsets)
        each, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at, known = self._places(each)
        if not known.all():
            new = first[~known]
            if len(self.known) + len(new) > REMEMBERED:
                self._forget()
                new, known = first, np.zeros(len(each), bool)
            ends = np.append(starts[1:], len(data))
            self._learn(each[~known], [data[a:b].tobytes().decode() for a, b in zip(starts[new], ends[new], strict=True)])
            at, _ = self._places(each)
        at = at[inverse]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.begins[at] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]
        odd = np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring_regex(column, self.whole), False)))
        if len(odd):
            own = np.split(ids, bounds[1:-1])
            for i in odd.tolist():
                own[i] = np.array(self.tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, bounds = np.concatenate(own), np.concatenate(([0], np.cumsum([len(x) for x in own])))
        return ids, bounds
