"""Quality rules for web text, applied as a short-circuit cascade.

The counts that every document gets are made first, and what they reject sees no further rule. Each rule
of the cascade makes a count of its own, only for the documents that all rules before it let through. A sample of
the documents tells how long each rule takes per document and what share it rejects; the rules then run in
descending order of rejections per second. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import codecs
import time
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.text_arrays import BY_SPACE, LINES, PIECE, text_buffer, window_hashes, word_hashes

SAMPLE_DOCS = 2000
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER_IN_WORD = (BY_SPACE > 0) & (np.arange(256) & 0xC0 != 0x80)
_UPPER = np.isin(np.arange(256), range(65, 91))
_LOWER = np.isin(np.arange(256), range(97, 123))
_LETTER = _UPPER | _LOWER | (np.arange(256) > 127)
#: Signs that open the lines of a list, and those that end a line cut short.
BULLETS, CUT_SHORT = ("-", "*", "+", "•", "‣", "●", "○", "■", "–"), ("...", "…")
#: Words in a row that make a passage.
PASSAGE = 10


def count_where(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text the table marks."""
    return np.fromiter((np.count_nonzero(table[data[a:b]]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)), np.int64, len(offsets) - 1)


class Texts:
    """A slice of documents; each count is made when a rule first asks for it."""

    def __init__(self, column: pa.Array):
        self.column, self._made = column, {}
        self.data, self.offsets = text_buffer(column)

    def __getattr__(self, name: str) -> np.ndarray:
        made = self.__dict__["_made"]
        if name not in COUNTS:
            raise AttributeError(name)
        if name not in made:
            made[name] = COUNTS[name](self)
        return made[name]

    def take(self, rows: np.ndarray) -> Texts:
        """The given documents, with the counts made so far."""
        part = Texts(self.column.take(pa.array(rows)))
        part._made.update({k: v[rows] for k, v in self._made.items() if k != "words"})
        if "words" in self._made:
            hashes, bounds, starts, ends = self.words
            sizes = np.diff(bounds)[rows]
            own = np.concatenate(([0], np.cumsum(sizes)))
            chosen = np.arange(own[-1]) + np.repeat(bounds[rows] - own[:-1], sizes)
            moved = np.repeat(part.offsets[:-1] - self.offsets[rows], sizes)
            part._made["words"] = _held(hashes[chosen], own, starts[chosen] + moved, ends[chosen] + moved)
        return part


def _held(*parts: np.ndarray) -> np.ndarray:
    """Arrays of different lengths in one."""
    found = np.empty(len(parts), object)
    found[:] = parts
    return found


def _words(texts: Texts) -> np.ndarray:
    """All words' hashes, the bounds of each text's words, and where each word starts and ends."""
    hashes, bounds, _, starts, ends = word_hashes(texts.column, fold=False, with_places=True)
    return _held(hashes, bounds, starts, ends)


def _lines(texts: Texts) -> np.ndarray:
    """Lines with a word, and how many of them repeat an earlier one (two columns)."""
    hashes, bounds, _, starts, ends = word_hashes(texts.column, LINES, fold=False, with_places=True)
    word_starts = texts.words[2]
    with_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    out = np.zeros((len(bounds) - 1, 2), np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        lines = hashes[a:b][with_word[a:b]]
        out[i] = len(lines), len(lines) - len(np.unique(lines)) if len(lines) > 1 else 0
    return out


def words_in_repeats(texts: Texts, size: int, count_first: bool = True) -> np.ndarray:
    """Words covered by windows of ``size`` words that their text holds twice or more, with or without the first of each."""
    hashes, bounds, *_ = texts.words
    windows = window_hashes(hashes, size)
    out = np.zeros(len(bounds) - 1, np.int64)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        own = windows[a:b - size + 1] if b - a >= size else windows[:0]
        in_order = np.sort(own)
        twice = in_order[1:][in_order[1:] == in_order[:-1]]
        if len(twice):
            repeated = np.isin(own, twice)
            if not count_first:
                repeated[np.unique(own, return_index=True)[1]] = False
            covered = np.zeros(b - a, bool)
            for j in range(size):
                covered[j:j + len(own)] |= repeated
            out[i] = np.count_nonzero(covered)
    return out


def _plain_words(texts: Texts) -> np.ndarray:
    """Words with a letter, or with any character beyond ASCII."""
    _, bounds, starts, _ = texts.words
    if not len(starts):
        return np.zeros(len(bounds) - 1, np.int64)
    with_letter = np.logical_or.reduceat(_LETTER[texts.data], starts)  # what lies between words has no letters
    return np.diff(np.concatenate(([0], np.cumsum(with_letter)))[bounds])


def _line_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last word of each line that has words, and the text it belongs to."""
    _, _, starts, _ = texts.words
    line_starts = np.union1d(texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1)
    first = np.searchsorted(starts, line_starts)
    last = np.append(first[1:], len(starts)) - 1
    first, last = first[last >= first], last[last >= first]
    return first, last, np.searchsorted(texts.offsets, starts[first], "right") - 1


def _spelt(data: np.ndarray, at: np.ndarray, signs: tuple[str, ...], before: bool = False) -> np.ndarray:
    """Whether one of the signs starts, or with ``before`` ends, at each place."""
    found = np.zeros(len(at), bool)
    for sign in signs:
        raw = sign.encode()
        begin = at - len(raw) if before else at
        fits = (begin >= 0) & (begin + len(raw) <= len(data))
        same = fits.copy()
        for j, byte in enumerate(raw):
            same[fits] &= data[begin[fits] + j] == byte
        found |= same
    return found


def _bullets(texts: Texts) -> np.ndarray:
    """Lines with a word, and how many of them begin with a bullet (two columns)."""
    first, _, text = _line_words(texts)
    marked = _spelt(texts.data, texts.words[2][first], BULLETS)
    n = len(texts.column)
    return np.stack([np.bincount(text, minlength=n), np.bincount(text[marked], minlength=n)], 1)


def _cut_short(texts: Texts) -> np.ndarray:
    """Lines with a word, and how many of them end with an ellipsis (two columns)."""
    _, last, text = _line_words(texts)
    marked = _spelt(texts.data, texts.words[3][last], CUT_SHORT, before=True)
    n = len(texts.column)
    return np.stack([np.bincount(text, minlength=n), np.bincount(text[marked], minlength=n)], 1)


@cache
def letter_kinds() -> np.ndarray:
    """For every character: 1 upper case, 2 lower case, 3 a letter or vowel sign of a script without case, 0 anything else."""
    kinds = {"Lu": 1, "Lt": 1, "Ll": 2, "Lo": 3, "Mc": 3}
    return np.fromiter((kinds.get(unicodedata.category(chr(c)), 0) for c in range(0x110000)), np.uint8, 0x110000)


def _letters(texts: Texts) -> np.ndarray:
    """Upper-case letters, lower-case letters and letters without case, in any script (three columns)."""
    out = np.zeros((len(texts.column), 3), np.int64)
    out[:, 0], out[:, 1] = (count_where(table, texts.data, texts.offsets) for table in (_UPPER, _LOWER))
    for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
        text = texts.data[a:b]
        beyond_ascii = text[text > 127]
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(beyond_ascii), PIECE):
            characters = np.frombuffer(decoder.decode(beyond_ascii[at:at + PIECE].tobytes()).encode("utf-32-le"), np.uint32)
            out[i] += np.bincount(letter_kinds()[characters], minlength=4)[1:]
    return out


COUNTS: dict[str, Callable[[Texts], np.ndarray]] = {
    "words": _words,
    "n_words": lambda t: np.diff(t.words[1]),
    "word_chars": lambda t: count_where(_CHARACTER_IN_WORD, t.data, t.offsets),
    "n_symbols": lambda t: count_where(_SYMBOLS, t.data, t.offsets),
    "letters": _letters,
    "lines": _lines,
    "n_dup_lines": lambda t: t.lines[:, 1],
    "n_repeat_words": lambda t: words_in_repeats(t, 3),
    "n_passage_words": lambda t: words_in_repeats(t, PASSAGE, count_first=False),
    "plain_words": _plain_words,
    "bullets": _bullets,
    "cut_short": _cut_short,
}
#: Counts that every document gets, whatever the rules say.
REPORTED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: A document failing one of these is rejected before any other rule.
BASE: dict[str, Callable[[Texts], np.ndarray]] = {
    "too_short": lambda t: t.n_words < 50,
    "repeated_phrases": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
}

#: Rules that need only the reported counts, so they cost nothing and come before the cascade.
FREE: dict[str, Callable[[Texts], np.ndarray]] = {
    "symbols": lambda t: t.n_symbols > 0.1 * t.n_words,
    "repeated_lines": lambda t: t.n_dup_lines > 0.5 * t.lines[:, 0],
    "odd_word_length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 20 * t.n_words),
}

#: The cascade: each rule makes a count that no other rule uses.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    # Says nothing about texts mostly in a script without case, which may hold a few capitals such as USB.
    "shouting": lambda t: (t.letters[:, 0] > t.letters[:, 1]) & (t.letters[:, 0] + t.letters[:, 1] >= t.letters[:, 2]),
    "repeated_passages": lambda t: t.n_passage_words > 0.3 * t.n_words,
    "few_plain_words": lambda t: t.plain_words < 0.6 * t.n_words,
    "list_only": lambda t: t.bullets[:, 1] > 0.9 * t.bullets[:, 0],
    "teasers": lambda t: t.cut_short[:, 1] > 0.3 * t.cut_short[:, 0],
}


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def cascade(texts: Texts, rules: dict[str, Callable]) -> tuple[np.ndarray, Texts]:
    """The places of the documents that no rule rejects, and those documents; a rejected one isn't shown to later rules."""
    left = np.arange(len(texts.column))
    for rule in rules.values():
        if not len(left):
            break
        bad = np.asarray(rule(texts))
        if bad.any():
            good = np.flatnonzero(~bad)
            left, texts = left[good], texts.take(good)
    return left, texts


def _trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seconds and rejections of each rule, on documents that reach the cascade and have the counts they have there."""
    found = {name: [0.0, 0] for name in RULES}
    letter_kinds()  # made once, so it isn't part of a rule's time
    for batch in _slices(batches):
        texts = Texts(batch.column(0))
        for name in REPORTED:
            getattr(texts, name)
        left, texts = cascade(texts, BASE | FREE)
        for name, rule in RULES.items() if len(left) else ():
            start = time.perf_counter()
            found[name][1] += int(np.count_nonzero(rule(texts)))
            found[name][0] += time.perf_counter() - start
    yield pa.RecordBatch.from_pydict({"rule": list(found), "seconds": [x[0] for x in found.values()], "rejected": [x[1] for x in found.values()]})


def rule_order(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Rule names by rejections per second, measured on about ``sample_docs`` documents."""
    n = docs.count()
    share = min(1.0, sample_docs / max(n, 1))
    sample = docs.select(F.col(text_col).cast("string").alias("text")).sample(share, seed=7)
    seen = sample.mapInArrow(_trial, "rule string, seconds double, rejected bigint") \
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    gain = {r.rule: (r.rejected + 0.5) / (r.seconds + 1e-6) for r in seen}
    return sorted(RULES, key=lambda name: -gain.get(name, 0.0))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """One row per document with its counts and the verdict.

    Words are runs of anything but ASCII white space. Columns: ``doc_id``; ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``, the characters ``# * $ % & | < >``; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``, words in three-word windows that the text holds twice or more;
    ``base_failed``, fewer than 50 words or over half of them repeated; ``kept``, whether all rules let it through.

    Rejected are texts with a symbol for every ten words, mostly repeated lines or words of odd length; texts mostly in
    capitals; those with over 30 % of their words in passages of ten words that stood there before; those in which over 40 % of
    words hold no letter; lists, with nine lines in ten behind a bullet; and teasers, with three lines in ten cut short.

    Null and empty texts have no words, so they fail the base. A null id stays null. Repeated rows give
    repeated rows. Other columns are ignored, and long texts are counted whole.
    """
    order = rule_order(docs, text_col, sample_docs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = Texts(batch.column(1))
            counts = [getattr(texts, name) for name in REPORTED]
            base_failed = np.logical_or.reduce([rule(texts) for rule in BASE.values()])
            kept = np.zeros(batch.num_rows, bool)
            kept[cascade(texts, BASE | FREE | {name: RULES[name] for name in order})[0]] = True
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(base_failed), pa.array(kept)],
                                             names=["doc_id", *REPORTED, "base_failed", "kept"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        judge, "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean")
