"""Licence statements in documents, found by conditional compression.

A block of text that speaks of licences is compressed once on its own and once with each known wording as a
zstandard dictionary. The more a wording says the same as the block, the more it shortens the result. The wordings that
shorten it most are then compared with the block word by word: the one with the fewest differences names the
licence, if nearly all of its words are there and every version number and licence name among them. The text before
and after it is then searched in the same way, so a block may state any number of licences.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.license_texts import fields, names, templates

#: Every wording has one of these; blocks without them are not compressed.
CUES = (r"licen[cs]e|redistribut|permission|public domain|\b(?:cc0|cc[ -]by|[al]?gpl)"
        r"|\bunder\s+(?:the\s+)?(?:mit|isc|bsd|apache|mpl|mozilla|epl|eclipse|bsl|boost|0bsd|zlib|wtfpl|eupl|ofl|artistic)\b")
#: Characters kept on either side of a cue; longer wordings have several cues.
AROUND = 640
#: Characters searched at once; the next stretch begins half as far on, so every wording lies whole in one of them.
STRETCH = 6000
#: Wordings compared word by word at a time, best compression first, until one is confirmed.
COMPARED = 12
LEAST_WORDS = 0.8
_CUE = re.compile(CUES, re.IGNORECASE)
_WORD = re.compile(r"\w+(?:\.\d+)*")
#: Words that may be missing or differ without changing which licence is meant.
_COMMON = frozenset("a all an and any are as at be by for from in is it its of on or program released software that the these this to under version with work "
                    "licence license licensed".split())
#: Words that make another licence of a name they stand in, or deny the notice.
_OTHER = frozenset("affero clear lesser library nc nd never noncommercial noderivatives not sa sharealike".split())
#: An identifier that goes on after its last word is another one, unless only later versions are allowed or ruled out.
_GOES_ON = re.compile(r"(?!-only\b|-or-later\b|-licen[cs]ed?\b)[-.]\w")
#: Before a notice, this turns it into its opposite.
_DENIED = re.compile(r"(?:\bnot|\bnever|\bnor|n['’]t)\s+(?!only\b)(?:\w+\s+)?\Z", re.IGNORECASE)
#: A field's name and its value; a heading may take the place of the name if the value fills the next line.
_FIELD = re.compile(r"(?:SPDX-License-Identifier|licen[cs]e)(?:[^\w\n:=]*[:=]|[^\w:=]*\n\W*(?=[^\n]*\Z))", re.IGNORECASE)
_BEFORE_NAME = re.compile(r"\W*(?:the\W+)?(?:gnu\W+)?", re.IGNORECASE)
_AFTER_NAME = re.compile(r"[^\w(]*(?:\([^()\n]*\)\W*|[\w ]*\b\d{4}\W*)?")
#: Between a licence and the next one of a choice or list.
_JOINED = re.compile(r"(?:-only|-or-later|\+)?[\s\"')]*(?:licen[cs]e[\s\"')]*)?(?:\([^()\n]*\)\s*)?(?:[,/|&]+\s*(?:and\b|or\b)?|\band\b|\bor\b)[\s\"'(]*(?:the\s+)?(?:gnu\s+)?", re.IGNORECASE)


@dataclass
class Wording:
    """A known wording, its words, and a compressor that has it as dictionary. ``kind`` says where it counts as a statement."""

    spdx: str
    kind: str
    words: list[str]
    needed: frozenset[str]
    compressor: zstandard.ZstdCompressor


@cache
def wordings() -> tuple[Wording, ...]:
    """All known wordings. Short notices need every telling word; long texts only their numbers."""
    known = []
    for kind, spdx, text in [(kind, *x) for kind, made in (("text", templates), ("field", fields), ("name", names)) for x in made()]:
        words = _WORD.findall(text.lower())
        needed = frozenset(w for w in words if w not in _COMMON and (len(words) < 25 or w[0].isdigit()))
        compressed = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.append(Wording(spdx, kind, words, needed, zstandard.ZstdCompressor(level=6, dict_data=compressed, write_content_size=False)))
    return tuple(known)


def blocks(text: str) -> list[tuple[int, int]]:
    """Stretches of text around cues, cut at line or word ends; overlapping ones are joined."""
    found: list[tuple[int, int]] = []
    for cue in _CUE.finditer(text):
        start, end = max(0, cue.start() - AROUND), min(len(text), cue.end() + AROUND)
        if start:
            start = next((i for i in range(start, cue.start()) if text[i].isspace()), cue.start())
        if end < len(text):
            end = next((i for i in range(end, cue.end(), -1) if text[i - 1].isspace()), cue.end())
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], max(end, found[-1][1])
        else:
            found.append((start, end))
    return found


def stretches(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """A block in overlapping parts of at most ``STRETCH`` characters, cut at word ends where there are any."""
    while end - start > STRETCH:
        yield start, next((i for i in range(start + STRETCH, start + STRETCH - AROUND, -1) if text[i - 1].isspace()), start + STRETCH)
        start = next((i for i in range(start + STRETCH // 2, start + STRETCH // 2 - AROUND, -1) if text[i - 1].isspace()), start + STRETCH // 2)
    yield start, end


def line_blocks(text: str) -> list[tuple[int, int]]:
    """``blocks``, and each line with a cue on its own, as notices mostly fill a line."""
    lines = []
    for cue in _CUE.finditer(text):
        start, end = text.rfind("\n", 0, cue.start()) + 1, text.find("\n", cue.end())
        end = len(text) if end < 0 else end
        if end - start <= 2 * AROUND and (not lines or lines[-1] != (start, end)):
            lines.append((start, end))
    return sorted({*lines, *(part for start, end in blocks(text) for part in stretches(text, start, end))})


def aligned(wording: list[str], words: list[str], near: int, reach: int) -> list[tuple[int, int]]:
    """Pairs of equal words (place in the wording, place in the text) around the place ``near`` where the wording would begin.

    Runs at either end that lie further off than they are worth are left out, as they belong to other texts.
    """
    if near >= 0 and words[near:near + len(wording)] == wording:
        return [(j, near + j) for j in range(len(wording))]
    start = max(0, near - reach)
    around = set(words[start:max(0, near + len(wording) + reach)])
    if sum(w in around for w in wording) < LEAST_WORDS * len(wording):
        return []
    runs = [m for m in SequenceMatcher(None, wording, words[start:max(0, near + len(wording) + reach)], autojunk=False).get_matching_blocks() if m.size]
    best, first, score = (0, 0, 0), 0, 0
    for i, run in enumerate(runs):
        score -= run.b - runs[i - 1].b - runs[i - 1].size if i else 0
        if score < 0:
            first, score = i, 0
        score += 2 * run.size
        best = max(best, (score, -first, i + 1))
    return [(m.a + j, start + m.b + j) for m in runs[-best[1]:best[2]] for j in range(m.size)]


def beginnings(wording: Wording, words: list[str], matcher: SequenceMatcher) -> list[int]:
    """Places where a wording may begin: by each occurrence of its rarest telling word, or by the longest run of equal words."""
    if wording.needed and len(wording.words) < 25:
        rarest = min(wording.needed, key=lambda w: (len(matcher.b2j[w]), w))
        # From the middle outwards, so that the rests before and after a statement are about equally long.
        return [j - wording.words.index(rarest) for j in sorted(matcher.b2j[rarest], key=lambda j: abs(2 * j - len(words)))]
    matcher.set_seq1(wording.words)
    longest = matcher.find_longest_match(0, len(wording.words), 0, len(words))
    return [longest.b - longest.a] if longest.size else []


def counts(wording: Wording, text: str, start: int, end: int, after: int | None) -> bool:
    """Whether a wording found at this place states a licence.

    A field needs its colon or equals sign. A bare name must fill its line, as headings do, or carry on a list of
    licences from the statement that ends at ``after``.
    """
    if len(wording.words) < 25 and _GOES_ON.match(text, end):
        return False
    if len(wording.words) < 25 and _DENIED.search(text, max(0, start - 40), start):
        return False
    if wording.kind == "field":
        line_end = text.find("\n", end)
        value = _FIELD.match(text[start:end])
        return bool(value) and ("\n" not in value[0] or bool(_AFTER_NAME.fullmatch(text[end:line_end if line_end >= 0 else len(text)])))
    if wording.kind == "name":
        if after is not None and _JOINED.fullmatch(text, after, start):
            return True
        line_start, line_end = text.rfind("\n", 0, start) + 1, text.find("\n", end)
        return bool(_CUE.search(text, start, end) and _BEFORE_NAME.fullmatch(text, line_start, start)
                    and _AFTER_NAME.fullmatch(text, end, line_end if line_end >= 0 else len(text)))
    return True


def identify(text: str, begin: int, stop: int, after: int | None = None) -> dict | None:
    """The licence that a stretch of text states most clearly: where, how much it was shortened, and how the wording differs."""
    block = text[begin:stop]
    places = [m.span() for m in _WORD.finditer(block)]
    words, best = [block[a:b].lower() for a, b in places], None
    present = frozenset(words)
    possible = [(i, w) for i, w in enumerate(wordings())
                if w.needed <= present and sum(x in present for x in w.words) >= LEAST_WORDS * len(w.words)]
    raw = block.encode("utf-8", "replace")
    alone = len(zstandard.ZstdCompressor(level=6, write_content_size=False).compress(raw))
    ranked = sorted(((1 - len(w.compressor.compress(raw)) / alone, i) for i, w in possible), key=lambda x: (-x[0], x[1]))
    matcher = SequenceMatcher(None, [], words, autojunk=False)
    for rank, (saved, i) in enumerate(ranked):
        if best and rank % COMPARED == 0:
            break
        wording = wordings()[i]
        for near, reach in product(beginnings(wording, words, matcher), (2, len(wording.words))):
            pairs = aligned(wording.words, words, near, reach)
            if len(pairs) < LEAST_WORDS * len(wording.words):
                continue
            said, matched = {a for a, _ in pairs}, {b for _, b in pairs}
            missing = [w for j, w in enumerate(wording.words) if j not in said]
            first, last = pairs[0][1], pairs[-1][1]
            extra = [words[j] for j in range(first, last + 1) if j not in matched]
            if len(extra) > len(matched) or wording.needed & {*missing}:
                continue
            if len(wording.words) < 25 and any(w in _OTHER or w[0].isdigit() for w in extra):
                continue
            start, end = begin + places[first][0], begin + places[last][1]
            if not counts(wording, text, start, end, after):
                continue
            order = (len(missing) + 2 * len(extra) - len(matched), i)
            if best is None or order < best[0]:
                best = order, {"license": wording.spdx, "start": start, "end": end, "saved": saved, "missing": missing, "extra": extra}
            if not missing and not extra:
                break
    return best and best[1]


def statements(text: str, start: int, end: int) -> Iterator[dict]:
    """All licences stated in a stretch of text. What lies before and after a statement is searched again, until nothing is found."""
    left: list[tuple[int, int, int | None]] = [(start, end, None)]
    while left:
        start, end, after = left.pop()
        if not _CUE.search(text, start, end) and (after is None or not _JOINED.match(text, after, end)):
            continue
        one = identify(text, start, end, after)
        if one:
            left += [(start, one["start"], after), (one["end"], end, one["end"])]
            yield one


def scan_text(text: str) -> list[dict]:
    """All licence statements of a text. Of those that overlap, the longest counts."""
    found = {(one["start"], one["end"], one["license"]): one for start, end in line_blocks(text) for one in statements(text, start, end)}
    taken: list[dict] = []
    for one in sorted(found.values(), key=lambda x: (x["start"] - x["end"], x["start"])):
        at = bisect(taken, one["start"], key=lambda x: x["start"])
        if (not at or taken[at - 1]["end"] <= one["start"]) and (at == len(taken) or one["end"] <= taken[at]["start"]):
            taken.insert(at, one)
    return taken


FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()), ("saved", pa.float64()),
                   ("missing", pa.list_(pa.string())), ("extra", pa.list_(pa.string()))])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        speaks = pc.fill_null(pc.match_substring_regex(batch.column(1), CUES, ignore_case=True), False)
        some = batch.filter(speaks)
        rows = [{"doc_id": doc.as_py()} | found for doc, text in zip(some.column(0), some.column(1), strict=True) for found in scan_text(text.as_py())]
        yield pa.RecordBatch.from_pylist(rows, schema=FOUND)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence statement: ``doc_id``; ``start`` and ``end``, its characters in the text; ``license``, an SPDX identifier;
    ``saved``, the share by which the wording shortened its block; and the words ``missing`` from and ``extra`` to the wording.

    Notices, permission texts, tags and fields such as ``License: MIT``, and names that fill a line count as statements, each on its own:
    a heading and the permission text below it give two rows. A name in passing, or one without the version that tells licences apart, gives none.

    Null and empty texts, and texts without a statement, give no row. A null id stays null, and repeated rows give
    repeated statements. Other columns are ignored. Long texts are searched whole.
    """
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(_scan, "doc_id bigint, start bigint, end bigint, license string, saved double, missing array<string>, extra array<string>")
