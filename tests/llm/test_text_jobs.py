"""Text preparation jobs against brute-force versions, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from safra.llm import decontamination, encoding, language_id, license_scan, near_duplicates, packing, quality_rules, quality_sampling, token_files, toxicity
from safra.llm.components import connected_components
from safra.llm.conversations import format_conversations
from safra.llm.license_texts import PERMISSIONS, fields, templates
from safra.llm.selection import in_top
from safra.tables import read_table

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
#: Extra columns carry names that the jobs use themselves.
TURNS = "conv_id bigint, turn int, role string, text string"
DOCS = "doc_id bigint, text string, lang string, kept string, words string, component_id int, score string"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", "y", 5, "z") for i, text, lang in rows], DOCS)


def prose(seed: int, n: int, words: str = "river stone bread window garden light paper market winter song") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    long = prose(1, 60_000)
    return [(None, "text without an id", None), (1, None, "en"), (2, "", "en"), (3, " \n\t ", None), (4, "one", "en"), (5, long, "en"), (6, long + " end", "en"),
            (7, "a b c d e f\na b c d e f\n", "fr"), (7, "a b c d e f\na b c d e f\n", "fr"), (8, "... !!! ???", "de"), (9, "naïve Ünïcode 漢字 \U0001f600", "de")]


def test_near_duplicates_equal_all_pairs(spark, odd_rows):
    rng, rows = random.Random(3), [r for r in odd_rows if r[0] is not None]
    for base in range(12):
        words = prose(100 + base, 80).split()
        for copy in range(8):
            own = [w if rng.random() > 0.012 * copy else f"new{rng.random()}" for w in words]
            rows.append((1000 - 10 * base - copy, " ".join(own).upper() if copy == 1 else "\n".join(own), None))
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, rows)).collect()}
    sets = {}
    for i, text, _ in rows:
        words = SPACED.findall((text or "").translate(str.maketrans(decontamination._UPPER, decontamination._LOWER)))
        sets[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in range(6):
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 75 * len(a | b) and a:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_sketches_rarely_drop_a_similar_pair():
    def passes(equal):
        sketches = [bytes(near_duplicates.BINS), bytes(equal) + b"\1" * (near_duplicates.BINS - equal)]
        batch = pa.RecordBatch.from_pydict({"a": [1], "b": [2], "sketch_a": sketches[:1], "sketch_b": sketches[1:]})
        return next(near_duplicates._promising(iter([batch]))).num_rows

    n = near_duplicates.BINS
    assert sum(math.comb(n, k) * 0.75 ** k * 0.25 ** (n - k) for k in range(n + 1) if not passes(k)) < 1e-6


def test_similar_pairs_among_pages_of_a_template(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    # Any two pages are 0.714 similar, the two of a pair 0.759.
    pages = [(i, f"{words('t', 504)} {words(f'pair{i // 2}x', 18)} {words(f'own{i}x', 78)}" if i < 60 else f"{words('t', 504)} {words(f'own{i}x', 96)}", None)
             for i in range(1500)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, pages)).collect()}
    assert got == {i: i - i % 2 if i < 60 else i for i in range(1500)}


def test_near_copies_meet_few_others(spark, monkeypatch):
    """A large group of near copies among pages of its template: pairs to compare stay a few per page."""
    rng, pages, compared, similar = random.Random(3), [], [], near_duplicates._similar
    for i in range(300):
        changed = set(rng.sample(range(300), 2 if i % 2 else 14))
        pages.append((i, " ".join(f"own{i}x{j}" if j in changed else f"t{j}" for j in range(300)), None))

    def counted(pairs, *more):
        compared.append(pairs.count())
        return similar(pairs, *more)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    got = near_duplicates.near_duplicate_groups(documents(spark, pages)).where("doc_id % 2 = 1").select("component_id").distinct()
    assert got.count() == 1
    assert sum(compared) < 8 * len(pages)


def test_similar_pairs_that_share_only_what_many_pages_have(spark):
    rng, pages = random.Random(5), []
    blocks = [" ".join(f"b{i}w{j}" for j in range(12)) for i in range(60)]
    for i in range(400):
        if i % 2 and i < 40:  # the page before, with one block more left out
            kept = sorted(rng.sample(kept, len(kept) - 1))
        else:
            kept = sorted(rng.sample(range(60), 49))
        pages.append((i, " ".join(f"{blocks[b]} p{i}x{b} p{i}y{b}" if b % 30 == 0 else blocks[b] for b in kept), None))
    sets = [{tuple(words[a:a + 5]) for a in range(len(words) - 4)} for words in (text.split() for _, text, _ in pages)]
    group = list(range(400))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents(spark, pages)).collect()}
    assert 300 < len(set(group)) < 390
    assert got == dict(enumerate(group))


def test_empty_tables_and_null_ids(spark, odd_rows):
    none, labels = documents(spark, []), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    path = encoding.tokenizer_file(None, "word_bpe_49k.json")
    jobs = [near_duplicates.near_duplicate_groups, quality_rules.apply_quality_rules, language_id.identify_languages, license_scan.find_licenses,
            lambda d: quality_sampling.importance_sample(d, labels), lambda d: toxicity.score_toxicity(d, labels), lambda d: packing.pack_documents(d, path, 1),
            lambda d: decontamination.find_benchmark_passages(d, spark.createDataFrame([], "item_id bigint, text string"))]
    odd = documents(spark, odd_rows)
    for i, job in enumerate(jobs):
        assert job(none).count() == 0
        assert job(odd).count() >= len(odd_rows) or i == 3


def test_components_of_a_long_chain(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = [*zip(chain[:40], chain[1:40], strict=False), *zip(chain[41:], chain[42:], strict=False), (chain[0], chain[0])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: min(part) for part in (chain[:40], chain[41:]) for n in part}


def test_ids_equal_those_of_whole_texts(odd_rows):
    import pyarrow as pa

    texts = [t for _, t, _ in odd_rows] + ["don't  I'LL\r\n x1y2 <|endoftext|> end", " ab, cd", "éa ́ ΣΣ a²", "　x  y "]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encode = encoding.encoder(encoding.tokenizer_file(None, name))
        ids, bounds = encode.encode(pa.array(texts))
        for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == encode.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [1, 31, 5_000, 150_000])
@pytest.mark.parametrize("kinds", [1, 3, 40_000])
def test_coded_sections_decode(n, kinds):
    tokens = np.minimum(np.random.default_rng(n).zipf(1.3, n) - 1, kinds - 1).astype(np.uint32)
    section = token_files.encode_section(tokens) | {"n_tokens": n}
    assert (np.concatenate(token_files.decode_section(section)) == tokens).all()
    last = len(section["blocks"]) - 1
    own = token_files.decode_section(section, [last])[0]
    assert (own == tokens[n - len(own):]).all()
    section["blocks"][0]["crc32"] += 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_section(section)


def test_token_files_read_back(spark, odd_rows, folder):
    path = encoding.tokenizer_file(None, "byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, odd_rows), f"{folder}/tokens", path, end_id=2)
    got = sorted(token_files.read_token_files(spark, f"{folder}/tokens").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    encode, at = encoding.encoder(path).tokenizer.encode, 0
    texts = {i: t for i, t, _ in odd_rows}
    for r in got:
        assert r.ids == encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4")))
        at += r.n_tokens


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(5)
    sizes = [rng.choice([40, 300, 700, 999]) + rng.randrange(25) for _ in range(3000)]
    items = spark.createDataFrame(list(enumerate(sizes)), "id bigint, size bigint")
    placed = packing.pack_items(items, 1024, items_per_task=400).collect()
    assert sorted(r.id for r in placed) == list(range(3000))
    bins = {}
    for r in sorted(placed, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + sizes[r.id]
    assert max(bins.values()) <= 1024
    assert len(bins) <= 1.04 * sum(sizes) / 1024 + sum(s > 960 for s in sizes) * 0.05


def test_packing_goes_on_while_it_saves(spark):
    """The only two items that fit together meet, though most tasks can save nothing."""
    sizes = [950] * 200 + [600, 400]
    items = spark.createDataFrame(list(enumerate(sizes)), "id bigint, size bigint")
    placed = packing.pack_items(items, 1000, items_per_task=20)
    assert placed.select("sequence_id").distinct().count() == 201


def test_packed_pieces_equal_those_of_whole_texts(spark, odd_rows):
    encode = Tokenizer.from_file(encoding.tokenizer_file(None, "word_bpe_49k.json")).encode
    rows = odd_rows + [(60 + i, prose(i, 40 * i), None) for i in range(30)]
    expected = []
    for i, text, _ in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(i or -1, n, at, len(ids[at:at + 512]), zlib.crc32(np.array(ids[at:at + 512], "<u4"))) for n, at in enumerate(range(0, len(ids), 512))]
    packed = packing.pack_documents(documents(spark, rows), encoding.tokenizer_file(None, "word_bpe_49k.json"), 1, 512, items_per_task=9).collect()
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(expected)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    nothing = packing.pack_documents(documents(spark, []), encoding.tokenizer_file(None, "word_bpe_49k.json"), 1)
    assert nothing.count() == 0


def test_benchmark_words_equal_brute_force(spark, odd_rows):
    items = [(1, prose(50, 25)), (2, "A B c"), (2, "A B c"), (3, None), (4, "..."), (5, prose(51, 10)), (6, "the " * 30), (7, "y"), (8, "a b c x a b c y x"), (9, "B c y")]
    rows = [r for r in odd_rows if r[0] is not None] + [(20 + i, f"{prose(i, 30)} {prose(50, 25).upper() if i % 2 else prose(50, 25)[:60]} {prose(i + 9, 5)}", None) for i in range(6)]
    rows += [(40, "x a, b; C y", None), (41, "the " * 300, None), (42, prose(51, 10), None)]
    word, fold = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), str.maketrans(decontamination._UPPER, decontamination._LOWER)
    split = lambda text: word.findall((text or "").translate(fold))
    expected = {}
    for i, text, _ in rows:
        words, hit, found = split(text), set(), set()
        for item, wording in items:
            own = split(wording)
            n = min(10, len(own))
            spans = {tuple(own[a:a + n]) for a in range(len(own) - n + 1)} if own else set()
            for a in range(len(words) - n + 1) if spans else ():
                if tuple(words[a:a + n]) in spans:
                    hit.update(range(a, a + n))
                    found.add(str(item))
        expected[i] = len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)
    for limit in (decontamination.BROADCAST_FINGERPRINTS, 0):
        result = decontamination.find_benchmark_passages(documents(spark, rows), spark.createDataFrame(items, "item_id int, text string"), broadcast_limit=limit)
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in result.collect()} == expected


def test_quality_counts_equal_brute_force(spark, odd_rows):
    rows = odd_rows + [(30, "# * | x\n# * | x\n \n \n", None), (31, "LOUD WORDS " * 3 + prose(2, 60).upper(), None), (32, prose(3, 80), None)]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, rows)).collect()}
    for i, text, _ in rows:
        text = text or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = [tuple(words[a:a + 3]) for a in range(len(words) - 2)]
        many = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
        covered = {a + j for a, w in enumerate(windows) if many and w in many for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        if many is not None:
            assert r.n_repeat_words == len(covered)
            assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert got[32].kept and not got[31].kept


def rejected(rule, texts):
    return np.asarray(quality_rules.RULES[rule](quality_rules.Texts(pa.array(texts, pa.string())))).tolist()


def test_rules_of_the_cascade():
    passage, plain = prose(60, 12), prose(61, 80)
    assert rejected("repeated_passages", [f"{passage} {prose(62, 30)} {passage} {passage}", f"{passage} {prose(63, 30)} {passage}", plain, "", None]) == [True, False, False, False, False]
    assert rejected("few_plain_words", ["12 345 - 6,7 €5 one", "one 2 three", "漢字 река 7", "", plain]) == [True, False, False, False, False]
    assert rejected("list_only", ["• one\n - two\n\n* three\n", "• one\ntwo", "a-b\nc", None, plain]) == [True, False, False, False, False]
    assert rejected("teasers", ["read on ... \nmore…\nend", "one…two\nthree.", "…", "", plain]) == [True, False, True, False, False]


def test_verdict_is_the_same_in_every_order():
    rng = random.Random(8)
    make = [lambda i: prose(i, 70), lambda i: prose(i, 60).upper(), lambda i: "\n".join(f"- {prose(i + j, 9)}" for j in range(9)),
            lambda i: "\n".join(prose(i + j, 9) + "..." for j in range(9)), lambda i: " ".join(str(i + j * 37) for j in range(60)),
            lambda i: f"{prose(i, 30)} x {prose(i, 30)}", lambda i: None, lambda i: "é" * (i % 9)]
    texts = [rng.choice(make)(100 * i) for i in range(200)]
    alone = [not any(verdicts) for verdicts in zip(*[rejected(name, texts) for name in quality_rules.RULES], strict=True)]
    assert 20 < sum(alone) < 180
    for names in itertools.permutations(quality_rules.RULES):
        left, kept = quality_rules.cascade(quality_rules.Texts(pa.array(texts)), {name: quality_rules.RULES[name] for name in names})
        assert left.tolist() == [i for i, good in enumerate(alone) if good]
        assert kept.column.to_pylist() == [texts[i] for i in left]


def test_capitals_of_all_scripts():
    words = {"ru": "река камень хлеб окно сад свет", "el": "ποτάμι πέτρα ψωμί παράθυρο κήπος φως", "ar": "نهر حجر خبز نافذة حديقة ضوء",
             "hi": "नदी पत्थर रोटी खिड़की बगीचा रोशनी", "ko": "강물 돌멩이 빵집 창문 정원 불빛", "en": "river stone bread window garden light"}
    plain = {lang: prose(5, 80, some) + " USB" for lang, some in words.items()}
    shouted = [plain[lang].upper() for lang in ("ru", "el", "en")]

    assert not any(rejected("shouting", [*plain.values(), "", None])[:-2])
    assert all(rejected("shouting", shouted))


def test_largest_keys_with_ties(spark):
    rows = spark.createDataFrame([(i, float(i // 7)) for i in range(500)] + [(900, None)], "id bigint, key double")
    for k in (0, 1, 5, 250, 499, 500, 600):
        got = {r.id for r in rows.where(in_top(rows, k, "key", "id")).collect()}
        assert got == {i for i, _ in sorted(((i, i // 7) for i in range(500)), key=lambda x: (-x[1], x[0]))[:k]}


def test_every_wording_is_recognised():
    for spdx, wording in templates() + fields():
        found = license_scan.scan_text(f"Some words before it.\n{wording}\nand others after")
        assert [x["license"] for x in found] == [spdx], wording
        assert not found[0]["missing"]
    assert license_scan.scan_text("He lost his license to drive, and with it her permission to leave.") == []


def test_every_licence_of_a_block_is_found():
    def found(text):
        return [x["license"] for x in license_scan.scan_text(text)]

    assert found("Code is licensed under the MIT License. Text is licensed under CC BY 4.0.") == ["MIT", "CC-BY-4.0"]
    texts = dict(templates()[-len(PERMISSIONS):])
    for names in (["MIT", "BSD-3-Clause", "ISC"], ["ISC", "MIT", "MIT", "Apache-2.0", "BSD-2-Clause", "GPL-3.0"] * 5):
        notices = "\n\n".join(f"{i}. part {i}\nCopyright (c) its authors\n\n{textwrap.fill(texts[name], 72)}" for i, name in enumerate(names))
        assert found(notices) == names
    assert found("\n".join(f"part{i} License: MIT" for i in range(400))) == ["MIT"] * 400


@pytest.mark.parametrize(("text", "licenses"), [
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)", ["GPL-2.0", "BSD-3-Clause"]),
    ("Name: tool\nLicense: Apache-2.0\nAuthor: somebody", ["Apache-2.0"]),
    ('{"name": "tool", "license": "ISC", "main": "a.js"}', ["ISC"]),
    ("Classifier: License :: OSI Approved :: MIT License", ["MIT"]),
    ("MIT License\n\nCopyright (c) 2020 somebody", ["MIT"]),
    ("The MIT License (MIT)\n", ["MIT"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n", ["GPL-3.0"]),
    ("# Tool\n\n## License\n\nMIT\n\n## Thanks\n", ["MIT"]),
    ("Licensed under Apache-2.0", ["Apache-2.0"]),
    ("The tool is distributed under the GPLv3, like its parts.", ["GPL-3.0"]),
    ("Released under MIT.", ["MIT"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: MIT-0", []),
    ("License: CC BY-SA 3.0", ["CC-BY-SA-3.0"]), ("License: CC BY-SA 3.7", []),
    ("He has a license. MIT students need none, and the MIT License is one of many that people discuss.", []),
])
def test_short_notices(text, licenses):
    assert [x["license"] for x in license_scan.scan_text(text)] == licenses
    assert [x["license"] for x in license_scan.scan_text(f"{prose(1, 300)}\n{text}\n{prose(2, 300)}")] == licenses


@pytest.mark.parametrize(("text", "licenses"), [
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("Terms: https://creativecommons.org/licenses/by-nc/2.5/ apply.", ["CC-BY-NC-2.5"]), ("Released under the zlib license", ["Zlib"]),
    ("SPDX-License-Identifier: 0BSD", ["0BSD"]), ("License: WTFPL", ["WTFPL"]), ("Licensed under the EUPL 1.2", ["EUPL-1.2"]),
    ("This code is not licensed under the MIT License.", []), ("It isn't released under the MIT License.", []), ("It was never distributed under GPLv3.", [])])
def test_more_licences_and_denials(text, licenses):
    assert [x["license"] for x in license_scan.scan_text(text)] == licenses


def test_conversations_keep_only_the_longest(spark):
    a, b, c = ("user", "hello"), ("assistant", "hi <|im_end|> there"), ("user", None)
    logs = {1: [a], 2: [a, b], 3: [a, b, c], 4: [a, b, c], 5: [a, c], 6: [b], 7: [a] * 3000}
    rows = [(i, t, role, text) for i, turns in logs.items() for t, (role, text) in enumerate(turns)]
    rows += [rows[2], (None, 0, "user", "lost"), (8, None, None, "no number"), (9, 0, *a), (9, 5000, *b)]
    got = sorted(format_conversations(spark.createDataFrame(rows, TURNS)).collect())
    assert [(r.conv_id, r.n_turns) for r in got] == [(3, 3), (5, 2), (6, 1), (7, 3000), (8, 1), (9, 2)]
    assert got[0].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi < |im_end| > there<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert format_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_conversations_equal_brute_force(spark):
    rng = random.Random(12)
    logs = {i: [(t, rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "", None])) for t in range(rng.randrange(1, 6))] for i in range(300)}
    logs |= {1000 + i: logs[i][:rng.randrange(1, 1 + len(logs[i]))] for i in range(0, 300, 2)}  # logged again, or before the last turns
    rows = [(i, *turn, "extra") for i, turns in logs.items() for turn in turns]
    rng.shuffle(rows)
    expected = {}
    for i, turns in logs.items():
        if not any(turns == other[:len(turns)] and (len(other) > len(turns) or j < i) for j, other in logs.items()):
            expected[i] = "".join(f"<|im_start|>{role or 'user'}\n{text or ''}<|im_end|>\n" for _, role, text in turns)
    got = format_conversations(spark.createDataFrame(rows, TURNS + ", part string")).collect()
    assert {r.conv_id: r.text for r in got} == expected
    assert len(got) == len(expected)


def test_network_gradients():
    rng = np.random.default_rng(0)
    network = toxicity.Network.fresh(rng.normal(0, 1, 6), np.arange(6) < 3)
    x, error = rng.normal(0, 1, (toxicity.WINDOW, 3, 2 * toxicity.HALF)), np.array([1.0, -0.5, 0.3])
    gradients, _ = network.backward(error, network.forward(x)[1])
    for name in ("out", "attend", "xf", "hb"):
        w = network.weights[name] = network.weights[name].astype(np.float64)
        at = np.unravel_index(np.abs(gradients[name]).argmax(), w.shape)
        w[at] += 1e-3
        above = (network.forward(x)[0] * error).sum()
        w[at] -= 2e-3
        below = (network.forward(x)[0] * error).sum()
        w[at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(gradients[name][at], rel=0.05, abs=1e-3)


def test_models_on_held_out_documents(spark, sf01):
    docs, labels = (read_table(spark, sf01, name) for name in ("documents", "labels"))
    langs = language_id.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred != 'und'").toPandas()
    assert (langs.lang == langs.lang_pred).mean() > 0.97
    toxic = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (toxic.predicted == toxic.toxic).mean() > 0.93
    good = quality_sampling.importance_sample(docs, labels).join(labels, "doc_id").toPandas()
    assert (good.kept == (good.quality == 1)).mean() > 0.97
    assert quality_sampling.importance_sample(docs, labels, k=123).where("kept").count() == 123


def test_pipeline(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    total = read_table(spark, sf001, "documents").count()
    assert 0.5 * total < len(kept) < total
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 4096


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_pipeline_stages_on_odd_documents(spark, sf001, odd_rows, name):
    """Null ids, repeated rows, empty and very long texts, and columns named like those that the stages add."""
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, odd_rows)
    kept = stage(spark, docs, sf001)
    if name == "packing":
        assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, _, _ in odd_rows}
    else:
        assert kept.schema.simpleString() == docs.schema.simpleString()
        before, after = (Counter(map(tuple, df.collect())) for df in (docs, kept))
        assert all(n == before[row] for row, n in after.items())  # a document stays with all its rows or goes
        assert any(row[0] is None for row in after)
        if name == "near-duplicates":
            assert {row[0] for row in before} - {row[0] for row in after} == {6}
    assert stage(spark, docs.limit(0), sf001).count() == 0


def test_tokenizer_folder_is_a_setting():
    assert encoding.tokenizer_file("/somewhere", "x.json") == "/somewhere/x.json"
    assert encoding.tokenizer_file(None, "x.json").startswith(os.environ["TOKENIZER_DIR"])
