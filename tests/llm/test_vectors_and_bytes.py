"""Byte-level token ids against the tokenizer library; clusters and hard negatives against plain Python.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from safra.llm import byte_tokens, centroids, hard_negatives
from safra.llm.encoding import tokenizer_file
from safra.llm.vectors import largest_component

#: Extra columns carry names that the jobs use themselves.
VECTORS = "vec_id bigint, embedding array<float>, label int, vector string, cluster string, rank int, planes int"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y", 1, 2) for i, v, label in rows], VECTORS)


@pytest.fixture(scope="module")
def vector_rows():
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(64)], rng.randrange(4)) for i in range(700)]
    rows += [(1000 + i, rows[3][1], 1 + i % 2) for i in range(300)]  # copies
    rows += [(2000 + i, [round(rng.random() * 2) / 256 for _ in range(64)], i % 3) for i in range(100)]  # ties
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63, [1e30] * 64]
    return rows + [(3000 + i, v, 1) for i, v in enumerate(odd)] + [(3100, [0.1] * 64, None)]


def scaled(rows, scale):
    return {i: tuple(math.floor(x * scale) for x in np.float32(v).astype(float)) for i, v, _ in rows
            if v and len(v) == 64 and all(x is not None and abs(x) * scale < largest_component(64) for x in v)}


def test_clusters_equal_plain_rounds(spark, vector_rows):
    assigned, clusters = centroids.cluster_vectors(vectors(spark, vector_rows))
    kept = scaled(vector_rows, 64)
    means = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(means))

    for _ in range(3):
        members = [[] for _ in means]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        means = [tuple(sum(x) // len(m) for x in zip(*m, strict=True)) if m else c for m, c in zip(members, means, strict=True)]
    want = {i: nearest(v) for i, v in kept.items()}
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == want
    assert {r.cluster: (tuple(r.centroid), r.n_vectors, int(r.inertia)) for r in clusters.collect()} == \
        {i: (c, sum(k == i for _, k in want.values()), sum(d for d, k in want.values() if k == i)) for i, c in enumerate(means)}


def test_search_among_many_and_equal_centroids():
    rng = np.random.default_rng(2)
    points = rng.integers(-3, 4, (60, 3))  # many are equal
    rows = rng.integers(-5, 6, (3000, 3))
    at, distance = centroids.OrchardSearch(points).nearest(rows)
    every = ((rows[:, None] - points) ** 2).sum(axis=2)
    assert (at == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_hard_negatives_equal_all_pairs(spark, vector_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rows = [*vector_rows, (None, [0.1] * 64, 1), vector_rows[50]]
    kept, labels = scaled([r for r in rows if r[0] is not None and r[2] is not None], 256), {i: label for i, _, label in rows}
    want = set()
    for a in (i for i in kept if i % 25 == 0):
        scored = sorted((-sum(x * y for x, y in zip(kept[a], v, strict=True)), i) for i, v in kept.items() if i != a)
        for p, pos in [(-s, i) for s, i in scored if labels[i] == labels[a]][:5]:
            hard = [(-s, i) for s, i in scored if labels[i] != labels[a] and 50 * p <= -100 * s <= 95 * p][:3]
            want |= {(a, pos, rank, i, p, s) for rank, (s, i) in enumerate(hard, 1)}
    got = hard_negatives.mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 25 == 0).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


@pytest.mark.parametrize("size", [1, 40_000, 20_000_000])
def test_subset_sums_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, rows = rng.integers(-size, size + 1, (5, 11)), rng.integers(-size, size + 1, (40, 11))
    planes = size.bit_length() + 1
    packed = hard_negatives.bit_planes(rows, planes)
    assert (hard_negatives.SubsetSums(anchors, planes).scores(packed) == rows @ anchors.T).all()
    assert (hard_negatives._unpacked([p.tobytes() for p in packed], 11, planes) == rows).all()


def test_no_vectors(spark):
    assigned, clusters = centroids.cluster_vectors(vectors(spark, []))
    assert assigned.count() == clusters.count() == hard_negatives.mine_hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    few = vectors(spark, [(1, [0.1] * 64, 1), (1, [0.1] * 64, 1), (None, [0.2] * 64, 2)])
    assigned, clusters = centroids.cluster_vectors(few)
    assert assigned.count() == clusters.count() == 3
    assert hard_negatives.mine_hard_negatives(few, F.lit(True)).count() == 0


def test_byte_tokens_equal_those_of_whole_texts(spark, monkeypatch):
    path = tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding("own", pat_str=byte_tokens.PATTERN, mergeable_ranks=byte_tokens.token_bytes(path), special_tokens={})
    rng = random.Random(7)
    signs = [*"ab'sZ1é .,!?  \n\t  　漢՘­\x1c\U00011de1\U0001f600", "'ll", "<|endoftext|>", " word"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "the same text", "the same text", "a long text, " * 40_000, "x" * 30_000, "no space 漢字" * 3000]
    monkeypatch.setattr(byte_tokens, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(byte_tokens, "SPLIT_BYTES", 700)
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x", 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, block int, ids int")
    got = byte_tokens.decode_documents(byte_tokens.encode_documents(docs, path), path).collect()
    want = sorted((i if i % 50 else -1, coder.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts))
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, np.uint32).tolist(), bytes(r.decoded)) for r in got) == want
    assert all(r.n_tokens == len(r.ids) // 4 for r in got)
    assert byte_tokens.encode_documents(docs.limit(0), path).count() == 0


def test_unknown_ids_are_an_error(spark):
    encoded = spark.createDataFrame([(1, 1, np.array([60_000], np.uint32).tobytes())], "doc_id bigint, n_tokens bigint, ids binary")
    with pytest.raises(Exception, match="index|lacks|bounds"):
        byte_tokens.decode_documents(encoded, tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")).collect()
