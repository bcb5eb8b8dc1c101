"""Clustering, resampling and exact duplicates against plain Python on small rows; all texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from assetlens.llm.clustering import Pivots, cluster_vectors, distances, lower_bounds
from assetlens.llm.exact_dedup import equal_texts
from assetlens.llm.resampling import BUCKETS, Crcs, ngram_crcs, resample

DOC = "doc_id long, text string, size long, `row` string, digit int, weight double"


def documents(spark, rows):
    """Rows of an identifier and a text, and columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, -1, "x", 0, 0.5) for i, t in rows], DOC)


def searched(vectors, k, rounds, seed):
    """K-means by a full search, from vectors by identifier."""
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    v = np.array([x for _, x in vectors], dtype=object)
    centroids = [np.array(x, dtype=object) for _, x in order[:k]]
    for turn in range(rounds + 1):
        apart = [[int(((x - c) ** 2).sum()) for c in centroids] for x in v]
        cluster = [row.index(min(row)) for row in apart]
        for i in set(cluster) if turn < rounds else ():
            members = v[[c == i for c in cluster]]
            centroids[i] = members.sum(axis=0) // len(members)
    return sorted((i, c, min(row)) for (i, _), c, row in zip(vectors, cluster, apart)), [list(c) for c in centroids]


@pytest.mark.parametrize("spread", [0.2, 3.0, 4000.0])
def test_clusters_are_those_of_a_full_search(spark, spread):
    rng = np.random.default_rng(int(spread * 10))
    rows = [(i, (rng.integers(-2, 3, 6) + rng.normal(0, spread, 6)).tolist()) for i in range(120)]
    rows += rows[:3] + [(500 + i, [0.0] * 6) for i in range(4)]  # repeated rows and ties
    odd = [(900, None), (901, [1.0]), (902, [1.0] * 5 + [None]), (903, [1.0] * 5 + [math.nan]), (904, [math.inf] * 6), (905, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    got, centroids = cluster_vectors(table.repartition(3), k=9, rounds=3, width=6)
    want, means = searched([(i, [math.floor(256 * x) for x in v]) for i, v in rows], 9, 3, 2)
    assert sorted(map(tuple, got.collect())) == want
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == means


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    got, centroids = cluster_vectors(spark.createDataFrame([], kind), width=2)
    assert got.count() == centroids.count() == 0
    got, centroids = cluster_vectors(spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0])], kind), width=2)
    assert [tuple(r) for r in got.orderBy("vec_id").collect()] == [(None, 0, 0), (4, 0, 0)] and centroids.count() == 2


def test_pivot_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(5)
    vectors, centroids = rng.integers(-900, 900, (300, 8)), rng.integers(-900, 900, (20, 8))
    vectors[:20] = centroids
    pivots = Pivots.among(centroids)
    bounds = lower_bounds(distances(vectors, pivots.points), distances(centroids, pivots.points), pivots)
    apart = distances(vectors, centroids)
    assert (bounds <= apart).all() and (bounds > apart / 2).mean() > 0.1


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [*words, *map(" ".join, zip(words, words[1:]))]


TEXTS = [None, "", " .,- ", "One", "ONE one", "É à ß straße", "x" * 3000 + " y", "a-b c_d 5%", "word " * 400, *(
    " ".join(random.Random(i).choices(["alpha", "Beta", "gamma", "delta", "ε", "42", "zeta"], k=15 + i % 30)) for i in range(60))]


@pytest.mark.parametrize("texts", [TEXTS, TEXTS[3:4], TEXTS[1:2], []])
def test_ngram_crcs_from_prefixes(texts):
    counts, found = ngram_crcs(pa.array([t or "" for t in texts], pa.large_string()), Crcs())
    want = [(i, zlib.crc32(f.encode())) for i, t in enumerate(texts) for f in features(t)[1]]
    assert counts.tolist() == [features(t)[0] for t in texts]
    assert sorted((int(r), int(c)) for row, crc in found for r, c in zip(row, crc)) == sorted(want)


@pytest.mark.parametrize("target", [["alpha alpha 42 alpha", None], []])
def test_sample_ranks_by_likeness(spark, target):
    rows = [*enumerate(TEXTS), (20, TEXTS[20]), (None, TEXTS[21])]
    counts = [defaultdict(int), defaultdict(int)]
    for side, texts in enumerate(([t for _, t in rows], target)):
        for f in (f for t in texts for f in features(t)[1]):
            counts[side][zlib.crc32(f.encode()) % BUCKETS] += 1
    sums = [sum(c.values()) + BUCKETS for c in counts]

    def scored(i, text):
        n, found = features(text)
        gains = [math.floor(1000 * math.log((counts[1][b] + 1) * sums[0] / ((counts[0][b] + 1) * sums[1]))) for b in (zlib.crc32(f.encode()) % BUCKETS for f in found)]
        weight = sum(gains) // max(1, len(gains))
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        return i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))

    want = [scored(*r) for r in rows]
    eligible = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    got = resample(documents(spark, rows).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), per_cent=40).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    drawn = sorted((r.rank, *tuple(r)[:5]) for r in got if r.rank is not None)
    assert drawn == [(i + 1, *r) for i, r in enumerate(eligible[:40 * len(eligible) // 100])]


def test_sample_of_no_documents(spark):
    assert resample(documents(spark, []), spark.createDataFrame([], "text string")).count() == 0


def test_equal_texts_are_found_by_their_bytes(spark):
    long = "long text " * 9000
    texts = [None, "", "", " ", "a", "A", "a", "a ", "é", "é", long, long, long[:-1] + "x", "y" + long[1:], long[:5000] + "z" + long[5001:], "b" * 4096, "b" * 4096, "b" * 4095 + "c"]
    rows = [*enumerate(texts), (4, "a"), (None, "A"), (None, "only"), *((100 + i, "copy") for i in range(300))]
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    got = equal_texts(documents(spark, rows).repartition(5)).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    assert len(got) == len(rows)
    for r in got:
        members = groups[digest[r.text_sha256]]
        assert r.doc_id in members and r.group_size == len(members)
        assert r.keep_id == max((i for i in members if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
    assert sorted(digest[r.text_sha256] for r in got if r.kept) == sorted(groups)
    assert equal_texts(documents(spark, [])).count() == 0
