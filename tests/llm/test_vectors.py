"""Vector operators against brute-force versions on small rows that the tests build."""

from __future__ import annotations

from fractions import Fraction
from hashlib import sha256
from math import floor

import numpy as np
import pytest

from loglens.llm import centroids, vectors

SCHEMA = "vec_id long, embedding array<float>, kept string, cluster string, row string, ball string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash", "clash", "clash") for i, v in rows], SCHEMA)


def near(rng, vector, cosine):
    """A unit vector at a given cosine to a unit vector."""
    noise = rng.normal(size=len(vector))
    noise -= (noise @ vector) * vector
    return cosine * vector + (1 - cosine**2) ** 0.5 * noise / np.linalg.norm(noise)


def invented(rng, single, groups):
    """Unit vectors of 64 components: single ones, and groups of (size, cosine to a common centre)."""
    made = [v / np.linalg.norm(v) for v in rng.normal(size=(single + len(groups), 64))]
    for centre, (size, cosine) in zip(made[single:], groups, strict=True):
        made += [near(rng, centre, cosine) for _ in range(size)]
    return [v.astype(np.float32).tolist() for v in made]


def links_by_brute_force(rows):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    met = {(a, b) for a in range(len(usable)) for b in range(a) if len(usable[a][1]) == len(usable[b][1]) and usable[a][1] @ usable[b][1] / np.sqrt((usable[a][1] @ usable[a][1]) * (usable[b][1] @ usable[b][1])) >= 0.95}
    return usable, met


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    made = invented(rng, 60, [(30, 0.995), (12, 0.99), (5, 0.975)])
    odd = [None, [], [0.0] * 64, [None] + made[0][1:], [float("nan")] + made[0][1:], [float("inf")] * 64, made[0][:32], made[0][:32], [1e30 * x for x in made[0]], [1.0], [2.0]]
    rows = [(7 * i % 1009, v) for i, v in enumerate(made + odd, 1)] + [(None, made[0]), (5000, made[1]), (5000, made[2])]
    usable, met = links_by_brute_force(rows)
    component = [i for i, _ in usable]
    for _ in usable:
        for a, b in met:
            component[a] = component[b] = min(component[a], component[b])
    counts = [sum(k in pair for pair in met) for k in range(len(usable))]
    expected = [(i, n, low, low == i) for (i, _), n, low in zip(usable, counts, component, strict=True)]
    ignored = [(i, 0, i, True) for i, v in rows if i not in dict(usable)]
    found = [tuple(r) for r in vectors.near_vectors(table(spark, rows)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=key) == sorted(expected + ignored, key=key)
    assert max(counts) >= 29


def test_most_links_are_found_without_comparing_all(spark):
    rng = np.random.default_rng(6)
    made = invented(rng, 2500, [(3, 0.98)] * 150)
    rows = list(enumerate(made))
    unit = np.array(made, np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    there = int((unit @ unit.T >= 0.95).sum()) - len(made)
    found = vectors.near_vectors(table(spark, rows)).agg({"n_links": "sum"}).first()[0]
    assert 0.9 * there <= found <= there


def test_near_vectors_of_an_empty_table(spark):
    assert vectors.near_vectors(table(spark, [])).collect() == []


def clusters_by_brute_force(rows):
    points = [(i, [floor(Fraction(x) * 1024) for x in v]) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all() and max(map(abs, v)) < 131072]
    order = sorted((sha256(f"3:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)
    places = [p for _, p in order[:8]]
    squared = lambda p, q: sum((x - y) ** 2 for x, y in zip(p, q, strict=True))
    for last in [False] * 10 + [True]:
        at = [min((squared(p, c), k) for k, c in enumerate(places)) for _, p in points]
        for k in range(len(places)) if not last else ():
            members = [p for (_, p), (_, cluster) in zip(points, at, strict=True) if cluster == k]
            if members:
                places[k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in places]
    total = lambda k: sum(d for d, cluster in at if k in (cluster, None))
    return [(i, k, d, total(k), total(None), digests[k]) for (i, _), (d, k) in zip(points, at, strict=True)]


@pytest.mark.parametrize("single,groups", [(40, [(20, 0.9), (15, 0.7), (2, 1.0)]), (3, []), (0, [])])
def test_clusters(spark, single, groups):
    rng = np.random.default_rng(7)
    made = invented(rng, single, groups)
    odd = [None, [], [1.0] * 63, [None] * 64, [float("nan")] * 64, [float("-inf")] * 64, [1e6] * 64] + ([[1000.0] * 64, [-0.3] * 64, made[0]] if made else [])
    rows = [(11 * i % 997, v) for i, v in enumerate(made + odd)] + ([(None, made[1]), (11, made[2])] if made else [])
    found = [tuple(r) for r in centroids.clusters(table(spark, rows)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=key) == sorted(clusters_by_brute_force(rows), key=key)


def test_bounds_rule_out_only_centroids_that_are_farther():
    rng = np.random.default_rng(8)
    points, places, pivots = (rng.integers(-300, 300, size=(n, 64)) for n in (400, 8, 8))
    places[5] = places[2]
    found = centroids.assignment(points, centroids._distances(points, pivots), centroids.Centroids(places, pivots))
    exact = ((points[:, None] - places[None]) ** 2).sum(axis=2)
    assert (found[0] == exact.argmin(axis=1)).all() and (found[1] == exact.min(axis=1)).all()
