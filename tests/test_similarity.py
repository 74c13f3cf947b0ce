"""Nearest keyword profiles against a brute-force comparison of all pairs."""

from fractions import Fraction

import numpy as np

from kwtally.operators.similarity import entity_profile_clusters, nearby_points, profile_points, similar_entities

KEYWORDS = ["education", "politics", "sports", "agriculture"]


def _made_up_counts(spark, n, seed):
    # Made-up entities: small random counts, so many profiles repeat or are proportional.
    rng = np.random.default_rng(seed)
    vecs = rng.integers(0, 4, size=(n, 4)) * rng.integers(1, 3, size=(n, 1))
    vecs[rng.random(n) < 0.2] = [0, 0, 5, 0]  # a crowd sharing one profile
    rows = [
        (f"e{i:05d}", KEYWORDS[j], int(v))
        for i, vec in enumerate(vecs)
        for j, v in enumerate(vec)
        if v > 0
    ]
    return spark.createDataFrame(rows, "entity string, keyword string, cnt long"), vecs


def _brute_force(vecs, k=3):
    norms = np.linalg.norm(vecs, axis=1)
    keep = np.nonzero(norms > 0)[0]
    unit = vecs[keep] / norms[keep, None]
    sims = np.round(unit @ unit.T, 12)
    out = []
    for a, i in enumerate(keep):
        order = sorted((-sims[a, b], f"e{j:05d}") for b, j in enumerate(keep) if j != i)
        out += [(f"e{i:05d}", r + 1, name, round(-s, 9)) for r, (s, name) in enumerate(order[:k])]
    return sorted(out)


def test_crowded_profiles_are_not_all_compared(spark):
    def pairs(n):
        # Made-up profiles that all point nearly the same way.
        rng = np.random.default_rng(3)
        rows = [(f"e{i}", *map(float, v), list(map(float, v))) for i, v in enumerate(rng.integers(100_000, 100_400, (n, 4)))]
        vectors = spark.createDataFrame(rows, "entity string, k0 double, k1 double, k2 double, k3 double, dir array<double>")
        return nearby_points(profile_points(vectors, 4, 4).checkpoint(), 4, 4).count()

    few, many = pairs(4000), pairs(8000)
    assert few < 4000**2 / 10 and many < 3 * few


def test_exact_order_of_ties(spark):
    # Made-up profiles in whole numbers, compared as fractions.
    rng = np.random.default_rng(8)
    profiles = {f"e{i:03d}": [int(x) for x in v] for i, v in enumerate(rng.integers(0, 60, (150, 4))) if v.any()}
    profiles |= {f"t{i}": v for i, v in enumerate([[3, 5, 0, 0], [5, 3, 0, 0], [1, 1, 0, 0], [7, 7, 0, 0], [0, 0, 3, 5], [0, 0, 5, 3]])}
    rows = [(e, w, x) for e, v in profiles.items() for w, x in zip(KEYWORDS, v) if x]
    got = {(r.entity, r.rnk): r.other for r in similar_entities(spark.createDataFrame(rows, "entity string, keyword string, cnt long"), KEYWORDS).collect()}
    want = {}
    for e, v in profiles.items():
        cosine = {o: Fraction(sum(x * y for x, y in zip(v, w)) ** 2, sum(y * y for y in w)) for o, w in profiles.items() if o != e}
        for rank, other in enumerate(sorted(cosine, key=lambda o: (-cosine[o], o))[:3], 1):
            want[e, rank] = other
    assert got == want


def test_matches_all_pairs(spark):
    counts, vecs = _made_up_counts(spark, 3000, 11)
    got = sorted((a, r, b, round(s, 9)) for a, r, b, s in similar_entities(counts, KEYWORDS).collect())
    assert got == _brute_force(vecs)


def test_clusters_cover_every_entity(spark):
    counts, vecs = _made_up_counts(spark, 200, 5)
    out = entity_profile_clusters(counts, KEYWORDS).collect()
    assert len(out) == int((vecs.sum(axis=1) > 0).sum())
    assert {r["cluster"] for r in out} <= set(range(4))


def test_no_hits_give_no_clusters(spark):
    counts = spark.createDataFrame([], "entity string, keyword string, cnt long")
    assert entity_profile_clusters(counts, KEYWORDS).collect() == []
