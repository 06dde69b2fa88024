import hashlib
import math
import random

import pytest

from filmtally.llm import clustering


def expected(vectors, k, rounds):
    """Clusters by comparing every vector with every centroid."""
    kept = {i: [math.floor(1024 * v) for v in x] for i, x in vectors.items()
            if x is not None and len(x) == 64 and all(v is not None and math.isfinite(v) for v in x)}
    hashed = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    centroids = [kept[i] for i in sorted(kept, key=hashed)[:k]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    nearest = lambda x: min((far(x, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[x for x in kept.values() if nearest(x)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(v) // len(v) for v in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(x) for i, x in kept.items()}
    inertia = [sum(d for d, c in found.values() if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, inertia[c], sum(inertia), digests[c]) for i, (d, c) in found.items()}


def test_clusters_equal_all_comparisons(spark):
    pick = random.Random(2)
    some = lambda: [pick.choice([-0.75, 0.1, 0.1004, 0.5]) for _ in range(64)]
    vectors = {i: some() for i in range(150)}
    vectors |= {200 + i: vectors[i] for i in range(30)}  # equal vectors tie, and may leave a centroid without any
    vectors |= {300: None, 301: [], 302: [0.5] * 63, 303: [None] + [0.5] * 63, 304: [math.nan] * 64, 305: [math.inf] * 64,
                306: [0.0] * 64, 307: [-0.0] * 64}
    rows = spark.createDataFrame([(i, x, -1) for i, x in vectors.items()], "vec_id long, embedding array<float>, cluster int")
    for k, rounds in ((8, 10), (40, 2)):
        got = {r.vec_id: tuple(r)[1:] for r in clustering.clustered(rows.repartition(3), k, rounds).collect()}
        exact = {r.vec_id: r.embedding for r in rows.collect()}  # components as single-precision numbers
        assert got == expected(exact, k, rounds)
    assert clustering.clustered(rows.limit(0)).count() == 0
    assert clustering.clustered(rows.where("vec_id in (5, 303)")).count() == 1


def test_too_large_components_are_named(spark):
    rows = spark.createDataFrame([(1, [2.0**20] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="components have to lie within"):
        clustering.clustered(rows).count()
