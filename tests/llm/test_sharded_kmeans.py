import hashlib
import math
import random

from geofleet.llm import sharded_kmeans

SCHEMA = "cluster string, vec_id bigint, embedding array<float>, label int"


def plain(rows, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 20 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        near = [nearest(v)[1] for _, v in kept]
        members = [[v for (_, v), n in zip(kept, near) if n == c] for c in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    total = sum(d for _, d, _ in found)
    return sorted((i, n, d, sum(e for _, e, m in found if m == n), total, digest[n]) for i, d, n in found)


def vectors(count):
    draw = random.Random(4)
    near = [[draw.randrange(-3, 4) / 4 for _ in range(20)] for _ in range(6)]
    rows = [(i, [x + draw.randrange(-40, 40) / 256 for x in near[i % 6]]) for i in range(count)]
    odd = [None, [], [0.0] * 19, [None, *[1.0] * 19], [float("nan")] * 20, [float("inf")] * 20, [0.0] * 20, *[rows[0][1]] * 9]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def test_clusters_equal_plain_rounds(spark):
    rows = vectors(300)
    table = spark.createDataFrame([("own", i, v, 1) for i, v in rows], SCHEMA).repartition(5)
    out = sharded_kmeans.cluster_vectors(spark, table, size=20, k=5, rounds=4)
    assert sorted(map(tuple, out.collect())) == plain(rows, 5, 4)


def test_few_vectors_and_missing_ids(spark):
    table = spark.createDataFrame([("own", None, [1e30] * 20, 1), ("own", 5, [0.5] * 20, 1), ("own", 5, [0.5] * 20, 1)], SCHEMA)
    out = sharded_kmeans.cluster_vectors(spark, table, size=20, k=8, rounds=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in out) == [(0, 0), (5, 0), (5, 0)]
    assert sharded_kmeans.cluster_vectors(spark, table.limit(0), size=20).count() == 0
