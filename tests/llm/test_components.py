import numpy as np

from geofleet.llm import components


def test_components_against_union_find(spark, scratch, monkeypatch):
    monkeypatch.setattr(components, "EDGES", 1)  # every batch by itself
    draw = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in draw.integers(0, 900, (700, 2))] + [(i, i + 1) for i in range(1000, 1100)] + [(5, 5)]
    root = list(range(1101))
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    edges = spark.createDataFrame(pairs, "a long, b long").repartition(7)
    out = components.connected_components(edges, scratch).collect()
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert len(out) == len(linked) and {r.node: r.root for r in out} == {x: root[x] for x in linked}
    assert components.connected_components(edges.limit(0), f"{scratch}/none").count() == 0
