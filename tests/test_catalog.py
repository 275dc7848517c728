import json
from datetime import datetime

from geofleet.sources import catalog as C

SQUARE = [[8.5, 47.3], [8.6, 47.3], [8.6, 47.4], [8.5, 47.4], [8.5, 47.3]]

# Catalog documents below are made up for the tests, some deliberately invalid.
DOCS = [
    ("good.json", json.dumps([{"id": "a", "name": " A ", "description": None, "coordinates": SQUARE},
                               {"id": "b", "name": "B", "coordinates": SQUARE[:3]}])),
    ("two_points.json", json.dumps([{"id": "a", "name": "A", "coordinates": SQUARE[:2] + [SQUARE[0]]}])),
    ("nameless.json", json.dumps([{"id": "a", "coordinates": SQUARE}])),
    ("empty.json", "[]"),
    ("object.json", json.dumps({"id": "x", "coordinates": SQUARE})),
    ("truncated.json", json.dumps([{"id": "a", "name": "A", "coordinates": SQUARE}])[:30]),
    ("nan.json", '[{"id": "a", "name": "A", "coordinates": [[NaN, 1], [2, 2], [3, 1]]}]'),
    ("text.json", json.dumps([json.dumps({"id": "a", "name": "A", "coordinates": SQUARE})])),
    ("nan_and_number.json", '[{"id": 7, "name": "A", "description": NaN, "coordinates": [[1, 1], [2, 2], [3, 1]]}]'),
    ("numeric_id.json", json.dumps([{"id": 7, "name": "Seven", "description": 3, "coordinates": SQUARE}])),
]


def _docs(spark):
    rows = [(p, datetime(2026, 3, 1), b) for p, b in DOCS]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, body string")


def test_scan_reads_arrays_only(spark):
    got = C.scan_documents(_docs(spark)).collect()
    assert {r.path for r in got} == {"good.json", "two_points.json", "nameless.json", "nan.json", "numeric_id.json", "text.json", "nan_and_number.json"}
    assert all((r.id, r.name, r.coordinates) == (None, None, None) for r in got if r.path == "text.json")
    assert [r.id for r in got if r.path == "nan_and_number.json"] == [None]
    nameless = [r for r in got if r.path == "nameless.json"][0]
    assert nameless.name is None and nameless.fence_ord == 0
    numeric = [r for r in got if r.path == "numeric_id.json"][0]
    assert numeric.id is None and numeric.description is None and numeric.name == "Seven"


def test_load_rejects_documents_whole(spark):
    fences, rejected = C.load_documents(_docs(spark))
    assert sorted((r.path, r.fence_ord, r.name) for r in fences.collect()) == [
        ("good.json", 0, " A "), ("good.json", 1, "B")
    ]
    reasons = {r.path: r.reason for r in rejected.collect()}
    assert set(reasons) == {"two_points.json", "nameless.json", "object.json", "truncated.json", "nan.json",
                            "numeric_id.json", "text.json", "nan_and_number.json"}
    assert all(reasons.values())


def test_diff_and_geojson(spark):
    current = spark.createDataFrame(
        [(0, "a", " A ", None, SQUARE[:4]), (1, "c", "C", "x", SQUARE), (2, "d", "D", None, SQUARE),
         (3, "d", "D2", None, SQUARE)],
        "file_pos int, id string, name string, description string, coordinates array<array<double>>",
    )
    docs = spark.createDataFrame(
        [("new.json", datetime(2026, 3, 1), json.dumps([
            {"id": "a", "name": " A ", "coordinates": SQUARE},
            {"id": "c", "name": "C2", "description": "x", "coordinates": SQUARE},
            {"id": "e", "name": "E", "coordinates": SQUARE},
            {"id": "d", "name": "D", "coordinates": SQUARE}]))],
        "path string, modified_at timestamp, body string",
    )
    status = {r.id: r.status for r in C.diff_catalogs(current, docs).collect()}
    assert status == {"a": "same", "c": "changed", "e": "added", "d": "ambiguous"}
    geo = {r.fence_ord: json.loads(r.geometry) for r in C.geojson_layer(current).collect()}
    assert geo[0] == {"type": "Polygon", "coordinates": [SQUARE]}
