"""Strict reading of message text; the broken values are made up for the test."""

import pytest
from pyspark.sql import functions as F

from geofleet import schemas
from geofleet.functions import messages as M
from geofleet.operators import positions as P

OBJECTS = [
    '{"entity_id":"a"}', " \n{}", '{"entity_id":"a","position":{"latitude":NaN}}', '{"entity_id":"a","position":{"latitude":"1.0"}}',
    '{"entity_id":"a","processing_timestamp":"1"}', '{"entity_id":"a","processing_timestamp":1.5}', '{"entity_id":"a","position":"x"}',
]
BROKEN = [
    None, "", " ", "[1]", "5", "null", '{"entity_id":"a"} junk', '{"entity_id":"a"}{"entity_id":"b"}', '{"entity_id":"a"},{"entity_id":"b"}',
    "{'entity_id':'a'}", '{"entity_id":"a"', '{"entity_id":"a"}],[{"entity_id":"b"}', b'{"entity_id":"\xff"}',
]


def _records(spark, values):
    rows = [(0, i, v if isinstance(v, bytes) or v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_only_whole_objects_are_messages(spark):
    out = P.parse_positions(_records(spark, OBJECTS + BROKEN)).orderBy("offset").collect()
    assert [r.is_object for r in out] == [True] * len(OBJECTS) + [False] * len(BROKEN)
    assert all(r.corrupt_record is None for r in out[: len(OBJECTS)])
    assert [r.entity_id for r in out] == ["a", None, *["a"] * 5, *[None] * len(BROKEN)]


@pytest.mark.parametrize(
    "text,ids",
    [
        ('[{"id":"a"},5,{"id":"b"}]', ["a", None, "b"]), ("[1,2]", [None, None]), ("[]", []), ('[{"id":"a"}] junk', None),
        ('{"id":"a"}', None), ('[{"id":"a"}', None), ("['a']", None), (None, None), ('[{"id":"a"}][]', None),
        (r'["{\"id\":\"a\"}", {"id":"b"}]', [None, "b"]),
    ],
)
def test_arrays_keep_every_element(spark, text, ids):
    parsed = M.parse_json_array(F.col("t"), schemas.RING.__class__(schemas.GEOFENCE))
    row = spark.createDataFrame([(text,)], "t string").select(parsed.alias("p")).first()
    assert (row.p if row.p is None else [e and e.id for e in row.p]) == ids


def test_times_out_of_range_fall_back(spark):
    message = '{{"entity_id":"a","timestamp":"{}","processing_timestamp":{}}}'
    values = [message.format(t, p) for t, p in ((1772409600000000, 60), (1772409600000, 60), (0, 60), (-1, 60), ("x", 60), ("x", 10**17))]
    out = P.normalize_vehicles(_records(spark, values)).orderBy("offset").select(F.unix_seconds("timestamp").alias("s")).collect()
    assert [r.s for r in out] == [60, 60, 0, -1, 60, None]
