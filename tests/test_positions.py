from pyspark.sql import functions as F

from geofleet.operators import positions as P
from tests.helpers import message, record, records_df

# Messages below are made up for the tests; some are deliberately broken.
ODD_ROWS = [
    record(0, message("v1", 47.1, 8.5)),
    record(1, message(None, 47.2, 8.6, entity_id="e2")),
    record(2, message("", 0.0, 0.0, entity_id="e3", feed_time="")),
    record(3, message("v4", None, 8.6, feed_time="0")),
    record(4, "{bad"),
    record(5, None),
    record(6, '{"position": {"latitude": 47.3'),
    record(7, '{"position": {"latitude": NaN, "longitude": NaN}, "vehicle": {"id": "v7"}}'),
    record(8, "[]"),
    record(9, "{}"),
    record(10, message("v1", 47.1, 8.5, Vehicle={"id": "other"}, trip={"tripId": "t"})),
    record(10, message("v1", 47.1, 8.5, Vehicle={"id": "other"}, trip={"tripId": "t"})),
]


def test_parse_keeps_malformed_rows_visible(spark):
    rows = {r.offset: r for r in P.position_parse(records_df(spark, ODD_ROWS)).collect()}
    assert len(P.position_parse(records_df(spark, ODD_ROWS)).collect()) == len(ODD_ROWS)
    assert rows[4].corrupt_record == "{bad" and rows[4].entity_id is None
    assert rows[5].corrupt_record is None and rows[5].vehicle is None
    assert rows[6].corrupt_record.startswith('{"position"')
    assert rows[8].corrupt_record == "[]"
    assert rows[9].corrupt_record is None
    assert rows[7].position.latitude != rows[7].position.latitude
    assert rows[10].vehicle.id == "v1"


def test_located_filter_counts_zero_and_nan(spark):
    got = sorted(r.offset for r in P.located_filter(records_df(spark, ODD_ROWS)).collect())
    assert got == [0, 1, 2, 7, 10, 10]


def test_normalize_fallbacks(spark):
    rows = {r.offset: r for r in P.normalize_vehicles(records_df(spark, ODD_ROWS)).collect()}
    assert set(rows) == {0, 1, 2, 3, 7, 9, 10}
    assert rows[1].id == "e2" and rows[2].id == "e3"
    assert rows[2].timestamp.timestamp() == 130
    assert rows[3].timestamp.timestamp() == 0
    assert rows[0].timestamp.timestamp() == 100
    assert rows[9].id is None


def test_quarantine_split(spark):
    q, passing = P.quarantine_split(records_df(spark, ODD_ROWS))
    got = sorted((r.offset, r.reason) for r in q.collect())
    assert got == [(4, "malformed"), (5, "null_value"), (6, "malformed"), (8, "malformed")]
    assert passing.count() == len(ODD_ROWS) - 4
    assert set(passing.columns) == {"key", "value", "topic", "partition", "offset", "timestamp"}


def test_audits(spark):
    df = records_df(spark, ODD_ROWS)
    rep = P.id_fallback_report(df).first()
    assert (rep.records, rep.malformed, rep.missing_vehicle_id, rep.empty_vehicle_id) == (12, 4, 2, 1)
    assert rep.missing_feed_time == 3 and rep.unlocated == 2
    summary = P.topic_partition_summary(df).first()
    assert (summary.rows, summary.records, summary.repeated_rows) == (12, 11, 1)
    assert P.dedup_records(df).count() == 11
    late = P.late_positions(df, threshold_seconds=20).collect()
    assert sorted(r.offset for r in late) == [0, 1, 3, 10, 10]


def test_shared_vehicle_ids(spark):
    rows = [record(i, message("0", 1.0, 1.0, entity_id=f"e{i % 3}")) for i in range(9)]
    rows += [record(20, message("solo", 1.0, 1.0, entity_id="x"))]
    got = P.shared_vehicle_ids(records_df(spark, rows)).collect()
    assert [(r.vehicle_id, r.entities, r.reports) for r in got] == [("0", 3, 9)]


def test_parse_is_not_repeated_inside_filters(spark):
    # A filter on message fields must stay above the parse, not re-parse per reference.
    df = P.located_filter(records_df(spark, ODD_ROWS)).where(F.col("latitude") > 0)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # One read of the fields, and two checks that the text is one whole object.
    assert plan.count("from_json") == 3
