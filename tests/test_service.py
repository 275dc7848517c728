import json
import os

import pytest
from pyspark.sql import functions as F

from geofleet import cli
from geofleet.sources import topic_folder
from geofleet.streaming import service
from tests.helpers import inside, message, record, records_df

SQUARE = [[8.5, 47.3], [8.6, 47.3], [8.6, 47.4], [8.5, 47.4]]
PLACES = [(8.55, 47.35), (8.5, 47.35), (9.0, 47.0), (8.51, 47.39), (None, 47.0)]


def _land(spark, folder, first, count):
    rows = [record(i, message(f"v{i % 3}", lat=PLACES[i % 5][1], lon=PLACES[i % 5][0])) for i in range(first, first + count)]
    records_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_service_resumes_without_loss(spark, scratch):
    source, sink, catalog = f"{scratch}/positions", f"{scratch}/results", f"{scratch}/fences.json"
    with open(catalog, "w", encoding="utf-8") as file:
        json.dump([{"id": "a", "name": "A", "coordinates": SQUARE}], file)
    command = ["--source", source, "--sink", sink, "--catalog", catalog, "--checkpoint", f"{scratch}/checkpoint", "--until-done"]
    for first, count in ((0, 20), (20, 13), (33, 0), (33, 7)):
        if count:
            _land(spark, source, first, count)
        service.serve(spark, command).awaitTermination()
    got = topic_folder.read_folder(spark, sink).orderBy("offset").collect()
    assert [r.offset for r in got] == list(range(40)) and {r.topic for r in got} == {"results"}
    for i, row in enumerate(got):
        lon, lat = PLACES[i % 5]
        assert row.key.decode() == f"v{i % 3}"
        assert [e["is_inside"] for e in json.loads(row.value)] == ([] if lon is None else [inside(lon, lat, SQUARE)])


def test_a_repeated_batch_is_kept_once(spark, scratch):
    folder = f"{scratch}/topic"
    rows = spark.createDataFrame([(None, f"{i}", record(i, "")[5]) for i in range(9)], "key string, value string, timestamp timestamp").repartition(3)
    for batch in (0, 0, 1, 1):
        topic_folder.append_batch(rows, folder, batch, order=("value",))
    topic_folder.append_batch(rows.limit(0), folder, 2)
    topic_folder.append_batch(rows, folder, 3, order=("value",))
    got = topic_folder.read_folder(spark, folder).orderBy("offset").collect()
    assert [(r.offset, r.value.decode()) for r in got] == [(i, str(i % 9)) for i in range(27)]


def test_finished_records_are_made_once_and_keep_the_order(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def finished(value):
        made.add(1)
        return f"record {value}"

    rows = spark.createDataFrame([(None, f"{i:02d}", record(i, "")[5]) for i in range(40)], "key string, value string, timestamp timestamp").repartition(5)
    for batch in range(2):
        topic_folder.append_batch(
            rows, f"{scratch}/topic", batch, order=("value",),
            finish=lambda placed: placed.select("key", finished("value").alias("value"), "offset", "timestamp"),
        )
    got = topic_folder.read_folder(spark, f"{scratch}/topic").orderBy("offset").collect()
    assert [(r.offset, r.value.decode()) for r in got] == [(i, f"record {i % 40:02d}") for i in range(80)]
    assert made.value == 80


def test_command_needs_all_places(capsys):
    with pytest.raises(SystemExit):
        cli.main(["serve", "--source", os.devnull])
    assert "--sink" in capsys.readouterr().err
