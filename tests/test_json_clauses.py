"""Strict decoding of messages, on values made up for the tests."""

import pytest
from pyspark.sql import functions as F

from marquee.functions.json import is_json_object, json_list_field, valid_json
from marquee.streaming import jobs
from marquee.streaming.decode import decoded_messages, records, undecodable

LOG = "key binary, value string, topic string, partition int, offset long, timestamp timestamp"


@pytest.fixture(scope="module")
def log(spark):
    values = [
        '{"id": 1, "title": "a", "popularity": 2, "vote_count": 5, "genre_ids": [1]}',
        '{"id": 2, "title": 7, "popularity": "NaN", "vote_count": "5"}',
        "{'id': 3}",
        '{"id": 4} trailing',
        '[{"id": 5}]',
        '{"id": 6',
        "{}",
        "",
        None,
        '{"id": 7, "vote_count": 5} {"id": 8, "vote_count": 5}',
        '{"id": 7, "vote_count": 5}, {"id": 8, "vote_count": 5}',
        '{"id": 7, "vote_count": 5}], [{"id": 8, "vote_count": 5}',
        '{"id": 9, "id": 10, "title": "b", "vote_count": 5}',
        "null",
    ]
    rows = [(b"k", v, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG.rsplit(",", 1)[0]).select(
        "*", F.lit("2026-01-01").cast("timestamp").alias("timestamp")).withColumn("value", F.col("value").cast("binary"))


def test_only_whole_objects_are_decoded(log):
    decoded = decoded_messages(log)
    kept = {r["offset"]: (r["id"], r["title"], r["popularity"]) for r in records(decoded).collect()}
    assert kept == {0: (1, "a", 2.0), 1: (2, None, None), 6: (None, None, None), 12: (10, "b", None)}
    assert sorted(r["offset"] for r in undecodable(decoded).collect()) == [2, 3, 4, 5, 7, 8, 9, 10, 11, 13]


def test_each_message_is_parsed_once(log):
    genres = log.sparkSession.createDataFrame([(1, "Drama")], "id int, name string")
    for frame in (jobs.latest_movie_state(log), jobs.vote_totals(log), jobs.vote_totals_by_movie(log), jobs.vote_count_growth(log),
                  jobs.genre_popularity_by_week(log, genres)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
    assert {r["movie_id"] for r in jobs.latest_movie_state(log).collect()} == {1, 2, 10}
    assert [r["total_vote_count"] for r in jobs.vote_totals(log).collect()] == [10.0]


def test_lists_are_parsed_outside_of_lambdas(spark):
    bodies = ['{"results": ["s", "a\\\\", {"s": "}", "t": "\\u00e9\\""}, [1, "x"], 12.0, true, ":"]}', '{"results": []}', '{"results": [1]} x',
              '{"results": {"a": 1}}', '{"x": [1]}']
    frame = spark.createDataFrame([(b,) for b in bodies], "b string").select(json_list_field(F.col("b"), "results").alias("items"))
    found = [r["items"] for r in frame.collect()]
    assert found == [['"s"', '"a\\\\"', '{"s":"}","t":"é\\""}', '[1,"x"]', "12.0", "true", '":"'], [], None, None, None]
    for call in frame._jdf.queryExecution().optimizedPlan().toString().split("lambdafunction(")[1:]:
        assert "from_json" not in call.split("lambda ")[0]


def test_values(spark):
    cases = {"1": True, '"a"': True, "null": True, "[1, 2]": True, "1, 2": False, '{"a": 1} x': False, '{"a": 1, "a": 2}': True, "": False, "[1": False}
    frame = spark.createDataFrame([(c,) for c in cases], "t string")
    assert {r[0]: r[1] for r in frame.select("t", valid_json(F.col("t"))).collect()} == cases


def test_objects(spark):
    cases = {'{"a": 1}': True, " {} ": True, '{"a": 1} x': False, "{'a': 1}": False, '{"a": 1, "a": 2}': True, "[1]": False, "7": False, "": False, '{"a"': False}
    frame = spark.createDataFrame([(c,) for c in cases], "t string")
    assert {r[0]: r[1] for r in frame.select("t", is_json_object(F.col("t"))).collect()} == cases
