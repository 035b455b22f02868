"""Jobs over the history of the message log, against plain Python, for any split into micro-batches."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.schemas import MOVIE_RECORD_SCHEMA
from marquee.sources import tables
from marquee.sources.messages import Topic
from marquee.streaming import history
from tests.conftest import data_root, rows_of

SCALES = ["sf0.01", "odd"]


def source(scale):
    return os.path.join(data_root(), scale)


def refuse(text):
    raise ValueError(text)


def decoded(scale):
    """(timestamp, partition, offset, topic, record) of every message that is a JSON object."""
    found = []
    for row in pq.read_table(os.path.join(source(scale), "movie_messages.parquet")).to_pylist():
        try:
            record = json.loads((row["value"] or b"").decode(), parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(record, dict):
            time = row["timestamp"]
            time = time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time
            found.append((time, row["partition"], row["offset"], row["topic"], record))
    return found


def whole(value):
    return type(value) is int and -(2**31) <= value < 2**31


def expected_periods(messages):
    seen = defaultdict(dict)
    for *order, record in sorted(messages, key=lambda m: m[:4]):
        if whole(record.get("id")) and type(record.get("vote_average")) in (int, float):
            seen[record["id"]][order[0]] = float(record["vote_average"])
    rows = []
    for movie, ratings in seen.items():
        starts = []
        for time, rating in sorted(ratings.items()):
            if not starts or starts[-1][1] != rating:
                starts.append((time, rating))
        rows += [(movie, r, a, b) for (a, r), b in zip(starts, [t for t, _ in starts[1:]] + [None])]
    return rows


def expected_trends(messages):
    last = defaultdict(dict)
    for time, *_, record in sorted(messages, key=lambda m: m[:4]):
        if whole(record.get("id")) and whole(record.get("vote_count")):
            monday = time.date() - dt.timedelta(days=time.weekday())
            title = record.get("title")
            last[record["id"]][monday] = (record["vote_count"], title if isinstance(title, str) else None)
    gains = defaultdict(list)
    for movie, weeks in last.items():
        ordered = sorted(weeks)
        for before, week in zip(ordered, ordered[1:]):
            gained = weeks[week][0] - weeks[before][0]
            if gained > 0:
                gains[week].append((-gained, movie, weeks[week]))
    return [(w, k + 1, m, t, c, -g) for w, found in gains.items() for k, (g, m, (c, t)) in enumerate(sorted(found, key=lambda x: x[:2])[:20])]


def expected_types(messages):
    names = {bool: "boolean", str: "string", list: "array", dict: "object", type(None): "null", int: "integer", float: "decimal"}
    own = {"boolean": ["boolean"], "string": ["string"], "array<int>": ["array"], "int": ["integer"], "double": ["integer", "decimal"]}
    own = {f.name: [*own[f.dataType.simpleString()], "null"] for f in MOVIE_RECORD_SCHEMA.fields}
    times = defaultdict(list)
    for time, *_, record in messages:
        for field, value in record.items():
            times[field, names[type(value)]].append(time)
    return [(f, t, len(x), min(x), max(x), t in own.get(f, [])) for (f, t), x in times.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_history_jobs_equal_plain_python(spark, scale):
    messages = decoded(scale)
    for job, expected in ((jobs.movie_rating_history, expected_periods), (jobs.trending_movies_by_week, expected_trends),
                          (jobs.message_schema_drift, expected_types)):
        assert rows_of(job(spark, source(scale)).collect()) == rows_of(expected(messages)), job.__name__


def test_micro_batches_do_not_matter(spark, tmp_path):
    log = tables.load(spark, source("odd"), tables.MOVIE_MESSAGES)
    log.orderBy(F.xxhash64("partition", "offset")).repartition(4).write.parquet(str(tmp_path / "topic"))
    topic = Topic("t", path=str(tmp_path / "topic"), files_per_batch=1)
    for job in (jobs.movie_rating_history, jobs.trending_movies_by_week, jobs.message_schema_drift):
        split = job(spark, source("odd"), topic=topic, location=str(tmp_path / job.__name__))
        assert rows_of(split.collect()) == rows_of(job(spark, source("odd")).collect())


def test_late_messages_split_written_periods(spark, tmp_path):
    # Ratings made up for the test; the second send is older than what is written by then.
    topic = Topic("t", path=str(tmp_path / "topic"))
    schema = "value string, topic string, partition int, offset long, timestamp string"

    def send(offset, *rows):
        values = [(json.dumps({"id": 1, "vote_average": r, "vote_count": v}), "t", 0, offset + i, t) for i, (t, r, v) in enumerate(rows)]
        frame = spark.createDataFrame(values, schema).withColumn("timestamp", F.to_timestamp("timestamp"))
        frame.withColumn("value", F.col("value").cast("binary")).write.mode("append").parquet(topic.path)

    def periods():
        found = jobs.movie_rating_history(spark, source("odd"), topic=topic, location=str(tmp_path / "ratings")).collect()
        return sorted((r["valid_from"].day, r["vote_average"], r["valid_to"] and r["valid_to"].day) for r in found)

    def gains():
        found = jobs.trending_movies_by_week(spark, source("odd"), topic=topic, location=str(tmp_path / "weeks")).collect()
        return sorted((r["week_start"].day, r["votes_gained"]) for r in found)

    send(0, ("2026-01-05", 7.0, 10), ("2026-01-13", 7.0, 30), ("2026-01-20", 8.0, 60))
    assert periods() == [(5, 7.0, 20), (20, 8.0, None)]
    assert gains() == [(12, 20), (19, 30)]
    send(9, ("2026-01-10", 6.0, 15), ("2026-01-14", 7.0, 35))
    assert periods() == [(5, 7.0, 10), (10, 6.0, 13), (13, 7.0, 20), (20, 8.0, None)]
    assert gains() == [(12, 20), (19, 25)]


def test_neighbours_across_days(spark):
    rows = [("a", f"2026-01-0{d} 0{h}:00:00", 10 * d + h) for d in (1, 2, 5) for h in (1, 2, 3)] + [("b", "2026-01-03 00:00:00", 7)]
    frame = spark.createDataFrame(rows, "k string, at string, v int").withColumn("at", F.to_timestamp("at"))
    before = history.with_neighbour(frame, "k", "at", "v", "before").collect()
    after = history.with_neighbour(frame, "k", "at", "v", "after", later=True).collect()
    values = [11, 12, 13, 21, 22, 23, 51, 52, 53]
    assert {r["v"]: r["before"] for r in before} == dict(zip(values, [None, *values])) | {7: None}
    assert {r["v"]: r["after"] for r in after} == dict(zip(values, [*values[1:], None])) | {7: None}
