"""Jobs checked by laws, round trips and brute-force versions over the landed tables."""

import json
import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.plans import enrichment, jobs, reports
from marquee.sources import tables
from marquee.sources.messages import Topic
from marquee.streaming import jobs as stream_jobs
from marquee.streaming.sinks import ChangeLog
from tests.conftest import data_root, rows_of

SCALES = ["sf0.01", "odd"]


def source(scale):
    return os.path.join(data_root(), scale)


def arrow_rows(scale, table):
    return pq.read_table(os.path.join(source(scale), f"{table}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_and_clean_account_for_every_row(spark, scale):
    total = tables.load(spark, source(scale), tables.CATALOG_ROWS).count()
    rejects = jobs.catalog_rejects(spark, source(scale))
    assert jobs.clean_movies(spark, source(scale)).count() + rejects.count() == total
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {"bad_id", "bad_duration"}


def test_publish_reports_writes_every_table(spark):
    result = {r.table_name: r.row_count for r in jobs.publish_reports(spark, source("odd")).collect()}
    clean = jobs.clean_movies(spark, source("odd"))
    expected = {name: fn(clean).count() for name, fn in reports.REPORTS.items()}
    assert result == expected


def test_enrich_movies_counts(spark):
    result = {r.table_name: r.row_count for r in jobs.enrich_movies(spark, source("sf0.01")).collect()}
    assert result == {
        "movies_and_genres": jobs.movies_and_genres(spark, source("sf0.01")).count(),
        "cast": jobs.movie_cast(spark, source("sf0.01")).count(),
    }


def expected_page_messages(scale):
    seen, out = set(), []
    for row in arrow_rows(scale, "movie_pages"):
        if row["endpoint"] != "movie/now_playing" or row["status"] != 200 or row["fetch_id"] in seen:
            continue
        seen.add(row["fetch_id"])
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("results"), list):
            continue
        key = body.get("id")
        key = "" if key is None else (key if isinstance(key, str) else json.dumps(key))
        for i, item in enumerate(body["results"]):
            out.append((row["fetch_id"], i, key, {} if item is None else item))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_page_messages_match_bodies(spark, scale):
    got = jobs.publish_page_messages(spark, source(scale)).collect()
    actual = sorted((r.fetch_id, r.position, bytes(r.key).decode(), json.loads(bytes(r.value))) for r in got)
    expected = sorted(expected_page_messages(scale), key=lambda t: (t[0], t[1]))
    assert [(a[0], a[1], a[2]) for a in actual] == [(e[0], e[1], e[2]) for e in expected]
    assert all(a[3] == e[3] for a, e in zip(actual, expected))


def counted_vote(item):
    if not isinstance(item, dict):
        return None
    v = item.get("vote_count")
    if isinstance(v, bool) or not isinstance(v, int) or not (-(2**31) <= v < 2**31) or v >= 1000:
        return None
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_page_vote_totals_brute_force(spark, scale):
    totals = {}
    for _, _, key, item in expected_page_messages(scale):
        v = counted_vote(item)
        if v is not None:
            totals[key] = totals.get(key, 0.0) + v
    got = {r.key: r.total_vote_count for r in jobs.page_vote_totals(spark, source(scale)).collect()}
    assert got == totals


def test_totals_survive_restarts(spark):
    run = tempfile.mkdtemp(prefix="marquee-restart-")
    log = tables.load(spark, source("sf0.01"), tables.MOVIE_MESSAGES)
    log.repartitionByRange(5, "partition", "offset").write.parquet(os.path.join(run, "topic"))
    topic = Topic("movie-feed", path=os.path.join(run, "topic"), files_per_batch=1)
    restarted = jobs.movies_total_ratings_with_restarts(spark, topic, run, stop_after_batches=(1, 1, 2))
    straight = jobs.movies_total_ratings(spark, source("sf0.01"))
    assert rows_of(restarted.collect()) == rows_of(straight.collect())


def test_stream_counts_each_batch_again(spark):
    # Made-up messages for the test: the same 10-vote record arrives in two batches.
    run = tempfile.mkdtemp(prefix="marquee-stream-")
    topic_path = os.path.join(run, "topic")
    batch = [(b"k", b'{"vote_count":10}'), (b"k", b'{"vote_count":999}'), (b"k", b'{"vote_count":1000}'),
             (b"k", None), (b"k", b'{"vote_count":5'), (b"k", b"{}"), (b"k", b'{"vote_count":"12"}'),
             (None, b'{"vote_count":12.0}'), (None, b'{"vote_count":3}')]
    schema = "key binary, value binary"
    sink = ChangeLog(os.path.join(run, "serving"), "key")
    checkpoint = os.path.join(run, "checkpoint")
    topic = Topic("t", path=topic_path)
    spark.createDataFrame(batch, schema).write.mode("append").parquet(topic_path)
    first = rows_of(stream_jobs.run_merge_job(spark, topic, stream_jobs.vote_totals, sink, checkpoint).collect())
    assert first == rows_of([("k", 1009.0), (None, 3.0)])
    spark.createDataFrame(batch[:1], schema).write.mode("append").parquet(topic_path)
    second = rows_of(stream_jobs.run_merge_job(spark, topic, stream_jobs.vote_totals, sink, checkpoint).collect())
    assert second == rows_of([("k", 1019.0), (None, 3.0)])


def test_sink_errors_fail_the_stream(spark):
    class FailingSink:
        def replace(self, df, batch_id):
            raise RuntimeError("serving table unavailable")

    run = tempfile.mkdtemp(prefix="marquee-fail-")
    with pytest.raises(Exception):
        stream_jobs.run_snapshot_job(spark, jobs.message_log(spark, source("odd")), stream_jobs.vote_totals, FailingSink(),
                                     os.path.join(run, "checkpoint"))


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_movies_within_tolerance(spark, scale):
    exact = {}
    for row in arrow_rows(scale, "movie_messages"):
        try:
            rec = json.loads(row["value"]) if row["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        mid = rec.get("id")
        if isinstance(mid, bool) or not isinstance(mid, int) or not (-(2**31) <= mid < 2**31):
            continue
        key = None if row["key"] is None else row["key"].decode("utf-8", "replace")
        n, ids = exact.get(key, (0, set()))
        ids.add(mid)
        exact[key] = (n + 1, ids)
    got = {r.key: (r.messages, r.distinct_movies) for r in jobs.approx_distinct_movies_by_key(spark, source(scale)).collect()}
    assert set(got) == set(exact)
    for key, (messages, estimate) in got.items():
        n, ids = exact[key]
        assert messages == n
        assert estimate <= messages
        assert abs(estimate - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("scale", SCALES)
def test_gross_quantiles_within_rank_tolerance(spark, scale):
    clean = jobs.clean_movies(spark, source(scale))
    values = {}
    for r in reports.genre_rows(clean).where("gross_income is not null and gross_income != 0").collect():
        values.setdefault(r.genre, []).append(r.gross_income)
    got = {r.genre: r for r in jobs.approx_gross_quantiles_by_genre(spark, source(scale)).collect()}
    assert set(got) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[genre]
        assert row.n == n
        for p, q in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_catalog_genre_join_matches_names(spark):
    result = jobs.catalog_genre_join_draft(spark, source("sf0.01"))
    clean = jobs.cleaned_catalog(spark, source("sf0.01"), list_style="trim")
    assert result.count() == clean.select(F.explode("genre")).count()
    names = {r.name: r.id for r in jobs.genre_dimension(spark, source("sf0.01")).collect()}
    norm = {n.lower().replace(" ", "").replace("-", ""): i for n, i in names.items()}
    for r in result.select("genre", "genre_id").distinct().collect():
        assert r.genre_id == norm.get(r.genre.lower().replace(" ", "").replace("-", ""))


def test_genre_dimension_keeps_first_of_repeated_ids(spark):
    # Made-up genre list responses for the test.
    rows = [
        (1, "en-US", "2026-01-01 00:00:00", 200, '{"genres":[{"id":1,"name":"A"},{"id":1,"name":"B"},{"id":"2","name":"C"},{"id":3,"name":null},5]}'),
        (2, "en-US", "2026-01-01 00:00:00", 200, '{"genres":[{"id":9,"name":"older tie"}]}'),
        (3, "en-US", "2026-02-01 00:00:00", 503, "<html>unavailable</html>"),
        (4, "de-DE", "2026-03-01 00:00:00", 200, '{"genres":[{"id":1,"name":"Deutsch"}]}'),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, language string, fetched_at string, status int, body string")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = sorted(tuple(r) for r in enrichment.genre_dimension(df).collect())
    assert got == [(9, "older tie")]
    got = sorted((tuple(r) for r in enrichment.genre_dimension(df.where("fetch_id != 2")).collect()), key=repr)
    assert got == sorted([(1, "A"), (3, None)], key=repr)


def test_landing_accounts_for_every_message_across_restarts(spark):
    from marquee.streaming.decode import decoded_messages, records
    from marquee.streaming.sinks import BatchAppendTable

    run = tempfile.mkdtemp(prefix="marquee-land-")
    log = tables.load(spark, source("odd"), tables.MOVIE_MESSAGES)
    log.repartitionByRange(5, "partition", "offset").write.parquet(os.path.join(run, "topic"))
    topic = Topic("t", path=os.path.join(run, "topic"), files_per_batch=1)
    records_table = BatchAppendTable(os.path.join(run, "records"))
    quarantine = BatchAppendTable(os.path.join(run, "quarantine"))
    checkpoint = os.path.join(run, "checkpoint")

    def start():
        return stream_jobs.land_messages(spark, topic, records_table, quarantine, checkpoint)

    stream_jobs.run_with_restarts(start, stop_after_batches=(1, 2))
    landed = records_table.read(spark)
    held = quarantine.read(spark)
    total = log.count()
    assert landed.count() + held.count() == total
    assert landed.select("topic", "partition", "offset").distinct().count() == landed.count()
    expected = records(decoded_messages(log))
    assert rows_of(landed.collect()) == rows_of(expected.collect())
    assert held.where("raw_value is not null").count() == held.count() - log.where("value is null").count()


def test_distinct_estimate_holds_at_large_cardinality(spark):
    # Made-up messages for the test: 300k messages over 150k movie ids under one hot key,
    # plus a small key; the sketch leaves its exact mode for the hot key.
    ids = spark.range(0, 300_000, numPartitions=8)
    messages = ids.select(
        F.when(F.col("id") % 1000 == 0, F.lit("small")).otherwise(F.lit("")).cast("binary").alias("key"),
        F.to_json(F.struct((F.col("id") % 150_000).cast("int").alias("id"))).cast("binary").alias("value"),
    )
    got = {r.key: (r.messages, r.distinct_movies) for r in stream_jobs.distinct_movies_by_key(messages).collect()}
    exact = {
        r.key: (r.n, r.d)
        for r in messages.select(F.col("key").cast("string").alias("key"),
                                 F.get_json_object(F.col("value").cast("string"), "$.id").alias("m"))
        .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("m").alias("d")).collect()
    }
    assert set(got) == set(exact)
    for key, (n, estimate) in got.items():
        assert n == exact[key][0]
        assert estimate <= n
        assert abs(estimate - exact[key][1]) <= 0.05 * exact[key][1]


def test_gross_quantiles_rank_error_on_a_large_genre(spark):
    # Made-up gross values for the test: 200k values in one hot genre and 50 in a small one.
    rows = spark.range(0, 200_000, numPartitions=8).select(
        F.col("id").cast("string").alias("id"), F.lit("t").alias("name"), F.lit("(2000)").alias("year"),
        F.when(F.col("id") < 50, F.array(F.lit("Small"))).otherwise(F.array(F.lit("Hot"))).alias("genre"),
        (((F.col("id") * 7919) % 100_003) + 1).cast("double").alias("gross_income"),
    )
    got = {r.genre: r for r in reports.approx_gross_quantiles_by_genre(rows).collect()}
    for genre, vals in (("Hot", sorted(float(((i * 7919) % 100_003) + 1) for i in range(50, 200_000))),
                        ("Small", sorted(float(((i * 7919) % 100_003) + 1) for i in range(50)))):
        n = len(vals)
        assert got[genre].n == n
        for p, q in ((0.5, got[genre].p50), (0.9, got[genre].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
            if n < 100:
                assert vals[target - 1] == q


def test_change_log_writes_only_changes_and_compacts(spark, tmp_path):
    log = ChangeLog(str(tmp_path / "log"), "k")
    assert log.read(spark, "k int, v string").count() == 0
    for batch, rows in enumerate([[(1, "a"), (2, "a"), (None, "a")], [(2, "b")], [(2, "b2"), (None, None)]]):
        log.merge(spark.createDataFrame(rows, "k int, v string"), batch)
    log.merge(spark.createDataFrame([(2, "c"), (None, None)], "k int, v string"), 2)  # a batch that is run again
    assert spark.read.parquet(log.path).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 3), (1, 1), (2, 2)]
    current = [(1, "a"), (2, "c"), (None, None)]
    assert rows_of(log.read(spark).collect()) == rows_of(current)
    small = log.compacted(spark, str(tmp_path / "small"))
    assert spark.read.parquet(small.path).count() == 3
    small.merge(spark.createDataFrame([(1, "d")], "k int, v string"), 2)
    assert rows_of(small.read(spark).collect()) == rows_of([(1, "d"), *current[1:]])


def test_top_rated_page_drift_on_built_pages(spark):
    # Made-up list responses for the test.
    def body(ids):
        return json.dumps({"page": 1, "results": [{"id": i} for i in ids]})

    rows = [
        (1, "movie/top_rated", 1, "2026-01-01 00:00:00", 200, body([10, 20, 30])),
        (1, "movie/top_rated", 1, "2026-01-01 00:00:00", 200, body([10, 20, 30])),  # landed copy
        (2, "movie/top_rated", 1, "2026-01-02 00:00:00", 500, "<html>error</html>"),
        (3, "movie/top_rated", 1, "2026-01-03 00:00:00", 200, body([20, 10, 40, 20])),
        (4, "movie/top_rated", 2, "2026-01-03 00:00:00", 200, body([30])),
        (5, "movie/now_playing", 1, "2026-01-04 00:00:00", 200, body([30, 20, 10])),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, endpoint string, page int, fetched_at string, status int, body string")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = sorted(tuple(r) for r in enrichment.top_rated_page_drift(df).collect())
    assert got == [(1, 3, 1, 10, 0, 1, 1), (1, 3, 1, 20, 1, 0, -1)]


def test_state_partitions_come_from_their_setting_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(stream_jobs.STATE_PARTITIONS, "3")
    try:
        assert stream_jobs.streaming_session(spark).conf.get("spark.sql.shuffle.partitions") == "3"
    finally:
        spark.conf.unset(stream_jobs.STATE_PARTITIONS)
    assert stream_jobs.streaming_session(spark).conf.get("spark.sql.shuffle.partitions") == "32"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_job_called_again_reads_only_new_messages(spark, tmp_path):
    # messages made up for the test
    def publish(name, rows):
        log = spark.createDataFrame(rows, "key string, value string").select(F.col("key").cast("binary"), F.col("value").cast("binary"))
        log.coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))

    topic, location = Topic("t", path=str(tmp_path / "topic")), str(tmp_path / "totals")
    publish("a", [("k", '{"vote_count": 5}'), ("k", '{"vote_count": "5"}'), ("k", "{'vote_count': 5}"), ("k", '{"vote_count": 5} x')])
    first = jobs.movies_total_ratings(spark, "", topic, location).collect()
    assert [tuple(r) for r in first] == [("k", 5.0)]
    old = list((tmp_path / "topic").glob("*.parquet"))
    publish("b", [("k", '{"vote_count": 7}')])
    for path in old:  # files of this test; a second reading of them would fail
        path.unlink()
    assert [tuple(r) for r in jobs.movies_total_ratings(spark, "", topic, location).collect()] == [("k", 12.0)]


def test_list_items_that_are_not_objects_give_no_records(spark):
    # Made-up top-rated responses for the test.
    body = '{"page": 1, "results": [{"id": 1, "title": "A"}, "{abc", null, 3, {"id": "2"}, {"id": 4}]}'
    df = spark.createDataFrame([(1, "movie/top_rated", "en-US", 1, "2026-01-01 00:00:00", 200, body)],
                               "fetch_id long, endpoint string, language string, page int, fetched_at string, status int, body string")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = sorted((r.position, r.id, r.title) for r in enrichment.page_movie_records(df).collect())
    assert got == [(0, 1, "A"), (4, None, None), (5, 4, None)]


def test_rate_limit_hours_do_not_depend_on_session_time_zone(spark):
    utc = rows_of(jobs.credit_rate_limits_by_hour(spark, source("sf0.01")).collect())
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows_of(jobs.credit_rate_limits_by_hour(spark, source("sf0.01")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert shifted == utc
    assert all(r[0].minute == 0 and r[0].second == 0 for r in utc)


def test_late_messages_carry_across_segments(spark):
    # Made-up log for the test: partition 0 alternates forward and backward in time; a
    # segment of two offsets forces lateness to be found across segments.
    base = "2026-01-01 00:00:"
    times0 = [10, 5, 20, 15, 30, 25, 40]
    rows = [("t", 0, i, f"{base}{s:02d}") for i, s in enumerate(times0)]
    rows += [("t", 1, 0, f"{base}50"), ("t", 1, 1, f"{base}01")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp string")
    df = df.withColumn("timestamp", F.to_timestamp("timestamp"))
    got = stream_jobs.late_messages_by_hour(df, segment=2).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.messages, row.late, row.max_delay_seconds) == (9, 4, 49.0)
    assert row.share_late == 44.44
