"""The clean feed, runs in the feed, the unified movie table and the catalogue cube, against plain Python."""

import datetime as dt
import itertools
import os
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs, unified
from marquee.schemas import CERTIFICATES, DURATION_BUCKETS, DURATION_OVERFLOW_LABEL
from marquee.sources import tables
from marquee.sources.messages import Topic
from marquee.streaming import feed
from tests.conftest import rows_of
from tests.test_history import decoded, source, whole
from tests.test_jobs import arrow_rows

SCALES = ["sf0.01", "odd"]


def clean_feed(rows):
    """``rows`` are (topic, partition, offset, timestamp, key, value)."""
    last, kept = {}, []
    for row in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        content = (row[0], row[4], row[5])
        if content not in last or row[3] - last[content] >= dt.timedelta(seconds=20):
            kept.append(row)
        last[content] = row[3]
    return kept


@pytest.mark.parametrize("scale", SCALES)
def test_feed_without_copies(spark, scale):
    names = ("topic", "partition", "offset", "timestamp", "key", "value")
    rows = [tuple(r[n] for n in names) for r in arrow_rows(scale, "movie_messages")]
    found = rows_of(jobs.deduplicate_movie_feed(spark, source(scale)).collect())
    assert found == rows_of(clean_feed(rows)) and len(found) < len(rows)


def test_copies_in_any_order_of_batches(spark, tmp_path):
    # Messages made up for the test: chains, equal times, NULL beside empty, contents that only differ in their cut.
    start = dt.datetime(2026, 1, 1)
    seconds = [0, 19, 38, 58, 58, 77.999999, 98, 300, 320, 339.5]
    contents = [(b"k", b"v"), (b"kv", b""), (b"kv", None), (None, None), (b"", b"kv")]
    rows = [("t", i % 2, 10 * i + j, start + dt.timedelta(seconds=s), k, v)
            for i, (k, v) in enumerate(contents) for j, s in enumerate(seconds[i:])]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    expected = sorted((r[1], r[2]) for r in clean_feed(rows))
    for seed in range(3):
        table = feed.SendingsTable(str(tmp_path / str(seed)))
        for batch in range(3):
            table.append(frame.where(F.pmod(F.xxhash64("offset", F.lit(seed)), F.lit(3)) == batch), batch)
        kept = table.read(spark, frame)
        assert sorted((r["partition"], r["offset"]) for r in kept.collect()) == expected
    assert feed.without_copies(feed.first_sendings(kept)).count() == len(expected)


def runs(messages):
    seen = defaultdict(list)
    for *order, record in sorted(messages, key=lambda m: m[:4]):
        if whole(record.get("id")):
            seen[record["id"]].append((order[0], record["vote_count"] if whole(record.get("vote_count")) else None))
    rows = []
    for movie, sightings in seen.items():
        parts = [[sightings[0]]]
        for before, this in itertools.pairwise(sightings):
            if this[0] - before[0] > dt.timedelta(days=7):
                parts.append([])
            parts[-1].append(this)
        for part in parts:
            votes = [v for _, v in part if v is not None]
            rows.append((movie, part[0][0], part[-1][0], len(part), votes[-1] - votes[0] if votes else None))
    return rows


@pytest.mark.parametrize("scale", SCALES)
def test_now_playing_runs(spark, scale):
    assert rows_of(jobs.now_playing_runs(spark, source(scale)).collect()) == rows_of(runs(decoded(scale)))


def test_late_messages_join_written_runs(spark, tmp_path):
    # The log in an order that has nothing to do with time, so that most messages are late.
    log = tables.load(spark, source("odd"), tables.MOVIE_MESSAGES)
    log.repartition(4, F.xxhash64("partition", "offset")).write.parquet(str(tmp_path / "topic"))
    topic = Topic("t", path=str(tmp_path / "topic"), files_per_batch=1)
    for job in (jobs.now_playing_runs, jobs.deduplicate_movie_feed):
        split = job(spark, source("odd"), topic=topic, location=str(tmp_path / job.__name__))
        assert rows_of(split.collect()) == rows_of(job(spark, source("odd")).collect())


def key_of(name):
    return "".join(c for c in name or "" if unicodedata.category(c)[0] in "LMN").lower()


def year_of(text):
    found = re.search("[0-9]{4}", text or "")
    return int(found[0]) if found else None


def expected_links(titles, movies):
    """``titles`` are (id, name, year), ``movies`` (id, names, date)."""
    by_name = defaultdict(set)
    for movie, names, date in movies:
        for key in {key_of(n) for n in names} - {""}:
            if year_of(date) is not None:
                by_name[key].add((movie, year_of(date)))
    partners, back = {}, defaultdict(set)
    for title, name, year in titles:
        if year_of(year) is not None:
            partners[title] = {m for m, y in by_name.get(key_of(name), ()) if abs(y - year_of(year)) <= 1}
            for movie in partners[title]:
                back[movie].add(title)
    return {(t, m) for t, found in partners.items() for m in found if len(found) == 1 and len(back[m]) == 1}


@pytest.mark.parametrize("scale", SCALES)
def test_unified_movies(spark, scale):
    titles = jobs.current_catalog(spark, source(scale)).collect()
    movies = jobs.latest_movie_snapshot(spark, source(scale)).collect()
    links = expected_links([(t["id"], t["name"], t["year"]) for t in titles],
                           [(m["movie_id"], (m["title"], m["original_title"]), m["release_date"]) for m in movies])
    found = jobs.unified_movies(spark, source(scale)).collect()
    assert {(r["title_id"], r["movie_id"]) for r in found if r["title_id"] and r["movie_id"] is not None} == links
    ours = [(t["id"], t["name"], t["certificate"], t["gross_income"]) for t in titles]
    theirs = [tuple(m[c] for c in ("movie_id", "title", "release_date", "vote_average", "vote_count")) for m in movies]
    assert rows_of((r[0], *r[2:5]) for r in found if r["title_id"]) == rows_of(ours)
    assert rows_of((r[1], *r[5:]) for r in found if r["movie_id"] is not None) == rows_of(theirs)


def test_links_need_a_single_partner_on_both_sides(spark):
    # Names made up for the test.
    titles = [("tt1", "The  Ring!", "(2001)"), ("tt2", "Echo", "(1990)"), ("tt3", "echo", "(1991)"), ("tt4", "!?", "(2000)"),
              ("tt5", "Été 42", "2010–2013"), ("tt6", "Dawn", None), ("tt7", "Dusk", "(1999)"), ("tt8", "Noon", "(1999)")]
    movies = [(1, "the ring", "the ring", "2002-01-01"), (2, "Echo", "Eco", "1991-05-05"), (3, "?!", "", "2000-01-01"),
              (4, "Summer", "ÉTÉ-42", "2009-12-31"), (5, "Dawn", "Dawn", ""), (6, "Dusk", "Noon", "1999-01-01"), (7, "Ring", None, None)]
    ours = spark.createDataFrame([(*t, "R", 1.0) for t in titles], "id string, name string, year string, certificate string, gross_income double")
    theirs = spark.createDataFrame([(*m, 5.0, 10) for m in movies],
                                   "movie_id int, title string, original_title string, release_date string, vote_average double, vote_count int")
    found = unified.unified_movies(ours, theirs).collect()
    assert {(r[0], r[1]) for r in found if r[0] and r[1]} == {("tt1", 1), ("tt5", 4)}
    assert len(found) == len(titles) + len(movies) - 2


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_cube(spark, scale):
    cells = defaultdict(list)
    titles = jobs.current_catalog(spark, source(scale)).collect()
    for t in titles:
        genres = set(t["genre"]) if t["genre"] and re.match(r"\s*[A-Z]", t["genre"][0]) else set()
        certificates = {t["certificate"]} & set(CERTIFICATES)
        length = next((label for most, label in DURATION_BUCKETS if t["duration"] <= most), DURATION_OVERFLOW_LABEL)
        for cell in itertools.product({None} | genres, {None} | certificates, {None, length}):
            cells[cell].append((t["gross_income"], t["rating"]))

    def mean(values):
        known = [v for v in values if v is not None]
        return sum(known) / len(known) if known else None

    expected = [(*cell, len(rows), *map(mean, zip(*rows))) for cell, rows in cells.items()]
    found = jobs.catalog_cube(spark, source(scale)).collect()
    assert rows_of(found) == rows_of(expected)
    assert [r["movies"] for r in found if r[:3] == (None, None, None)] == [len(titles)]
