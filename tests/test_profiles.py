"""Crawl, movie profiles and related movies, against plain Python over the landed responses."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans import crawl, jobs, profiles
from tests.conftest import rows_of
from tests.test_history import decoded, refuse, source, whole
from tests.test_jobs import arrow_rows

SCALES = ["sf0.01", "odd"]


def parsed(body, field):
    """The named list of a body that is one JSON object, else None."""
    try:
        value = json.loads(body or "", parse_constant=refuse)
    except ValueError:
        return None
    return value[field] if isinstance(value, dict) and isinstance(value.get(field), list) else None


def casts(scale):
    best = {}
    for row in arrow_rows(scale, "credit_responses"):
        cast = parsed(row["body"], "cast") if row["status"] == 200 else None
        if cast is not None:
            best[row["movie_id"]] = max(best.get(row["movie_id"], ((),)), ((row["fetched_at"], row["fetch_id"]), cast), key=lambda x: x[0])
    return {movie: cast for movie, (_, cast) in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_crawl_requests_every_page_and_listed_movie(spark, scale):
    answers, attempts, expected = {}, defaultdict(dict), []
    for row in arrow_rows(scale, "movie_pages"):
        if row["endpoint"] == "movie/top_rated":
            order = (row["fetched_at"], row["fetch_id"])
            answers[row["page"]] = min(answers.get(row["page"], (order, row)), (order, row), key=lambda x: x[0])
    for row in arrow_rows(scale, "credit_responses"):
        attempts[row["movie_id"]][row["fetched_at"], row["fetch_id"]] = row
    listed = set()
    for page, (_, row) in answers.items():
        expected.append(("page", page, 1, row["status"], row["body"]))
        if row["status"] == 200:
            listed |= {r["id"] for r in parsed(row["body"], "results") or [] if isinstance(r, dict) and whole(r.get("id"))}
    for movie in listed:
        rest, made, last = [r for _, r in sorted(attempts[movie].items())], 0, None
        while made < 3 and last is None:
            answer = rest[made] if made < len(rest) else {"status": None}
            made, last = made + 1, None if answer["status"] is None else answer
        expected.append(("credits", movie, made, last and last["status"], last and last["body"]))
    assert rows_of(jobs.crawl_top_rated_movies(spark, source(scale)).collect()) == rows_of(expected)


def test_crawl_retries_failed_connections_only(spark, tmp_path):
    # Responses made up for the test.
    page = json.dumps({"results": [{"id": i} for i in (1, 2, 3, 4)]})
    pages = spark.createDataFrame([(1, [(200, page)]), (2, [(500, "down")]), (3, [(200, "[]")])], "page int, answers array<struct<status int, body string>>")
    recorded = [(1, [(None, None), (200, "a")]), (2, [(404, "b"), (200, "c")]), (3, [(None, None)] * 3)]
    credits = spark.createDataFrame(recorded, "movie_id int, answers array<struct<status int, body string>>")
    found = crawl.crawl(pages, "movie/top_rated", str(tmp_path / "raw"), credits=credits).collect()
    assert sorted(tuple(r)[:4] for r in found if r["kind"] == "page") == [("page", 1, 1, 200), ("page", 2, 1, 500), ("page", 3, 1, 200)]
    assert {r["request_key"]: tuple(r)[2:] for r in found if r["kind"] == "credits"} == {
        1: (2, 200, "a"), 2: (1, 404, "b"), 3: (3, None, None), 4: (3, None, None)}
    assert spark.read.parquet(str(tmp_path / "raw" / "credits")).count() == 2 + 1 + 3 + 3


@pytest.mark.parametrize("scale", SCALES)
def test_profiles_equal_plain_python(spark, scale):
    genres = {r["id"]: r["name"] for r in jobs.genre_dimension(spark, source(scale)).collect()}
    latest = {}
    for *order, record in sorted(decoded(scale), key=lambda m: m[:4]):
        if whole(record.get("id")):
            latest[record["id"]] = record
    names = {}
    for movie, cast in casts(scale).items():
        members = [(not whole(m.get("order")), m["order"] if whole(m.get("order")) else 0, i, m["name"])
                   for i, m in enumerate(cast) if isinstance(m, dict) and isinstance(m.get("name"), str)]
        names[movie] = [m[-1] for m in sorted(members)]
    found = {r["movie_id"]: r for r in jobs.movie_profiles(spark, source(scale)).collect()}
    assert set(found) == set(latest)
    for movie, record in latest.items():
        ids = record.get("genre_ids")
        ids = ids if isinstance(ids, list) and all(i is None or whole(i) for i in ids) else []
        assert found[movie]["genres"] == [genres[i] for i in ids if genres.get(i) is not None]
        assert found[movie]["cast_names"] == names.get(movie)
        assert found[movie]["title"] == (record.get("title") if isinstance(record.get("title"), str) else None)


def check_related(cast, found, k=10, error=0.05):
    movies = Counter(p for people in cast.values() for p in people)
    listed = defaultdict(dict)
    for movie, related, score, rank in found:
        listed[movie][related] = (score, rank)
    assert set(listed) <= set(cast)
    for movie, people in cast.items():
        exact = {m: sum(1 / movies[p] for p in people & other) for m, other in cast.items() if m != movie and people & other}
        own = listed.get(movie, {})
        assert sorted(rank for _, rank in own.values()) == list(range(1, len(own) + 1)) and len(own) <= k
        assert all(abs(exact[m] - score) <= error for m, (score, _) in own.items())
        least = min((exact[m] for m in own), default=0) if len(own) == k else 0
        assert all(score <= least + error for m, score in exact.items() if m not in own)


@pytest.mark.parametrize("scale", SCALES)
def test_related_movies_are_within_their_error(spark, scale):
    cast = {m: {p["id"] for p in people if isinstance(p, dict) and whole(p.get("id"))} for m, people in casts(scale).items()}
    check_related({m: p for m, p in cast.items() if p}, [tuple(r) for r in jobs.related_movies(spark, source(scale)).collect()])


def test_people_in_very_many_movies_make_no_pairs(spark):
    # 900 movies made up for the test: one person is in all of them, another in every third.
    cast = {m: {0, 10_000 + m, 20_000 + m // 2} | ({1} if m % 3 == 0 else set()) for m in range(900)}
    frame = spark.createDataFrame([(m, p) for m, people in cast.items() for p in people], "movie_id int, person_id int")
    found = profiles.related_movies(frame)
    check_related(cast, [tuple(r) for r in found.collect()])
    assert found.count() == 900


def test_related_movies_deal_out_their_pairs(spark, monkeypatch):
    cast = {m: {m % 7, 100 + m % 11, 200 + m // 2} for m in range(60)}
    frame = spark.createDataFrame([(m, p) for m, people in cast.items() for p in people], "movie_id int, person_id int")
    monkeypatch.setattr(profiles, "PAIRS_IN_A_TASK", 50)
    found = profiles.related_movies(frame)
    assert found.rdd.getNumPartitions() > 8  # the session's number for any other shuffle
    check_related(cast, [tuple(r) for r in found.collect()])
