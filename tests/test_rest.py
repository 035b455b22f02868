"""Fetchers run in tasks against a transport; here a scripted one stands in for the API."""

import json

from pyspark.sql import functions as F

from marquee.plans import enrichment
from marquee.sources.rest import fetch_credits, fetch_genre_list, fetch_pages


class ScriptedTransport:
    """Made up for the test: fixed answers per path, connection failures scripted by count."""

    def __init__(self, failures_before_answer):
        self.failures_before_answer = failures_before_answer

    def get(self, path, params):
        if path.startswith("movie/") and path.endswith("/credits"):
            movie_id = int(path.split("/")[1])
            mode = self.failures_before_answer.get(movie_id, 0)
            if mode == "404":
                return 404, '{"status_code":34}'
            if isinstance(mode, int) and mode > 0:
                # Fail the first `mode` attempts of every request; the attempt number travels
                # in a counter keyed by path inside this transport copy.
                seen = self.__dict__.setdefault("_seen", {})
                seen[path] = seen.get(path, 0) + 1
                if seen[path] <= mode:
                    raise ConnectionError("refused")
            body = {"id": movie_id, "cast": [{"name": f"Person {movie_id}", "order": 0, "popularity": 1.5}], "crew": []}
            return 200, json.dumps(body)
        if path == "genre/movie/list":
            return 200, json.dumps({"genres": [{"id": 1, "name": "Drama"}]})
        page = params["page"]
        if page == 3:
            return 500, "<html>error</html>"
        if page in (5, 6):
            seen = self.__dict__.setdefault("_seen", {})
            key = f"page-{page}"
            seen[key] = seen.get(key, 0) + 1
            if page == 6 or seen[key] <= 2:
                raise ConnectionError("refused")
        return 200, json.dumps({"page": page, "results": [{"id": page * 10, "title": f"T{page}", "genre_ids": [1]}]})


def test_fetch_pages_lands_every_page(spark):
    landed = fetch_pages(spark, "movie/top_rated", 1, 6, ScriptedTransport({}), parallelism=2)
    rows = sorted((r.page, r.status) for r in landed.collect())
    # Page 5 answers on its third try; page 6 never connects and is landed without a status.
    assert rows == [(1, 200), (2, 200), (3, 500), (4, 200), (5, 200), (6, None)]
    records = enrichment.page_movie_records(landed)
    assert sorted(r.id for r in records.collect()) == [10, 20, 40, 50]


def test_fetch_credits_retries_connection_errors_only(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "movie_id int")
    transport = ScriptedTransport({2: 2, 3: 5, 4: "404"})
    landed = fetch_credits(ids, transport, parallelism=2)
    attempts = {}
    for r in landed.collect():
        attempts.setdefault(r.movie_id, []).append((r.attempt, r.status))
    assert sorted(attempts[1]) == [(1, 200)]
    assert sorted(attempts[2]) == [(1, None), (2, None), (3, 200)]
    assert sorted(attempts[3]) == [(1, None), (2, None), (3, None)]
    assert sorted(attempts[4]) == [(1, 404)]
    outcomes = {r.movie_id: r.outcome for r in enrichment.credit_fetch_outcomes(landed).collect()}
    assert outcomes == {1: "fetched", 2: "fetched", 3: "failed_connection", 4: "failed_status"}
    cast = enrichment.movie_cast(landed, ids)
    assert sorted((r.movie_id, r.name) for r in cast.collect()) == [(1, "Person 1"), (2, "Person 2")]


def test_fetch_genre_list(spark):
    landed = fetch_genre_list(spark, ScriptedTransport({}))
    assert [tuple(r) for r in enrichment.genre_dimension(landed).collect()] == [(1, "Drama")]
    assert landed.where(F.col("status") == 200).count() == 1


def test_fetchers_pace_requests_per_task(spark):
    import time

    start = time.monotonic()
    landed = fetch_pages(spark, "movie/top_rated", 1, 4, ScriptedTransport({}), parallelism=1, min_interval_seconds=0.3)
    landed.collect()
    # Four requests in one task, at least 0.3 s apart.
    assert time.monotonic() - start >= 0.9
