"""Fetching from the movie REST API inside Spark tasks, landing every response.

Requests run in executors through ``mapInPandas``: the work is spread over partitions of the
page numbers or movie ids, and the partition count caps how many requests run at once.
Responses are landed as rows, never parsed here, so a parse can be rerun without a request
and a retried task only adds newer landed rows (readers pick each key's latest good one).

The landed rows have the shapes the enrichment jobs read:

* list pages: ``fetch_id, endpoint, language, page, fetched_at, status, body``
* credits:    ``fetch_id, request_id, movie_id, attempt, fetched_at, status, error, body``
  (one row per attempt; a connection failure has NULL status and body and an error text)
"""

from __future__ import annotations

import datetime as dt
import os
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = (
    "fetch_id bigint, endpoint string, language string, page int, fetched_at timestamp, status int, body string"
)
CREDIT_SCHEMA = (
    "fetch_id bigint, request_id bigint, movie_id int, attempt int, fetched_at timestamp, status int, "
    "error string, body string"
)

# Requests are tried at most this many times, and only after connection errors.
CREDIT_ATTEMPTS = 3


@dataclass(frozen=True)
class HttpTransport:
    """GET requests against the API. The key is read on the executor from ``key_env``.

    ``get`` returns ``(status, body)`` for any HTTP response and raises ``ConnectionError``
    when no response arrives. The key is sent as a query parameter and never logged.
    """

    base_url: str = "https://api.themoviedb.org/3/"
    key_env: str = "MOVIE_API_KEY"
    timeout_seconds: float = 30.0

    def get(self, path: str, params: dict) -> tuple[int, str]:
        query = dict(params)
        key = os.environ.get(self.key_env)
        if key:
            query["api_key"] = key
        url = urllib.parse.urljoin(self.base_url, path) + "?" + urllib.parse.urlencode(query)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, OSError) as err:
            raise ConnectionError(type(err).__name__) from None


def _new_id() -> int:
    return random.getrandbits(62)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class _Pacer:
    """Keeps at least ``interval`` seconds between the requests of one task."""

    def __init__(self, interval: float):
        self.interval = interval
        self.last = 0.0

    def wait(self) -> None:
        if self.interval > 0:
            delay = self.last + self.interval - time.monotonic()
            if delay > 0:
                time.sleep(delay)
            self.last = time.monotonic()


class Replay:
    """Answers requests with recorded responses in turn; when none is left, or none came then, the connection fails."""

    def __init__(self, answers):
        self.rest = iter([] if answers is None else answers)

    def get(self, path: str, params: dict) -> tuple[int, str]:
        answer = next(self.rest, None)
        if answer is None or answer["status"] is None:
            raise ConnectionError("no recorded response")
        return answer["status"], answer["body"]


def _requests(batch: pd.DataFrame, key: str, transport) -> Iterator[tuple[int, object]]:
    """Each key to request and what answers it: ``transport`` or the row's own recorded ``answers``."""
    answers = [transport] * len(batch) if transport else map(Replay, batch["answers"])
    return zip(batch[key].tolist(), answers)


def fetch_pages(spark: SparkSession, endpoint: str, first_page: int, last_page: int, transport,
                language: str = "en-US", parallelism: int = 8, attempts: int = CREDIT_ATTEMPTS,
                min_interval_seconds: float = 0.0) -> DataFrame:
    """Request pages ``first_page..last_page`` of a list endpoint; one landed row per page.

    A connection error is retried, up to ``attempts`` tries in all; any HTTP response ends the
    page's requests. Error statuses are landed too (with their body); a page that never got a
    response is landed with a NULL status so the gap is visible. Each task waits at least
    ``min_interval_seconds`` between requests; with ``parallelism`` tasks that bounds the rate.
    """
    pages = spark.range(first_page, last_page + 1, numPartitions=parallelism).withColumnRenamed("id", "page")
    return fetch_listed_pages(pages, endpoint, transport, language, attempts, min_interval_seconds)


def fetch_listed_pages(pages: DataFrame, endpoint: str, transport=None, language: str = "en-US",
                       attempts: int = CREDIT_ATTEMPTS, min_interval_seconds: float = 0.0) -> DataFrame:
    """``fetch_pages`` for the ``page`` numbers of a table; without a ``transport``, their ``answers`` are replayed."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = _Pacer(min_interval_seconds)
        for batch in batches:
            rows = []
            for page, api in _requests(batch, "page", transport):
                status, body = None, None
                for _ in range(attempts):
                    pacer.wait()
                    try:
                        status, body = api.get(endpoint, {"language": language, "page": int(page)})
                        break
                    except ConnectionError:
                        continue
                rows.append((_new_id(), endpoint, language, int(page), _now(), status, body))
            yield pd.DataFrame(rows, columns=["fetch_id", "endpoint", "language", "page", "fetched_at", "status", "body"])

    return pages.mapInPandas(fetch, PAGE_SCHEMA)


def fetch_credits(movie_ids: DataFrame, transport=None, attempts: int = CREDIT_ATTEMPTS, parallelism: int = 8,
                  language: str = "en-US", min_interval_seconds: float = 0.0) -> DataFrame:
    """Request the credits of every distinct ``movie_id``; one landed row per attempt.

    A connection error is retried up to ``attempts`` tries in all; any HTTP response, 200 or
    not, ends the request. The ids are spread over ``parallelism`` tasks without passing
    through the driver; each task waits at least ``min_interval_seconds`` between requests.
    Without a ``transport``, the recorded ``answers`` of each row are replayed.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pacer = _Pacer(min_interval_seconds)
        for batch in batches:
            rows = []
            for movie_id, api in _requests(batch, "movie_id", transport):
                request_id = _new_id()
                for attempt in range(1, attempts + 1):
                    pacer.wait()
                    try:
                        status, body = api.get(f"movie/{int(movie_id)}/credits", {"language": language})
                        error = None
                    except ConnectionError as err:
                        status, body, error = None, None, str(err) or "connection failed"
                    rows.append((_new_id(), request_id, int(movie_id), attempt, _now(), status, error, body))
                    if status is not None:
                        break
            yield pd.DataFrame(
                rows,
                columns=["fetch_id", "request_id", "movie_id", "attempt", "fetched_at", "status", "error", "body"],
            )

    ids = movie_ids.withColumn("movie_id", F.col("movie_id").cast("int")).where(F.col("movie_id").isNotNull()).dropDuplicates(["movie_id"])
    return ids.repartition(parallelism, "movie_id").mapInPandas(fetch, CREDIT_SCHEMA)


def fetch_genre_list(spark: SparkSession, transport, language: str = "en-US") -> DataFrame:
    """Request the genre list once; one landed row (``fetch_id, language, fetched_at, status, body``)."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            try:
                status, body = transport.get("genre/movie/list", {"language": language})
            except ConnectionError:
                status, body = None, None
            yield pd.DataFrame([(_new_id(), language, _now(), status, body)],
                               columns=["fetch_id", "language", "fetched_at", "status", "body"])

    return spark.range(1, numPartitions=1).mapInPandas(
        fetch, "fetch_id bigint, language string, fetched_at timestamp, status int, body string"
    )


def land(responses: DataFrame, path: str) -> None:
    """Append landed responses to a Parquet table."""
    responses.write.mode("append").parquet(path)
