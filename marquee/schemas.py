"""Schemas and constants shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the scraped catalogue, in file order.
CATALOG_COLUMNS = [
    "id",
    "name",
    "year",
    "rating",
    "certificate",
    "duration",
    "genre",
    "votes",
    "gross_income",
    "directors_id",
    "directors_name",
    "stars_id",
    "stars_name",
    "description",
]

# Every catalogue field as text: the landed raw zone before typing.
CATALOG_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in CATALOG_COLUMNS])

# Positional schema used to read the raw-zone CSV: rating and votes typed by the reader.
CATALOG_RAW_SCHEMA = StructType(
    [
        StructField(c, DoubleType() if c == "rating" else IntegerType() if c == "votes" else StringType(), True)
        for c in CATALOG_COLUMNS
    ]
)

# The cleaned catalogue.
CLEAN_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("year", StringType()),
        StructField("rating", DoubleType()),
        StructField("certificate", StringType()),
        StructField("duration", IntegerType()),
        StructField("genre", ArrayType(StringType())),
        StructField("votes", IntegerType()),
        StructField("gross_income", DoubleType()),
        StructField("directors_id", ArrayType(StringType())),
        StructField("directors_name", ArrayType(StringType())),
        StructField("stars_id", StringType()),
        StructField("stars_name", StringType()),
        StructField("description", StringType()),
    ]
)

# One movie record of the REST API, as carried in list pages and stream messages.
# Field order is alphabetical, as the records are landed.
MOVIE_RECORD_SCHEMA = StructType(
    [
        StructField("adult", BooleanType()),
        StructField("backdrop_path", StringType()),
        StructField("genre_ids", ArrayType(IntegerType())),
        StructField("id", IntegerType()),
        StructField("original_language", StringType()),
        StructField("original_title", StringType()),
        StructField("overview", StringType()),
        StructField("popularity", DoubleType()),
        StructField("poster_path", StringType()),
        StructField("release_date", StringType()),
        StructField("title", StringType()),
        StructField("video", BooleanType()),
        StructField("vote_average", DoubleType()),
        StructField("vote_count", IntegerType()),
    ]
)
MOVIE_RECORD_FIELDS = [f.name for f in MOVIE_RECORD_SCHEMA.fields]

# One entry of a genre list response.
GENRE_SCHEMA = StructType([StructField("id", IntegerType()), StructField("name", StringType())])

# One cast member of a credits response; popularity is parsed as double and narrowed to float.
CAST_MEMBER_SCHEMA = StructType(
    [
        StructField("adult", BooleanType()),
        StructField("gender", IntegerType()),
        StructField("known_for_department", StringType()),
        StructField("name", StringType()),
        StructField("original_name", StringType()),
        StructField("popularity", DoubleType()),
        StructField("profile_path", StringType()),
        StructField("cast_id", IntegerType()),
        StructField("character", StringType()),
        StructField("credit_id", StringType()),
        StructField("order", IntegerType()),
    ]
)
CAST_COLUMNS = ["movie_id"] + [f.name for f in CAST_MEMBER_SCHEMA.fields]
CAST_OUTPUT_SCHEMA = StructType(
    [StructField("movie_id", IntegerType())]
    + [StructField(f.name, FloatType() if f.name == "popularity" else f.dataType) for f in CAST_MEMBER_SCHEMA.fields]
)

# Message log layout: the columns a Kafka source delivers.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Columns of the top-rated report.
TOP_MOVIE_COLUMNS = [
    "id",
    "name",
    "year",
    "genre",
    "rating",
    "votes",
    "weighted_rating",
    "directors_id",
    "directors_name",
]

# Columns of movies_and_genres, in landing order.
MOVIE_GENRE_COLUMNS = [
    "movie_id",
    "overview",
    "popularity",
    "vote_average",
    "vote_count",
    "video",
    "original_title",
    "release_date",
    "adult",
    "original_language",
    "backdrop_path",
    "title",
    "poster_path",
    "genre_name",
]

# Certificates counted by the certificate report: the 38 recognised values, exact and case-sensitive.
CERTIFICATES = [
    "12", "AO", "Approved", "Banned", "CE", "E", "E10+", "EC", "G", "GA", "GP", "K-A", "M",
    "M/PG", "MA-13", "MA-17", "NC-17", "Not Rated", "Open", "PG", "PG-12", "PG-13", "Passed",
    "R", "R-12", "R-15", "R-18", "T", "TV-13", "TV-14", "TV-G", "TV-MA", "TV-PG", "TV-Y",
    "TV-Y7", "TV-Y7-FV", "Unrated", "X",
]

# Genres that make a movie ineligible for the top-rated report (exact element match).
EXCLUDED_GENRES = ["Adult", "Game-Show", "Animation"]

# Bayesian weighted rating: minimum votes m and the prior mean rating C.
WEIGHTED_RATING_MIN_VOTES = 250
WEIGHTED_RATING_PRIOR = 7.0

# Running-time buckets: upper bound in minutes (inclusive) and label; the last label has no bound.
DURATION_BUCKETS = [
    (60, "Less than 1 hour"),
    (120, "1-2 hours"),
    (180, "2-3 hours"),
]
DURATION_OVERFLOW_LABEL = "More than 3 hours"

# Vote-count limit of the streaming totals: only records below it are counted.
STREAM_VOTE_LIMIT = 1000

# Number of rows kept by the top-k reports.
TOP_K = 100
