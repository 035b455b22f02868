"""Decoding of messages into movie records; shared by streaming and batch code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marquee.functions.json import decode_fields, decode_values
from marquee.schemas import MOVIE_RECORD_FIELDS, MOVIE_RECORD_SCHEMA, STREAM_VOTE_LIMIT


def counted_votes(messages: DataFrame, limit: int = STREAM_VOTE_LIMIT, key: Column | None = None) -> DataFrame:
    """``key`` and ``vote_count`` of the messages that count towards vote totals.

    A message counts when its value is a JSON object whose ``vote_count`` is a JSON integer in
    the int range and below ``limit``. Only that one field is parsed.
    """
    key = F.col("key").cast("string") if key is None else key
    return counted_fields(messages, VOTES, key.alias("key")).where(F.col("vote_count") < limit)


VOTES = StructType([StructField("vote_count", IntegerType())])


def counted_fields(messages: DataFrame, schema: StructType, *keep: Column | str) -> DataFrame:
    """The fields of the messages whose value is a JSON object."""
    return decode_fields(messages, F.col("value").cast("string"), schema, *keep)


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with the decoded record and a flag telling whether the value is a JSON object.

    The value is parsed once. An object with a wrongly typed field is still an object; that field
    alone is NULL.
    """
    log = ["key", "topic", "partition", "offset", "timestamp", "raw_value"]
    keyed = messages.withColumns({"key": F.col("key").cast("string"), "raw_value": F.col("value").cast("string")})
    parsed = decode_values(keyed, F.col("raw_value"), MOVIE_RECORD_SCHEMA, *log)
    return parsed.select(*log, F.struct(*MOVIE_RECORD_FIELDS).alias("record"), "is_object")


def records(decoded: DataFrame) -> DataFrame:
    """Typed records of the decodable messages, with their log coordinates."""
    return decoded.where("is_object").select(
        "key", "topic", "partition", "offset", "timestamp", *[F.col(f"record.{f}").alias(f) for f in MOVIE_RECORD_FIELDS]
    )


def undecodable(decoded: DataFrame) -> DataFrame:
    """Messages whose value is NULL, not valid JSON, or not a JSON object."""
    return decoded.where(~F.col("is_object")).select("topic", "partition", "offset", "raw_value")
