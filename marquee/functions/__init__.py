"""Column expressions: pure ``Column -> Column`` functions that stay inside Spark's codegen."""

from marquee.functions.text import (
    parse_digits_int,
    parse_duration,
    parse_money,
    parse_plain_number,
    split_list_stripped,
    split_list_trimmed,
    trim_outer,
)
from marquee.functions.predicates import (
    first_genre_capitalized,
    has_prefix,
    in_allowed,
    no_excluded_genre,
    valid_duration_format,
)
from marquee.functions.json import (
    decode_json,
    encode_message_key,
    encode_message_value,
    is_json_object,
    json_list_field,
    movie_record,
    valid_json,
)

__all__ = [
    "trim_outer",
    "parse_duration",
    "parse_money",
    "parse_plain_number",
    "parse_digits_int",
    "split_list_stripped",
    "split_list_trimmed",
    "first_genre_capitalized",
    "has_prefix",
    "in_allowed",
    "no_excluded_genre",
    "valid_duration_format",
    "decode_json",
    "encode_message_key",
    "encode_message_value",
    "is_json_object",
    "json_list_field",
    "movie_record",
    "valid_json",
]
