"""JSON decoding and encoding of movie records, messages and landed REST responses.

Decoding is strict per field: a quoted number or ``12.0`` for an int field, an int beyond the int
range, the text ``NaN`` for a number or a number for a text field gives NULL for that field while
the other fields are kept; integers are accepted for double fields. Text that is not valid JSON
yields no values at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StringType, StructField, StructType, VariantType

from marquee.schemas import MOVIE_RECORD_SCHEMA


def as_text(c: Column) -> Column:
    """Bytes as UTF-8 text (message keys and values); text passes through."""
    return c.cast("string")


#: Reader options for JSON as the standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's reader stops after the first value of a text. So texts are read as the first item of a list
# that ends with this object: only a text that is exactly one value gives a list of two items.
LAST_ITEM = StructField("last item", BooleanType())
LAST_ITEM_JSON = '{"last item": true}'


def _listed(text: Column, item: DataType) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit(f", {LAST_ITEM_JSON}]")), ArrayType(item), STRICT)


def _objects(text: Column, schema: StructType) -> Column:
    """A list of one struct: ``is_object``, whether the text is exactly one JSON object, and its ``value``."""
    parsed = _listed(text, StructType([*schema.fields, LAST_ITEM]))

    def checked(items: Column) -> Column:  # a lambda's argument is computed once
        first, last = F.get(items, F.lit(0)), F.get(items, F.lit(1))[LAST_ITEM.name]
        is_object = F.coalesce((F.size(items) == 2) & first.isNotNull() & last, F.lit(False))
        return F.struct(is_object.alias("is_object"), F.when(is_object, first).alias("value"))

    return F.transform(F.array(parsed), checked)


def decode_json(text: Column, schema: StructType) -> Column:
    """The text as a struct of the fields of ``schema``; NULL unless it is exactly one JSON object."""
    value = F.get(_objects(text, schema), F.lit(0))["value"]
    return F.transform(F.array(value), lambda v: F.when(v.isNotNull(), F.struct(*[v[f].alias(f) for f in schema.names])))[0]


def decode_values(df: DataFrame, text: Column, schema: StructType, *keep: Column | str) -> DataFrame:
    """``keep``, one column for each field of ``schema`` and ``is_object``, parsing every text once.

    Optimizers repeat a parse for each field taken out of its result; a generator is not repeated.
    A text field holding another JSON type is NULL. ``is_object`` tells whether the text is exactly
    one JSON object; if not, all fields are NULL.
    """
    fields = [StructField(f.name, VariantType()) if f.dataType == StringType() else f for f in schema.fields]
    parsed = df.select(*keep, F.inline(_objects(text, StructType(fields))))
    of = [F.col("value")[f.name].alias(f.name) for f in fields]
    parsed = parsed.select(*parsed.columns[:-2], *of, "is_object")
    for f in fields:
        if f.dataType == VariantType():
            parsed = parsed.withColumn(f.name, F.when(F.schema_of_variant(f.name) == "STRING", F.col(f.name).cast("string")))
    return parsed


def decode_fields(df: DataFrame, text: Column, schema: StructType, *keep: Column | str) -> DataFrame:
    """``decode_values`` of the texts that are exactly one JSON object."""
    return decode_values(df, text, schema, *keep).where("is_object").drop("is_object")


def is_json_object(text: Column | str) -> Column:
    """True when the text is exactly one JSON object.

    NULL text, invalid or truncated JSON, arrays, scalars and an object with text after it all give
    false. A repeated field name is valid.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.get(_objects(text, StructType([])), F.lit(0))["is_object"]


def valid_json(text: Column) -> Column:
    """True when the text is exactly one JSON value of any type."""
    ended = F.transform(F.array(_listed(text, StringType())), lambda items: (F.size(items) == 2) & items[1].startswith("{"))
    return F.coalesce(ended[0], F.lit(False))


def _with_marked_strings(text: Column) -> Column:
    """The JSON text with an "s" put before each string, field names included, and its escapes replaced.

    The reader hands strings over without their quotes. So marked, they are told apart from all other
    values, none of which begins with an "s".
    """
    return F.regexp_replace(F.regexp_replace(text, r"\\.", "_"), '"([^"]*+)"', '"s$1"')


def json_field_types(text: Column) -> Column:
    """``field`` and ``json_type`` of every top-level field of a JSON object; NULL unless the text is exactly one object.

    Types are string, boolean, array, object, null, integer (written without fraction or exponent) and decimal.
    """
    fields = MapType(StringType(), StringType())
    whole = F.transform(F.array(_listed(text, fields)), lambda items: F.when(F.size(items) == 2, items[0]))[0]
    kinds = F.from_json(_with_marked_strings(text), fields, STRICT)

    def typed(pair: Column) -> Column:
        value, first = pair["value"], F.substring(pair["value"], 1, 1)
        kind = (
            F.when(value.isNull(), "null").when(first == "s", "string").when(first.isin("t", "f"), "boolean")
            .when(first == "[", "array").when(first == "{", "object").when(value.rlike(r"^-?\d+$"), "integer").otherwise("decimal")
        )
        return F.struct(pair["field"].alias("field"), kind.alias("json_type"))

    return F.transform(F.arrays_zip(F.map_keys(whole).alias("field"), F.map_values(kinds).alias("value")), typed)


def json_list_field(text: Column, field: str) -> Column:
    """The named top-level list of a JSON object, each item kept as its own JSON text.

    Items keep their text as landed (numbers such as ``12.0`` stay as written), strings their
    quotes. NULL when the text is not exactly one object or the field is missing, NULL or not a list.
    """
    schema = StructType([StructField(field, ArrayType(StringType()))])
    items = decode_json(text, schema)[field]
    kinds = F.from_json(_with_marked_strings(text), StructType([StructField(f"s{field}", ArrayType(StringType()))]), STRICT)[f"s{field}"]

    def as_json(pair: Column) -> Column:
        in_list = F.to_json(F.array(pair["item"]))
        return F.when(pair["kind"].startswith("s"), F.substring(in_list, F.lit(2), F.length(in_list) - 2)).otherwise(pair["item"])

    return F.transform(F.arrays_zip(items.alias("item"), kinds.alias("kind")), as_json)


def movie_record(text: Column) -> Column:
    """Decode one movie record as a struct; ``decode_fields`` gives columns and checks text fields."""
    return decode_json(text, MOVIE_RECORD_SCHEMA)


def encode_message_key(key: Column) -> Column:
    """Message key bytes: the key as UTF-8 text, or the empty string when missing."""
    return F.coalesce(key.cast("string"), F.lit("")).cast("binary")


def encode_message_value(item_json: Column) -> Column:
    """Message value bytes: the record's JSON text, or ``{}`` for a missing record."""
    return F.coalesce(item_json, F.lit("{}")).cast("binary")
