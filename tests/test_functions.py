"""Edge cases of the column functions and building blocks, on rows built here.

All titles, names, ids and texts below are made up for the tests.
"""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.functions import (
    first_genre_capitalized,
    in_allowed,
    no_excluded_genre,
    parse_digits_int,
    parse_duration,
    parse_money,
    parse_plain_number,
    split_list_stripped,
    split_list_trimmed,
    trim_outer,
)
from marquee.operators import extreme_rows, percent_of_total, window_count, group_count, zip_pairs
from marquee.schemas import CERTIFICATES, EXCLUDED_GENRES


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {type_}")


def apply(spark, values, fn, type_="string"):
    return [r[0] for r in one_column(spark, values, type_).select(fn(F.col("c"))).collect()]


def test_trim_outer(spark):
    assert apply(spark, ["  a b ", "\n\tx\r\n", "   ", "", None, " y"], trim_outer) == ["a b", "x", None, None, None, " y"]


def test_parse_duration(spark):
    got = apply(spark, ["90 min", "90min", "95  min", "0 min", "1,440 min", "99999999999 min", None, "007 min"], parse_duration)
    assert got == [90, None, None, 0, None, None, None, 7]


def test_parse_money(spark):
    assert apply(spark, ["1,234,567", "$1.2M", None, "0", "-5", "1e5", "NaN"], parse_money) == [1234567.0, None, None, 0.0, -5.0, None, None]


def test_parse_plain_number(spark):
    assert apply(spark, ["8.1", "N/A", "7", ".5", "Infinity", None], parse_plain_number) == [8.1, None, 7.0, 0.5, None, None]


def test_parse_votes(spark):
    assert apply(spark, ["750", "1,234", "7.0", "3000000000", None], parse_digits_int) == [750, None, None, None, None]
    separated = apply(spark, ["1,234", "7.0", "N/A", "1,612,269"], lambda c: parse_digits_int(c, thousands_separators=True))
    assert separated == [1234, None, None, 1612269]


def test_split_lists(spark):
    assert apply(spark, [" Crime, Film Noir ", "Drama,", None, "Ann Lee, Bo Ek"], split_list_stripped) == [
        ["Crime", "FilmNoir"], ["Drama", ""], None, ["AnnLee", "BoEk"]]
    assert apply(spark, [" Crime, Film Noir ", "Drama,", None, "a , ,b"], split_list_trimmed) == [
        ["Crime", "Film Noir"], ["Drama", ""], None, ["a", "", "b"]]


def test_genre_predicates(spark):
    genres = [["Drama", "x"], ["drama", "Comedy"], ["120min"], None, [" \nAction"], [""]]
    assert apply(spark, genres, first_genre_capitalized, "array<string>") == [True, False, False, None, True, False]
    excluded = apply(spark, [["Comedy", "Animation"], ["Comedy"], [" Adult"]], lambda c: no_excluded_genre(c, EXCLUDED_GENRES), "array<string>")
    assert excluded == [False, True, True]


def test_certificates(spark):
    assert apply(spark, ["R", "r", "18+", None, "PG-13 ", "TV-Y7-FV"], lambda c: in_allowed(c, CERTIFICATES)) == [True, False, False, None, False, True]


def test_percent_of_total_rounds_half_up(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, count long")
    assert sorted(r.percentage for r in percent_of_total(counts).collect()) == [33.33, 33.33, 33.33]
    # 1/8 = 12.5 exactly; 1/800 = 0.125 rounds up to 0.13
    counts = spark.createDataFrame([("a", 1), ("b", 799)], "k string, count long")
    assert sorted(r.percentage for r in percent_of_total(counts).collect()) == [0.13, 99.88]


def test_extreme_rows_keep_ties_and_skip_nulls(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 5.0), ("g", 9.0), ("g", 9.0), ("g", None), ("h", -1.0)], "genre string, v double")
    top = sorted(tuple(r) for r in extreme_rows(df.where("v != 0"), "genre", "v", True).collect())
    low = sorted(tuple(r) for r in extreme_rows(df.where("v != 0"), "genre", "v", False).collect())
    assert top == [("g", 9.0), ("g", 9.0), ("h", -1.0)]
    assert low == [("g", 5.0), ("h", -1.0)]


def test_zip_pairs_pads_and_skips_null(spark):
    df = spark.createDataFrame([(["nm1", "nm2"], ["A"], 1.0), (["nm3"], None, 2.0)], "i array<string>, n array<string>, g double")
    got = sorted(tuple(r) for r in zip_pairs(df, "i", "n", keep=["g"]).collect())
    assert got == [(1.0, "nm1", "A"), (1.0, "nm2", None)]


def test_grouped_count_equals_window_count(spark):
    df = one_column(spark, ["R", "R", "PG", None, "G", "R"])
    windowed = {tuple(r) for r in window_count(df.where("c is not null"), "c").select("c", "count").distinct().collect()}
    grouped = {tuple(r) for r in group_count(df.where("c is not null"), "c").collect()}
    assert windowed == grouped == {("R", 3), ("PG", 1), ("G", 1)}


@pytest.mark.parametrize("largest", [True, False])
def test_rank_equals_window_extreme(spark, largest):
    df = spark.range(200).select((F.col("id") % 7).cast("string").alias("g"), ((F.col("id") * 37) % 11).cast("double").alias("v"))
    fn = F.max if largest else F.min
    window = df.withColumn("m", fn("v").over(Window.partitionBy("g"))).where("v = m").drop("m")
    ranked = extreme_rows(df, "g", "v", largest)
    assert sorted(tuple(r) for r in window.collect()) == sorted(tuple(r) for r in ranked.collect())
