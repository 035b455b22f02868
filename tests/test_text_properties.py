"""Text parsers agree with plain-Python statements of the same rules on random strings."""

import re

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import (
    first_genre_capitalized,
    parse_digits_int,
    parse_duration,
    parse_money,
    parse_plain_number,
    split_list_stripped,
    split_list_trimmed,
    trim_outer,
)

INT_MAX = 2**31 - 1
# Characters that matter to the rules, including line separators a regex may treat as line ends.
ALPHABET = list("0123456789 ,.-+$minMINtTDdAa") + ["\t", "\n", "\r", "\x0b", "\x0c", "\u0085", " ", "é"]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=50, max_size=120)


def py_trim(s):
    if s is None:
        return None
    t = s.strip(" \t\r\n")
    return t or None


def py_duration(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]+) min", s)
    if not m:
        return None
    n = int(m.group(1))
    return n if n <= INT_MAX else None


PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_plain(s):
    if s is None or not PLAIN.fullmatch(s):
        return None
    return float(s)


def py_money(s):
    return None if s is None else py_plain(s.replace(",", ""))


def py_digits(s, separators=False):
    if s is None:
        return None
    t = s.replace(",", "") if separators else s
    if not re.fullmatch(r"[0-9]+", t):
        return None
    n = int(t)
    return n if n <= INT_MAX else None


def py_first_capital(items):
    if items is None or not items:
        return None
    return re.match(r"[ \t\n\x0b\f\r]*[A-Z]", items[0]) is not None


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, c string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("c"))).collect()]


EDGE_CASES = ["90 min", "90 min\n", "90 min\u0085", "90 min\u2028", "007 min", "12\n", "7.5\u0085", " 8", None, ""]


@settings(max_examples=4, deadline=None)
@given(texts)
@example(EDGE_CASES)
def test_scalar_parsers(spark, values):
    assert run(spark, values, trim_outer) == [py_trim(v) for v in values]
    assert run(spark, values, parse_duration) == [py_duration(v) for v in values]
    assert run(spark, values, parse_plain_number) == [py_plain(v) for v in values]
    assert run(spark, values, parse_money) == [py_money(v) for v in values]
    assert run(spark, values, parse_digits_int) == [py_digits(v) for v in values]
    assert run(spark, values, lambda c: parse_digits_int(c, True)) == [py_digits(v, True) for v in values]


@settings(max_examples=4, deadline=None)
@given(texts)
def test_list_splitting(spark, values):
    stripped = [None if v is None else v.replace(" ", "").split(",") for v in values]
    trimmed = [None if v is None else [e.strip(" ") for e in v.split(",")] for v in values]
    assert run(spark, values, split_list_stripped) == stripped
    assert run(spark, values, split_list_trimmed) == trimmed
    assert run(spark, values, lambda c: first_genre_capitalized(split_list_stripped(c))) == [
        py_first_capital(v) for v in stripped
    ]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=10**12), min_size=1, max_size=40))
def test_percent_of_total_is_exact_half_up(spark, counts):
    from fractions import Fraction

    from marquee.operators import percent_of_total

    df = spark.createDataFrame([(i, c) for i, c in enumerate(counts)], "k int, count long")
    got = {r.k: r.percentage for r in percent_of_total(df).collect()}
    total = sum(counts)
    for i, c in enumerate(counts):
        hundredths = Fraction(100 * 100 * c, total)
        expected = int(hundredths + Fraction(1, 2)) / 100  # half up, values are positive
        assert got[i] == expected
