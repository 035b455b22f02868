"""Small building blocks on rows built here, including NULLs and empty arrays.

All titles, names, ids and texts below are made up for the tests.
"""

import os
import tempfile

from pyspark.sql import functions as F

from marquee.functions import encode_message_key, encode_message_value, is_json_object, json_list_field, valid_json
from marquee.operators import (
    distinct_rows,
    explode_array,
    flatten_struct,
    global_sort,
    group_avg,
    latest_per_key,
    left_join_lookup,
    project_columns,
    rename_and_drop,
)


def test_projection_rename_and_flatten(spark):
    df = spark.createDataFrame([(1, "a", (2, "b"))], "x int, y string, s struct<p:int,q:string>")
    assert project_columns(df, ["y", "x"]).columns == ["y", "x"]
    assert rename_and_drop(df, {"x": "z"}, ["y"]).columns == ["z", "s"]
    assert [tuple(r) for r in flatten_struct(df, "s", keep=["x"]).collect()] == [(1, 2, "b")]


def test_explode_skips_null_and_empty(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None), (4, ["a", "a"])], "k int, g array<string>")
    rows = sorted(tuple(r) for r in explode_array(df, "g").collect())
    assert rows == [(1, "a"), (1, "b"), (4, "a"), (4, "a")]
    with_pos = sorted(tuple(r) for r in explode_array(df, "g", position="pos").collect())
    assert with_pos[0] == (1, 0, "a")


def test_group_avg_ignores_nulls_and_keeps_zeros(spark):
    df = spark.createDataFrame([("g", 0.0), ("g", 100.0), ("g", None), ("h", None)], "k string, v double")
    assert dict(group_avg(df, ["k"], "v", "m").collect()) == {"g": 50.0, "h": None}


def test_distinct_and_sort(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (2, "b"), (None, "c")], "n int, s string")
    assert distinct_rows(df, ["n", "s"]).count() == 3
    assert [r.n for r in global_sort(df, F.col("n").desc()).collect()] == [2, 2, 1, None]
    assert [r.n for r in global_sort(df, F.col("n")).collect()] == [None, 1, 2, 2]


def test_latest_per_key_breaks_time_ties_by_id(spark):
    df = spark.createDataFrame(
        [(1, "2026-01-01", 10, "old"), (1, "2026-01-02", 5, "new"), (1, "2026-01-02", 7, "newest"), (2, "2026-01-01", 1, "x")],
        "k int, t string, fid int, body string",
    )
    got = dict((r.k, r.body) for r in latest_per_key(df, ["k"], ["t", "fid"], ["body"]).collect())
    assert got == {1: "newest", 2: "x"}


def test_left_join_lookup_keeps_unmatched(spark):
    df = spark.createDataFrame([(1,), (99,), (None,)], "gid int")
    dim = spark.createDataFrame([(1, "Drama")], "id int, name string")
    got = sorted((tuple(r) for r in left_join_lookup(df, dim, "gid", "id").select("gid", "name").collect()), key=repr)
    assert got == sorted([(1, "Drama"), (99, None), (None, None)], key=repr)


def test_json_checks_and_message_encoding(spark):
    # Made-up message payloads for the test.
    texts = ['{"a":1}', "[1,2]", '{"a":', '"s"', None, " {} "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(is_json_object("t"), valid_json("t")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, True), (False, False), (False, True), (False, False), (True, True)]
    enc = spark.createDataFrame([(None, None), ("L1", '{"id":5}')], "k string, v string").select(
        encode_message_key(F.col("k")).alias("k"), encode_message_value(F.col("v")).alias("v")
    ).collect()
    assert [(bytes(r.k), bytes(r.v)) for r in enc] == [(b"", b"{}"), (b"L1", b'{"id":5}')]
    lists = spark.createDataFrame([('{"results":[{"a":1},null,2]}',), ('{"results":5}',), ("[]",)], "b string")
    assert [r[0] for r in lists.select(json_list_field(F.col("b"), "results")).collect()] == [['{"a":1}', None, "2"], None, None]


def test_keep_keys_is_a_semi_join(spark):
    from marquee.operators import keep_keys

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    keys = spark.createDataFrame([(1,), (1,), (None,), (3,)], "k int")
    assert sorted(r.v for r in keep_keys(df, keys, "k").collect()) == ["a", "b"]
    assert sorted(r.v for r in keep_keys(df, keys, "k", max_broadcast_rows=0).collect()) == ["a", "b"]


def test_decoded_messages_flag_objects_and_keep_good_fields(spark):
    from marquee.streaming.decode import decoded_messages, records, undecodable

    # Made-up message values for the test, including truncated and mistyped ones.
    values = ['{"id":1,"title":"a"}', "{}", '[{"id":1}]', "12", '{"id":1', None, '{"id":"3","title":"b"}',
              '{"id":4,"vote_count":12.0}', "null"]
    rows = [(None, None if v is None else v.encode(), "t", 0, i, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    decoded = decoded_messages(df)
    flags = {r.offset: r.is_object for r in decoded.collect()}
    assert flags == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: False}
    recs = {r.offset: (r.id, r.title, r.vote_count) for r in records(decoded).collect()}
    assert recs == {0: (1, "a", None), 1: (None, None, None), 6: (None, "b", None), 7: (4, None, None)}
    assert sorted(r.offset for r in undecodable(decoded).collect()) == [2, 3, 4, 5, 8]
    assert "_corrupt_record" not in records(decoded).columns
