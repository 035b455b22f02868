"""Each building block, run on its own over tables with nulls and repeats, agrees with a
direct computation of the same thing."""

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import blocks, jobs, reports
from marquee.sources import tables
from marquee.streaming.decode import counted_votes
from tests.conftest import data_root, rows_of


@pytest.fixture(scope="module")
def src():
    return os.path.join(data_root(), "odd")


def test_scans_and_sinks_keep_every_row(spark, src):
    n = tables.load(spark, src, tables.CATALOG_ROWS).count()
    clean = jobs.clean_movies(spark, src).count()
    assert blocks.csv_scan_untyped(spark, src).count() == n
    typed = blocks.csv_scan_typed(spark, src)
    assert typed.count() == n and dict(typed.dtypes)["rating"] == "double" and dict(typed.dtypes)["votes"] == "int"
    assert blocks.csv_sink_overwrite(spark, src).count() == clean
    assert blocks.jdbc_sink_overwrite(spark, src).count() == clean
    values = tables.load(spark, src, tables.MOVIE_MESSAGES).where("value is not null").count()
    assert blocks.records_to_table(spark, src).count() == values


def test_filters_match_direct_predicates(spark, src):
    landed = jobs.landed_catalog(spark, src)
    clean = jobs.clean_movies(spark, src)
    assert blocks.filter_id_prefix(spark, src).count() == landed.where(F.col("id").like("tt%")).count()
    assert blocks.filter_duration_format(spark, src).count() == landed.where(F.col("duration").rlike("^[0-9]+ min$")).count()
    assert blocks.filter_comparison(spark, src).count() == clean.where("duration > 0 and gross_income != 0").count()
    assert blocks.filter_certificates(spark, src).count() == jobs.movies_in_certificate_category(spark, src).agg(
        F.sum("count")).first()[0]


def test_aggregates_and_windows(spark, src):
    counts = {r.year: r["count"] for r in blocks.group_count(spark, src).collect()}
    assert sum(counts.values()) == jobs.clean_movies(spark, src).count()
    windowed = blocks.window_count(spark, src).select("certificate", "count").distinct().collect()
    direct = {r.certificate: r.n for r in jobs.clean_movies(spark, src).groupBy("certificate").agg(
        F.count("certificate").alias("n")).collect()}
    assert {r.certificate: r["count"] for r in windowed} == direct
    shares = blocks.percent_of_total(spark, src).collect()
    assert abs(sum(r.percentage for r in shares) - 100) < 0.01 * len(shares) + 1e-9
    highest = reports.highest_grossing_movies(jobs.clean_movies(spark, src))
    assert rows_of(blocks.window_max_rows(spark, src).collect()) == rows_of(highest.drop("max_gross_income").collect())
    top = [r.votes for r in blocks.top_k(spark, src).collect()]
    assert len(top) == 100 and top == sorted(top, key=lambda v: -1 if v is None else v, reverse=True)


def test_column_functions_cover_every_row(spark, src):
    n = tables.load(spark, src, tables.CATALOG_ROWS).count()
    for block in (blocks.parse_duration, blocks.parse_money, blocks.split_list, blocks.strip_element_spaces):
        assert block(spark, src).count() == n
    pairs = blocks.zip_arrays(spark, src).count()
    direct = jobs.clean_movies(spark, src).where("directors_id is not null and directors_name is not null").select(
        F.greatest(F.size("directors_id"), F.size("directors_name")).alias("n")).agg(F.sum("n")).first()[0]
    assert pairs == direct


def test_stream_blocks_match_batch(spark, src):
    log = tables.load(spark, src, tables.MOVIE_MESSAGES)
    assert blocks.stream_source(spark, src).count() == log.count()
    assert rows_of(blocks.stream_vote_filter(spark, src).collect()) == rows_of(counted_votes(log).collect())
    assert blocks.stream_publish(spark, src).count() == blocks.encode_message(spark, src).count()


def test_records_to_table_keeps_multi_line_json_whole(spark, tmp_path):
    # Made-up message log for the test: one value spreads its JSON over three lines.
    values = [b'{"id": 1,\n "title": "A"\r\n}', b'{"id": 2, "title": "line\\nbreak"}']
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "movie_messages.parquet"))
    got = sorted((r.id, r.title) for r in blocks.records_to_table(spark, str(tmp_path)).collect())
    assert got == [(1, "A"), (2, "line\nbreak")]
