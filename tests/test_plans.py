"""The physical plans have the shapes the jobs rely on at scale."""

import os

import pytest

from marquee.plans import enrichment, jobs
from tests.conftest import data_root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.01")


def test_top_k_reports_use_take_ordered(spark, source):
    for job in (jobs.top_100_movies, jobs.directors_income):
        plan = plan_of(job(spark, source))
        assert "TakeOrderedAndProject" in plan
        assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


@pytest.mark.parametrize("job", [jobs.highest_grossing_movies, jobs.lowest_grossing_movies])
def test_extremes_limit_before_the_shuffle(spark, source, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(job(spark, source))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_run_without_python(spark, source):
    for job in (jobs.top_100_movies, jobs.income_by_genre, jobs.directors_income, jobs.movies_in_certificate_category,
                jobs.highest_grossing_movies, jobs.movie_duration_percentage, jobs.clean_movies):
        plan = plan_of(job(spark, source))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns_and_pushes_null_checks(spark, source):
    plan = plan_of(jobs.income_by_genre(spark, source))
    read_schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert "description" not in read_schema and "stars_name" not in read_schema
    pushed = plan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(id)" in pushed and "IsNotNull(duration)" in pushed


def test_aggregates_pre_aggregate(spark, source):
    for job in (jobs.income_by_genre, jobs.movies_in_certificate_category, jobs.credit_fetch_outcomes):
        plan = plan_of(job(spark, source))
        assert "partial_" in plan


def test_lookup_is_broadcast(spark, source):
    records = jobs.page_movie_records(spark, source)
    plan = plan_of(enrichment.movies_and_genres(records, jobs.genre_dimension(spark, source)))
    assert "BroadcastHashJoin" in plan
