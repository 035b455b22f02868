"""The command line runs a job and writes its result."""

import os
import tempfile

from marquee.__main__ import available_jobs, main
from tests.conftest import data_root


def test_cli_lists_every_job_and_writes_output(spark):
    names = available_jobs()
    assert {"top_100_movies", "publish_reports", "movies_total_ratings", "top_rated_page_drift"} <= set(names)
    assert {"parse_duration", "window_max_rows", "stream_source"} <= set(names)
    assert "serving_target" not in names and "cleaned_catalog" not in names
    out = os.path.join(tempfile.mkdtemp(prefix="marquee-cli-"), "durations")
    assert main(["movie_duration_percentage", os.path.join(data_root(), "sf0.01"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 4
