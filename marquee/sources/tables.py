"""Landed input tables, stored as Parquet under one folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CATALOG_ROWS = "catalog_rows"
MOVIE_MESSAGES = "movie_messages"
MOVIE_PAGES = "movie_pages"
CREDIT_RESPONSES = "credit_responses"
GENRE_RESPONSES = "genre_responses"


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as part files) on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
