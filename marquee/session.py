"""Session settings and the shared working folder.

Jobs that land tables, keep streaming checkpoints or cut lineage write under one shared folder:
the one the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent, as in a
local session, a private folder is created once per session.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_local_roots: dict[str, str] = {}

# Settings that suit these jobs at any scale: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed partitions; RocksDB keeps streaming state off-heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "marquee", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for landed tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset (a local session), a
    private folder is made once for this session; a cluster must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    try:
        key = spark.sparkContext.applicationId
    except Exception:
        key = "session"
    if key not in _local_roots:
        _local_roots[key] = tempfile.mkdtemp(prefix="marquee-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", _local_roots[key])
    return _local_roots[key]


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    This cuts the lineage: later actions (a size check, then a join) read the written table
    instead of recomputing, a lost executor re-reads it rather than replaying the plan, and
    counting it only reads Parquet footers.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of the named job."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
