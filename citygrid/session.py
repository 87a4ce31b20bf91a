"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every citygrid job relies on: wall-clock timestamps are read in UTC so that no
# daylight-saving shift can move a reading to another hour, and AQE re-plans joins and
# shuffle partition counts from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "citygrid", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_time_zone(spark: SparkSession) -> None:
    """Pin the session zone to UTC so wall-clock text parses to the same hour everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    State tables and lineage cuts live here, never on an executor's local
    disk, so that a lost executor or a restarted job finds them again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so its own disk is shared; name a fresh folder for it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citygrid-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the shared folder.

    For small derived tables (one row per day, per pair) that a plan reads more than once, such as
    an input scaled by its own minimum and maximum; without it each read would rerun the feed
    aggregations behind it. The files live under ``spark.checkpoint.dir`` so a lost executor
    does not lose them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
