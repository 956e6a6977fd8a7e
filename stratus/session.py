"""Session helpers: UTC session clock, shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Bytes of a stored table that one task scans at most. An hourly row takes about six bytes on disk
#: but hundreds in an aggregation or a cached training set.
SCAN_BYTES = 16 << 20


def build_session(app_name: str = "stratus", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Months, days and hours are UTC calendar units, so the session clock is
    pinned to UTC.  Adaptive execution stays on so shuffle partitions are
    coalesced and skewed join partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; calendar grouping is defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_scans(spark: SparkSession) -> None:
    """Let no task of the session scan more than ``SCAN_BYTES``; a lower limit stays as it is."""
    key = "spark.sql.files.maxPartitionBytes"
    limit = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    if limit > SCAN_BYTES:
        spark.conf.set(key, str(SCAN_BYTES))


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings to what is run inside the block, then bring back the ones before."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for written tables and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``.  A session that names none gets
    a temporary folder if it runs in local mode and is refused otherwise, since
    the executors of a cluster do not see each other's folders.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="stratus-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/stratus/{job}-{uuid.uuid4().hex[:12]}"
