"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: buckets, dates and ISO output are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and staging areas.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach.  When it is unset on a local session (tests, notebooks), a
    fresh folder is created and registered as the checkpoint folder; on a cluster an
    unset setting is an error, since a machine-local folder would lose data when an
    executor goes away.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for table jobs")
    root = tempfile.mkdtemp(prefix="eventide-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def concurrently(*jobs) -> list:
    """Run independent Spark actions from several driver threads at once.

    Spark schedules jobs submitted from different threads side by side, so
    independent writes overlap their tasks and their driver-side commits instead of
    waiting for each other.  Results come back in the given order; the first error
    is raised."""
    from concurrent.futures import ThreadPoolExecutor

    if len(jobs) <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(j) for j in jobs]
        return [f.result() for f in futures]
