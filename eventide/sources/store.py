"""Date-partitioned Parquet tables: write, range scan, partition listing, and the
partition-level maintenance steps (drop, staged rewrite and swap).

File-system steps go through Hadoop's ``FileSystem`` of the session, so the same
code works on local disks, HDFS or object stores.  Writes ask adaptive execution to
rebalance rows by date: a date holding a large share of the rows is split over
several tasks instead of one, and small dates are coalesced.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import timeutil as tu

DATE_COL = "date"
#: Begins the names of files that are being replaced; Spark's readers skip names that begin with ``_``.
HIDDEN = "_replaced-"


def with_date(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add the UTC date of ``time_col`` as the partition column."""
    return df.withColumn(DATE_COL, F.to_date(time_col))


def write_partitioned(df: DataFrame, path: str, time_col: str = "time", mode: str = "overwrite",
                      sort_by: list[str] | None = None, compression: str | None = None) -> None:
    """Write ``df`` under ``path`` partitioned by the UTC date of ``time_col``.

    With ``mode='overwrite'`` only the dates present in ``df`` are replaced (dynamic
    partition overwrite), so rewriting a day range leaves other days alone."""
    out = with_date(df, time_col).hint("rebalance", DATE_COL)
    if sort_by:
        out = out.sortWithinPartitions(DATE_COL, *sort_by)
    w = out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if compression:
        w = w.option("compression", compression)
    w.partitionBy(DATE_COL).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        from pyspark.sql import types as T
        r = r.schema(T.StructType(list(schema.fields) + [T.StructField(DATE_COL, T.DateType())]))
    return r.parquet(path)


def range_scan(spark: SparkSession, path: str, start, end, time_col: str = "time", schema=None) -> DataFrame:
    """Rows with ``start <= time <= end`` from a date-partitioned table.

    The ``date`` predicate prunes partitions before any file is opened; the ``time``
    predicate is pushed into the Parquet reader."""
    lo, hi = tu.instant(start), tu.instant(end)
    df = read_partitioned(spark, path, schema)
    cond = (F.col(DATE_COL) >= F.lit(lo.date())) & (F.col(DATE_COL) <= F.lit(hi.date()))
    return df.filter(cond & tu.closed_range(time_col, lo, hi)).drop(DATE_COL)


# ------------------------------------------------------------------ file system


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names of the files and folders in ``path`` that begin with ``prefix``."""
    fs, p, _ = _fs(spark, path)
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(p)) if n.startswith(prefix)) if fs.exists(p) else []


def list_dates(spark: SparkSession, path: str) -> list[date]:
    """Dates of the ``date=YYYY-MM-DD`` partition folders under ``path``."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(DATE_COL + "="):
            out.append(date.fromisoformat(name.split("=", 1)[1]))
    return sorted(out)


def partition_path(path: str, d: date) -> str:
    return f"{path.rstrip('/')}/{DATE_COL}={d.isoformat()}"


def delete_partition(spark: SparkSession, path: str, d: date) -> None:
    """Remove one date partition folder (one made by this module's writers)."""
    fs, p, jvm = _fs(spark, partition_path(path, d))
    if fs.exists(p):
        fs.delete(p, True)


def swap_partitions(spark: SparkSession, table: str, staging: str, dates: list[date]) -> None:
    """Replace each date partition of ``table`` by the one written under ``staging``.

    Each swap renames the live folder aside, renames the staged folder into place and
    only then deletes the old files, so a date is never doubled and is absent only
    between two renames.  When a rename fails, the live folder is put back and the swap stops with an error.
    A staged date with no folder (no rows) removes the live one."""
    fs, _, jvm = _fs(spark, table)
    Path = jvm.org.apache.hadoop.fs.Path
    token = uuid.uuid4().hex
    for d in dates:
        live = Path(partition_path(table, d))
        new = Path(partition_path(staging, d))
        old = Path(f"{table.rstrip('/')}/_old_{token}_{d.isoformat()}")
        had_live = fs.exists(live)
        if had_live and not fs.rename(live, old):
            raise OSError(f"{live} could not be moved aside; it is unchanged")
        if fs.exists(new) and not fs.rename(new, live):
            back = not had_live or fs.rename(old, live)
            raise OSError(f"{new} could not be moved into place; the old rows are at {live if back else old}")
        if had_live:
            fs.delete(old, True)


def publish(spark: SparkSession, staged: str, target: str) -> bool:
    """Make a finished folder visible as ``target`` by one rename; False if there is one already, which stays as it is.

    Give ``staged`` a name that begins with ``_``: should two writers pass the check at once, the later folder ends up
    inside the earlier one, where Spark's readers skip it."""
    fs, p, jvm = _fs(spark, target)
    fs.mkdirs(p.getParent())
    return not fs.exists(p) and fs.rename(jvm.org.apache.hadoop.fs.Path(staged), p)


def replace_files(spark: SparkSession, staging: str, files: list[str]) -> None:
    """Put the files under ``staging`` in the place of ``files`` (full paths) of a partitioned table.

    Works partition by partition: the old files get a hidden name, the new ones are moved in, then the old ones are
    deleted.  If a rename fails, the old files of that partition are shown again and an error is raised."""
    fs, _, jvm = _fs(spark, staging)
    Path = jvm.org.apache.hadoop.fs.Path
    folders: dict[str, list] = {}
    for name in files:
        folders.setdefault(str(Path(name).getParent()), []).append(Path(name))

    def move(source, target):
        if not fs.rename(source, target):
            raise OSError(f"{source} could not be moved to {target}")

    for folder, old in folders.items():
        staged = Path(staging, Path(folder).getName())
        new = [s.getPath() for s in fs.listStatus(staged)] if fs.exists(staged) else []
        moved = []
        try:
            for source, target in [(f, Path(folder, HIDDEN + f.getName())) for f in old] + [
                    (f, Path(folder, f.getName())) for f in new if not f.getName().startswith(("_", "."))]:
                move(source, target)
                moved.append((source, target))
        except Exception:
            for source, target in reversed(moved):
                move(target, source)
            raise
        for f in old:
            fs.delete(Path(folder, HIDDEN + f.getName()), False)
        if not fs.listStatus(Path(folder)):
            fs.delete(Path(folder), False)


def hidden_files(spark: SparkSession, path: str) -> list[str]:
    """Old files that a stopped :func:`replace_files` left in a table: hidden from readers, but still on disk."""
    fs, _, jvm = _fs(spark, path)
    return [str(s.getPath()) for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/{HIDDEN}*")) or []]


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this package created (staging areas)."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def day_end(d: date) -> datetime:
    return tu.instant(datetime(d.year, d.month, d.day)) + timedelta(days=1)
