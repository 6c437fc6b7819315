"""Erasing a user from stored tables, as a privacy request demands.

Only files that name the user are rewritten.  They are found by reading the one column that can name them; on ``user_id``
Parquet's statistics skip most of the others.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import concurrently, run_folder, use_utc
from eventide.sources import store as st
from eventide.sources import tables as src

#: Files rewritten by one Spark job; a user named in more is erased in several steps, each complete in itself.
FILES_AT_ONCE = 10_000


def names_user(table: str, user: str | None) -> Column:
    """Whether a row names the user: by ``user_id``, or anywhere in the text of a request body, well-formed or not."""
    if user is None:
        return F.lit(False)
    found = F.contains("body", F.lit(user)) if table == "ingest_requests" else F.col("user_id") == user
    return F.coalesce(found, F.lit(False))


def erase(spark: SparkSession, path: str, table: str, user: str | None) -> DataFrame:
    """Erase the user's rows from the table stored by date at ``path``: per date that held rows, rows removed and kept.

    The counts are stored before anything is removed.  Raises an error if a row, or an old file that a stopped run left
    behind, can still name the user afterwards.  May be repeated: a second run removes nothing."""
    rows = lambda: st.read_partitioned(spark, path, src.SCHEMAS[table])
    hit = names_user(table, user)
    counts = run_folder(spark, "erased_rows")
    (rows().select(st.DATE_COL, F.col("_metadata.file_path").alias("file"), hit.alias("hit"))
           .groupBy(st.DATE_COL, "file").agg(F.count_if("hit").alias("removed"), F.count_if(~F.col("hit")).alias("kept"))
           .write.parquet(counts))
    per_file = spark.read.parquet(counts)
    files = [unquote(r.file) for r in per_file.filter("removed > 0").select("file").orderBy(st.DATE_COL, "file").collect()]
    for k in range(0, len(files), FILES_AT_ONCE):
        part = files[k:k + FILES_AT_ONCE]
        staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
        left = spark.read.schema(rows().schema).option("basePath", path).parquet(*part).filter(~hit)
        st.write_partitioned(left, staging, "received_at" if table == "ingest_requests" else "time")
        st.replace_files(spark, staging, part)
        st.remove_tree(spark, staging)
    hidden = st.hidden_files(spark, path)
    if hidden:
        raise RuntimeError(f"a stopped run left old files that may name the user: {hidden[:5]}")
    if files and not rows().filter(hit).isEmpty():
        raise RuntimeError(f"{path} still names the user; rows were added meanwhile")
    return per_file.groupBy(F.lit(table).alias("table_name"), st.DATE_COL).agg(F.sum("removed").alias("removed"), F.sum("kept").alias("kept"))


def most_active_user(events: DataFrame) -> str | None:
    """The user with most stored rows, copies included; of equal ones the smallest id."""
    top = events.filter("user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
    return top and top.user_id


def erase_user(spark, base, user=None):
    """Store events, page views and requests by date, then erase one user (the most active one, if none is named)."""
    use_utc(spark)
    root = run_folder(spark, "erase_user")
    user = user or most_active_user(src.events(spark, base))

    def one(table):
        st.write_partitioned(src.read_table(spark, base, table), f"{root}/{table}", "received_at" if table == "ingest_requests" else "time")
        return erase(spark, f"{root}/{table}", table, user)

    events, views, requests = concurrently(*[lambda t=t: one(t) for t in ("tracked_events", "page_views", "ingest_requests")])
    return events.unionByName(views).unionByName(requests)


ERASE_USER_SQL = """WITH u AS (SELECT user_id AS id FROM tracked_events WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
stored AS (SELECT 'tracked_events' AS table_name, "time" AS t, user_id = (SELECT id FROM u) AS hit FROM tracked_events
           UNION ALL SELECT 'page_views', "time", user_id = (SELECT id FROM u) FROM page_views
           UNION ALL SELECT 'ingest_requests', received_at, contains(body, (SELECT id FROM u)) FROM ingest_requests)
SELECT table_name, CAST(t AT TIME ZONE 'UTC' AS DATE) AS "date", count(*) FILTER (coalesce(hit, false)) AS removed,
       count(*) FILTER (NOT coalesce(hit, false)) AS kept
FROM stored GROUP BY 1, 2"""
