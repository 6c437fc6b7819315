"""Page view statistics by URL path and by referring host.

URLs are split with one regular expression (scheme ``://`` authority, then path), so
Unicode, percent-escapes and odd characters are kept as written rather than being
rejected by a strict URI parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# scheme "://" authority path: the parts of an absolute URL this module reads.
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"


def url_path(col: str | Column) -> Column:
    """Path of an absolute URL without query or fragment; '/' when empty; NULL when
    the text has no scheme and host."""
    c = F.col(col) if isinstance(col, str) else col
    host = F.regexp_extract(c, URL_PATTERN, 2)
    path = F.regexp_extract(c, URL_PATTERN, 3)
    ok = c.rlike(URL_PATTERN) & (host != "")
    return F.when(ok, F.when(path == "", F.lit("/")).otherwise(path))


def url_host(col: str | Column) -> Column:
    """Lower-cased host of an absolute URL without user info or port; NULL when there
    is no scheme and host."""
    c = F.col(col) if isinstance(col, str) else col
    auth = F.regexp_extract(c, URL_PATTERN, 2)
    host = F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(c.rlike(URL_PATTERN) & (host != ""), F.lower(host))


def _view_stats(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"),
                               F.avg(F.col("duration").cast("double")).alias("avg_duration"))


def page_view_stats(pv: DataFrame) -> DataFrame:
    """Views, distinct visitors and mean duration per URL path."""
    df = pv.select(url_path("page_url").alias("path"), "user_id", "duration").filter(F.col("path").isNotNull())
    return _view_stats(df, "path")


def referrer_host_stats(pv: DataFrame) -> DataFrame:
    """Views, distinct visitors and mean duration per referring host (NULL is a group)."""
    df = pv.select(url_host("referrer").alias("referrer_host"), "user_id", "duration")
    return _view_stats(df, "referrer_host")


def referrer_conversion(pv: DataFrame, ev: DataFrame) -> DataFrame:
    """Visitors, buyers, purchases and revenue by the referring host of each user's first page view.

    ``ev`` has one row per event.  Purchases count from the first page view on.  Both logs are reduced to narrow rows before they
    meet, and purchases are added up by user first, so a user with very many views or purchases loads no single task."""
    host = url_host("referrer")
    first = (pv.filter("user_id is not null").groupBy("user_id")
               .agg(F.min(F.struct("time", host.isNull().alias("unknown"), host.alias("host"))).alias("first"))
               .select("user_id", F.col("first.time").alias("since"), F.col("first.host").alias("referrer_host")))
    bought = ev.filter("event_type = 'purchase' and user_id is not null").select("user_id", "time", "value")
    spent = (bought.join(first.select("user_id", "since"), "user_id").filter("time >= since")
                   .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue")))
    return first.join(spent, "user_id", "left").groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("visitors"), F.count("purchases").alias("buyers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,9)").alias("revenue"),
        (F.count("purchases") / F.count(F.lit(1))).alias("conversion"))
