"""Runnable batch reports over a folder of stored tables.

Each function takes ``(spark, base)``, where ``base`` holds the tables as
``<name>.parquet``, and returns the report as a lazy DataFrame.  Reports that look
back from "now" take an explicit ``as_of`` instant (default: the end of the stored
period, 2026-12-01 00:00 UTC) so that reruns are reproducible.

Beside each report that SQL can state, a ``*_SQL`` constant gives the same report in
DuckDB SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eventide.functions import timeutil as tu
from eventide.operators import alerts as al
from eventide.operators import behavior as bh
from eventide.operators import events as E
from eventide.operators import pages as pg
from eventide.operators import series as se
from eventide.session import use_utc
from eventide.sources import tables as src

AS_OF = tu.instant("2026-12-01T00:00:00")
HISTORY_START = tu.instant("2026-09-01T00:00:00")

# Shared DuckDB prelude: one row per event, times as naive UTC timestamps.
_EV = """ev AS (SELECT DISTINCT event_id, "time" AT TIME ZONE 'UTC' AS t, event_type, user_id, session_id,
                page, properties, value FROM tracked_events)"""
_NOW = "TIMESTAMP '2026-12-01 00:00:00'"


def _ev(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return src.events(spark, base)


def _ms(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return src.metrics(spark, base)


def _pv(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return src.page_views(spark, base)


# ------------------------------------------------------------- trailing windows

def realtime_metrics(spark, base, as_of=AS_OF):
    """Per-minute events and unique users by type over the last five minutes."""
    return E.realtime_metrics(_ev(spark, base), as_of)


REALTIME_METRICS_SQL = f"""WITH {_EV}
SELECT date_trunc('minute', t) AS minute, event_type, count(*) AS count, count(DISTINCT user_id) AS unique_users
FROM ev WHERE t > {_NOW} - INTERVAL 5 MINUTE AND t <= {_NOW}
GROUP BY 1, 2 ORDER BY minute DESC, event_type"""


def timeseries_counts(spark, base, as_of=AS_OF, interval="1h"):
    """Event counts per bucket over the closed last 24 hours."""
    return E.timeseries(_ev(spark, base), as_of, interval)


TIMESERIES_COUNTS_SQL = f"""WITH {_EV}
SELECT date_trunc('hour', t) AS bucket, count(*) AS value
FROM ev WHERE t BETWEEN {_NOW} - INTERVAL 24 HOUR AND {_NOW}
GROUP BY 1 ORDER BY 1"""


def timeseries_by_dimension(spark, base, as_of=AS_OF, interval="1h"):
    """Hourly event counts over the closed last 24 hours split by page (NULL a group)."""
    return E.timeseries(_ev(spark, base), as_of, interval, by=["page"])


TIMESERIES_BY_DIMENSION_SQL = f"""WITH {_EV}
SELECT date_trunc('hour', t) AS bucket, page, count(*) AS value
FROM ev WHERE t BETWEEN {_NOW} - INTERVAL 24 HOUR AND {_NOW}
GROUP BY 1, 2"""


def aggregate_by_type(spark, base, as_of=AS_OF):
    """Per event type totals, unique users and sessions and mean value, last 24 hours."""
    return E.aggregate_by_type(_ev(spark, base), as_of)


AGGREGATE_BY_TYPE_SQL = f"""WITH {_EV}
SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg_value
FROM ev WHERE t > {_NOW} - INTERVAL 24 HOUR AND t <= {_NOW}
GROUP BY 1 ORDER BY total_events DESC, event_type"""


def activity_summary(spark, base, as_of=AS_OF):
    """One-row activity summary of the last 24 hours."""
    return E.activity_summary(_ev(spark, base), as_of)


ACTIVITY_SUMMARY_SQL = f"""WITH {_EV}
SELECT count(*) AS total_events, count(DISTINCT user_id) AS total_users, count(DISTINCT session_id) AS total_sessions,
       count(DISTINCT event_type) AS event_types, min(t) AS first_event, max(t) AS last_event
FROM ev WHERE t > {_NOW} - INTERVAL 24 HOUR AND t <= {_NOW}"""


def daily_trend(spark, base, as_of=AS_OF):
    """Daily event counts over the last seven days."""
    return E.daily_trend(_ev(spark, base), as_of)


DAILY_TREND_SQL = f"""WITH {_EV}
SELECT date_trunc('day', t) AS day, count(*) AS value
FROM ev WHERE t > {_NOW} - INTERVAL 7 DAY AND t <= {_NOW} GROUP BY 1 ORDER BY 1"""


def trend_slope(spark, base, as_of=AS_OF):
    """Least-squares slope of each event type's daily counts over the last seven days."""
    return E.trend_slope(E.daily_counts(_ev(spark, base), as_of, "7d", ["event_type"]))


TREND_SLOPE_SQL = f"""WITH {_EV},
d AS (SELECT event_type, date_trunc('day', t) AS day, count(*) AS y
      FROM ev WHERE t > {_NOW} - INTERVAL 7 DAY AND t <= {_NOW} GROUP BY 1, 2),
p AS (SELECT event_type, y, row_number() OVER (PARTITION BY event_type ORDER BY day) - 1 AS x FROM d),
s AS (SELECT event_type, count(*)::BIGINT AS n, sum(x)::BIGINT AS sx, sum(y)::BIGINT AS sy,
             sum(x * y)::BIGINT AS sxy, sum(x * x)::BIGINT AS sxx FROM p GROUP BY 1)
SELECT event_type, n::INTEGER AS days,
       CASE WHEN n < 2 THEN 0.0 ELSE (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE END AS slope,
       CASE WHEN n >= 2 AND n * sxy - sx * sy > 0 THEN 'up' WHEN n >= 2 AND n * sxy - sx * sy < 0 THEN 'down'
            ELSE 'flat' END AS direction
FROM s"""


def trend_forecast(spark, base, as_of=AS_OF):
    """Linear trend of each type's daily counts over four weeks, forecast seven days ahead."""
    return E.trend_forecast(_ev(spark, base), as_of)


TREND_FORECAST_SQL = f"""WITH {_EV},
types AS (SELECT DISTINCT event_type FROM ev WHERE t >= {_NOW} - INTERVAL 28 DAY AND t < {_NOW}),
days AS (SELECT range AS x FROM range(0, 28)),
cnt AS (SELECT event_type, datediff('day', DATE '2026-11-03', CAST(t AS DATE)) AS x, count(*) AS y
        FROM ev WHERE t >= {_NOW} - INTERVAL 28 DAY AND t < {_NOW} GROUP BY 1, 2),
full_ AS (SELECT types.event_type, days.x, coalesce(cnt.y, 0) AS y
          FROM types CROSS JOIN days LEFT JOIN cnt ON cnt.event_type = types.event_type AND cnt.x = days.x),
s AS (SELECT event_type, sum(y)::BIGINT AS sy, sum(x * y)::BIGINT AS sxy FROM full_ GROUP BY 1),
f AS (SELECT event_type, (28 * sxy - 378 * sy)::DOUBLE / (28 * 6930 - 378 * 378) AS b, sy FROM s)
SELECT event_type, DATE '2026-11-03' + CAST(h.x AS INTEGER) AS day,
       (sy::DOUBLE - b * 378) / 28 + b * h.x AS predicted
FROM f CROSS JOIN (SELECT range AS x FROM range(28, 35)) h"""


def top_pages(spark, base, as_of=AS_OF, k=10):
    """Top pages by event count over the last 24 hours, with unique users."""
    return E.top_pages(_ev(spark, base), as_of, "24h", k)


TOP_PAGES_SQL = f"""WITH {_EV},
a AS (SELECT page, count(*) AS pageviews, count(DISTINCT user_id) AS unique_users
      FROM ev WHERE t > {_NOW} - INTERVAL 24 HOUR AND t <= {_NOW} AND page IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY pageviews DESC, page) AS INTEGER) AS rank, page, pageviews, unique_users
FROM a ORDER BY rank LIMIT 10"""


def top_property_values(spark, base, as_of=AS_OF, k=10):
    """Top API endpoints (a JSON property) over the last seven days."""
    return E.top_property_values(_ev(spark, base), as_of, "7d", k)


TOP_PROPERTY_VALUES_SQL = f"""WITH {_EV},
a AS (SELECT properties->>'$.endpoint' AS value, count(*) AS events, count(DISTINCT user_id) AS unique_users
      FROM ev WHERE t > {_NOW} - INTERVAL 7 DAY AND t <= {_NOW} AND json_valid(properties)
        AND json_type(properties, '$.endpoint') = 'VARCHAR' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY events DESC, value) AS INTEGER) AS rank, value, events, unique_users
FROM a ORDER BY rank LIMIT 10"""


def named_metric_series(spark, base, as_of=AS_OF):
    """Hourly page views, unique visitors and error rate over the closed last 24 hours."""
    return E.named_metric_series(_ev(spark, base), as_of)


NAMED_METRIC_SERIES_SQL = f"""WITH {_EV}
SELECT date_trunc('hour', t) AS bucket, count(*) FILTER (WHERE event_type = 'page_view') AS pageviews,
       count(DISTINCT user_id) AS unique_visitors,
       count(*) FILTER (WHERE event_type = 'error') / count(*) * 100 AS error_rate
FROM ev WHERE t BETWEEN {_NOW} - INTERVAL 24 HOUR AND {_NOW} GROUP BY 1 ORDER BY 1"""


def named_metric_reports(spark, base, as_of=AS_OF):
    """Top pages, time series, trend and current value of page views, unique visitors and error rate."""
    return E.named_metric_reports(_ev(spark, base), as_of)


_METRICS = """count(*) FILTER (WHERE event_type = 'page_view')::DOUBLE AS pageviews, count(DISTINCT user_id)::DOUBLE AS unique_visitors,
         count(*) FILTER (WHERE event_type = 'error') / nullif(count(*), 0) * 100 AS error_rate"""
_EACH_METRIC = "UNPIVOT INCLUDE NULLS (value FOR metric IN (pageviews, unique_visitors, error_rate))"
NAMED_METRIC_REPORTS_SQL = f"""WITH {_EV},
week AS (SELECT * FROM ev WHERE t > {_NOW} - INTERVAL 7 DAY AND t <= {_NOW}),
top AS (SELECT page, {_METRICS} FROM week WHERE page IS NOT NULL GROUP BY 1),
hours AS (SELECT date_trunc('hour', t) AS bucket, page, {_METRICS} FROM ev
          WHERE t BETWEEN {_NOW} - INTERVAL 24 HOUR AND {_NOW} GROUP BY 1, 2),
days AS (SELECT date_trunc('day', t) AS bucket, {_METRICS} FROM week GROUP BY 1),
now_ AS (SELECT {_METRICS} FROM ev WHERE t > {_NOW} - INTERVAL 5 MINUTE AND t <= {_NOW})
SELECT 'top' AS report, metric, NULL::TIMESTAMP AS bucket, page,
       (row_number() OVER (PARTITION BY metric ORDER BY value DESC, page))::INT AS rank, value
FROM (FROM top {_EACH_METRIC}) QUALIFY rank <= 10
UNION ALL SELECT 'timeseries', metric, bucket, page, NULL, value FROM (FROM hours {_EACH_METRIC})
UNION ALL SELECT 'trend', metric, bucket, NULL, NULL, value FROM (FROM days {_EACH_METRIC})
UNION ALL SELECT 'realtime', metric, NULL, NULL, NULL, value FROM (FROM now_ {_EACH_METRIC})"""


def entity_timeline(spark, base, as_of=AS_OF):
    """Last seven days of events of the most active user, newest first."""
    return E.entity_timeline(_ev(spark, base), as_of)


ENTITY_TIMELINE_SQL = f"""WITH {_EV},
w AS (SELECT * FROM ev WHERE t > {_NOW} - INTERVAL 7 DAY AND t <= {_NOW}),
u AS (SELECT user_id FROM w WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT row_number() OVER (ORDER BY t DESC, event_id DESC) AS position, event_id, t AS "time", event_type,
       session_id, page, value
FROM w WHERE user_id = (SELECT user_id FROM u) ORDER BY position"""


# ------------------------------------------------------------- whole-log reports

def counts_by_type(spark, base):
    """Lifetime events per event type."""
    return E.counts_by_type(_ev(spark, base))


COUNTS_BY_TYPE_SQL = f"""WITH {_EV} SELECT event_type, count(*) AS events FROM ev GROUP BY 1"""


def hourly_rollup(spark, base):
    """Hourly per-type rollup of the whole log."""
    return E.hourly_rollup(_ev(spark, base))


HOURLY_ROLLUP_SQL = f"""WITH {_EV}
SELECT date_trunc('hour', t) AS hour, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, CAST(sum(value) AS DOUBLE) / count(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM ev GROUP BY 1, 2"""


def daily_rollup(spark, base):
    """Daily per-type rollup of the whole log with exact daily distinct counts."""
    return E.daily_rollup(_ev(spark, base))


DAILY_ROLLUP_SQL = f"""WITH {_EV}
SELECT date_trunc('day', t) AS day, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT session_id) AS unique_sessions, CAST(sum(value) AS DOUBLE) / count(value) AS avg_value
FROM ev GROUP BY 1, 2"""


def weekday_hour_heatmap(spark, base):
    """Events on the ISO weekday by UTC hour grid, all 168 cells."""
    return E.weekday_hour_heatmap(_ev(spark, base))


WEEKDAY_HOUR_HEATMAP_SQL = f"""WITH {_EV},
g AS (SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) a(d), range(0, 24) b(h)),
c AS (SELECT isodow(t) AS weekday, hour(t) AS hour, count(*) AS events FROM ev GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.events, 0) AS events FROM g LEFT JOIN c USING (weekday, hour)"""


def error_rate_by_page(spark, base):
    """Daily error percentage per page."""
    return E.error_rate_by_page(_ev(spark, base))


ERROR_RATE_BY_PAGE_SQL = f"""WITH {_EV}
SELECT CAST(t AS DATE) AS day, page, count(*) AS events, count(*) FILTER (WHERE event_type = 'error') AS errors,
       count(*) FILTER (WHERE event_type = 'error') / count(*) * 100 AS error_pct
FROM ev WHERE page IS NOT NULL GROUP BY 1, 2"""


def user_activity_profile(spark, base):
    """Per-user events, sessions, first and last seen, active days, purchases and revenue."""
    return E.user_activity_profile(_ev(spark, base))


USER_ACTIVITY_PROFILE_SQL = f"""WITH {_EV}
SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions, min(t) AS first_seen, max(t) AS last_seen,
       count(DISTINCT CAST(t AS DATE)) AS active_days, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(value) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38, 9)) AS revenue
FROM ev WHERE user_id IS NOT NULL GROUP BY 1"""


def session_summary_by_day(spark, base):
    """Daily session statistics from client session ids."""
    return E.session_summary_by_day(_ev(spark, base))


SESSION_SUMMARY_BY_DAY_SQL = f"""WITH {_EV},
s AS (SELECT session_id, min(t) AS t0, max(t) AS t1, count(*) AS n FROM ev WHERE session_id IS NOT NULL GROUP BY 1)
SELECT CAST(t0 AS DATE) AS day, count(*) AS sessions, sum(n)::DOUBLE / count(*) AS avg_events,
       count(*) FILTER (WHERE n = 1) AS bounces,
       sum(epoch_us(t1) - epoch_us(t0))::DOUBLE / count(*) / 1e6 AS avg_duration_s
FROM s GROUP BY 1"""


def live_counters(spark, base, as_of=AS_OF):
    """Total events, events in the last five minutes and minute, and the per-second rate."""
    return E.live_counters(_ev(spark, base), as_of)


LIVE_COUNTERS_SQL = f"""WITH {_EV}
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE t <= {_NOW} AND t > {_NOW} - INTERVAL 300 SECOND) AS last_5min,
       count(*) FILTER (WHERE t <= {_NOW} AND t > {_NOW} - INTERVAL 300 SECOND) / 300.0 AS events_per_second,
       count(*) FILTER (WHERE t <= {_NOW} AND t > {_NOW} - INTERVAL 60 SECOND) AS active_now
FROM ev"""


def throughput_last_minute(spark, base, as_of=AS_OF):
    """Requests per minute and events per second over the last minute."""
    return E.throughput(_ev(spark, base), as_of)


THROUGHPUT_LAST_MINUTE_SQL = f"""WITH {_EV}
SELECT count(*) AS requests_per_minute, count(*) / 60.0 AS events_per_second
FROM ev WHERE t <= {_NOW} AND t > {_NOW} - INTERVAL 60 SECOND"""


def per_second_series(spark, base, as_of=AS_OF):
    """Per-second counts of the last minute, latest sixty non-empty seconds."""
    return E.per_second_series(_ev(spark, base), as_of)


PER_SECOND_SERIES_SQL = f"""WITH {_EV},
s AS (SELECT date_trunc('second', t) AS second, count(*) AS count
      FROM ev WHERE t <= {_NOW} AND t > {_NOW} - INTERVAL 60 SECOND GROUP BY 1),
r AS (SELECT second, count, sum(count) OVER () AS total, row_number() OVER (ORDER BY second DESC) AS rn FROM s)
SELECT second, count, CAST(total AS BIGINT) AS total FROM r WHERE rn <= 60 ORDER BY second"""


def success_error_rate(spark, base):
    """Success percentage and errors per thousand events over the whole log."""
    return E.success_error_rate(_ev(spark, base))


SUCCESS_ERROR_RATE_SQL = f"""WITH {_EV},
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE event_type = 'error') AS e FROM ev)
SELECT n AS events, e AS errors, CASE WHEN n = 0 THEN 0.0 ELSE (n - e) / n * 100 END AS success_pct,
       CASE WHEN n = 0 THEN 0.0 ELSE e / n * 1000 END AS errors_per_thousand FROM c"""

_LAT = f"""{_EV},
smp AS (SELECT event_id, t, CAST(properties->>'$.responseTime' AS DOUBLE) AS latency
        FROM ev WHERE json_valid(properties)
          AND json_type(properties, '$.responseTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
last AS (SELECT * FROM smp ORDER BY t DESC, event_id DESC LIMIT 100)"""


def latency_average(spark, base, n=100):
    """Floor of the mean of the last 100 response times."""
    return E.latency_average(_ev(spark, base), n)


LATENCY_AVERAGE_SQL = f"""WITH {_LAT}
SELECT count(*) AS samples, CAST(floor(avg(latency)) AS BIGINT) AS avg_latency FROM last"""


def latency_p95(spark, base, n=100):
    """95th percentile of the last 100 response times by the index rule."""
    return E.latency_p95(_ev(spark, base), n)


LATENCY_P95_SQL = f"""WITH {_LAT}
SELECT count(*) AS samples,
       list_sort(list(latency))[CAST(floor(count(*) * 0.95::DOUBLE) AS BIGINT) + 1] AS p95 FROM last"""


def latency_histogram(spark, base, n=100):
    """Five-bin histogram of the last 100 response times."""
    return E.latency_histogram(_ev(spark, base), n)


LATENCY_HISTOGRAM_SQL = f"""WITH {_LAT},
bins AS (SELECT * FROM (VALUES ('<50', NULL, 50.0), ('50-100', 50.0, 100.0), ('100-200', 100.0, 200.0),
                               ('200-300', 200.0, 300.0), ('300+', 300.0, NULL)) b(bin, lo, hi))
SELECT bin, CAST(lo AS DOUBLE) AS lower,
       (SELECT count(*) FROM last WHERE (lo IS NULL OR latency >= lo) AND (hi IS NULL OR latency < hi)) AS count
FROM bins"""


def latency_stats_by_endpoint(spark, base, n=100):
    """Per endpoint, statistics of its last 100 response times."""
    return E.latency_stats_by_endpoint(_ev(spark, base), n)


LATENCY_STATS_BY_ENDPOINT_SQL = f"""WITH {_EV},
smp AS (SELECT event_id, t, properties->>'$.endpoint' AS endpoint,
               CAST(properties->>'$.responseTime' AS DOUBLE) AS latency
        FROM ev WHERE json_valid(properties) AND json_type(properties, '$.responseTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(properties, '$.endpoint') = 'VARCHAR'),
r AS (SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY t DESC, event_id DESC) AS rn FROM smp)
SELECT endpoint, count(*) AS samples, CAST(floor(avg(latency)) AS BIGINT) AS avg_latency,
       list_sort(list(latency))[CAST(floor(count(*) * 0.95::DOUBLE) AS BIGINT) + 1] AS p95,
       max(latency) AS max_latency, count(*) FILTER (WHERE latency >= 300) AS slow
FROM r WHERE rn <= 100 GROUP BY 1"""


def approx_latency_quantiles(spark, base):
    """Approximate p50, p90 and p99 response time per endpoint over the whole log."""
    return E.approx_latency_quantiles(_ev(spark, base))


def hourly_endpoint_latency(spark, base):
    """Approximate p50, p95 and p99 response time per endpoint and hour."""
    return E.hourly_endpoint_latency(_ev(spark, base))


def approx_unique_users_by_hour(spark, base):
    """Approximate distinct users per hour and event type."""
    return E.approx_unique_users_by_hour(_ev(spark, base))


def recent_events(spark, base, n=50):
    """The 50 newest events, oldest first, with the lifetime total."""
    return E.recent_events(_ev(spark, base), n)


RECENT_EVENTS_SQL = f"""WITH {_EV},
top AS (SELECT * FROM ev ORDER BY t DESC, event_id DESC LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY t, event_id) AS INTEGER) AS position, event_id, t AS "time", event_type,
       user_id, value, (SELECT count(*) FROM ev) AS total
FROM top ORDER BY position"""


def filter_by_properties(spark, base):
    """Orders with an items list paid in euros, found by JSON property."""
    return E.filter_by_properties(_ev(spark, base))


FILTER_BY_PROPERTIES_SQL = f"""WITH {_EV}
SELECT event_id, t AS "time", event_type, user_id, value,
       CASE WHEN json_type(properties, '$.items') = 'ARRAY' THEN CAST(json_array_length(properties, '$.items') AS INTEGER) END
         AS item_count
FROM ev WHERE json_valid(properties) AND json_type(properties) = 'OBJECT'
  AND json_type(properties, '$.items') IS NOT NULL
  AND json_type(properties, '$.currency') = 'VARCHAR' AND properties->>'$.currency' = 'EUR'"""


# ------------------------------------------------------------- behaviour

def sessionize_events(spark, base):
    """Per-user sessions split by more than 30 minutes of inactivity."""
    return bh.sessionize(_ev(spark, base))


SESSIONIZE_EVENTS_SQL = f"""WITH {_EV},
u AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t, event_id) AS prev FROM ev WHERE user_id IS NOT NULL),
m AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(t) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sno FROM u)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(DISTINCT page) AS pages
FROM m GROUP BY user_id, sno"""


def page_transition_counts(spark, base):
    """Counts of consecutive page pairs within client sessions."""
    return bh.page_transitions(_ev(spark, base))


PAGE_TRANSITION_COUNTS_SQL = f"""WITH {_EV},
p AS (SELECT session_id, page AS to_page, lag(page) OVER (PARTITION BY session_id ORDER BY t, event_id) AS from_page
      FROM ev WHERE session_id IS NOT NULL AND page IS NOT NULL)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM p WHERE from_page IS NOT NULL GROUP BY 1, 2"""


def funnel_conversion(spark, base):
    """Users passing page view, add to cart and purchase in order within 24 hours."""
    return bh.funnel(_ev(spark, base))


FUNNEL_CONVERSION_SQL = f"""WITH {_EV},
a AS (SELECT user_id, min(t) AS t1 FROM ev WHERE user_id IS NOT NULL AND event_type = 'page_view' GROUP BY 1),
b AS (SELECT a.user_id, a.t1, min(e.t) AS t2 FROM a JOIN ev e ON e.user_id = a.user_id AND e.event_type = 'add_to_cart'
        AND e.t > a.t1 AND e.t <= a.t1 + INTERVAL 24 HOUR GROUP BY 1, 2),
c AS (SELECT b.user_id, min(e.t) AS t3 FROM b JOIN ev e ON e.user_id = b.user_id AND e.event_type = 'purchase'
        AND e.t > b.t2 AND e.t <= b.t1 + INTERVAL 24 HOUR GROUP BY 1)
SELECT 1 AS step, 'page_view' AS name, (SELECT count(*) FROM a) AS users
UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM b)
UNION ALL SELECT 3, 'purchase', (SELECT count(*) FROM c)"""


def daily_active_users(spark, base):
    """Daily, weekly and monthly active users for every day."""
    return bh.active_users(_ev(spark, base))


DAILY_ACTIVE_USERS_SQL = f"""WITH {_EV},
ud AS (SELECT DISTINCT user_id, CAST(t AS DATE) AS d FROM ev WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(CAST(t AS DATE)), max(CAST(t AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM ev)
SELECT day,
       (SELECT count(*) FROM ud WHERE d = day) AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE d BETWEEN day - 6 AND day) AS wau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE d BETWEEN day - 29 AND day) AS mau
FROM days"""


def weekly_retention_cohorts(spark, base):
    """Weekly retention by cohort of first activity week."""
    return bh.retention_cohorts(_ev(spark, base))


WEEKLY_RETENTION_COHORTS_SQL = f"""WITH {_EV},
uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', t) AS DATE) AS wk FROM ev WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_week, CAST((uw.wk - f.cohort_week) / 7 AS INTEGER) AS week_offset, sz.cohort_size,
       count(*) AS active_users, count(*) / sz.cohort_size AS retention
FROM uw JOIN f USING (user_id) JOIN sz USING (cohort_week) GROUP BY 1, 2, 3"""


# ------------------------------------------------------------- metric series

_MS = """ms AS (SELECT "time" AT TIME ZONE 'UTC' AS t, metric_name, metric_value, tags, dimensions FROM metric_samples)"""


def metric_series_by_tag(spark, base):
    """Hourly count, mean, min and max of each metric per host tag."""
    return se.metric_series_by_tag(_ms(spark, base))


METRIC_SERIES_BY_TAG_SQL = f"""WITH {_MS}
SELECT metric_name, date_trunc('hour', t) AS hour,
       CASE WHEN json_valid(tags) AND json_type(tags, '$.host') = 'VARCHAR' THEN tags->>'$.host' END AS host,
       count(*) AS samples, CAST(sum(metric_value) AS DOUBLE) / count(*) AS mean_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value
FROM ms GROUP BY 1, 2, 3"""


def device_location_rollup(spark, base):
    """Daily sensor statistics per location and metric with reporting devices."""
    return se.device_location_rollup(_ms(spark, base))


DEVICE_LOCATION_ROLLUP_SQL = f"""WITH {_MS},
d AS (SELECT *, tags->>'$.location' AS location, tags->>'$.device' AS device FROM ms
      WHERE json_valid(tags) AND json_type(tags, '$.location') = 'VARCHAR' AND json_type(tags, '$.device') = 'VARCHAR')
SELECT CAST(t AS DATE) AS day, location, metric_name, count(*) AS samples, count(DISTINCT device) AS devices,
       CAST(sum(metric_value) AS DOUBLE) / count(*) AS mean_value, min(metric_value) AS min_value,
       max(metric_value) AS max_value
FROM d GROUP BY 1, 2, 3"""

_TRADES = f"""{_MS},
tr AS (SELECT tags->>'$.symbol' AS symbol, t, metric_value AS price,
              CASE WHEN json_valid(dimensions) AND json_type(dimensions, '$.qty') IN ('BIGINT', 'UBIGINT')
                   THEN CAST(dimensions->>'$.qty' AS BIGINT) END AS qty
       FROM ms WHERE metric_name = 'trade_price' AND json_valid(tags) AND json_type(tags, '$.symbol') = 'VARCHAR')"""


def ohlcv_bars(spark, base):
    """Hourly open, high, low, close and volume per traded symbol."""
    return se.ohlcv(_ms(spark, base))


OHLCV_BARS_SQL = f"""WITH {_TRADES}
SELECT symbol, date_trunc('hour', t) AS hour, arg_min(price, (t, price)) AS open, max(price) AS high,
       min(price) AS low, arg_max(price, (t, price)) AS close, CAST(sum(abs(coalesce(qty, 0))) AS BIGINT) AS volume,
       count(*) AS trades
FROM tr GROUP BY 1, 2"""


def running_position(spark, base):
    """Cumulative signed position per symbol after every trade time."""
    return se.running_position(_ms(spark, base))


RUNNING_POSITION_SQL = f"""WITH {_TRADES},
p AS (SELECT symbol, t, count(*) AS n, sum(qty) AS q FROM tr WHERE qty IS NOT NULL GROUP BY 1, 2)
SELECT symbol, t AS "time", n AS trades_at_time,
       CAST(sum(q) OVER (PARTITION BY symbol ORDER BY t ROWS UNBOUNDED PRECEDING) AS BIGINT) AS position
FROM p"""


def daily_trading_profit(spark, base):
    """Daily profit and loss of every traded symbol, open positions valued at the closing price."""
    return se.daily_profit(_ms(spark, base))


DAILY_TRADING_PROFIT_SQL = """WITH ms AS (SELECT DISTINCT * FROM metric_samples WHERE metric_name = 'trade_price'),
tr AS (SELECT tags->>'$.symbol' AS symbol, "time" AT TIME ZONE 'UTC' AS t, metric_value AS price, CAST(dimensions->>'$.qty' AS DECIMAL(9, 0)) AS qty
       FROM ms WHERE json_valid(tags) AND json_type(tags, '$.symbol') = 'VARCHAR'
         AND json_valid(dimensions) AND json_type(dimensions, '$.qty') IN ('BIGINT', 'UBIGINT')),
days AS (SELECT symbol, CAST(unnest(range(min(t)::DATE, (SELECT max(t)::DATE + 1 FROM tr), INTERVAL 1 DAY)) AS DATE) AS "day" FROM tr GROUP BY 1),
held AS (SELECT symbol, "day", arg_max(price, (t, price)) AS "close", sum(qty) AS position, sum(qty * price) AS paid
         FROM days JOIN tr USING (symbol) WHERE t::DATE <= "day" GROUP BY 1, 2),
worth AS (SELECT *, CAST(position AS DECIMAL(9, 0)) * "close" - paid AS total_profit FROM held)
SELECT symbol, "day", "close", CAST(position AS BIGINT) AS position,
       total_profit - coalesce(lag(total_profit) OVER (PARTITION BY symbol ORDER BY "day"), 0) AS profit, total_profit FROM worth"""


def moving_average(spark, base):
    """Trailing one-hour average of CPU usage per host at every sample time."""
    return se.moving_average(_ms(spark, base))


MOVING_AVERAGE_SQL = f"""WITH {_MS},
c AS (SELECT tags->>'$.host' AS host, t, metric_value FROM ms
      WHERE metric_name = 'cpu_usage' AND json_valid(tags) AND json_type(tags, '$.host') = 'VARCHAR'),
ts AS (SELECT DISTINCT host, t FROM c)
SELECT ts.host, ts.t AS "time", count(*) AS samples_in_window,
       CAST(sum(c.metric_value) AS DOUBLE) / count(*) AS moving_avg
FROM ts JOIN c ON c.host = ts.host AND c.t > ts.t - INTERVAL 1 HOUR AND c.t <= ts.t GROUP BY 1, 2"""


def metric_anomalies(spark, base):
    """Samples more than three standard deviations from their 30 predecessors' mean."""
    return se.metric_anomalies(_ms(spark, base))


METRIC_ANOMALIES_SQL = f"""WITH {_MS},
d AS (SELECT DISTINCT * FROM ms WHERE metric_name <> 'trade_price'),
p AS (SELECT metric_name, coalesce(CASE WHEN json_valid(tags) AND json_type(tags, '$.host') = 'VARCHAR' THEN tags->>'$.host' END,
                                   CASE WHEN json_valid(tags) AND json_type(tags, '$.device') = 'VARCHAR' THEN tags->>'$.device' END)
             AS source, t, metric_value FROM d),
w AS (SELECT *, count(*) OVER f AS n, avg(metric_value::DOUBLE) OVER f AS baseline_mean,
             stddev_samp(metric_value::DOUBLE) OVER f AS baseline_std
      FROM p WHERE source IS NOT NULL
      WINDOW f AS (PARTITION BY metric_name, source ORDER BY t, metric_value ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT metric_name, source, t AS "time", metric_value, baseline_mean, baseline_std,
       (metric_value::DOUBLE - baseline_mean) / baseline_std AS z
FROM w WHERE n = 30 AND baseline_std > 0 AND abs((metric_value::DOUBLE - baseline_mean) / baseline_std) > 3"""


def seasonal_metric_baseline(spark, base, split="2026-11-24T00:00:00", end=AS_OF):
    """Hour-of-week baseline per series; count last week's samples that break it."""
    return se.seasonal_baseline(_ms(spark, base), split, end)


SEASONAL_METRIC_BASELINE_SQL = f"""WITH {_MS},
p AS (SELECT metric_name, coalesce(CASE WHEN json_valid(tags) AND json_type(tags, '$.host') = 'VARCHAR' THEN tags->>'$.host' END,
                                   CASE WHEN json_valid(tags) AND json_type(tags, '$.device') = 'VARCHAR' THEN tags->>'$.device' END)
             AS source, t, metric_value::DOUBLE AS v, (isodow(t) - 1) * 24 + hour(t) AS cell
      FROM ms WHERE metric_name <> 'trade_price'),
tr AS (SELECT metric_name, source, cell, count(*) AS tn, avg(v) AS mu, stddev_samp(v) AS sd FROM p
       WHERE source IS NOT NULL AND t < TIMESTAMP '2026-11-24 00:00:00' GROUP BY 1, 2, 3),
te AS (SELECT * FROM p WHERE source IS NOT NULL AND t >= TIMESTAMP '2026-11-24 00:00:00' AND t < {_NOW})
SELECT te.metric_name, te.source, count(*) AS test_samples,
       count(*) FILTER (WHERE tn >= 2 AND sd > 0) AS scored,
       count(*) FILTER (WHERE tn >= 2 AND sd > 0 AND abs(v - mu) > 3 * sd) AS flagged
FROM te LEFT JOIN tr USING (metric_name, source, cell) GROUP BY 1, 2"""


# ------------------------------------------------------------- page views

_PV = r"""pv AS (SELECT *, regexp_matches(page_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)') AS ok,
              regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)', 2) AS host,
              regexp_extract(page_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)', 3) AS p
       FROM page_views)"""


def page_view_stats(spark, base):
    """Views, visitors and mean duration per URL path."""
    return pg.page_view_stats(_pv(spark, base))


PAGE_VIEW_STATS_SQL = f"""WITH {_PV}
SELECT CASE WHEN p = '' THEN '/' ELSE p END AS path, count(*) AS views, count(DISTINCT user_id) AS visitors,
       avg(duration::DOUBLE) AS avg_duration
FROM pv WHERE ok AND host <> '' GROUP BY 1"""


def referrer_host_stats(spark, base):
    """Views, visitors and mean duration per referring host."""
    return pg.referrer_host_stats(_pv(spark, base))


REFERRER_HOST_STATS_SQL = r"""WITH r AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(referrer, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)', 2),
                                          '^.*@', ''), ':[0-9]*$', '') AS h,
         regexp_matches(referrer, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)') AS ok
  FROM page_views)
SELECT CASE WHEN ok AND h <> '' THEN lower(h) END AS referrer_host, count(*) AS views,
       count(DISTINCT user_id) AS visitors, avg(duration::DOUBLE) AS avg_duration
FROM r GROUP BY 1"""


def related_pages(spark, base, k=5):
    """For every page, the pages most often visited in the same sessions."""
    return bh.related_pages(_ev(spark, base), k)


RELATED_PAGES_SQL = """WITH v AS (SELECT DISTINCT session_id, page FROM tracked_events WHERE session_id IS NOT NULL AND page IS NOT NULL),
n AS (SELECT page, count(*) AS n FROM v GROUP BY 1),
s AS (SELECT x.page, y.page AS related_page, count(*) AS shared FROM v x JOIN v y USING (session_id) WHERE x.page <> y.page GROUP BY 1, 2),
r AS (SELECT s.page, related_page, shared, shared / (a.n + b.n - shared) AS similarity
      FROM s JOIN n a ON a.page = s.page JOIN n b ON b.page = related_page)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page))::INT AS rank, related_page,
       shared AS shared_sessions, similarity
FROM r QUALIFY rank <= 5"""


def referrer_conversion(spark, base):
    """Purchases and revenue by the referring host of each user's first page view."""
    events = E.one_per_event(_ev(spark, base).select("event_id", "time", "event_type", "user_id", "value"))
    return pg.referrer_conversion(_pv(spark, base), events)


REFERRER_CONVERSION_SQL = r"""WITH r AS (
  SELECT user_id, "time" AS t, regexp_replace(regexp_replace(regexp_extract(referrer, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)', 2),
                                                             '^.*@', ''), ':[0-9]*$', '') AS h,
         regexp_matches(referrer, '^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)') AS ok
  FROM page_views WHERE user_id IS NOT NULL),
f AS (SELECT user_id, t, CASE WHEN ok AND h <> '' THEN lower(h) END AS host FROM r
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t, host NULLS LAST) = 1),
p AS (SELECT f.user_id, count(*) AS purchases, sum(value) AS revenue
      FROM f JOIN (SELECT DISTINCT event_id, "time", event_type, user_id, value FROM tracked_events) e ON e.user_id = f.user_id
      WHERE e.event_type = 'purchase' AND e."time" >= f.t GROUP BY 1)
SELECT host AS referrer_host, count(*) AS visitors, count(purchases) AS buyers, coalesce(sum(purchases), 0)::BIGINT AS purchases,
       coalesce(sum(revenue), 0)::DECIMAL(38, 9) AS revenue, count(purchases) / count(*) AS conversion
FROM f LEFT JOIN p USING (user_id) GROUP BY 1"""


# ------------------------------------------------------------- alerts

def list_alert_rules(spark, base):
    """All alert rules, newest first."""
    use_utc(spark)
    return al.list_rules(src.rules(spark, base))


LIST_ALERT_RULES_SQL = """SELECT id, name, metric_name, condition, threshold, window_minutes, enabled,
       last_triggered AT TIME ZONE 'UTC' AS last_triggered, created_at AT TIME ZONE 'UTC' AS created_at
FROM alert_rules ORDER BY created_at DESC, id DESC"""


def evaluate_alert_rules(spark, base, as_of=AS_OF):
    """Every enabled rule at each minute of the last day against its windowed mean."""
    first, last = al.last_day_ticks(as_of)
    return al.evaluate_rules(src.rules(spark, base), _ms(spark, base), first, last)


_EVAL_TEMPLATE = """WITH ticks AS (SELECT unnest(generate_series(TIMESTAMP '{first}', TIMESTAMP '{last}', INTERVAL 1 MINUTE)) AS tick),
r AS (SELECT * FROM alert_rules WHERE enabled),
ms AS (SELECT "time" AT TIME ZONE 'UTC' AS t, metric_name, metric_value FROM metric_samples),
e AS (SELECT r.id AS rule_id, ticks.tick, r.condition, r.threshold,
             (SELECT count(*) FROM ms WHERE ms.metric_name = r.metric_name
                AND ms.t > ticks.tick - r.window_minutes * INTERVAL 1 MINUTE AND ms.t <= ticks.tick) AS samples,
             (SELECT CAST(sum(metric_value) AS DOUBLE) / count(*) FROM ms WHERE ms.metric_name = r.metric_name
                AND ms.t > ticks.tick - r.window_minutes * INTERVAL 1 MINUTE AND ms.t <= ticks.tick) AS mean_value
      FROM r CROSS JOIN ticks)
SELECT rule_id, tick, samples, mean_value,
       coalesce(CASE condition WHEN 'greater_than' THEN mean_value > threshold::DOUBLE
                               WHEN 'less_than' THEN mean_value < threshold::DOUBLE
                               WHEN 'greater_than_or_equal' THEN mean_value >= threshold::DOUBLE
                               WHEN 'less_than_or_equal' THEN mean_value <= threshold::DOUBLE ELSE false END, false)
         AS firing
FROM e"""

EVALUATE_ALERT_RULES_SQL = _EVAL_TEMPLATE.format(first="2026-11-30 00:01:00", last="2026-12-01 00:00:00")


def alert_rule_summary(spark, base, as_of=AS_OF):
    """Per enabled rule: firing minutes, episodes, last trigger and largest firing mean."""
    first = HISTORY_START + timedelta(minutes=1)
    return al.rule_summary(src.rules(spark, base), _ms(spark, base), first, as_of)


# Dense per-minute evaluation over the whole history in DuckDB: running sums over a
# grid of every minute, the window sum being the difference of two running sums.
DENSE_ALERT_EVALUATION = """WITH r AS (SELECT id AS rule_id, metric_name, condition, threshold::DOUBLE AS thr,
                  window_minutes::BIGINT AS w FROM alert_rules WHERE enabled),
ms AS (SELECT metric_name, CAST(ceil(epoch_us("time") / 60000000.0) AS BIGINT) AS m, metric_value FROM metric_samples),
sm AS (SELECT metric_name, m, sum(metric_value) AS s, count(*) AS c FROM ms GROUP BY 1, 2),
bounds AS (SELECT epoch_us(TIMESTAMPTZ '2026-09-01 00:01:00+00') // 60000000 AS t0,
                  epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') // 60000000 AS t1),
grid AS (SELECT r.rule_id, g.m FROM r, bounds, LATERAL (SELECT unnest(range(bounds.t0 - r.w, bounds.t1 + 1)) AS m) g),
filled AS (SELECT grid.rule_id, grid.m, coalesce(sm.s, 0) AS s, coalesce(sm.c, 0) AS c
           FROM grid JOIN r USING (rule_id) LEFT JOIN sm ON sm.metric_name = r.metric_name AND sm.m = grid.m),
run AS (SELECT rule_id, m, sum(s) OVER (PARTITION BY rule_id ORDER BY m) AS ps,
               sum(c) OVER (PARTITION BY rule_id ORDER BY m) AS pc FROM filled),
ev AS (SELECT a.rule_id, a.m, a.pc - b.pc AS n, (a.ps - b.ps)::DOUBLE AS tot
       FROM run a JOIN r USING (rule_id) JOIN run b ON b.rule_id = a.rule_id AND b.m = a.m - r.w, bounds
       WHERE a.m >= bounds.t0),
f AS (SELECT ev.rule_id, ev.m, CASE WHEN n > 0 THEN tot / n END AS mean,
             coalesce(CASE r.condition WHEN 'greater_than' THEN tot / n > thr WHEN 'less_than' THEN tot / n < thr
                                       WHEN 'greater_than_or_equal' THEN tot / n >= thr
                                       WHEN 'less_than_or_equal' THEN tot / n <= thr END AND n > 0, false) AS firing
      FROM ev JOIN r USING (rule_id)),
runs AS (SELECT rule_id, m, mean, m - row_number() OVER (PARTITION BY rule_id ORDER BY m) AS g FROM f WHERE firing),
ep AS (SELECT rule_id, min(m) AS m0, max(m) AS m1, arg_min(mean, m) AS first_mean, count(*) AS minutes,
              max(mean) AS max_mean FROM runs GROUP BY rule_id, g)"""

ALERT_RULE_SUMMARY_SQL = DENSE_ALERT_EVALUATION + """,
per AS (SELECT rule_id, sum(minutes) AS firing_minutes, count(*) AS episodes, max(m0) AS last_m, max(max_mean) AS max_mean
        FROM ep GROUP BY 1)
SELECT a.id AS rule_id, a.name, coalesce(per.firing_minutes, 0)::BIGINT AS firing_minutes,
       coalesce(per.episodes, 0)::BIGINT AS episodes,
       CASE WHEN per.last_m IS NOT NULL THEN make_timestamp(per.last_m * 60000000) END AS last_triggered, per.max_mean
FROM alert_rules a LEFT JOIN per ON per.rule_id = a.id WHERE a.enabled"""
