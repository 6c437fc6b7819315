"""Ingest front as table jobs: validate raw request bodies per route, turn accepted
ones into event, metric or rule rows, and give every request a status and reason.

Requests are independent, so every rule here is a narrow per-row projection (no
shuffle).  Bodies are parsed once into a VARIANT, which keeps JSON types: an absent
key, an explicit null, a string and a number are all told apart.  A body that is not
valid JSON, or repeats a key, does not parse and is rejected as malformed (except on
the lenient route, which reads repeated keys last-one-wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import jsonpath as J

EVENT_KEYS = ["event_type", "user_id", "session_id", "page", "value", "properties"]
# Character limits of the stored columns.
MAX_EVENT_TYPE = 50
MAX_ID = 100
MAX_PAGE = 255
MAX_METRIC_NAME = 100
MAX_RULE_NAME = 100
MAX_CONDITION = 20
MAX_BATCH = 1000

DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

ROUTE_EVENT = "/api/ingest/event"
ROUTE_BATCH = "/api/ingest/batch"
ROUTE_METRIC = "/api/ingest/metric"
ROUTE_LENIENT = "/api/ingest"
ROUTE_RULE = "/api/alerts/create"


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check (a check is a Column true when it passes)."""
    out = F.lit(None).cast("string")
    for ok, reason in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def _str_ok(v: Column, key: str, max_len: int, required: bool) -> tuple[Column, str]:
    path = f"$.{key}"
    k = J.kind(v, path)
    s = F.try_variant_get(v, path, "string")
    good = (k == "STRING") & (F.length(s) >= 1) & (F.length(s) <= max_len)
    if required:
        return good, f"{key} must be a non-empty string of at most {max_len} characters"
    return k.isNull() | good, f"{key} must be a non-empty string of at most {max_len} characters"


def numeric_member(v: Column, key: str) -> Column:
    """True when the member is a JSON number or a string holding a decimal number."""
    path = f"$.{key}"
    k = J.kind(v, path)
    return J.is_number(v, path) | ((k == "STRING") & F.try_variant_get(v, path, "string").rlike(DECIMAL_TEXT))


def decimal_member(v: Column, key: str) -> Column:
    """The member as decimal(28,9) from a JSON number or numeric string, rounded to 9 places; NULL if it does not fit."""
    path = f"$.{key}"
    as_num = F.try_variant_get(v, path, "decimal(38,18)")
    txt = F.trim(F.try_variant_get(v, path, "string"))
    from_text = txt.try_cast("decimal(38,18)")
    dbl = F.try_variant_get(v, path, "double")
    raw = F.when(J.is_number(v, path), F.coalesce(as_num, dbl.try_cast("decimal(38,18)"))).otherwise(
        F.coalesce(from_text, txt.try_cast("double").try_cast("decimal(38,18)")))
    return F.round(raw, 9).try_cast("decimal(28,9)")


def members(v: Column) -> Column:
    """The top-level members of a JSON object VARIANT as a map of VARIANT values
    (NULL when it is not an object).  Reading members from this map keeps each
    check to a small scalar instead of re-navigating the whole document."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _member_kind(m: Column, key: str) -> Column:
    t = F.schema_of_variant(m[key])
    return F.substring_index(F.substring_index(t, "<", 1), "(", 1)


def _member_str_ok(m: Column, key: str, max_len: int, required: bool) -> tuple[Column, str]:
    s = F.try_variant_get(m[key], "$", "string")
    good = (_member_kind(m, key) == "STRING") & (F.length(s) >= 1) & (F.length(s) <= max_len)
    reason = f"{key} must be a non-empty string of at most {max_len} characters"
    return (good, reason) if required else (m[key].isNull() | good, reason)


def event_checks(v: Column) -> list[tuple[Column, str]]:
    """Checks of the single-event payload on a VARIANT, in the order they are reported."""
    m = members(v)
    vk = _member_kind(m, "value")
    numeric = vk.isin("BIGINT", "DECIMAL", "DOUBLE") | (
        (vk == "STRING") & F.try_variant_get(m["value"], "$", "string").rlike(DECIMAL_TEXT))
    return [
        (m.isNotNull(), "body must be a JSON object"),
        (F.size(F.array_except(F.map_keys(m), F.array(*[F.lit(k) for k in EVENT_KEYS]))) == 0, "unknown key"),
        (m["event_type"].isNotNull(), "event_type is required"),
        _member_str_ok(m, "event_type", MAX_EVENT_TYPE, True),
        _member_str_ok(m, "user_id", MAX_ID, False),
        _member_str_ok(m, "session_id", MAX_ID, False),
        _member_str_ok(m, "page", MAX_PAGE, False),
        (m["value"].isNull() | numeric, "value must be a number"),
        (m["value"].isNull() | decimal_member(v, "value").isNotNull(), "value does not fit decimal(28,9)"),
        (m["properties"].isNull() | (_member_kind(m, "properties") == "OBJECT"), "properties must be an object"),
    ]


def event_valid(v: Column) -> Column:
    ok = F.lit(True)
    for c, _ in event_checks(v):
        ok = ok & F.coalesce(c, F.lit(False))
    return ok


def event_fields(v: Column, numeric_zero_as_null: bool, text_zero_as_null: bool) -> list[Column]:
    """Stored event columns from a validated single-event VARIANT."""
    val = decimal_member(v, "value")
    is_num = J.is_number(v, "$.value")
    zero = val == F.lit(0)
    null_it = (is_num & F.lit(numeric_zero_as_null)) | (~is_num & F.lit(text_zero_as_null))
    props = F.when(J.kind(v, "$.properties").isNull(), F.lit("{}")).otherwise(
        F.to_json(F.variant_get(v, "$.properties", "variant")))
    return [
        F.try_variant_get(v, "$.event_type", "string").alias("event_type"),
        F.try_variant_get(v, "$.user_id", "string").alias("user_id"),
        F.try_variant_get(v, "$.session_id", "string").alias("session_id"),
        F.try_variant_get(v, "$.page", "string").alias("page"),
        F.when(zero & null_it, F.lit(None)).otherwise(val).cast("decimal(28,9)").alias("value"),
        props.alias("properties"),
    ]


def _parsed(requests: DataFrame, route: str | None) -> DataFrame:
    df = requests if route is None else requests.filter(F.col("route") == route)
    return df.withColumn("v", body_variant())


def _malformed(v: Column) -> tuple[Column, str]:
    return v.isNotNull(), "body is not valid JSON or repeats a key"


def single_events(requests: DataFrame, route: str | None = ROUTE_EVENT) -> DataFrame:
    """Validate single-event requests.

    Returns one row per request with ``reason`` (NULL when accepted) and, for accepted
    ones, the event row: time = received_at, value rounded to 9 places with zero
    stored as NULL, properties '{}' when absent, user agent '' stored as NULL."""
    df = _parsed(requests, route)
    v = F.col("v")
    checks = [_malformed(v)] + event_checks(v)
    return df.select(
        "request_id", "route", F.col("received_at").alias("time"), *event_fields(v, True, True),
        "ip_address", F.when(F.col("user_agent") == "", None).otherwise(F.col("user_agent")).alias("user_agent"),
        _first_failure(checks).alias("reason"))


def event_batches(requests: DataFrame, route: str | None = ROUTE_BATCH, max_items: int = MAX_BATCH) -> DataFrame:
    """Validate batch requests: per request ``reason`` and ``items`` (the array), all or nothing."""
    df = _parsed(requests, route)
    v = F.col("v")
    items = F.try_variant_get(v, "$.events", "array<variant>")
    checks = [
        _malformed(v),
        (J.is_object(v), "body must be a JSON object"),
        (J.kind(v, "$.events") == "ARRAY", "events must be an array"),
        (F.size(items) >= 1, "events must hold at least one item"),
        (F.size(items) <= max_items, f"events must hold at most {max_items} items"),
        (F.forall(items, event_valid), "an item fails the event rules"),
    ]
    return df.select("request_id", "route", "received_at", "ip_address", "user_agent",
                     items.alias("items"), _first_failure(checks).alias("reason"))


def batch_items(batches: DataFrame) -> DataFrame:
    """Event rows of accepted batches, one per item: all share time = received_at;
    numeric 0 becomes NULL while the string '0' stays 0; a NULL user agent becomes ''."""
    acc = batches.filter(F.col("reason").isNull())
    ex = acc.select("request_id", "received_at", "ip_address", "user_agent",
                    F.posexplode("items").alias("item_index", "it"))
    it = F.col("it")
    return ex.select("request_id", F.col("item_index").cast("int"), F.col("received_at").alias("time"),
                     *event_fields(it, True, False), "ip_address",
                     F.coalesce("user_agent", F.lit("")).alias("user_agent"))


def metric_checks(v: Column) -> list[tuple[Column, str]]:
    k = J.kind(v, "$.metric_value")
    return [
        _malformed(v),
        (J.is_object(v), "body must be a JSON object"),
        _str_ok(v, "metric_name", MAX_METRIC_NAME, True),
        (k.isNotNull(), "metric_value is required"),
        (k != "VOID", "metric_value must not be null"),
        (numeric_member(v, "metric_value"), "metric_value must be a number"),
        (decimal_member(v, "metric_value").isNotNull(), "metric_value does not fit decimal(28,9)"),
    ]


def metric_fields(v: Column) -> list[Column]:
    """Metric sample columns from a validated metric VARIANT; tags and dimensions are
    JSON text, '{}' when absent or null."""
    def bag(key: str) -> Column:
        kk = J.kind(v, f"$.{key}")
        return F.when(kk.isNull() | (kk == "VOID"), F.lit("{}")).otherwise(
            F.to_json(F.variant_get(v, f"$.{key}", "variant")))

    return [F.try_variant_get(v, "$.metric_name", "string").alias("metric_name"),
            decimal_member(v, "metric_value").alias("metric_value"),
            bag("tags").alias("tags"), bag("dimensions").alias("dimensions")]


def metric_requests(requests: DataFrame, route: str | None = ROUTE_METRIC) -> DataFrame:
    """Validate metric requests; accepted rows carry the metric sample columns."""
    df = _parsed(requests, route)
    v = F.col("v")
    return df.select("request_id", "route", F.col("received_at").alias("time"), *metric_fields(v),
                     _first_failure(metric_checks(v)).alias("reason"))


def lenient_fields(body: Column) -> tuple[Column, list[Column]]:
    """(accepted, columns) of a demo-route body: accepted when it is a JSON object
    (repeated keys allowed, last wins); event_type, user_id and value with defaults."""
    is_obj = J.is_object_text(body)
    # Reading into a struct of VARIANT fields keeps JSON types and lets a repeated key
    # overwrite the earlier one.
    p = F.from_json(body, "event_type variant, user_id variant, value variant")

    def text(field: str) -> Column:
        k = F.schema_of_variant(p[field])
        return F.when(k == "STRING", F.try_variant_get(p[field], "$", "string")).when(
            k != "VOID", F.to_json(p[field]))

    vk = F.substring_index(F.schema_of_variant(p["value"]), "(", 1)
    event_type = F.when(p["event_type"].isNull(), F.lit("unknown")).otherwise(text("event_type"))
    value = F.when(p["value"].isNull(), F.lit(1.0)).when(
        vk.isin("BIGINT", "DECIMAL", "DOUBLE"), F.try_variant_get(p["value"], "$", "double"))
    return is_obj, [F.when(is_obj, event_type).alias("event_type"), F.when(is_obj, text("user_id")).alias("user_id"),
                    F.when(is_obj, value).alias("value")]


def lenient_events(requests: DataFrame, route: str | None = ROUTE_LENIENT) -> DataFrame:
    """Demo-route events: no field checks, defaults instead.

    A body is accepted when it is a JSON object (repeated keys allowed, last wins).
    event_type: string as is, other values as JSON text, 'unknown' when absent, NULL
    when null.  user_id: string as is, other values as JSON text, NULL when absent or
    null.  value: the number; 1 when absent; NULL when null or not a number."""
    df = requests if route is None else requests.filter(F.col("route") == route)
    ok, cols = lenient_fields(F.col("body"))
    return df.select("request_id", "route", F.col("received_at").alias("time"), *cols, "ip_address", "user_agent",
                     F.when(~ok, F.lit("body is not a JSON object")).alias("reason"))


def window_minutes(v: Column) -> Column:
    """window_minutes as int from a JSON integer or an integer string, else NULL."""
    wk = J.kind(v, "$.window_minutes")
    wtxt = F.try_variant_get(v, "$.window_minutes", "string")
    return F.when(wk == "BIGINT", F.try_variant_get(v, "$.window_minutes", "int")).when(
        (wk == "STRING") & wtxt.rlike(INTEGER_TEXT), F.trim(wtxt).try_cast("int"))


def body_variant() -> Column:
    """The parsed body of a request.  A rule may repeat keys, of which the last one counts; other strict routes may not."""
    rule = F.from_json("body", "name variant, metric_name variant, condition variant, threshold variant, window_minutes variant", J.STRICT)
    return F.coalesce(J.parse("body"), F.when((F.col("route") == ROUTE_RULE) & J.is_object_text("body"), F.to_variant_object(rule)))


def rule_checks(v: Column) -> list[tuple[Column, str]]:
    return [
        _malformed(v),
        (J.is_object(v), "body must be a JSON object"),
        _str_ok(v, "name", MAX_RULE_NAME, True),
        _str_ok(v, "metric_name", MAX_RULE_NAME, True),
        _str_ok(v, "condition", MAX_CONDITION, True),
        (numeric_member(v, "threshold"), "threshold must be a number"),
        (decimal_member(v, "threshold").isNotNull(), "threshold does not fit decimal(28,9)"),
        (window_minutes(v).isNotNull(), "window_minutes must be an integer"),
    ]


def rule_fields(v: Column) -> list[Column]:
    """Rule columns from a validated rule-creation VARIANT."""
    return [F.try_variant_get(v, "$.name", "string").alias("name"),
            F.try_variant_get(v, "$.metric_name", "string").alias("metric_name"),
            F.try_variant_get(v, "$.condition", "string").alias("condition"),
            decimal_member(v, "threshold").alias("threshold"),
            window_minutes(v).alias("window_minutes")]


def rule_requests(requests: DataFrame, route: str | None = ROUTE_RULE) -> DataFrame:
    """Validate rule-creation requests; accepted rows carry the rule columns."""
    df = _parsed(requests, route)
    v = F.col("v")
    return df.select("request_id", "route", "received_at", *rule_fields(v),
                     _first_failure(rule_checks(v)).alias("reason"))


def register_rules(existing: DataFrame, checked: DataFrame) -> DataFrame:
    """Existing rules plus one row per accepted request: id = largest existing id +
    rank by request_id, enabled, no trigger yet, created at receipt.

    Rule registrations are configuration-sized, so numbering them with one ordered
    window is fine."""
    from pyspark.sql import Window
    acc = checked.filter(F.col("reason").isNull())
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    new = acc.select(
        (top + F.row_number().over(Window.orderBy("request_id"))).cast("bigint").alias("id"),
        "name", "metric_name", "condition", "threshold", F.col("window_minutes").cast("int"),
        F.lit(True).alias("enabled"), F.lit(None).cast("timestamp").alias("last_triggered"),
        F.col("received_at").alias("created_at"))
    return existing.unionByName(new)


ROUTES = [ROUTE_EVENT, ROUTE_BATCH, ROUTE_METRIC, ROUTE_LENIENT, ROUTE_RULE]


def request_status(requests: DataFrame) -> DataFrame:
    """Status of every request under the rule of its route: request_id, route,
    received_at, body, ip_address, status, rows_written and reason."""
    return validate_requests(requests).drop("v", "user_agent")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request with its status, rows_written and reason, plus ``user_agent``
    and the parsed body ``v`` (a VARIANT), so stored rows can be derived from one
    validation pass.

    Each route's rule runs only on that route's rows (a filter and a projection per
    route, combined with a union), so no request is parsed by another route's rule.
    Unions and filters work the same on a stream."""
    keep = ["request_id", "route", "received_at", "body", "ip_address", "user_agent"]
    parsed = requests.select(*keep, body_variant().alias("v"))
    v = F.col("v")

    def part(route: str, checks, rows: Column) -> DataFrame:
        reason = _first_failure(checks)
        return (parsed.filter(F.col("route") == route)
                      .select(*keep, "v", reason.alias("reason"), rows.alias("n")))

    items = F.try_variant_get(v, "$.events", "array<variant>")
    batch_checks = [
        _malformed(v), (J.is_object(v), "body must be a JSON object"),
        (J.kind(v, "$.events") == "ARRAY", "events must be an array"),
        (F.size(items) >= 1, "events must hold at least one item"),
        (F.size(items) <= MAX_BATCH, f"events must hold at most {MAX_BATCH} items"),
        (F.forall(items, event_valid), "an item fails the event rules")]
    lenient_ok, _ = lenient_fields(F.col("body"))
    parts = [
        part(ROUTE_EVENT, [_malformed(v)] + event_checks(v), F.lit(1)),
        part(ROUTE_BATCH, batch_checks, F.size(items)),
        part(ROUTE_METRIC, metric_checks(v), F.lit(1)),
        part(ROUTE_LENIENT, [(lenient_ok, "body is not a JSON object")], F.lit(1)),
        part(ROUTE_RULE, rule_checks(v), F.lit(1)),
        parsed.filter(~F.col("route").isin(ROUTES) | F.col("route").isNull())
              .select(*keep, "v", F.lit("unknown route").alias("reason"), F.lit(0).alias("n")),
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.select(*keep, "v", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("status"),
                     F.when(F.col("reason").isNull(), F.col("n")).otherwise(0).cast("bigint").alias("rows_written"),
                     "reason")


STORED = ["request_id", "item_index", "time", "event_type", "user_id", "session_id", "page", "value", "properties",
          "ip_address", "user_agent"]


def stored_rows(accepted: DataFrame) -> dict[str, DataFrame]:
    """What accepted requests (with their parsed body ``v``) add to each table: ``events`` (single events and batch
    items), ``lenient_events``, ``metrics`` and ``rules``."""
    v = F.col("v")
    single = accepted.filter(F.col("route") == ROUTE_EVENT).select(
        "request_id", F.lit(0).alias("item_index"), F.col("received_at").alias("time"), *event_fields(v, True, True),
        "ip_address", F.when(F.col("user_agent") == "", None).otherwise(F.col("user_agent")).alias("user_agent"))
    items = (accepted.filter(F.col("route") == ROUTE_BATCH)
                     .select("request_id", "received_at", "ip_address", "user_agent",
                             F.posexplode(F.try_variant_get(v, "$.events", "array<variant>")).alias("item_index", "it"))
                     .select("request_id", F.col("item_index").cast("int"), F.col("received_at").alias("time"),
                             *event_fields(F.col("it"), True, False), "ip_address",
                             F.coalesce("user_agent", F.lit("")).alias("user_agent")))
    _, lenient = lenient_fields(F.col("body"))
    return {
        "events": single.unionByName(items).select(*STORED),
        "lenient_events": accepted.filter(F.col("route") == ROUTE_LENIENT).select(
            "request_id", F.col("received_at").alias("time"), *lenient),
        "metrics": accepted.filter(F.col("route") == ROUTE_METRIC).select(
            "request_id", F.col("received_at").alias("time"), *metric_fields(v)),
        "rules": accepted.filter(F.col("route") == ROUTE_RULE).select("request_id", "received_at", *rule_fields(v)),
    }


def reject_report(status: DataFrame) -> DataFrame:
    """Per route and UTC day of receipt: requests, accepted, rejected and stored rows."""
    return (status.groupBy("route", F.to_date("received_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count_if(F.col("status") == "accepted").alias("accepted"),
                       F.count_if(F.col("status") == "rejected").alias("rejected"),
                       F.sum("rows_written").cast("bigint").alias("stored_rows")))
