"""Jobs that learn from the event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from eventide.functions import timeutil as tu
from eventide.operators import propensity as pp
from eventide.operators.events import one_per_event
from eventide.session import run_folder, use_utc
from eventide.sources import tables as src


def purchase_propensity(spark, base, cutoff="2026-11-24T00:00:00"):
    """How likely each user was to buy in the week after ``cutoff``, as known then, and whether they did."""
    use_utc(spark)
    folder = run_folder(spark, "purchase_propensity")
    events = one_per_event(src.events(spark, base).select("event_id", "time", "event_type", "user_id"))
    pp.daily_sums(events, cutoff).write.parquet(f"{folder}/daily")
    pp.weekly_examples(spark.read.parquet(f"{folder}/daily")).write.parquet(f"{folder}/examples")
    scores = pp.purchase_scores(spark.read.parquet(f"{folder}/examples"))
    after = (F.col("time") >= tu.ts(cutoff)) & (F.col("time") < tu.ts(tu.instant(cutoff) + timedelta(days=7)))
    buyers = src.events(spark, base).filter(after & (F.col("event_type") == "purchase")).select("user_id").distinct()
    return scores.join(buyers.withColumn("bought", F.lit(True)), "user_id", "left").select("user_id", "score", F.coalesce("bought", F.lit(False)).alias("bought"))
