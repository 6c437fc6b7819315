"""How likely users are to buy soon, learnt from what earlier weeks led to.

Events are first summed per user and day.  Those sums then serve every training week and the scoring at once: seen from a
cut-off some weeks back, a day's age is simply smaller.  The model is a logistic regression fitted by Spark on all users of
all training weeks; its answers are probabilities, so their mean follows the share of buyers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions import timeutil as tu

DAY = 86_400_000_000
WEEKS = 8
FEATURES = ["pace", "week", "month", "carts", "month_carts", "purchases", "month_purchases", "quiet_days", "known_days"]


def daily_sums(events: DataFrame, cutoff) -> DataFrame:
    """Events, carts and purchases per user and ``age``, the whole days before ``cutoff`` (0 is the last day before it)."""
    age = F.floor((F.unix_micros(tu.ts(cutoff)) - F.unix_micros("time") - 1) / F.lit(DAY)).cast("int")
    return (events.filter((F.col("time") < tu.ts(cutoff)) & F.col("user_id").isNotNull()).groupBy("user_id", age.alias("age"))
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("event_type") == "add_to_cart").alias("c"),
                       F.count_if(F.col("event_type") == "purchase").alias("p")))


def weekly_examples(daily: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """What was known of each user at the cut-off (``back`` = 0) and 1 to ``weeks`` weeks before it, and for the latter
    whether the user bought in the week that followed (``label``).  Users without an event by then have no row.

    ``daily`` is read twice, so pass a stored table."""
    seen = daily.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(weeks)))).withColumn("age", F.expr("age - 7 * back"))
    before, week, month = (F.col("age").between(0, last) for last in (1_000_000, 6, 27))
    total = lambda col, when: F.coalesce(F.sum(F.when(when, F.col(col))), F.lit(0))
    rows = seen.filter("age >= -7").groupBy("user_id", "back").agg(
        total("n", before).alias("events"), F.log1p(total("n", week)).alias("week"), F.log1p(total("n", month)).alias("month"),
        F.log1p(total("c", before)).alias("carts"), F.log1p(total("c", month)).alias("month_carts"),
        F.log1p(total("p", before)).alias("purchases"), F.log1p(total("p", month)).alias("month_purchases"),
        F.log1p(F.min(F.when(before, F.col("age")))).alias("quiet_days"), F.log1p(F.max(F.when(before, F.col("age")))).alias("known_days"),
        F.max(F.when((F.col("age") < 0) & (F.col("p") > 0), 1.0).otherwise(0.0)).alias("label"))
    # Later weeks look back on a longer log, so lifetime events count per day of it.
    oldest = daily.agg(F.max("age")).first()[0] or 0
    pace = F.log1p(100 * F.col("events") / F.greatest(oldest + 1 - 7 * F.col("back"), F.lit(1)))
    return rows.filter("events > 0").withColumn("pace", pace).select("user_id", "back", "label", *FEATURES)


def purchase_scores(examples: DataFrame) -> DataFrame:
    """Per user known at the cut-off, the probability of a purchase in the week after it (0 where no week can be learnt from).

    ``examples`` is read many times, so pass a stored table."""
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    now, past = data.filter("back = 0"), data.filter("back > 0")
    if past.filter("label > 0").isEmpty():
        return now.select("user_id", F.lit(0.0).alias("score"))
    model = LogisticRegression(regParam=0.003, maxIter=50).fit(past)
    return model.transform(now).select("user_id", F.round(vector_to_array("probability")[1], 9).alias("score"))
