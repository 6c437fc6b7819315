"""Purchase scores: as good as the plain ranking by activity, calibrated, and blind to what came later."""

import datetime as dt
import random

from conftest import data_dir
from helpers import event, events_df, ts
from eventide.operators import propensity as pp
from eventide.plans.models import purchase_propensity
from eventide.session import run_folder, use_utc
from eventide.sources import tables as src

CUTOFF = ts(2026, 11, 24)


def _chance(pairs):
    """The chance that a random buyer ranks above a random other user, ties counting half."""
    buyers, others = ([v for v, bought in pairs if bought is b] for b in (True, False))
    return sum((a > b) + (a == b) / 2 for a in buyers for b in others) / (len(buyers) * len(others))


def test_scores_rank_and_are_calibrated(spark):
    base = data_dir("sf0.1")
    rows = purchase_propensity(spark, base).collect()
    known = src.events(spark, base).filter("time < timestamp'2026-11-24'").select("event_id", "user_id").distinct()
    events = {r.user_id: r["count"] for r in known.filter("user_id is not null").groupBy("user_id").count().collect()}
    assert len(rows) == len(events) and {r.user_id for r in rows} == set(events)
    assert all(0 <= r.score <= 1 for r in rows)
    assert _chance([(r.score, r.bought) for r in rows]) >= _chance([(events[r.user_id], r.bought) for r in rows]) - 0.05
    share, mean = sum(r.bought for r in rows) / len(rows), sum(r.score for r in rows) / len(rows)
    assert share / 2 <= mean <= 2 * share


def _made_up(seed=5):
    r = random.Random(seed)
    return [event(k, CUTOFF + dt.timedelta(days=r.uniform(-70, 9)), r.choice(["page_view", "add_to_cart", "purchase"]), r.choice(["a", "b", "c", "d", None])) for k in range(300)]


def test_examples_equal_a_plain_count_and_later_events_change_nothing(spark):
    use_utc(spark)
    rows = _made_up() + [event(900, CUTOFF, "purchase", "late"), event(901, CUTOFF - dt.timedelta(days=7), "purchase", "edge")]
    examples = []
    for part in (rows, [r for r in rows if r[1] < CUTOFF]):
        daily = pp.daily_sums(events_df(spark, part), CUTOFF)
        examples.append(sorted(map(repr, pp.weekly_examples(daily, 3).collect())))
    assert examples[0] == examples[1]
    got = {(r.user_id, r.back): (round(2.718281828459045 ** r.purchases - 1), r.label) for r in pp.weekly_examples(daily, 3).collect()}
    expected = {}
    for back in range(4):
        edge = CUTOFF - dt.timedelta(days=7 * back)
        for user in {r[3] for r in rows if r[1] < edge} - {None}:
            bought = [r[1] for r in rows if r[3] == user and r[2] == "purchase"]
            week = any(edge <= t < edge + dt.timedelta(days=7) for t in bought) and back > 0
            expected[user, back] = (sum(t < edge for t in bought), float(week))
    assert got == expected


def test_nothing_to_learn_from(spark):
    use_utc(spark)
    for rows in ([], [event(1, CUTOFF - dt.timedelta(days=1), "click", "a"), event(2, CUTOFF - dt.timedelta(days=1), "click", None)]):
        folder = run_folder(spark, "test_models")
        pp.weekly_examples(pp.daily_sums(events_df(spark, rows), CUTOFF)).write.parquet(folder)
        assert [tuple(r) for r in pp.purchase_scores(spark.read.parquet(folder)).collect()] == [("a", 0.0)] * bool(rows)
