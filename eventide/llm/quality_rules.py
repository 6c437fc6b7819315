"""Quality rules that vote, weighed by how far they can be trusted.

Each rule calls a text good or bad, or abstains.  Expectation-maximisation over the counts of
all vote patterns estimates, without labels, how often each rule casts each vote on good and on bad texts;
every text then gets the probability of being good given its votes.  So one bad vote can be outweighed, and a rule
that often disagrees with the others counts for little.  All work on texts is Spark SQL expressions; only
the vote patterns (3 to the number of rules at most) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import settled

MIN_WORDS = 50
#: Percentage of words in repeated three-word windows beyond which a text fails.
MAX_REPEAT_PERCENT = 50
SPACE = r"[\x20\x09-\x0D]+"

#: Name, condition for the vote "bad", and condition for the vote "good"; a rule with neither abstains.
RULES = [
    ("length", "n_words < 50", "n_words >= 100"),
    ("symbols", "n_symbols >= 0.15 * n_words", "n_symbols <= 0.02 * n_words"),
    ("letters", "n_marks > 0.1 * word_chars", "n_marks <= 0.05 * word_chars"),
    ("repeated_lines", "n_dup_lines >= 0.3 * n_lines and n_dup_lines > 2", "n_lines > 2 and n_dup_lines <= 0.05 * n_lines"),
    ("repeated_words", "n_repeat_words >= 0.45 * n_words", "n_repeat_words <= 0.2 * n_words"),
    ("capitals", "n_capitals >= 0.5 * word_chars", "n_capitals <= 0.15 * word_chars"),
    ("word_length", "word_chars > 14 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 10 * n_words"),
]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""
    def windows(h):
        near = F.arrays_zip(h.alias("a"), F.slice(h, 2, F.size(h)).alias("b"), F.slice(h, 3, F.size(h)).alias("c"))
        return F.slice(near, 1, F.size(h) - 2)

    def repeated(s):  # windows sorted by hash: one that equals a neighbour occurs again
        near = F.arrays_zip(s.alias("x"), F.concat(F.slice(s, 1, 1), F.slice(s, 1, F.size(s) - 1)).alias("y"), F.slice(s, 2, F.size(s)).alias("z"))
        again = F.filter(near, lambda n: ((n["x"]["h"] == n["y"]["h"]) & (n["x"]["i"] != n["y"]["i"])) | F.coalesce(n["x"]["h"] == n["z"]["h"], F.lit(False)))
        return F.array_sort(F.transform(again, lambda n: n["x"]["i"]))

    def width(p):
        steps = F.arrays_zip(p.alias("p"), F.slice(p, 2, F.size(p)).alias("q"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + F.least(F.lit(3), F.coalesce(n["q"] - n["p"], F.lit(3))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = let(hashes, lambda h: let(F.array_sort(F.transform(windows(h), lambda n, i: F.struct(F.xxhash64(n["a"], n["b"], n["c"]).alias("h"), i.alias("i")))),
                                      lambda s: let(repeated(s), width)))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(found)


def measures(docs: DataFrame) -> DataFrame:
    """For each row ``doc_id`` and what the rules look at.  A null text counts as empty."""
    def measured(words, text):
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
            _covered(words).alias("n_repeat_words"), F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]")).cast("long").alias("n_marks"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return (docs.select("doc_id", let(words, lambda w: measured(w, text)).alias("m"))
            .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.again").alias("n_dup_lines"),
                    "m.n_repeat_words", F.col("m.lines.n").alias("n_lines"), "m.n_capitals", "m.n_marks"))


def votes() -> list[Column]:
    """1 (good), -1 (bad) or 0 (abstains) for each rule."""
    return [F.when(F.expr(bad or "false"), -1).when(F.expr(good or "false"), 1).otherwise(0).alias(name) for name, bad, good in RULES]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """What speaks for a good text, as log-odds: before any vote, and by each vote (1, -1, 0) of each rule.

    Takes the count of each vote pattern.  At first, nine texts in ten are thought good, and a rule to find a defect in a third
    of the bad texts and in one of fifty good ones.  That belief counts as much as a twentieth of all texts, so rules that
    hardly vote keep it."""
    total = sum(n for _, n in patterns)
    rules, belief = len(patterns[0][0]) if patterns else len(RULES), max(1.0, total / 20)
    at_first = {True: {1: 0.9, 0: 0.08, -1: 0.02}, False: {1: 0.55, 0: 0.12, -1: 0.33}}
    prior, odds = math.log(9), [{v: math.log(at_first[True][v] / at_first[False][v]) for v in (1, 0, -1)}] * rules
    for _ in range(rounds if total else 0):
        texts = {True: 0.9 * belief, False: 0.1 * belief}
        cast = [{good: {v: belief * share for v, share in at_first[good].items()} for good in texts} for _ in range(rules)]
        for pattern, n in patterns:
            p = 1 / (1 + math.exp(-log_odds(prior, odds, pattern)))
            for good, weight in ((True, n * p), (False, n * (1 - p))):
                texts[good] += weight
                for own, v in zip(cast, pattern, strict=True):
                    own[good][v] += weight
        prior = math.log(texts[True] / texts[False])
        odds = [{v: math.log(own[True][v] / sum(own[True].values())) - math.log(own[False][v] / sum(own[False].values())) for v in (1, 0, -1)} for own in cast]
    return prior, odds


def log_odds(prior: float, odds: list[dict[int, float]], pattern: tuple) -> float:
    """Log-odds of a good text given its votes."""
    return max(-30.0, min(30.0, prior + sum(own[v] for own, v in zip(odds, pattern, strict=True))))


def judge(docs: DataFrame) -> DataFrame:
    """The measures of each row, ``p_good``, ``base_failed`` (too few words, or mostly repetition) and ``kept``."""
    found = settled(measures(docs))
    names = [r[0] for r in RULES]
    counts = found.select(*votes()).groupBy(*names).count().orderBy(*names).collect()
    prior, odds = estimate([(tuple(r[:-1]), r[-1]) for r in counts])
    total = F.lit(prior)
    for vote, own in zip(votes(), odds, strict=True):
        total = total + F.when(vote == 1, own[1]).when(vote == -1, own[-1]).otherwise(own[0])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (found.withColumn("p_good", 1 / (1 + F.exp(-total))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))
