"""Finding benchmark passages in training documents.

A passage is a window of 13 consecutive words of a benchmark item, or the whole item when it is
shorter.  The windows are broadcast as a hash table keyed by the longest word of each, the one that
occurs least; every document word is looked up in it, and a hit is verified word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import settled

WINDOW = 13
#: Passages that are broadcast at once; more are looked up in several passes.
BROADCAST_ROWS = 100_000
#: A document is contaminated when one word in so many lies in a benchmark passage.
ONE_IN = 20
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str) -> Column:
    """Words in their own case: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), NO_WORD), "")


def passages(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``item_id``, ``passage`` (words in lower case, joined by spaces), ``size``
    in words, and the ``rare`` word with its place ``at`` in the window."""
    low = F.transform(words_of("text"), lambda w: F.translate(w, CAPITALS, SMALL))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), low.alias("w")).where("item_id is not null and size(w) > 0")
    begin = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - (window - 1)))).alias("begin")
    each = items.select("item_id", "w", begin).select("item_id", F.slice("w", F.col("begin"), window).alias("w"))
    rare = F.array_max(F.transform("w", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("word"), i.alias("at"))))
    return (each.select("item_id", F.array_join("w", " ").alias("passage"), F.size("w").alias("size"), rare.alias("r"))
            .select("item_id", "passage", "size", F.lower("r.word").alias("rare"), F.col("r.at").alias("at")).distinct())


def _row() -> list[Column]:
    """What tells rows apart even where ids are null or repeated."""
    return [F.col("doc_id").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("digest")]


def hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every occurrence of a passage: row (``id``, ``digest``), ``start`` (word, from 0), ``size`` and ``item_id``."""
    table = settled(passages(benchmark, window))
    parts = max(1, -(-table.count() // BROADCAST_ROWS))
    scanned = docs.select(*_row(), words_of("text").alias("words")).select("*", F.posexplode("words").alias("pos", "word"))
    start = F.col("pos") - F.col("at")
    same = F.translate(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")), " "), CAPITALS, SMALL) == F.col("passage")
    own = F.pmod(F.xxhash64("passage", "item_id"), F.lit(parts))
    found = [scanned.join(F.broadcast(table.where(own == part)), F.lower("word") == F.col("rare")).where((start >= 0) & same)
             .select("id", "digest", start.alias("start"), "size", "item_id") for part in range(parts)]
    return reduce(DataFrame.union, found)


def report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row ``doc_id``, ``n_words``, ``n_hit`` (words inside passages), ``items`` (sorted ids of the items
    they come from) and ``contaminated``.

    Null texts have no words.  Rows that share a ``doc_id`` are judged each by its own text."""
    found = (hits(docs, benchmark, window).select("id", "digest", "item_id", F.explode(F.expr("sequence(start, start + size - 1)")).alias("pos"))
             .groupBy("id", "digest").agg(F.count_distinct("pos").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items")))
    rows = docs.select(F.col("doc_id"), *_row()[1:], F.size(words_of("text")).cast("long").alias("n_words"))
    joined = rows.join(found.withColumnRenamed("digest", "d"), F.col("doc_id").eqNullSafe(F.col("id")) & F.col("digest").eqNullSafe(F.col("d")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select("doc_id", "digest", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                         ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns as they were, without contaminated ones."""
    bad = report(docs, benchmark, window).where("contaminated").select(F.col("doc_id").alias("bad_id"), F.col("digest").alias("bad_digest")).distinct()
    own = F.xxhash64(docs["text"].cast("string"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"]) & (own == bad["bad_digest"]), "left_anti")
