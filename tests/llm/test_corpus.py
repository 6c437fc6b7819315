"""Corpus operators against brute force, exact round trips and held-out rows.  All texts are made up."""

import random
import re
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import (chunk_dedup, decontaminate, jaccard_join, language, packing, pii, quality_model, quality_rules,
                          suffix_dedup, toxicity)
from eventide.llm.samples import hashed_sample
from eventide.llm.texts import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, digest string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(3, 8))) for _ in range(n))


PASSAGE = words(1, 60)
TEXTS = [None, "", " \n\t", "one", "two words", PASSAGE, PASSAGE, PASSAGE.upper(), f"{words(2, 80)} {PASSAGE} {words(3, 40)}",
         f"{words(4, 30)}é {PASSAGE}\x00\x00 ß", PASSAGE + " x", "a" * 3000, "a" * 2000, words(5, 20_000), "same line here\n" * 40]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, copies, a repeated row, and extra columns whose names operators use themselves."""
    rows = [(i, t, "xx", None, None if t is None else len(t), 7, "d") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, PASSAGE, None, None, None, None, None)], SCHEMA)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_suffix_dedup_equals_brute_force(odd):
    seen, expected = {}, {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 49):
            if seen.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = [True] * 50
        expected[i] = (sum(gone), sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    got = suffix_dedup.dedupe(odd).where("doc_id is not null").collect()
    assert len(got) == len(TEXTS) + 1
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in got} == expected


def test_similar_documents_equal_brute_force(odd):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in tokens(text)]
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.groups(odd).where("doc_id is not null").collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = jaccard_join.keep_one(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.where("doc_id is not null").collect()) == Counter(i for i in sets if group[i] == i)


def test_chunks_remove_later_copies_only(odd):
    got = {r.doc_id: r for r in chunk_dedup.dedupe(odd).collect()}
    assert got[5].n_removed == 0 and got[6].n_removed == len(PASSAGE) and got[13].n_removed == 0
    assert 0 < got[8].n_removed <= len(PASSAGE) + 2
    assert got[13].text == TEXTS[13]


@pytest.mark.parametrize("module", [suffix_dedup, chunk_dedup])
def test_texts_under_one_id_are_cut_each_by_itself(spark, module):
    """A passage that goes from a long text leaves the others under its id alone, shorter ones too."""
    new, other = words(8, 40), words(9, 400)
    rows = [(1, PASSAGE), (2, f"{new} {PASSAGE}"), (2, "short"), (2, other), (2, PASSAGE)]
    got = module.dedupe(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 2").collect()
    assert {"short", other, ""} < {r.text for r in got}
    assert sorted(r.n_removed > 0 for r in got) == [False, False, True, True]


def test_short_repeated_chunks_go(spark):
    """Of texts shorter than 64 bytes, too, only the first copy stays."""
    short, chunk = "All rights reserved.", PASSAGE[:40]
    texts = [short, chunk, short, chunk, "All rights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in chunk_dedup.dedupe(docs).orderBy("doc_id").collect()] == [short, chunk, "", "", texts[4]]


def test_contamination_equals_brute_force(spark, odd):
    items = [("b1", PASSAGE), ("b2", "two, WORDS!"), ("b3", None), ("b4", "")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: [w.lower() for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.report(odd, bench).where("doc_id is not null").collect()}
    for i, text in enumerate(TEXTS):
        w, hit, found = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for window in {tuple(p[k:k + 13]) for k in range(max(1, len(p) - 12))} if p else ():
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k:k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(item)
        assert got[i] == (len(w), len(hit), sorted(found)), i
    assert decontaminate.drop_contaminated(odd, bench).columns == odd.columns


def test_rule_measures_equal_brute_force(odd):
    got = {r.doc_id: r for r in quality_rules.judge(odd).where("doc_id is not null").collect()}
    for i, text in enumerate(TEXTS):
        w = tokens(text)
        runs = list(zip(w, w[1:], w[2:]))
        often, again = Counter(runs), set()
        for k, run in enumerate(runs):
            if often[run] > 1:
                again |= {k, k + 1, k + 2}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(again)), i
        assert not (got[i].base_failed and got[i].kept)


def test_packing_loses_nothing(odd):
    rows = packing.pack(odd).collect()
    parts = {}
    for r in rows:
        at = 0
        assert r.n_tokens == len(r.tokens) <= r.length and r.length in packing.LENGTHS
        for i, start, size in zip(r.doc_ids, r.starts, r.sizes, strict=True):
            parts.setdefault(i, []).append((start, bytes(r.tokens[at:at + size])))
            at += size
    for i, text in enumerate(TEXTS):
        if text and i != 5:
            assert b"".join(p for _, p in sorted(parts[i])) == text.encode() + b"\0"
    assert len(parts[5]) == 2 and None in parts


def test_time_of_packing_grows_no_faster_than_a_text(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("abcdefg "), 4 << 20).alias("text"))
    start = time.monotonic()
    assert packing.pack(docs).agg(F.sum("n_tokens")).first()[0] == (32 << 20) + 1
    assert time.monotonic() - start < 40


def test_samples_shuffle_no_texts_but_those_chosen(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], "doc_id long, text string")
    known = spark.range(0, 40, 2).select(F.col("id").alias("doc_id"))
    sample = hashed_sample(docs, 100, ["doc_id", "text"], without=known)
    assert [r.doc_id for r in sample.collect()] == list(range(1, 40, 2))
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    anti = plan[plan.index("LeftAnti"):]
    assert "Project [doc_id" in anti and "text" not in anti.split("Project [doc_id", 1)[1].split("]", 1)[0]


def test_personal_data_patterns_and_mask():
    text = "to a.b@c.de, 10.0.0.1, 999.1.1.1, 4111 1111 1111 1111, +49 (30) 1234-567"
    assert pii.listed(pii.base_spans(text)) == "email:3:11,ip:13:21,card:34:53,phone:55:72"
    assert pii.mask(text, pii.base_spans(text)) == "to <EMAIL>, <IP>, 999.1.1.1, <CARD>, <PHONE>"
    assert pii.base_spans("@" * 50 + "1" * 5000) == []


def test_tagger_finds_other_spellings():
    r = random.Random(3)
    texts = [f"{words(k, 12)} +49 30 {r.randint(10**6, 10**7 - 1)} {words(k + 500, 12)}" for k in range(400)]
    tagger = pii.fit(texts, [pii.base_spans(t) for t in texts])
    probe = [t.replace("+", "") for t in texts[:50]]
    found = [added for _, added in pii.find_spans(probe, tagger)]
    assert sum(bool(f) for f in found) >= 45


def test_models_on_odd_rows_and_held_out_rows(spark, odd):
    docs = [(i, words(i, 60) + (" vile nasty" if i % 4 == 0 else ""), "ab"[i % 2], "s", 300) for i in range(400)]
    docs = [(i, t.translate(str.maketrans("abcd", "wxyz")) if k == "b" else t, k, s, n) for i, t, k, s, n in docs]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    model = toxicity.train(frame, labels)
    scored = {r.doc_id: r.toxic for r in toxicity.score(frame, model).collect()}
    assert np.mean([scored[i] == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    known = language.train(frame.where("doc_id < 300"))
    named = {r.doc_id: r.lang_pred for r in language.identify(frame, known).collect()}
    assert np.mean([named[i] == "ab"[i % 2] for i in range(300, 400)]) > 0.95
    assert {r.lang_pred for r in language.identify(odd, known).where("doc_id < 3").collect()} == {"und"}
    assert toxicity.drop_toxic(odd, model).columns == odd.columns
    assert quality_model.score(odd, quality_model.train(frame, labels)).count() == odd.count()


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    for result in (suffix_dedup.dedupe(none), jaccard_join.groups(none), chunk_dedup.dedupe(none), packing.pack(none),
                   decontaminate.report(none, bench), quality_rules.judge(none), pii.find(none, pii.train(none)), language.identify(none, language.train(none))):
        assert result.count() == 0


def test_votes_outweigh_each_other():
    """One bad vote does not decide against many good ones, but several do."""
    often = [((1, 1, 1, 1, 1, 1), 900), ((1, 1, 1, 1, -1, 1), 10), ((-1, -1, 1, -1, 1, -1), 50), ((1, -1, 0, -1, -1, -1), 40)]
    prior, odds = quality_rules.estimate(often)
    good = [quality_rules.log_odds(prior, odds, votes) > 0 for votes, _ in often]
    assert good == [True, True, False, False]


def test_a_text_with_one_bad_vote_is_kept(spark):
    fine = [f"{words(k, 70)}\n{words(k + 900, 40)}\n{words(k + 1_800, 20)}" for k in range(60)]
    junk = ["### $$$ %%% ||| " * 20 + words(k, 10) for k in range(6)]
    shouted = fine[0].upper()
    docs = spark.createDataFrame(list(enumerate([*fine, *junk, shouted])), "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert all(kept[k] for k in range(60)) and not any(kept[k] for k in range(60, 66)) and kept[66]


def test_every_language_is_learnt(spark):
    """Far more languages than rows for each: every one keeps some."""
    def text(k, seed):
        own = random.Random(k)
        letters = own.sample("abcdefghijklmnopqrstuvwxyz", 7)
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=5)) for _ in range(80))

    rows = [(201 * n + k, text(k, 201 * n + k), f"l{k:03}") for k in range(201) for n in range(8)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame, all_rows=1_000)
    assert len(model.languages) == 201
    named = language.identify(frame, model).join(frame, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert named > 0.9
    odd = spark.createDataFrame([(1, "½ ² Ⅷ 12"), (2, "")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}


def test_many_passages_are_looked_up_in_parts(spark, monkeypatch):
    bench = spark.createDataFrame([(k, words(k, 30)) for k in range(20)], "item_id long, text string")
    docs = spark.createDataFrame([(k, f"{words(k + 50, 20)} {words(k, 30)}") for k in range(25)], "doc_id long, text string")
    whole = sorted(decontaminate.report(docs, bench).drop("digest").collect())
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 100)
    assert sorted(decontaminate.report(docs, bench).drop("digest").collect()) == whole
    assert sum(r.contaminated for r in whole) == 20


class Lasting:
    """A tagger that takes every run of characters between blanks for an email."""

    def decode(self, windows):
        inside = (windows != 0) & (windows != pii._classes(" ")[0])
        follows = np.column_stack([np.ones(len(inside), bool), inside[:, :-1]])
        return np.where(inside, np.where(follows, 2, 1), 0), inside.astype(float)


def test_a_span_longer_than_half_a_window_is_found_at_every_offset():
    span = "a" * 28 + "@@" + "b" * 26 + ".com"
    for offset in range(110):
        found = pii.find_spans([" " * offset + span + " " * 150], Lasting())
        assert found == [([], [("email", offset, offset + len(span))])], offset


def test_anchors_do_not_depend_on_how_texts_are_cut(monkeypatch):
    texts = Texts(pa.array([PASSAGE, "", words(77, 3_000), "short", None, words(78, 300), "a" * 5_000]))

    def windows():
        row, start, more, anchor, _ = suffix_dedup.all_anchors(texts)
        return {(r, s + k, h) for r, s, m, h in zip(row.tolist(), start.tolist(), more.tolist(), anchor.tolist(), strict=True) for k in range(m + 1)}

    whole = windows()
    assert len(whole) == sum(max(0, n - 49) for n in np.diff(texts.offsets).tolist())
    monkeypatch.setattr(suffix_dedup, "PART", 2_000)
    assert windows() == whole


def test_other_texts_under_the_id_of_a_near_copy_stay(spark):
    docs = spark.createDataFrame([(1, PASSAGE), (2, PASSAGE), (2, words(70, 50)), (3, PASSAGE + " x")], "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_join.keep_one(docs).collect()) == [(1, PASSAGE), (2, words(70, 50))]
