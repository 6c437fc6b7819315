"""Token alignment, ranked search and nearest neighbours against brute force.  All texts and vectors are made up."""

import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, log

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from eventide.llm import lexical_search, token_alignment, vector_graph
from eventide.llm.texts import Texts

r = random.Random(4)
VOCABULARY = ["".join(r.choice("aeioubdklmnrst") for _ in range(r.randint(2, 9))) for _ in range(300)]
PROSE = [" ".join(r.choices(VOCABULARY, k=r.randint(1, 200))) for _ in range(60)]
TEXTS = [None, "", " ", "x", "Straße über\tund  doppelt ", "a▁b", "<|endoftext|> <s> </s> <0x41>", "日本語 の テキスト 😀😀 é", "it's 12,345.60\r\n\n  x",
         "\x00\x01 \x1c \x85  y", " " * 5_000 + "end", "ab" * 5_000, "Ünï ÜNÏ ünï", PROSE[0], PROSE[0], *PROSE, " ".join(r.choices(VOCABULARY, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a row without id, and extra columns whose names operators use themselves."""
    rows = [(i, t, 1, "s", [1]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "x", 1, None, None)], "doc_id long, text string, slice long, pairs string, docs array<int>").repartition(3)


def test_aligned_tokens_equal_brute_force(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE", 20_000)
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in printable)}
    links, digest, counted = {}, {}, Counter()
    for i, text in enumerate([*TEXTS, "x"]):
        links[i], digest[i] = (0, 0, 0, []), ""
        if not text:
            continue
        sides = [[(t, bytes(code[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids],
                 [(t, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for t in b.encode(text) for p in [b.id_to_piece(t)]]]
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            continue
        spans, ends = [], []
        for side in sides:
            at, own = 0, []
            for t, x in side:
                own.append((at, at + len(x), t))
                at += len(x)
            spans.append(own)
            ends.append({e for _, e, _ in own})
        shared, groups, found = sorted(ends[0] & ends[1]), [], []
        for begin, end in zip([0, *shared], shared, strict=False):
            groups.append([[t for s, e, t in side if begin <= s and e <= end] for side in spans] if len(text) < 3_000 else None)
        k = 0
        for s, e, t in spans[0]:
            while spans[1][k][1] <= s:
                k += 1
            m = k
            while m < len(spans[1]) and spans[1][m][0] < e:
                found.append((t, spans[1][m][2]))
                m += 1
        links[i] = len(spans[0]), len(spans[1]), len(shared), found
        counted.update(found)
        digest[i] = sha256(";".join("|".join(",".join(map(str, x)) for x in g) for g in groups).encode()).hexdigest() if len(text) < 3_000 else None
    most = defaultdict(int)
    for (_, t), n in counted.items():
        most[t] = max(most[t], n)
    got = token_alignment.align(docs).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        i = len(TEXTS) if row.doc_id is None else row.doc_id
        n_a, n_b, n_groups, found = links[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, n_groups, len(found)), i
        assert (row.n_best, row.count_sum) == (sum(counted[p] == most[p[1]] for p in found), sum(counted[p] for p in found)), i
        assert digest[i] in (None, row.groups_sha256), i


def test_ranked_search_equals_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE", 20_000)
    monkeypatch.setattr(lexical_search, "QUERIES", 7)
    items = [(k, " ".join(r.choices(VOCABULARY, k=6)).upper()) for k in range(18)] + [(20, None), (21, ""), (22, "x X, y"), (23, "neverseen"), (None, "x"), (24, "ÜNÏ"), (5, "und")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = {i: Counter(split(t)) for i, t in enumerate(TEXTS)}
    held = {i: c for i, c in held.items() if c}
    n, total = len(held), sum(c.total() for c in held.values())
    queries, expected = defaultdict(set), set()
    for i, t in items:
        if i is not None:
            queries[i] |= set(split(t))
    for i, own in queries.items():
        scores = []
        for d, c in held.items():
            m = 50 + 50 * c.total() * n // total
            scores.append((-sum(floor(1000 * log((2 * n + 2) / (2 * sum(t in x for x in held.values()) + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own), d))
        expected |= {(i, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:50]) if s < 0}
    got = lexical_search.search(lexical_search.build(docs), bench).collect()
    assert len(got) == len(expected)
    assert {tuple(x) for x in got} == expected


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD", 1_500)
    random_ = np.random.RandomState(1)
    points = (random_.randn(40, 16)[random_.randint(0, 40, 4_000)] + 0.7 * random_.randn(4_000, 16)).astype(np.float32)
    points[1_000:2_400] = points[50]  # many copies, a query among them
    rows = [(i, p) for i, p in enumerate(points.tolist())]
    odd = [(9_000, None), (9_050, [0.0] * 16), (9_100, [float("nan")] * 16), (9_150, [None] * 16), (9_200, [1.0, 2.0]), (None, [1.0] * 16), (50, rows[50][1])]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for x in vector_graph.search(*vector_graph.build(vectors), vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[x.query_id].append(x)
    exact = points.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 4_000, 50):
        cosine = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(4_000), -cosine.round(12))).tolist() if i != q][:5]
        assert [x.rank for x in got[q]] == [1, 2, 3, 4, 5]
        assert all(abs(x.score - cosine[x.vec_id]) < 1e-12 for x in got[q])
        hits += len({x.vec_id for x in got[q]} & set(order))
    assert [x.vec_id for x in got[50]] == [1_000, 1_001, 1_002, 1_003, 1_004]
    assert set(got) == set(range(0, 4_000, 50))
    assert hits >= 0.95 * 5 * 80


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "x")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert token_alignment.align(none).count() == 0
    assert lexical_search.search(lexical_search.build(none), items).count() == 0
    assert lexical_search.search(lexical_search.build(docs), items.limit(0)).count() == 0
    assert vector_graph.search(*vector_graph.build(vectors), vectors).count() == 0


def test_splitting_many_texts_into_terms_takes_little_memory():
    texts = Texts(pa.array([" ".join(r.choices(VOCABULARY, k=500)) for _ in range(1_500)]))
    lexical_search.terms(texts)
    tracemalloc.start()
    try:
        lexical_search.terms(texts)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(texts.data)
    finally:
        tracemalloc.stop()
