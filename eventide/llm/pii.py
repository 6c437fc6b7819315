"""Personal data: e-mail and IP addresses, payment card and phone numbers.

Exact patterns give the base spans.  A character tagger, trained on those spans and on variants
of them that the patterns miss (a phone number without its plus sign, an IP address or a card
number in another layout), adds more.  Texts are tagged in overlapping windows.  Every window
proposes spans; per text the set of spans that do not overlap and have the highest total score wins.
Every kind of personal data here has a digit or an @, so windows without either are not tagged.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.samples import fitted, hashed_sample
from eventide.llm.tagger import Tagger
from eventide.llm.texts import slices

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
TRAIN_DOCS = 2_500
TRAIN_WINDOWS = 6_000
SLICE = 8 << 20

AFTER_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")

#: Character classes: one for each of these, then digits, small and capital letters, letters beyond ASCII, the rest.
SINGLE = " @.-+()_%,:;/\n'\"#=<>[]"
DIGIT, SMALL, CAPITAL, FOREIGN, OTHER = range(len(SINGLE) + 1, len(SINGLE) + 6)
CLASSES = len(SINGLE) + 6
CLASS_OF = np.full(129, OTHER, np.uint8)
CLASS_OF[128] = FOREIGN
for _at, _of in [*((ord(c), k) for k, c in enumerate(SINGLE, 1)), *((c, DIGIT) for c in range(48, 58)),
                 *((c, SMALL) for c in range(97, 123)), *((c, CAPITAL) for c in range(65, 91))]:
    CLASS_OF[_at] = _of


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str):
    """Matches of local part, @ and domain, found from each @ so that long runs cost one look."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL_CHARS:
            begin -= 1
        domain = AFTER_AT.match(text, at) if begin < at else None
        if domain:
            yield begin, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the exact patterns, by kind and then by start."""
    if not TELLING.search(text):
        return []
    found = [("email", *s) for s in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _classes(text: str) -> np.ndarray:
    """Character classes of a text, padded to full windows; class 0 is padding."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    windows = max(1, -(-(len(codes) - STRIDE) // STRIDE))
    padded = np.zeros((windows + 1) * STRIDE, np.uint8)
    padded[: len(codes)] = CLASS_OF[np.minimum(codes, 128)]
    return padded


def _windows(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and contents of the windows that have a digit or an @."""
    telling = ((classes == DIGIT) | (classes == 1 + SINGLE.index("@"))).reshape(-1, STRIDE).any(1)
    starts = np.flatnonzero(telling[:-1] | telling[1:]) * STRIDE
    return starts, classes[starts[:, None] + np.arange(WINDOW)]


def _variant(text: str, spans: list, random: np.random.RandomState) -> tuple[str, list]:
    """The text with some spans written in a way that the patterns miss, and the spans' new places."""
    out, at, moved = [], 0, []
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < at:
            continue
        span = text[a:b]
        if random.rand() < 0.5:
            if kind == "phone":
                span = span.lstrip("+")
            elif kind == "card":
                span = span.replace(" ", ".").replace("-", ".")
            elif kind == "ip":
                span = span.replace(".", "-")
            elif kind == "email":
                span = span.replace("@", " @ ")
        out += [text[at:a], span]
        begin = sum(map(len, out)) - len(span)
        moved.append((kind, begin, begin + len(span)))
        at = b
    return "".join([*out, text[at:]]), moved


def fit(texts: list[str], spans: list[list[tuple[str, int, int]]], variants: bool = True, max_windows: int = TRAIN_WINDOWS) -> Tagger:
    """Train a tagger on labelled spans, and with ``variants`` on rewritten copies of them as well."""
    random, xs, ys = np.random.RandomState(1), [], []
    for text, known in zip(texts, spans, strict=True):
        for _ in range(1 + bool(variants and known)):
            classes = _classes(text)
            tags = np.zeros(len(classes), np.int64)
            for kind, a, b in known:
                tags[a:b], tags[a] = 2 + 2 * KINDS.index(kind), 1 + 2 * KINDS.index(kind)
            starts, x = _windows(classes)
            xs.append(x), ys.append(tags[starts[:, None] + np.arange(WINDOW)])
            text, known = _variant(text, known, random)
    tagger = Tagger(CLASSES, 1 + 2 * len(KINDS))
    if not xs:
        return tagger
    x, y = np.concatenate(xs), np.concatenate(ys)
    order = random.permutation(len(x))[:max_windows]
    return tagger.fit(x[order], y[order])


def train(docs: DataFrame, rows: int = TRAIN_DOCS) -> Tagger:
    """Fit on the base spans of at most ``rows`` documents that have a digit or an @."""
    def learn(sample: pa.Table) -> Tagger:
        texts = sample["text"].to_pylist()
        return fit(texts, [base_spans(t) for t in texts])

    return fitted(hashed_sample(docs.where(F.col("text").rlike("@|[0-9]{2}")), rows, ["text"]), learn)


def _plausible(kind: str, span: str) -> bool:
    """Whether a proposed span holds what its kind needs, however it is written."""
    digits = "".join(c for c in span if c in "0123456789")
    if kind == "email":
        return "@" in span and "." in span
    if kind == "ip":
        parts = re.findall("[0-9]+", span)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _best_set(spans: list[tuple[int, int, str, float]]) -> list[tuple[str, int, int]]:
    """Spans that do not overlap and have the highest total score (weighted interval scheduling)."""
    spans = sorted(spans, key=lambda s: (s[1], s[0], s[2]))
    ends, best = np.array([s[1] for s in spans]), [(0.0, None)]
    for k, (a, _, _, score) in enumerate(spans):
        before = int(np.searchsorted(ends[:k], a, side="right"))
        best.append(max((best[before][0] + score, (k, before)), (best[k][0], None), key=lambda o: o[0]))
    chosen, k = [], len(spans)
    while k:
        if best[k][1] is None:
            k -= 1
        else:
            at, k = best[k][1]
            chosen.append((spans[at][2], spans[at][0], spans[at][1]))
    return chosen


def _joined(parts: list[tuple[int, int, bool, bool, float]]) -> list[tuple[int, int, float]]:
    """Whole spans made of parts that neighbouring windows cut off (start, end, open to the left, to the right, score)."""
    out, run = [], []
    for part in [*sorted(parts), None]:
        if run and (part is None or part[0] > max(p[1] for p in run)):
            begin, end = run[0][0], max(p[1] for p in run)
            if any(p[0] == begin and not p[2] for p in run) and any(p[1] == end and not p[3] for p in run):
                out.append((begin, end, sum(p[4] for p in run)))
            run = []
        run.append(part)
    return out


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list, list]]:
    """For each text its base spans, and the spans that the tagger adds where no base span is."""
    base, owner, starts, windows = [base_spans(t) for t in texts], [], [], []
    for i, text in enumerate(texts):
        if TELLING.search(text):
            at, x = _windows(_classes(text))
            owner.append(np.full(len(at), i)), starts.append(at), windows.append(x)
    added, cut = {}, {}
    if windows:
        owner, starts, windows = map(np.concatenate, (owner, starts, windows))
        for part in range(0, len(windows), 2_048):
            tags, gain = tagger.decode(windows[part: part + 2_048])
            inside = tags > 0
            kind = (tags + 1) // 2
            opens = inside.copy()
            opens[:, 1:] &= (kind[:, 1:] != kind[:, :-1]) | (tags[:, 1:] % 2 == 1)
            for w, a in zip(*np.nonzero(opens), strict=True):
                b = a + 1
                while b < WINDOW and tags[w, b] == 2 * kind[w, a]:
                    b += 1
                i, begin = owner[part + w], int(starts[part + w])
                text = texts[i]
                open_left, open_right = a == 0 and begin > 0, b == WINDOW and begin + WINDOW < len(text)
                if open_left or open_right:  # cut by the window's edge
                    cut.setdefault((i, KINDS[kind[w, a] - 1]), []).append((begin + int(a), begin + int(b), open_left, open_right, float(gain[w, a:b].sum())))
                    continue
                key = (begin + int(a), min(begin + int(b), len(text)), KINDS[kind[w, a] - 1])
                if key[0] < key[1] and _plausible(key[2], text[key[0]: key[1]]):
                    mine = added.setdefault(i, {})
                    mine[key] = mine.get(key, 0.0) + float(gain[w, a:b].sum())
    for (i, name), parts in cut.items():
        for begin, end, score in _joined(parts):
            mine = added.setdefault(i, {})
            if _plausible(name, texts[i][begin:end]) and not any(k == name and a < end and begin < b for a, b, k in mine):
                mine[begin, end, name] = score
    out = []
    for i, known in enumerate(base):
        taken = sorted((a, b) for _, a, b in known)
        begins = [a for a, _ in taken]
        reach = np.maximum.accumulate([b for _, b in taken]) if taken else []
        free = [(*key, score) for key, score in added.get(i, {}).items()
                if score > 0 and not ((k := int(np.searchsorted(begins, key[1]))) and reach[k - 1] > key[0])]
        out.append((known, _best_set(free)))
    return out


def listed(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` joined by commas, by kind and then by start."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """For each row ``doc_id``, the number of base spans of each kind, a digest of them, and all spans.

    Places count code points, the end is exclusive.  A null text counts as empty and has no spans."""

    def run(batches):
        for batch, _ in slices(batches, "text", SLICE):
            found = find_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([sha256(listed(base).encode()).hexdigest() for base, _ in found], pa.string()),
                 pa.array([listed(base + more) for base, more in found], pa.string())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind, as in ``<EMAIL>``; overlapping spans become one."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind.upper()}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with personal data masked in ``text``, and ``n_chars``, where present, counted anew."""

    def run(batches):
        for batch, _ in slices(batches, "text", SLICE):
            texts = batch.column("text").to_pylist()
            found = find_spans([t or "" for t in texts], tagger)
            masked = [t if t is None else mask(t, base + more) for t, (base, more) in zip(texts, found, strict=True)]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["text"] = pa.array(masked, batch.schema.field("text").type)
            if "n_chars" in columns:
                changed = [n if t == m else len(m) for n, t, m in zip(columns["n_chars"].to_pylist(), texts, masked, strict=True)]
                columns["n_chars"] = pa.array(changed, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
