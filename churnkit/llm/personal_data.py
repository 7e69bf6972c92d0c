"""Personal data in text: patterns, and a learned tagger for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
regular forms.  A character-level bidirectional LSTM with CRF transitions,
trained on those spans and on made-up ones in looser spellings, adds others
such as a phone number without its country code.
"""

from __future__ import annotations

import pickle
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.bilstm import BiLSTM, viterbi
from churnkit.llm.common import long_texts, pinned, table
from churnkit.llm.learning import sample_about

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only the start of a run of digits can start a match, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+\x20?@\x20?[A-Za-z0-9-]+(?:\x20?\.\x20?[A-Za-z0-9-]+)+")
_MARK = re.compile(r"[0-9@]")
_SYMBOLS = bytes(1 if chr(i).isalpha() else 2 if chr(i).isspace() else 4 if chr(i).isdigit() else i % 127 for i in range(256))

# The tagger reads windows of this many characters, each half over the next.
WINDOW, STRIDE = 128, 64
# Bounds of the training sample: documents searched for spans, and windows learned from, with spans and without.
MAX_DOCS, MAX_WINDOWS, MAX_PLAIN = 20_000, 1_000, 500
# Short windows with made-up spans or decoys that the tagger learns from besides, and the characters round each.
EXAMPLES, CONTEXT = 4_000, 12
SPAN_TYPE = "array<struct<kind:int,start:int,end:int,pattern:boolean>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest name before it and a dotted domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_valid(kind: int, span: str) -> bool:
    """The checks that a span must pass beyond its form."""
    if kind == 0:
        return "@" in span
    if kind == 1:
        parts = [p.lstrip("0") for p in re.findall("[0-9]+", span)]
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    n = len(digits := _digits(span))
    return 16 <= n <= 19 and passes_luhn(digits) if kind == 2 else 8 <= n <= 15


def checked(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that pass the checks of their kind, or else of another one, which they then get."""
    kinds = [next((k for k in (kind, *range(len(KINDS))) if is_valid(k, text[start:end])), -1) for kind, start, end in spans]
    return [(k, start, end) for k, (_, start, end) in zip(kinds, spans, strict=True) if k >= 0]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all regular forms, by kind, then start."""
    spans = [(0, *s) for s in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return spans


def _symbols(text: str) -> list[int]:
    """ASCII signs as they are; letters, digits, white space and other signs as one symbol each."""
    if text.isascii():
        return list(text.encode().translate(_SYMBOLS))
    return [_SYMBOLS[ord(c)] if c < "\x7f" else 1 if c.isalpha() else 2 if c.isspace() else 3 for c in text]


def _window_starts(text: str) -> list[int]:
    """Windows that may hold a span: every span has a digit or an at sign."""
    starts, found = [], _MARK.search(text)
    while found:
        block = found.start() // STRIDE
        starts += [s * STRIDE for s in (block - 1, block) if s >= 0 and (not starts or s * STRIDE > starts[-1])]
        found = _MARK.search(text, (block + 1) * STRIDE)
    return starts


def _batch(windows: list[str]) -> tuple[np.ndarray, np.ndarray]:
    x, mask = np.zeros((WINDOW, len(windows)), np.int64), np.zeros((WINDOW, len(windows)), np.float32)
    for i, w in enumerate(windows):
        x[:len(w), i], mask[:len(w), i] = _symbols(w), 1
    return x, mask


def _apart(spans: list[tuple[float, int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of greatest total score that do not overlap, over the whole text."""
    spans = sorted(set(spans), key=lambda s: s[3])
    ends, best, before = [s[3] for s in spans], [0.0], []
    for i, (score, _, start, _) in enumerate(spans):
        before.append(bisect_right(ends, start, 0, i))
        best.append(max(best[-1], best[before[i]] + score))
    chosen, i = [], len(spans)
    while i:
        if best[i] > best[i - 1]:
            chosen.append(spans[i - 1][1:])
            i = before[i - 1]
        else:
            i -= 1
    return chosen[::-1]


def _clear_of(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that touch none of those taken."""
    taken = sorted((start, end) for _, start, end in taken)
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    held = lambda start, end: (i := bisect_left(starts, end)) and reach[i - 1] > start
    return [s for s in spans if not held(s[1], s[2])]


def whole(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the numbers and words it cuts made whole, and without signs or blanks at its ends.

    Letters look alike to the tagger, so where an address begins and ends
    follows from its at sign and dots.
    """
    at = text.find("@", start, end)
    if at >= 0:
        first = max(0, at - WINDOW)
        near = next((m for m in _ADDRESS.finditer(text, first, at + WINDOW) if m.start() < at < m.end()), None)
        return near.span() if near else (start, end)
    while start < end and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    while start and start < end and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and end > start and text[end].isalnum():
        end += 1
    return start, end


class Tagger:
    """Character tagger; label 0 is outside, 1 + 2k begins and 2 + 2k continues kind k."""

    def __init__(self, n_hidden: int = 24):
        self.net = BiLSTM(128, n_hidden, 1 + 2 * len(KINDS), one_hot=True)

    def fit(self, windows: list[str], spans: list[list[tuple[int, int, int]]], epochs: int = 20) -> float:
        x, mask = _batch(windows)
        labels = np.zeros(x.shape, np.int64)
        for i, own in enumerate(spans):
            for kind, start, end in own:
                labels[start:end, i] = 2 + 2 * kind
                labels[start, i] = 1 + 2 * kind
        return self.net.fit(x, mask, labels, crf=True, epochs=epochs, batch=48, by_length=True)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """Spans of each text, from overlapping windows put together over the whole text."""
        places = [(i, s) for i, text in enumerate(texts) for s in _window_starts(text)]
        found: list[list] = [[] for _ in texts]
        for k in range(0, len(places), 512):
            some = places[k:k + 512]
            x, mask = _batch([texts[i][s:s + WINDOW] for i, s in some])
            scores = self.net.scores(x, mask)
            labels = viterbi(scores, mask, self.net.transitions) * mask.astype(np.int32)
            for column in np.flatnonzero(labels.any(axis=0)):
                i, offset = some[column]
                own, t = labels[:, column], 0
                while t < WINDOW:
                    start, label = t, own[t]
                    t += 1
                    if label == 0:
                        continue
                    kind = (label - 1) // 2
                    while t < WINDOW and own[t] == 2 + 2 * kind:
                        t += 1
                    # A span cut by the window's edge is whole in the next window.
                    if (start == 0 and offset) or (t == WINDOW and offset + t < len(texts[i])):
                        continue
                    steps = np.arange(start, t)
                    # How much likelier the span is than no span there, with the steps into and out of it.
                    path, moves = np.pad(own[start:t], 1), self.net.transitions
                    surplus = float((scores[steps, column, own[start:t]] - scores[steps, column, 0]).sum()
                                    + (moves[path[:-1], path[1:]] - moves[0, 0]).sum())
                    found[i].append((surplus, int(kind), *whole(texts[i], offset + start, offset + t)))
        return [_apart(own) for own in found]


def _training_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One window per span (its spans as kind, start, end in one list), and one per text with digits but no span."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = pattern_spans(text or "")
            centres = [s for _, s, _ in spans] + [m.start() for m in [_MARK.search(text or "")] if m and not spans]
            for centre in centres:
                start = max(0, centre - 20 - centre % 17)
                inside = [(k, s - start, e - start) for k, s, e in spans if s >= start and e <= start + WINDOW // 2 + 32]
                rows.append((text[start:start + WINDOW // 2 + 32], inside))
        yield pd.DataFrame({"window": pd.Series([r[0] for r in rows], dtype=object),
                            "spans": pd.Series([[v for span in r[1] for v in span] for r in rows], dtype=object)})


# How people part the digits of phone and card numbers, and the signs they put between them.
PHONE_GROUPS = ((3, 3, 4), (3, 4), (2, 2, 2, 2, 2), (4, 3, 3), (4, 6), (3, 2, 2, 2), (5, 5), (4, 4), (3, 3, 3), (2, 4, 4))
PHONE_SIGNS = ("-", " ", ".", "/", " - ", "")
CARD_SIGNS = (".", "/", "  ", " - ", "_", "-", " ")


def _digit_groups(rng: np.random.Generator, sizes: tuple[int, ...]) -> list[str]:
    return ["".join(map(str, rng.integers(0, 10, n))) for n in sizes]


def loose_spelling(kind: int, rng: np.random.Generator) -> str:
    """A made-up span of a kind, spelled in a way that the patterns may miss."""
    pick = lambda options: options[rng.integers(len(options))]
    if kind == 0:
        word = lambda: "".join(pick("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.integers(2, 10)))
        name, dot = pick(["", word() + "."]) + word() + pick(["", str(rng.integers(100))]), pick([".", ".", " . "])
        return f"{name}{pick([' @ ', '@ ', ' @', '@'])}{word()}{dot}{pick(['com', 'org', 'net', 'example', word()[:3]])}"
    if kind == 1:
        return pick([" . ", ". ", ",", " .", "-"]).join(str(v) for v in rng.integers(0, 256, 4))
    if kind == 2:
        digits = "".join(_digit_groups(rng, (15,)))
        digits += next(str(d) for d in range(10) if passes_luhn(digits + str(d)))
        return pick(CARD_SIGNS).join(digits[i:i + 4] for i in range(0, 16, 4))
    groups = _digit_groups(rng, pick(PHONE_GROUPS[:1] + tuple(g for g in PHONE_GROUPS if sum(g) >= 8)))
    if rng.random() < 0.3:
        groups[0] = f"({groups[0]})"
        return groups[0] + pick([" ", "", "-"]) + pick(PHONE_SIGNS).join(groups[1:])
    return pick(PHONE_SIGNS).join(groups)


def decoy(rng: np.random.Generator) -> str:
    """A made-up number that is no personal data: a date, a time, an amount, a version or a count."""
    a, b, c, year = *rng.integers(1, 29, 3), rng.integers(1900, 2100)
    return [f"{year}-{a % 12 + 1:02}-{b:02}", f"{b:02}/{a % 12 + 1:02}/{year}", f"{b}.{a % 12 + 1}.{year}", f"{a % 24}:{b:02}:{c:02}",
            f"{a},{b:03},{c:03}", f"{a * 37}.{b:02} EUR", f"v{a}.{b}.{c}", str(rng.integers(1, 10**6)), f"{year}-{year + 1}",
            f"{a * b} x {b * c}", f"@{a}", f"{a}%"][rng.integers(12)]


def respelled(window: str, spans: list[tuple[int, int, int]], kind: int, new: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The surroundings of the window's first span, with another text in its place."""
    _, start, end = spans[0]
    cut = max(0, start - CONTEXT)
    window, spans = window[cut:end + CONTEXT], [(k, s - cut, e - cut) for k, s, e in spans]
    start, end = start - cut, end - cut
    shift = start + len(new) - end
    text = (window[:start] + new + window[end:])[:WINDOW]
    moved = [(kind, start, start + len(new))] + [(k, s + shift, e + shift) for k, s, e in spans[1:]]
    return text, [s for s in moved if s[2] <= len(text)]


def training_sample(texts: DataFrame, with_spans: int = MAX_WINDOWS, plain: int = MAX_PLAIN) -> DataFrame:
    """Different windows of the column ``text``, chosen by hash: so many with spans at most, and so many without."""
    rows = texts.mapInPandas(_training_windows, "window string, spans array<int>")
    rows = pinned(rows.groupBy("window").agg(F.max("spans").alias("spans")))
    some = lambda of, n: rows.where(of).orderBy(F.xxhash64("window"), "window").limit(n)
    return some(F.size("spans") > 0, with_spans).union(some(F.size("spans") == 0, plain))


def learn_personal_data(docs: DataFrame, text_col: str = "text", examples: int = EXAMPLES) -> Tagger:
    """Train the tagger on a bounded sample of windows, as they are and with made-up spans and decoys put in.

    The sample is small enough for one task.  Without any documents it learns
    from the made-up ones alone.
    """
    texts = long_texts(docs).select(F.col(text_col).alias("text")).where("text IS NOT NULL")

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted((not len(own), mixed, w, [tuple(map(int, own[i:i + 3])) for i in range(0, len(own), 3)])
                      for frame in frames for w, own, mixed in frame.itertuples(index=False, name=None))
        windows = [(w, sorted(own, key=lambda s: s[1])) for _, _, w, own in rows]
        yield pd.DataFrame({"tagger": [pickle.dumps(trained_tagger(windows, examples))]})

    sample = training_sample(sample_about(texts, MAX_DOCS, "text")).withColumn("mixed", F.xxhash64("window"))
    fitted = sample.repartition(1).mapInPandas(fit, "tagger binary").collect()
    return pickle.loads(fitted[0].tagger) if fitted else trained_tagger([], examples)


def trained_tagger(windows: list[tuple[str, list[tuple[int, int, int]]]], examples: int = EXAMPLES) -> Tagger:
    """A tagger that knows the given windows and ``examples`` more with made-up spans in their place."""
    rng = np.random.default_rng(0)
    # Spans of two kinds may overlap; such windows can't be labelled.
    windows = [w for w in windows if all(a[2] <= b[1] for a, b in zip(w[1], w[1][1:]))]
    places = [w for w in windows if w[1]] or [("call or write to x today", [(3, 17, 18)])]
    more = []
    for i in range(examples):
        # Some spans are all there is of a text.
        window, spans = places[i % len(places)] if i % 7 else ("x", [(3, 0, 1)])
        if i % 4 == 3:
            text, own = respelled(window, spans, -1, decoy(rng))
            more.append((text, [s for s in own if s[0] >= 0]))
        else:
            kind = int(rng.choice(4, p=(0.25, 0.15, 0.2, 0.4)))
            more.append(respelled(window, spans, kind, loose_spelling(kind, rng)))
    tagger = Tagger()
    tagger.fit(*map(list, zip(*windows, *more)))
    return tagger


def personal_spans(docs: DataFrame, tagger: Tagger, text: str = "text") -> Column:
    """Column of spans (kind, start, end, pattern) by kind, then start.

    ``pattern`` tells regular forms from what the tagger adds; the tagger only
    adds spans that pass the same checks and do not touch a regular one.  A
    null text counts as empty.
    """
    shared = long_texts(docs).sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = [t or "" for t in texts]
            out = []
            for text, learned in zip(texts, shared.value.spans(texts), strict=True):
                own = pattern_spans(text)
                more = _clear_of(checked(text, learned), own)
                out.append([{"kind": k, "start": s, "end": e, "pattern": p} for k, s, e, p in sorted(
                    [(*s, True) for s in own] + [(*s, False) for s in more])])
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(find, SPAN_TYPE)(F.col(text))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much personal data of each kind, and where."""
    docs = table(spark, root, "documents")
    found = docs.select("doc_id", personal_spans(docs, learn_personal_data(docs)).alias("found"))
    regular = F.filter("found", lambda s: s["pattern"])
    of_kind = lambda kind: lambda s: s["pattern"] & (s["kind"] == kind)
    return found.select(
        "doc_id", *[F.size(F.filter("found", of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(_listed(regular), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def without_personal_data(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets."""
    names = [f"<{k.upper()}>" for k in KINDS]

    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, found, strict=True):
            parts, at = [], 0
            for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
                if end > at:
                    parts += [text[at:max(start, at)], names[kind] if start >= at else ""]
                    at = end
            out.append(text if at == 0 else "".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    found = docs.withColumn("found_", personal_spans(docs, learn_personal_data(docs, examples=examples)))
    clean = F.when(F.size("found_") > 0, F.pandas_udf(redact, "string")("text", "found_")).otherwise(F.col("text"))
    length = F.when(F.size("found_") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("text", clean).withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)
