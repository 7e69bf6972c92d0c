"""Language identification, with mixed-language texts labelled span by span.

Counts of letter trigrams give every word a score per language.  The script of
a word narrows the languages it may belong to, and a Viterbi pass with a
penalty for switching turns word scores into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import fold, long_texts, table

SLOTS = 1 << 16
# First code points of the scripts told apart, in order: Latin, Greek, Cyrillic, Armenian,
# Hebrew, Arabic, Indic scripts, Thai and neighbours, Georgian, Hangul jamo, other, extended
# Latin and Greek, other, kana, other, Han, other, Hangul, other.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00,
                          0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0])
SWITCH_PENALTY = 12.0
# A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.01
# Characters turned into arrays at once, and characters whose words are labelled together.
CHUNK, GROUP = 1 << 18, 1 << 22
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class Words:
    """The words of many texts as arrays: trigram slots, where each word starts, its length, script and text."""

    def __init__(self, texts: list[str]):
        texts = [t.lower() for t in texts]
        codes = np.frombuffer("\n\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
        letters = _letters()[codes]
        codes = np.where(letters, codes, np.uint32(32))
        # A word's trigrams end at its letters and at the blank after it.
        mixed = codes[2:] * np.uint32(0x9E3779B1)
        mixed += codes[1:-1] * np.uint32(0x85EBCA77)
        mixed += codes[:-2] * np.uint32(0xC2B2AE3D)
        mixed ^= mixed >> np.uint32(15)
        at = np.flatnonzero(letters[2:] | letters[1:-1]) + 2
        self.slots = (mixed[at - 2] & np.uint32(SLOTS - 1)).astype(np.int32)
        first = letters[at] & ~letters[at - 1]
        self.starts = np.flatnonzero(first)
        self.lengths = np.diff(np.append(self.starts, len(at))) - 1
        self.scripts = np.searchsorted(SCRIPT_STARTS, codes[at[first]], side="right") - 1
        self.texts = np.searchsorted(np.cumsum([len(t) + 2 for t in texts]), at[first], side="right")


def _chunks(texts: pd.Series | list[str], limit: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts that end once they reach ``limit`` characters, with the place of the first."""
    start, size, out = 0, 0, []
    for i, text in enumerate(texts):
        out.append(text or "")
        size += len(out[-1])
        if size >= limit:
            yield start, out
            start, size, out = i + 1, 0, []
    if out:
        yield start, out


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = totals.setdefault(lang, np.zeros(SLOTS + len(SCRIPT_STARTS), np.int64))
            for _, chunk in _chunks(texts, CHUNK):
                words = Words(chunk)
                total[:SLOTS] += np.bincount(words.slots, minlength=SLOTS)
                total[SLOTS:] += np.bincount(words.scripts, words.lengths, len(SCRIPT_STARTS)).astype(np.int64)
    for lang, total in totals.items():
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "slot": slots, "n": total[slots]})


class LanguageModel:
    """Trigram log-probabilities and script shares per language."""

    def __init__(self, langs: list[str], counts: np.ndarray):
        self.langs = langs
        grams, scripts = counts[:, :SLOTS] + 0.5, counts[:, SLOTS:]
        self.scores = np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32)
        shares = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        possible = (shares >= SCRIPT_SHARE).T
        possible[~possible.any(axis=1)] = True
        self.barred = np.where(possible, 0, -1e4).astype(np.float32)

    def score_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all words in turn: scores per language, letters, and the text each stands in."""
        parts = [(np.zeros((0, len(self.langs)), np.float32), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for first, chunk in _chunks(texts, CHUNK):
            words = Words(chunk)
            if len(words.starts):
                scores = np.add.reduceat(self.scores[words.slots], words.starts) + self.barred[words.scripts]
                parts.append((scores, words.lengths, words.texts + first))
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    def spans(self, scores: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
        """Language index of every word: the best path through each text, switches penalised."""
        counts = np.bincount(text_of, minlength=n_texts)
        first = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        labels = np.zeros(len(scores), np.int32)
        best, steps = np.zeros((n_texts, scores.shape[1]), np.float32), []
        for step, n in enumerate(active):  # word number ``step`` of every text that has one
            best = best[:n]
            top = best.argmax(axis=1)
            switched = best[np.arange(n), top] - SWITCH_PENALTY
            stay = best >= switched[:, None]
            steps.append((top, stay))
            best = np.where(stay, best, switched[:, None]) + scores[first[order[:n]] + step]
            best -= best.max(axis=1, keepdims=True)
            if step + 1 == len(active) or active[step + 1] < n:
                m = active[step + 1] if step + 1 < len(active) else 0
                labels[first[order[m:n]] + step] = best[m:].argmax(axis=1)
        for step in range(len(active) - 1, 0, -1):
            n = active[step]
            here = first[order[:n]] + step
            top, stay = steps[step]
            labels[here - 1] = np.where(stay[np.arange(n), labels[here]], labels[here], top)
        return labels

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Per text the language of most letters, and a score from 0 to 1."""
        scores, lengths, text_of = self.score_words(texts)
        labels = self.spans(scores, text_of, len(texts))
        letters = np.zeros((len(texts), len(self.langs)))
        np.add.at(letters, (text_of, labels), lengths)
        lang = letters.argmax(axis=1)
        own = np.zeros((len(texts), len(self.langs)))
        mine = labels == lang[text_of]
        np.add.at(own, text_of[mine], scores[mine])
        # Share of the letters in that language, times how surely its words are not of another.
        certain = 1 / np.exp(own - own[np.arange(len(texts)), lang][:, None]).clip(0, 1e9).sum(axis=1)
        total = letters.sum(axis=1)
        sure = np.where(total > 0, letters.max(axis=1) / np.maximum(total, 1) * certain, 0)
        return [self.langs[k] if n else UNKNOWN for k, n in zip(lang, total, strict=True)], sure


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams over all labelled texts; the driver gets one row per language and slot in use."""
    labelled = long_texts(docs).select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = labelled.mapInPandas(_count_trigrams, "lang string, slot int, n long") \
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table_ = np.zeros((max(1, len(langs)), SLOTS + len(SCRIPT_STARTS)))
    place = {lang: i for i, lang in enumerate(langs)}
    table_[counts["lang"].map(place).to_numpy(int), counts["slot"].to_numpy(int)] = counts["n"]
    return LanguageModel(langs or [UNKNOWN], table_)


def language_of(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Column ``struct(lang, score)``: the main language of a text.

    Texts that are null or have no letters are ``und`` with score 0.
    """
    shared = long_texts(docs).sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(chunk) for _, chunk in _chunks(texts, GROUP)]
            yield pd.DataFrame({"lang": [x for names, _ in parts for x in names],
                                "score": np.concatenate([s for _, s in parts]) if parts else []})

    return F.pandas_udf(predict, "lang string, score double")(F.col(text))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language and how sure it is; every fifth id is kept out of the training."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       language_of(docs, model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def with_known_language(docs: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """The documents in which a language can be told, or only those in the ``wanted`` languages.

    Texts without any letters go.  A document without ``lang`` gets the
    language found in its text.  Where nothing is wanted in particular only
    letters count, not the name found: without labels, or with ``und`` among
    them, texts in a language are called ``und`` as well.
    """
    found = docs.select(F.struct(*docs.columns).alias("document"), language_of(docs, learn_languages(docs)).alias("found"))
    found = found.where(F.col("found.score") > 0 if wanted is None else F.col("found.lang").isin(wanted))
    lang = F.coalesce(F.col("document.lang"), F.col("found.lang"))
    return found.select(*[lang.alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])
