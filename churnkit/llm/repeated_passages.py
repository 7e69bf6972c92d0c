"""Substring deduplication: passages that repeat word for word across documents.

Every word starts a suffix of its document.  Suffixes are dealt out by
variable-length prefixes into groups that fit a task's memory, and each group
is a subtree of the corpus-wide suffix tree.  In it the nodes at the depth of a
window hold the suffixes that share that many words; neighbouring suffixes of
such nodes join to the maximal repeated passages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import long_texts, pinned, table
from churnkit.llm.word_runs import PrefixGroups, blocks, packed, prefix_groups, rolled, unpacked
from churnkit.operators.joins import attach

WINDOW = 13
# Suffixes that a task holds at once.
GROUP_SIZE = 5_000_000
# Found passages are broadcast up to this many numbers.
MAX_BROADCAST_NUMBERS = 10_000_000
NO_ID = (1 << 63) - 1
PASSAGES = "array<struct<start:int,end:int>>"
REFERENCE = "ids binary, tags binary, counts binary, places binary"


def words_of(text: str) -> list[bytes]:
    """Words between runs of blanks, tabs and line ends."""
    return text.encode("utf-8", "replace").split()


def _repeats(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions whose key also belongs to a smaller id."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    follows = np.concatenate([[False], same])
    shared = follows | np.concatenate([same, [False]])
    order, starts = order[shared], np.flatnonzero(~follows[shared])
    if not len(order):
        return order
    least = np.minimum.reduceat(ids[order], starts)
    return order[ids[order] > np.repeat(least, np.diff(np.append(starts, len(order))))]


def _references(at: np.ndarray, rows: np.ndarray, ids: np.ndarray, tags: np.ndarray) -> dict[str, bytes]:
    """Positions in documents (``rows`` ascending) with each document named once."""
    held, counts = np.unique(rows, return_counts=True)
    return {"ids": packed(ids[held]), "tags": packed(tags[held]), "counts": packed(counts.astype(np.int32)),
            "places": packed(at.astype(np.int32))}


def _suffixes(groups: PrefixGroups, window: int):
    """Map side: suffixes of a block of documents, by group.

    Suffixes that repeat one of a smaller id in the same block are known
    repeats; they travel without their words, in groups below zero, so a
    passage with very many copies never fills a group.
    """
    def send(frames):
        for docs, words in blocks(frames, words_of):
            order = sorted(range(len(docs)), key=lambda i: docs[i])
            ids, tags = (np.array([docs[i][c] for i in order], np.int64) for c in (0, 1))
            words = [words[i] for i in order]
            sizes = np.array([len(w) for w in words])
            ends = np.cumsum(sizes)
            codes, rows = np.concatenate(words), np.repeat(np.arange(len(words)), sizes)
            start = np.flatnonzero(np.arange(len(codes)) + window <= ends[rows])
            if not len(start):
                continue
            keys = rolled(codes, window)[start]
            known = _repeats(keys, ids[rows[start]])
            group = groups.of(lambda n: rolled(codes, n)[start])
            group[known] = -1 - (ids[0] & 0xFFFF)
            order = np.argsort(group, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                row = rows[start[part]]
                own = group[part[0]]
                yield pd.DataFrame([{
                    "group": own, **_references(start[part] - (ends - sizes)[row], row, ids, tags),
                    "keys": packed(keys[part]) if own >= 0 else b""}])
    return send


def _opened(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, tags and positions of the suffixes in packed rows."""
    counts = np.concatenate([unpacked(c, np.int32) for c in part["counts"]])
    ids, tags = (np.repeat(np.concatenate([unpacked(v, np.int64) for v in part[c]]), counts) for c in ("ids", "tags"))
    return ids, tags, np.concatenate([unpacked(p, np.int32) for p in part["places"]])


def _subtree(part: pd.DataFrame) -> pd.DataFrame:
    """Reduce side: the suffixes of one group that share a window with a smaller id."""
    ids, tags, places = _opened(part)
    if part["group"].iloc[0] >= 0:
        found = np.sort(_repeats(np.concatenate([unpacked(k, np.uint64) for k in part["keys"]]), ids))
        ids, tags, places = ids[found], tags[found], places[found]
    return pd.DataFrame({"id": ids, "tag": tags, "start": places})


def _keys(docs: DataFrame, id_col: str, text_col: str) -> list:
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
            F.hash(F.lit("text"), text_col).cast("long").alias("tag")]


def _passages(window: int):
    """Join windows that touch or overlap to maximal passages."""
    def join(starts: pd.Series) -> pd.Series:
        out = []
        for at in starts:
            at = np.sort(at)
            breaks = np.flatnonzero(np.diff(at) > window)
            ends = at[np.append(breaks, len(at) - 1)] + window
            out.append([{"start": s, "end": e} for s, e in zip(at[np.append(0, breaks + 1)].tolist(), ends.tolist(), strict=True)])
        return pd.Series(out, dtype=object)
    return F.pandas_udf(join, PASSAGES)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                     group_size: int = GROUP_SIZE) -> DataFrame:
    """Where documents repeat ``window`` or more words of a document with a smaller id.

    Returns ``id``, ``tag`` (tells apart texts under one id) and ``passages``,
    maximal runs of such words as (start, end) positions with the end
    exclusive, for documents that have any.  Rows without an id count as later than all others and don't repeat
    each other; nor do rows with equal ids.  Null, empty and short texts have no
    windows.
    """
    texts = long_texts(docs).select(F.col(text_col).alias("text"), *_keys(docs, id_col, text_col))
    groups = prefix_groups(texts, words_of, tuple(sorted({1, min(2, window), min(4, window), window})), group_size)
    found = texts.mapInPandas(_suffixes(groups, window), f"group long, {REFERENCE}, keys binary") \
        .groupBy("group").applyInPandas(_subtree, "id long, tag long, start int")
    return found.groupBy("id", "tag").agg(F.collect_list("start").alias("starts")) \
        .select("id", "tag", _passages(window)("starts").alias("passages"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                    group_size: int = GROUP_SIZE) -> DataFrame:
    """The documents without passages of ``window`` or more words that stand in a document with a smaller id.

    The text keeps its other words, joined by one blank; a null text stays
    null.  Adds ``passages``, the removed maximal passages as (start, end) word
    positions with the end exclusive, and ``n_words``, the words there were.
    Every row, repeated or not, gives one row.
    """
    found = pinned(repeated_passages(docs, id_col, text_col, window, group_size))
    size = found.agg(F.sum(2 * F.size("passages") + 2)).first()[0] or 0

    def cut(texts: pd.Series, passages: pd.Series) -> pd.DataFrame:
        out = []
        for text, removed in zip(texts, passages, strict=True):
            words, kept, last = words_of(text or ""), [], 0
            for passage in removed if removed is not None else []:
                kept += words[last:passage["start"]]
                last = passage["end"]
            out.append((None if text is None else b" ".join(kept + words[last:]).decode(), len(words)))
        return pd.DataFrame(out, columns=["text", "n_words"])

    cut = F.pandas_udf(cut, "text string, n_words long")
    rows = docs.select(F.struct(*docs.columns).alias("row"), *_keys(docs, id_col, text_col))
    rows = attach(rows, found, ["id", "tag"], side_rows=size, max_rows=MAX_BROADCAST_NUMBERS)
    rows = rows.withColumn("cut", cut(F.col(f"row.{text_col}"), F.col("passages")))
    kept = [F.col("cut.text").alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns
            if c not in ("passages", "n_words")]
    return rows.select(*kept, F.coalesce("passages", F.array().cast(PASSAGES)).alias("passages"), "cut.n_words")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a hash of what is left."""
    docs = without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return docs.select("doc_id", "n_words", removed.alias("n_removed"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
