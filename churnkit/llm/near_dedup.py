"""SimHash near-duplicates, found by a generalised pigeonhole search.

Two fingerprints that differ in few bits must agree, nearly or fully, on one
of several groups of bits.  Correlated bits share a group, each group gets its
own threshold from the candidates it is expected to yield, and every
fingerprint probes the group values within that threshold.  Fingerprints that
meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnkit.llm.common import long_texts, pinned, row_key, table
from churnkit.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 2
GROUPS = 3
# More fingerprints than this at one probe value are dealt out again by further bits.
BUCKET = 4096
HASH_SEED = 42


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit fingerprint of a text: per bit, the majority over its word shingles' hashes.

    Only A-Z are lower-cased; a text shorter than a shingle is one shingle, and
    a null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words])[:max(1, len(words) - shingle + 1)].tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 16):
        hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(
            starts[i:i + (1 << 16)], ends[i:i + (1 << 16)], strict=True)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(majority.view(np.int64)[0])


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _joint_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((64, 64))
    for batch in batches:
        bits = _bits(batch["print"].to_numpy()).astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices((64, 64))
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})


def group_bits(joint: np.ndarray, n: int, groups: int = GROUPS) -> list[list[int]]:
    """Split the 64 bits into groups of about equal size, correlated bits together.

    ``joint[i, j]`` counts the fingerprints with both bits set.
    """
    share = joint.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs((joint / n - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(tie, 0)
    free, out = set(range(64)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        own = [max(sorted(free), key=lambda b: tie[b, sorted(free)].max())]
        free.discard(own[0])
        while len(own) < size:
            own.append(max(sorted(free), key=lambda b: tie[b, own].mean()))
            free.discard(own[-1])
        out.append(sorted(own))
    return out


def allot_thresholds(joint: np.ndarray, n: int, groups: list[list[int]], max_bits: int = MAX_BITS) -> list[int]:
    """Per group, how many bits may differ there (-1: the group is not searched).

    If the thresholds sum to ``max_bits - len(groups) + 1``, no pair within
    ``max_bits`` escapes.  Dynamic programming over the groups finds the
    allotment with the least expected work: values probed plus candidates met.
    """
    share = joint.diagonal() / n
    differ = 2 * share * (1 - share)
    goal = max_bits - len(groups) + 1
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        within = np.zeros(max_bits + 1)
        within[0] = 1.0
        for p in differ[group]:
            within[1:] = within[1:] * (1 - p) + within[:-1] * p
            within[0] *= 1 - p
        nxt: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, max_bits + 1):
                probes = sum(1 for d in range(t + 1) for _ in combinations(group, d))
                work = cost + n * probes + n * n / 2 * within[:t + 1].sum()
                if total + t not in nxt or work < nxt[total + t][0]:
                    nxt[total + t] = (work, [*chosen, t])
        best = nxt
    return best[goal][1]


def _mask(bits) -> int:
    return int(np.packbits([b in set(bits) for b in range(64)], bitorder="little").view(np.int64)[0])


def _near_pairs(max_bits: int):
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for members in batch["members"]:
                members = np.sort(np.asarray(members, np.int64))
                found = []
                for i in range(0, len(members), 256):
                    apart = np.bitwise_count((members[i:i + 256, None] ^ members[None, i:]).view(np.uint64))
                    a, b = np.nonzero(apart <= max_bits)
                    found.append((members[i + a[b > a]], members[i + b[b > a]]))
                yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]),
                                    "b": np.concatenate([f[1] for f in found])})
    return pairs


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, groups: int = GROUPS,
                      bucket: int = BUCKET) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one column ``print`` without repeats.  A probe value shared
    by more than ``bucket`` fingerprints is split by the pigeonhole again, over
    the bits it does not fix yet, so no task compares an unbounded group and no
    pair is lost.  Of every pair that flipped bits bring together, one
    fingerprint has the value unflipped, so values without such a fingerprint
    are left out.
    """
    counts = prints.mapInPandas(_joint_counts, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n"))
    joint = np.zeros((64, 64))
    for r in counts.collect():
        joint[r.i, r.j] = r.n
    n = max(1, prints.count())
    parts = group_bits(joint, n, groups)
    probes = []
    for part, most in zip(parts, allot_thresholds(joint, n, parts, max_bits), strict=True):
        flips = [_mask(c) for d in range(most + 1) for c in combinations(part, d)]
        if flips:
            probes.append((_mask(part), flips))
    places = F.array(*[F.struct(F.lit(mask).alias("mask"), F.lit(flip).alias("flip"))
                       for mask, flips in probes for flip in flips])
    value = F.col("print").bitwiseAND(F.col("at.mask")).bitwiseXOR(F.col("at.flip"))
    meet = prints.select("print", F.explode(places).alias("at")).select("print", "at.mask", value.alias("value"))
    own = F.bool_or(F.col("print").bitwiseAND(F.col("mask")) == F.col("value")).alias("own")
    # With max_bits free bits or fewer a value can't be split, and few fingerprints can share it.
    divisible = F.bit_count(F.bitwise_not("mask")) > max_bits
    pairs = None
    while True:
        crowded = pinned(meet.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n"), own)
                         .where((F.col("n") > bucket) & divisible))
        masks = [r.mask for r in crowded.select("mask").distinct().collect()]
        calm = meet.join(crowded, ["mask", "value"], "left_anti") if masks else meet
        found = calm.groupBy("mask", "value").agg(F.collect_set("print").alias("members"), own) \
            .where((F.size("members") > 1) & F.col("own")).select("members") \
            .mapInPandas(_near_pairs(max_bits), "a long, b long")
        pairs = found if pairs is None else pairs.union(found)
        if not masks:
            return pairs.distinct()
        finer = []
        for mask in masks:
            rest = [b for b in range(64) if not mask >> b & 1]
            finer += [(mask, _mask(set(range(64)) - set(rest) | set(rest[k::max_bits + 1]))) for k in range(max_bits + 1)]
        steps = F.array(*[F.struct(F.lit(old).alias("old"), F.lit(new).alias("new")) for old, new in finer])
        # Bits fixed before keep their value, flipped or not; only the new ones come from the fingerprint.
        added = F.col("print").bitwiseAND(F.col("step.new")).bitwiseAND(F.bitwise_not("step.old"))
        meet = pinned(meet.join(crowded.where("own").select("mask", "value"), ["mask", "value"]).select(
            "print", "value", F.explode(F.filter(steps, lambda s: s["old"] == F.col("mask"))).alias("step"))
            .select("print", F.col("step.new").alias("mask"), F.col("value").bitwiseOR(added).alias("value"))
            .distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """One row per document: id, ``text_key``, ``print``, ``root`` and ``component``.

    ``root`` is a fingerprint that stands for the group, ``component`` is the smallest id reachable over links between fingerprints
    at most ``max_bits`` apart, null if all those ids are null.  Texts without
    words share fingerprint 0 and are linked like any others.  Repeated rows
    keep one result row each.
    """
    fingerprint = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle)).astype("int64"), LongType())
    rows = pinned(long_texts(docs).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                              fingerprint(F.col(text_col)).alias("print")))
    prints = pinned(rows.groupBy("print").agg(F.min("id").alias("first")))
    roots = connected_components(near_fingerprints(prints.select("print"), max_bits, bucket=bucket))
    prints = prints.join(roots.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("root", F.coalesce("root", "print"))
    components = prints.groupBy("root").agg(F.min("first").alias("component"))
    prints = prints.select("print", "root").join(components, "root")
    return rows.join(prints, "print").select(F.col("id").alias(id_col), "text_key", "print", "root", "component")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Groups without any id keep the document whose text has the smallest hash.
    """
    found = near_duplicates(docs)
    best = found.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("best"))
    keep = best.select(*row_key(F.col("best.doc_id"), F.col("best.text_key")))
    keyed = docs.select(F.struct(*docs.columns).alias("document"), *row_key(F.col("doc_id"), F.xxhash64("text")))
    return keyed.join(keep, ["id_key", "text_key"], "left_semi").dropDuplicates(["id_key", "text_key"]) \
        .select("document.*")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near-duplicates."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
