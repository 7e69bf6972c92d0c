"""Document quality, judged by the text and by the site it comes from.

A text classifier gives each document its own evidence.  Sites and their
sections then get posteriors of their own by empirical Bayes: a section with
few documents is drawn towards its site, a site with few towards the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import fold, long_texts, pinned, table
from churnkit.llm.learning import Adam, sample_about, sigmoid

# Bound of the training sample, in documents.
MAX_LABELLED = 20_000
KEEP = 0.5


def shape_of(text: str | None) -> np.ndarray:
    """Features that do not depend on the language: shares of ASCII signs, repetition and sizes."""
    text = text or ""
    codes = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
    signs = np.bincount(codes, minlength=256)[:128] / max(1, len(codes))
    upper, digits, letters = signs[65:91].sum(), signs[48:58].sum(), signs[65:91].sum() + signs[97:123].sum()
    words, lines = text.split(), text.split("\n")
    extra = [upper, upper / max(letters, 1e-3), digits, len(set(words)) / max(1, len(words)) ** 0.8,
             len(set(lines)) / len(lines), len(text) / max(1, len(words)) / 10, np.log1p(len(words)) / 10]
    marks = np.sqrt(np.concatenate([signs[:48], signs[58:65], signs[91:97], signs[123:128]]))
    return np.concatenate([marks, extra, [1.0]])


def fit_quality(features: np.ndarray, good: np.ndarray, steps: int = 600, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression weights; both classes count alike."""
    weights = np.zeros(features.shape[1])
    balance = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    adam = Adam([weights], 0.1)
    for _ in range(steps):
        adam.step([features.T @ (balance * (sigmoid(features @ weights) - good)) + decay * weights])
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the text classifier on a bounded sample of documents with a quality label."""
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id") \
        .agg(F.min("quality").alias("quality"))
    shape = F.pandas_udf(lambda texts: texts.map(shape_of), "array<double>")
    rows = long_texts(docs).select("doc_id", "text").join(F.broadcast(sample_about(labels, MAX_LABELLED, "doc_id")), "doc_id") \
        .select(shape("text").alias("shape"), "quality").toPandas()
    if rows.empty:
        return np.zeros(len(shape_of("")))
    return fit_quality(np.stack(rows["shape"]), rows["quality"].to_numpy(float))


def evidence(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """Log-odds that a text is good, from the text alone."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: float(np.clip(shape_of(t) @ weights, -12, 12))).astype("float64")
    return F.pandas_udf(score, "double")(F.col(text))


def _shrunk(groups: DataFrame, total: str, count: str, prior: Column, name: str) -> DataFrame:
    """Posterior mean per group.

    The weight of the prior, in documents, is the ratio of the variance within
    groups to the variance between them, both estimated over all groups.
    """
    mean = F.col(total) / F.col(count)
    within, between, typical = groups.agg(
        F.sum(F.col(count) * mean * (1 - mean)) / F.sum(count),
        F.sum(F.col(count) * (mean - prior) ** 2) / F.sum(count), F.avg(count)).first()
    excess = max((between or 0) - (within or 0) / max(typical or 1, 1), 1e-6)
    strength = F.lit(float(min(max((within or 0) / excess, 1.0), 1e6)))
    return groups.withColumn(name, (F.col(total) + strength * prior) / (F.col(count) + strength))


def site_quality(docs: DataFrame, evidence_col: str, site: str, section: str) -> DataFrame:
    """Add ``site_quality``, ``section_quality`` and the combined ``score``.

    Null sites and sections are groups like any others.  Groups are counted
    before they are shuffled, so one that holds a third of all rows is no
    burden to any task.
    """
    odds = F.col(evidence_col)
    good = 1 / (1 + F.exp(-odds))
    sections = docs.groupBy(F.col(site).alias("site_"), F.col(section).alias("section_")) \
        .agg(F.sum(good).alias("good"), F.count(F.lit(1)).alias("n"))
    sections = pinned(sections)
    sites = sections.groupBy("site_").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    total, n = sites.agg(F.sum("site_good"), F.sum("site_n")).first()
    overall = min(max((total or 0) / max(n or 1, 1), 1e-6), 1 - 1e-6)
    sites = _shrunk(sites, "site_good", "site_n", F.lit(overall), "site_quality").withColumnRenamed("site_", "of_site")
    sections = sections.join(sites, F.col("site_").eqNullSafe(F.col("of_site")))
    sections = _shrunk(sections, "good", "n", F.col("site_quality"), "section_quality") \
        .select("site_", "section_", "site_quality", "section_quality")
    same = F.col(site).eqNullSafe(F.col("site_")) & F.col(section).eqNullSafe(F.col("section_"))
    prior = F.least(F.greatest("section_quality", F.lit(1e-6)), F.lit(1 - 1e-6))
    shift = F.log(prior / (1 - prior)) - float(np.log(overall / (1 - overall)))
    return docs.join(sections, same).withColumn("score", 1 / (1 + F.exp(-(odds + shift)))).drop("site_", "section_")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: quality from its text, its source and the source's language section, and the verdict.

    Every fourth id is kept out of the training.
    """
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 0
    weights = learn_quality(docs.where(~held_out), table(spark, root, "labels").where(~held_out))
    rows = pinned(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "source", "lang",
                              evidence(docs, weights).alias("evidence")))
    scored = site_quality(rows, "evidence", "source", "lang")
    return scored.select("doc_id", "held_out", "evidence", "site_quality", "section_quality", "score",
                         (F.col("score") >= KEEP).alias("keep"))
