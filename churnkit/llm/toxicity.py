"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody confirms that the remaining texts are harmless, so the classifier is
fitted by non-negative positive-unlabelled learning: the risk on harmless text
is the risk on unlabelled text minus the share that toxic text has in it, and
is kept from falling below zero, where it would reward overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.common import fold, long_texts, pinned, table
from churnkit.llm.learning import Adam, sample_about, sigmoid, word_hashes

# Bounds of the training sample, in documents.
MAX_POSITIVE, MAX_UNLABELLED = 4_000, 12_000
# A word counts if its share among toxic texts exceeds that among the others by
# so many standard errors, and by so many times.
MIN_ERRORS, MIN_LIFT = 5.0, 3.0
# Bound on the words of the model.
MAX_WORDS = 1_000
THRESHOLD = 0.7


class WordModel:
    """A linear model over the distinct words of a text; ``words`` are ascending hashes."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.words, self.weights, self.bias = words, weights, bias

    def score(self, text: str | None) -> float:
        own = np.isin(self.words, word_hashes(text), assume_unique=True)
        return float(sigmoid(self.weights[own].sum() + self.bias))


def telling_words(sample: DataFrame, n_positive: int, n_other: int) -> np.ndarray:
    """Ascending hashes of the words that are clearly more common in toxic texts, the clearest ``MAX_WORDS``.

    ``sample`` has ``words`` and ``toxic`` (1 or 0) per text.
    """
    counts = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
    share, base = F.col("in_toxic") / n_positive, (F.col("in_other") + 0.5) / n_other
    errors = (share - base) / F.sqrt(base / n_positive)
    clear = counts.where((F.col("in_toxic") >= MIN_ERRORS) & (share > MIN_LIFT * base) & (errors > MIN_ERRORS))
    return np.sort(np.array([r.word for r in clear.orderBy(errors.desc(), "word").limit(MAX_WORDS).collect()], np.int32))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], known: np.ndarray, prior: float,
                            steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> WordModel:
    """Fit word weights by the non-negative risk estimator.

    Texts are arrays of word hashes, ``known`` are the words to weigh; ``prior`` is the share of positive texts
    among the unlabelled ones.  Without examples every text scores the prior.
    """
    bias = np.full(1, np.log(prior / (1 - prior)))
    if not len(known) or not positive or not unlabelled:
        return WordModel(known, np.zeros(len(known)), float(bias[0]))
    has = np.stack([np.isin(known, d, assume_unique=True) for d in positive + unlabelled]).astype(np.float32)
    n_pos, n_other = len(positive), len(unlabelled)
    weights = np.zeros(len(known), np.float32)  # one type throughout, or every step would convert the matrix
    adam = Adam([weights, bias], rate)
    for _ in range(steps):
        p = sigmoid(has @ weights + bias)
        if_harmless = -np.log(np.maximum(1 - p, 1e-12))
        grad = np.concatenate([-prior * p[:n_pos] / n_pos, p[n_pos:] / n_other])
        if if_harmless[n_pos:].mean() >= prior * if_harmless[:n_pos].mean():
            grad[:n_pos] += prior * (p[:n_pos] - 1) / n_pos
        else:  # the risk on harmless texts fell below zero: step back out
            grad = -grad
        adam.step([grad.astype(np.float32) @ has + decay * weights, grad.sum(keepdims=True)])
    return WordModel(known, weights, float(bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> WordModel:
    """Fit on a bounded sample of texts with a toxic label and of all others.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``; the class prior is the toxic share among labelled documents.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    hashes = F.pandas_udf(lambda texts: texts.map(word_hashes), "array<int>")
    texts = long_texts(docs).select("doc_id", "text")
    hashes = F.pandas_udf(lambda texts: texts.map(word_hashes), "array<int>")
    confirmed = F.broadcast(sample_about(labels.where("toxic = 1").select("doc_id"), MAX_POSITIVE, "doc_id"))
    others = sample_about(texts.where("doc_id IS NOT NULL"), MAX_UNLABELLED, "doc_id")
    sample = pinned(texts.join(confirmed, "doc_id", "left_semi").withColumn("toxic", F.lit(1))
                    .union(others.withColumn("toxic", F.lit(0))).select("toxic", hashes("text").alias("words")))
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_positive, n_other = sizes.get(1, 0), sizes.get(0, 0)
    known = telling_words(sample, n_positive, n_other) if n_positive and n_other else np.zeros(0, np.int32)
    # Only the telling words of each text travel to the driver.
    own = F.array_intersect("words", F.lit(known.tolist()) if len(known) else F.array().cast("array<int>"))
    rows = sample.select("toxic", own.alias("words")).toPandas()
    split = lambda toxic: [np.asarray(w, np.int32) for w in rows["words"][rows["toxic"] == toxic]]
    return fit_positive_unlabelled(split(1), split(0), known, min(max(prior, 1e-3), 0.999))


def toxicity(docs: DataFrame, model: WordModel, text: str = "text") -> Column:
    """Score of a text from 0 to 1; a null text scores like an empty one."""
    shared = long_texts(docs).sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype("float64")

    return F.pandas_udf(score, "double")(F.col(text))


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity score and verdict; every third id is kept out of the training."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    model = learn_toxicity(docs.where(~held_out), table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
