"""From raw documents to a training mix, stage by stage.

Every stage takes the documents that the one before it kept, and writes what
it keeps as Parquet in the shared work folder before the next one starts.  Two
folders take turns, so no more than two copies of the corpus lie there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm.common import table
from churnkit.llm.decontamination import without_leaks
from churnkit.llm.language_id import with_known_language
from churnkit.llm.near_dedup import without_near_duplicates
from churnkit.llm.personal_data import without_personal_data
from churnkit.llm.source_mixing import mixed_documents
from churnkit.session import work_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and fill in missing languages."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return without_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the training mix."""
    docs, run_id = table(spark, sf_dir, "documents"), uuid.uuid4().hex
    for i, (_, stage) in enumerate(STAGES):
        path = work_path(spark, "corpus", run_id, f"part-{i % 2}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
