"""Column expressions and small steps shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def long_texts(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """Have Python workers take fewer rows at a time in this session, since every row may hold a long text."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_CONF)) <= rows:
        conf.set(BATCH_CONF, str(rows))
    return docs


def pinned(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder, which outlives executors."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def row_key(id_: Column, text_hash: Column) -> list[Column]:
    """Columns ``id_key`` and ``text_key`` that tell a row by id and text, never null."""
    return [F.coalesce(id_.cast("long"), F.lit(-(1 << 63))).alias("id_key"), text_hash.alias("text_key")]


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold number for an id, from the checksum of its text; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so positions and other alphabets stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def between(text: Column, separator: str) -> Column:
    """The non-empty pieces of a text between runs of separators, a null text as empty.

    Splitting takes time in proportion to the text; extracting all matches of a
    pattern copies the text for every match.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator, -1), "")


def _short_running_totals(values: Column) -> Column:
    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(
        values, start,
        lambda acc, x: F.struct((acc["sum"] + x).alias("sum"),
                                F.concat(acc["out"], F.array(acc["sum"] + x)).alias("out")),
        lambda acc: acc["out"])


def running_totals(values: Column, chunk: int = 128) -> Column:
    """``[x1, x1+x2, ...]`` of a column that holds an array of longs.

    Totals are built chunk by chunk, since appending to one growing array
    would take quadratic time on a document with very many values.
    """
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / chunk).cast("int")),
                         lambda c: _short_running_totals(F.slice(values, c * chunk + 1, chunk)))
    ends = _short_running_totals(F.transform(chunks, lambda c: F.element_at(c, -1)))
    return F.flatten(F.zip_with(
        chunks, ends, lambda c, end: F.transform(c, lambda x: x + end - F.element_at(c, -1))))
