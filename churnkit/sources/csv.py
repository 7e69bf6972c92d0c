"""Reading uploaded delimited customer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# File encodings as accounts declare them, mapped to Java charset names.
CHARSETS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "latin-1": "ISO-8859-1", "iso-8859-1": "ISO-8859-1",
            "cp1252": "windows-1252"}
BOM = "﻿"


def charset(encoding: str) -> str:
    return CHARSETS.get(encoding.lower(), encoding)


def clean_name(name: str) -> str:
    """Column name without a byte-order mark and surrounding spaces."""
    return name.replace(BOM, "").strip()


def read_customer_csv(spark: SparkSession, path: str | list[str], sep: str = ",", encoding: str = "utf-8",
                      infer_types: bool = True, base_path: str | None = None, multi_line: bool = False) -> DataFrame:
    """Read delimited files with a header line, infer column types and strip spaces from names.

    ``path`` may be a folder, a glob or a list of them; files are split and
    parsed in parallel.  ``base_path`` keeps folder-name partition columns
    (for example ``upload_id=...``) as columns.  ``multi_line`` accepts
    quoted line breaks inside values, at the cost of reading each file in
    one task.
    """
    reader = (spark.read.option("header", True).option("inferSchema", infer_types).option("sep", sep)
              .option("encoding", charset(encoding)).option("multiLine", multi_line).option("mode", "PERMISSIVE"))
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.csv(path)
    return df.toDF(*[clean_name(c) for c in df.columns])


def union_formats(frames: list[DataFrame]) -> DataFrame:
    """Union reads of several file formats: a column numeric in every read stays
    numeric (double), any other column becomes text."""
    names = list(dict.fromkeys(c for f in frames for c in f.columns))
    numeric = {c for c in names if all(c not in f.columns or isinstance(f.schema[c].dataType, NumericType)
                                       for f in frames)}
    out = None
    for f in frames:
        cols = [(F.col(c) if c in f.columns else F.lit(None)).cast("double" if c in numeric else "string").alias(c)
                for c in names]
        out = f.select(*cols) if out is None else out.unionByName(f.select(*cols))
    return out
