"""Loading the service's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "sectors", "reward_catalog", "message_templates", "accounts",
    "report_recipients", "custom_rewards", "uploads", "subscriber_records",
    "upload_cells", "sheet_uploads", "send_log",
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """A table's path as a pattern that matches only that path.

    File streams refuse the plain path of a single file but take a pattern,
    whether it meets a file or a folder of part files.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the service, read lazily so scans prune columns and push filters."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).uploads``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.root, name)
