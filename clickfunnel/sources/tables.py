"""Readers for the tables the jobs work on.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder.
Readers declare nothing beyond the path: Parquet carries the schema, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.schemas import ARCHIVE, OFFSET_RANGE, ROLLUP_CHANGELOG


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_activity_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines with the file each came from: ``value``, ``path``."""
    return read_table(spark, root, "activity_lines").select("value", "path")


def read_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines text files under ``folder`` as ``value``, ``path`` (the file's URI)."""
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    return lines.select("value", F.col("_metadata.file_path").alias("path"))


def read_activity_topic(spark: SparkSession, root: str) -> DataFrame:
    """Retained records of the activity topics, in Kafka's record layout."""
    return read_table(spark, root, "activity_topic")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet event archive."""
    return read_table(spark, root, "activity_archive").select(*ARCHIVE.fieldNames())


def read_offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Stored offset ranges, one per micro-batch and topic partition."""
    return read_table(spark, root, "offset_ledger").select(*OFFSET_RANGE.fieldNames())


def read_rollup_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Serving-table writes of a running rollup, one per changed key and batch."""
    return read_table(spark, root, "rollup_changelog").select(*ROLLUP_CHANGELOG.fieldNames())
