"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickfunnel.session import new_work_dir
from clickfunnel.sources.tables import read_table

#: A broadcast key list holds at most this many 8-byte keys (16 MB).
MOST_BROADCAST_KEYS = 2_000_000
ROWS_AT_ONCE = 200


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The documents under ``root``; only ``columns`` if any are named."""
    table = read_table(spark, root, "documents")
    return table.select(*columns) if columns else table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared work folder and read back.

    It cuts the lineage: later steps read the files, so they see the same rows
    however often a task is repeated, and a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str, **features) -> DataFrame:
    """``docs`` stored as ``doc`` (a struct of its columns), ``row`` and ``features``.

    Keys and texts may repeat or be null, so operators join on ``row``. The
    struct keeps any column of ``docs`` apart from the operator's own names.
    """
    packed = docs.select(F.struct("*").alias("doc")).withColumn("row", F.monotonically_increasing_id())
    return stored(packed.withColumns({k: make(F.col("doc")) for k, make in features.items()}), name)


def matching(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, a stored table of distinct longs.

    Up to ``MOST_BROADCAST_KEYS`` keys are broadcast, so that ``df`` stays in
    place; more are joined by a shuffle.
    """
    small = keys.count() <= MOST_BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, key, "left_semi")


def computed(df: DataFrame, column: str, start: Callable[[], Callable], fields: str) -> DataFrame:
    """``df`` with ``fields`` (in DDL) computed in Python from each value of ``column``.

    ``start`` runs once per task and returns a function from a value to a tuple
    with one entry per field. ``column`` may lead into a struct with a dot. Only
    ``ROWS_AT_ONCE`` rows are held as Python objects, whatever Spark's batches.
    """
    added = StructType.fromDDL(fields)
    kinds, names = to_arrow_schema(added).types, df.columns + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, (first, *inner) = start(), column.split(".")
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                values = part.column(first)
                for name in inner:
                    values = pc.struct_field(values, name)
                made = [compute(value) for value in values.to_pylist()]
                new = [pa.array([row[i] for row in made], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names)

    return df.mapInArrow(run, StructType(df.schema.fields + added.fields))
